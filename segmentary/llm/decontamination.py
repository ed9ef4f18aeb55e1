"""Find benchmark passages in training documents through a distributed positional inverted index.

The index has one row per segment, a few megabytes of documents: the segment's terms, and for each term
the positions at which it stands. A phrase is found by shifting each term's positions back by the term's
place in the phrase and intersecting the lists, the segment's rarest term first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SLICE_BYTES, read, stored, text_bytes, text_slices
from .words import ALPHANUMERIC, LOWER, find_words, word_keys

#: A writer holds a row group in memory. Segments are large rows, so its size is checked at each of them, not at every hundredth.
ROW_GROUPS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
#: Words of test items that are broadcast and searched at a time, and candidates checked at a time.
ITEM_WORDS, CANDIDATES = 200_000, 1 << 20


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The key of every word, and each text's first word (with the number of words at the end)."""
    data, offsets = text_bytes(texts)
    starts, ends = find_words(data := LOWER[data], offsets, ALPHANUMERIC)
    return word_keys(data, starts, ends).view(np.int64), np.searchsorted(starts, offsets)


def build_index(docs: DataFrame, text: str = "text", key: str = "doc_id", segment_bytes: int = SLICE_BYTES) -> DataFrame:
    """Postings of every word of every text, written to the shared folder; one row per segment.

    ``keys`` and ``starts`` hold the documents and their first word positions. ``terms`` holds word keys
    in order, and ``positions[term_starts[i]:term_starts[i + 1]]`` are the places of ``terms[i]``.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", segment_bytes):
            words, starts = _terms(batch.column("text"))
            order = np.argsort(words, kind="stable").astype(np.int32)
            terms, firsts = np.unique(words[order], return_index=True)
            lists = [batch.column("key"), starts.astype(np.int32), terms, np.append(firsts, len(words)).astype(np.int32), order]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(x)], pa.array(x)) for x in lists],
                                             ["keys", "starts", "terms", "term_starts", "positions"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, f"keys array<{kind}>, starts array<int>, terms array<long>, term_starts array<int>, positions array<int>")
    return stored(rows.withColumn("segment", F.expr("uuid()")), "postings", **ROW_GROUPS)


class Phrases(NamedTuple):
    """Word windows of test items: item keys, each window's item, its terms (filled up with 0) and length."""

    keys: pa.Array
    item: np.ndarray
    terms: np.ndarray
    length: np.ndarray


def phrases(keys: pa.Array, texts: pa.Array, window: int) -> Phrases:
    """All windows of ``window`` words; an item with fewer words, but not none, is one window."""
    words, starts = _terms(texts)
    sizes = np.diff(starts)
    n = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
    item = np.repeat(np.arange(len(sizes)), n)
    first = starts[item] + np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n)
    length = np.minimum(sizes[item], window)
    at = first[:, None] + np.arange(window)
    terms = np.where(np.arange(window) < length[:, None], np.append(words, 0)[np.minimum(at, len(words))], 0)
    return Phrases(keys, item, terms, length)


def _blocks(items: DataFrame, text: str, key: str, window: int) -> Iterator[Phrases]:
    """The items in blocks of bounded size; the driver holds one block at a time."""
    rows, size = [], 0
    for row in items.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).toLocalIterator():
        rows.append(row)
        size += len(row.text) // 4 + 1
        if size >= ITEM_WORDS:
            yield phrases(pa.array([r.key for r in rows]), pa.array([r.text for r in rows], pa.string()), window)
            rows, size = [], 0
    if rows:
        yield phrases(pa.array([r.key for r in rows]), pa.array([r.text for r in rows], pa.string()), window)


def find_phrases(terms: np.ndarray, term_starts: np.ndarray, positions: np.ndarray, searched: Phrases,
                 slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows and the positions at which they start, in one segment's postings."""
    width = searched.terms.shape[1]
    rank = np.minimum(np.searchsorted(terms, searched.terms), max(len(terms) - 1, 0))
    used = np.arange(width) < searched.length[:, None]
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    alive = np.flatnonzero(((terms[rank] == searched.terms) | ~used).all(1))
    rank, used = rank[alive], used[alive]
    counts = np.where(used, np.diff(term_starts.astype(np.int64))[rank], np.int64(1 << 62))
    places = np.argsort(counts, axis=1, kind="stable")
    rarest = rank[np.arange(len(alive)), places[:, 0]]
    n = counts[np.arange(len(alive)), places[:, 0]]
    listed = np.repeat(np.arange(len(terms)), np.diff(term_starts)) << 32 | positions
    found, ends, first = [], np.cumsum(n), 0
    while first < len(alive):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - n[first] + CANDIDATES, "right")))
        row = np.repeat(np.arange(first, last), n[first:last])
        at = np.arange(len(row)) - np.repeat(ends[first:last] - n[first:last] - ends[first] + n[first], n[first:last])
        start = positions[term_starts[rarest[row]] + at].astype(np.int64) - places[row, 0]
        row, start = row[start >= 0], start[start >= 0]
        for k in range(1, width):
            place = places[row, k]
            term, wanted = rank[row, place] << 32, start + place
            near = np.searchsorted(listed, term | np.maximum(wanted - slack, 0))
            hit = (listed[np.minimum(near, len(listed) - 1)] <= (term | wanted + slack)) & (near < len(listed))
            hit |= ~used[row, place]
            row, start = row[hit], start[hit]
        found.append((alive[row], start))
        first = last
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _spans(window: np.ndarray, start: np.ndarray, searched: Phrases, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document, item, first and last word of each stretch that windows of one item cover without a gap."""
    last = start + searched.length[window] - 1
    doc = np.searchsorted(starts, start, "right") - 1
    whole = last < starts[doc + 1] if len(doc) else np.zeros(0, bool)
    doc, item, start, last = doc[whole], searched.item[window][whole], start[whole], last[whole]
    order = np.lexsort((start, item, doc))
    doc, item, start, last = doc[order], item[order], start[order], last[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] > last[:-1] + 1)
    heads = np.flatnonzero(new)
    return doc[heads], item[heads], start[heads] - starts[doc[heads]], last[np.append(heads[1:], len(doc))[:len(heads)] - 1] - starts[doc[heads]]


def search_index(index: DataFrame, items: DataFrame, window: int = 10, slack: int = 0, text: str = "text",
                 key: str = "item_id") -> DataFrame:
    """Look up every window of ``window`` item words in an index of documents.

    Returns one row per indexed document: ``key``, ``n_words`` and ``spans``, an array of (item, first,
    last) with the stretches of words that windows of an item cover. With ``slack`` 0 a match is the exact
    phrase; otherwise it is a proximity match, where each word may stand up to ``slack`` words away from
    its place. Null texts have no words and match nothing; items with equal keys count as one.
    Items are searched in blocks of bounded size, one pass over the index each.
    """
    session, item_kind = index.sparkSession, items.schema[key].dataType.simpleString()
    kind = index.schema["keys"].dataType.elementType.simpleString()
    schema = f"segment string, doc int, key {kind}, n_words long, spans array<struct<item:{item_kind},first:int,last:int>>"

    def search(shared) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {name: batch.column(name)[i].values for name in ("keys", "starts", "terms", "term_starts", "positions")}
                    starts, *postings = (row[x].to_numpy() for x in ("starts", "terms", "term_starts", "positions"))
                    starts, searched = starts.astype(np.int64), shared.value
                    doc, item, first, last = _spans(*find_phrases(*postings, searched, slack), searched, starts)
                    n = len(starts) - 1
                    spans = pa.StructArray.from_arrays([searched.keys.take(pa.array(item)), pa.array(first, pa.int32()), pa.array(last, pa.int32())],
                                                       ["item", "first", "last"])
                    yield pa.RecordBatch.from_arrays([
                        pa.array([batch.column("segment")[i].as_py()] * n, pa.string()), pa.array(np.arange(n), pa.int32()), row["keys"],
                        pa.array(np.diff(starts)), pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(n + 1)), pa.int32()), spans),
                    ], ["segment", "doc", "key", "n_words", "spans"])

        return index.mapInArrow(run, schema)

    found = [search(session.sparkContext.broadcast(block)) for block in _blocks(items, text, key, window)]
    if not found:
        empty = phrases(pa.array([], pa.int64()), pa.array([], pa.string()), window)
        found = [search(session.sparkContext.broadcast(empty))]
    rows = found[0]
    if len(found) > 1:
        for more in found[1:]:
            rows = rows.union(more)
        rows = rows.groupBy("segment", "doc").agg(F.first("key").alias("key"), F.first("n_words").alias("n_words"),
                                                  F.flatten(F.collect_list("spans")).alias("spans"))
    return rows.select("key", "n_words", "spans")


def covered_words(spans: Column) -> Column:
    """Number of words inside any of the spans, each counted once."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last"))))
    start = F.struct(F.lit(-1).alias("upto"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(ordered, start, lambda a, s: F.struct(
        F.greatest(a["upto"], s["last"]).alias("upto"),
        (a["n"] + F.greatest(s["last"] - F.greatest(s["first"] - 1, a["upto"]), F.lit(0))).alias("n")), lambda a: a["n"])


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: its words, the words that lie in an item's windows, and the items found."""
    found = search_index(build_index(docs), items, window)
    ids = F.array_sort(F.array_distinct(F.transform("spans", lambda s: s["item"].cast("string"))))
    return found.select(F.col("key").alias("doc_id"), "n_words", covered_words(F.col("spans")).alias("n_hit"), ids.alias("items"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its overlap with the benchmark, in windows of ten words."""
    found = contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
