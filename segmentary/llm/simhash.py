"""Near duplicates by SimHash fingerprints, found through the anchors of a covering code.

A fingerprint has 64 bits. Two fingerprints that differ in at most ``max_distance`` bits differ in at most
a third of that in one of three sections of the bits. The 4,096 words of the perfect binary Golay code are
the anchors of a section: every section value lies within 3 bits of exactly one anchor, its home. A
fingerprint goes to every anchor within 3 bits plus the section's share of the distance, so it meets each
of its neighbours at the neighbour's home. Only whole fingerprints are compared there, by all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, stored, text_slices
from .components import connected_components, merge_labels

#: Generator polynomial and covering radius of the binary Golay code of length 23.
GOLAY, RADIUS = 0b110001110101, 3
#: First bit and number of bits of each section.
SECTIONS = ((0, 22), (22, 21), (43, 21))
SEED = 42


def fingerprint(text: str, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space, and repeated shingles count each time. A text
    with fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle)))), repeat(SEED))
    ones, n = np.zeros(64, np.int64), 0
    while len(part := np.fromiter(islice(hashes, 1 << 16), np.uint64)):
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        n += len(part)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``fingerprint`` (long) of every row; a null text has no words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [fingerprint(x.as_py() or "", shingle) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, pa.int64())], ["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {docs.schema[key].dataType.simpleString()}, fingerprint long").withColumnRenamed("key", key)


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit values modulo the code's generator; anchors have remainder 0."""
    out = values.copy()
    for bit in range(22, 10, -1):
        out ^= np.where(out >> bit & 1, GOLAY << (bit - 11), 0)
    return out


@cache
def _shifts(reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bit patterns of up to ``reach`` bits by syndrome, fewest bits first, and where each syndrome starts."""
    patterns = np.array([sum(1 << i for i in bits) for n in range(reach + 1) for bits in combinations(range(23), n)])
    syndromes = _syndromes(patterns)
    order = np.argsort(syndromes, kind="stable")
    return patterns[order], np.searchsorted(syndromes[order], np.arange(2049)), np.bitwise_count(patterns[order])


def anchors(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of fingerprints, the anchors they go to, and whether the anchor is the home."""
    patterns, starts, weights = _shifts(RADIUS + max_distance // len(SECTIONS))
    out = []
    for number, (first, bits) in enumerate(SECTIONS):
        values = (prints.view(np.uint64) >> np.uint64(first) & np.uint64((1 << bits) - 1)).astype(np.int64)
        syndromes = _syndromes(values)
        n = starts[syndromes + 1] - starts[syndromes]
        row = np.repeat(np.arange(len(prints)), n)
        at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[syndromes], n)
        out.append((row, number << 23 | values[row] ^ patterns[at], weights[at] <= RADIUS))
    return tuple(np.concatenate(x) for x in zip(*out))


def _linked(table: pa.Table, max_distance: int, cells: int = 1 << 21) -> pa.Table:
    """Links that hold together the near fingerprints of one anchor; never all pairs."""
    prints = table.column("fingerprint").to_numpy().view(np.uint64)
    homes = np.flatnonzero(table.column("home").to_numpy(zero_copy_only=False))
    labels, step = np.arange(len(prints)), max(1, cells // max(1, len(prints)))
    for i in range(0, len(homes), step):
        rows, cols = np.nonzero(np.bitwise_count(prints[homes[i:i + step], None] ^ prints) <= max_distance)
        labels = merge_labels(labels, homes[i:i + step][rows], cols)
    far = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.table({"a": prints[far].view(np.int64), "b": prints[labels[far]].view(np.int64)})


def near_fingerprints(prints: DataFrame, max_distance: int, block: int = 20_000) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that connect all pairs within ``max_distance``.

    ``prints`` has distinct values in ``fingerprint``. An anchor with over ``block`` fingerprints is split
    into blocks that are compared two by two in separate tasks, so no group outgrows a task.
    """
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            row, anchor, home = anchors(values, max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.astype(np.int32)), pa.array(home), pa.array(values[row])],
                                             ["anchor", "home", "fingerprint"])

    dealt = stored(prints.select("fingerprint").mapInArrow(deal, "anchor int, home boolean, fingerprint long"), "anchors")
    large = dealt.groupBy("anchor").count().where(F.col("count") > block).select(
        "anchor", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    blocks, own = F.coalesce("blocks", F.lit(1)), F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1),
                        lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    return (dealt.join(large, "anchor", "left").select("anchor", "home", "fingerprint", F.explode(pairs).alias("pair"))
            .groupBy("anchor", "pair").applyInArrow(lambda t: _linked(t, max_distance), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``key``, ``fingerprint`` (long) and ``component_id``, one row per row of ``docs``:
    the smallest non-null key of the group. Equal texts have equal fingerprints and so one group; texts
    without words (null, empty, white space) have fingerprint 0 and are linked like any other. Rows with a
    null key are grouped too; a group of such rows alone has a null id. Other columns are not read.
    """
    rows = stored(fingerprints(docs, shingle, text, key), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min(key).alias("low")), "distinct")
    roots = connected_components(near_fingerprints(distinct, max_distance))
    rooted = stored(distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .select("fingerprint", "low", F.coalesce("root", "fingerprint").alias("root")), "rooted")
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    groups = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(key, "fingerprint", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits."""
    return near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
