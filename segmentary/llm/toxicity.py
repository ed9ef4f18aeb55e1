"""Score texts for toxicity by the nearest labelled examples.

A text becomes a TF-IDF vector over all its words. Words and word beginnings that are found in toxic examples far more
often than chance allows weigh more. The nearest examples by exact cosine are found in an inverted index whose postings
are cut into blocks of examples, each with the largest weight of every term; a block whose best possible similarity is
too low is never read. The neighbours vote by squared similarity, and a logistic curve turns the vote into a
probability. The neighbours are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import held_out, read, stored, text_bytes, text_slices
from .words import LETTERS, LOWER, find_words, mix, word_keys

#: Bytes of the word beginnings that count as terms of their own beside the whole word.
STEMS = (4, 5, 6, 7, 8)
#: Examples in a block of the index.
BLOCK = 256
#: The last bit of a term's key tells beginnings from whole words.
STEM = np.uint64(1)


def word_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number of each word, its place among the distinct words, and the keys of these.

    The keys have a column for the whole word and one for each beginning, 0 if the word isn't longer.
    """
    data, offsets = text_bytes(texts)
    starts, ends = find_words(data := LOWER[data], offsets, LETTERS)
    doc = np.searchsorted(offsets, starts, "right") - 1
    words, first, place = np.unique(word_keys(data, starts, ends), return_index=True, return_inverse=True)
    keys, starts, ends = np.zeros((len(words), 1 + len(STEMS)), np.uint64), starts[first], ends[first]
    keys[:, 0] = words & ~STEM
    for i, n in enumerate(STEMS, 1):
        longer = ends - starts > n
        keys[longer, i] = word_keys(data, starts[longer], starts[longer] + n) | STEM
    return doc, place, keys


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and key of every term: each word and its beginnings."""
    doc, place, keys = word_terms(texts)
    keys = keys[place]
    word, column = np.nonzero(keys)
    return doc[word], keys[word, column]


def _lists(doc: np.ndarray, rows: int, values: np.ndarray) -> pa.Array:
    """One list per row from values in the order of their rows."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(rows + 1)), pa.int32()), pa.array(values))


def example_terms(rows: DataFrame) -> DataFrame:
    """``key``, ``label``, and the distinct ``terms`` of each example with their ``counts``; near copies share a ``group``.

    Near copies have most terms in common, and so most likely the three smallest values of three hashes.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            doc, keys = text_terms(batch.column("text"))
            pairs, counts = np.unique(np.rec.fromarrays([doc, keys], names="doc,key"), return_counts=True)
            starts = np.searchsorted(pairs.doc, np.arange(batch.num_rows + 1))
            some, group = np.flatnonzero(np.diff(starts)), np.zeros(batch.num_rows, np.uint64)
            for seed in range(1, 4):
                group[some] = mix(group[some] + np.minimum.reduceat(mix(pairs.key + np.uint64(seed)), starts[some])) if len(some) else 0
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "label": batch.column("label"), "group": pa.array(group.view(np.int64)),
                "terms": _lists(pairs.doc, batch.num_rows, pairs.key.view(np.int64)), "counts": _lists(pairs.doc, batch.num_rows, counts.astype(np.int32))})

    kind = rows.schema["key"].dataType.simpleString()
    return stored(rows.select("key", "label", "text").mapInArrow(run, f"key {kind}, label int, group long, terms array<long>, counts array<int>"), "examples")


def marking_terms(examples: DataFrame) -> dict[int, float]:
    """Terms found in toxic examples more often than chance allows, given how many terms are tested, and their extra weight.

    The test is the likelihood ratio of the term's toxic share against the share of all examples, counting near copies
    once. The term's share must also pass the geometric mean of that share and 1: in many examples even a slight
    preference of a common word is beyond chance, and says nothing about a text.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("terms")
            terms, at = np.unique(lists.flatten().to_numpy(), return_inverse=True)
            toxic = np.repeat(batch.column("label").to_numpy(), np.diff(lists.offsets.to_numpy()))
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(np.bincount(at, toxic, len(terms)).astype(np.int64)),
                                              pa.array(np.bincount(at, minlength=len(terms)).astype(np.int64))], ["term", "toxic", "n"])

    single = stored(examples.groupBy("group").agg(F.max_by(F.struct("label", "terms"), "label").alias("e")).select("e.*"), "single")
    all_n, all_toxic = single.agg(F.count("*"), F.sum("label")).first()
    counts = single.mapInArrow(run, "term long, toxic long, n long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    counts, rate = stored(counts, "terms"), F.lit(all_toxic / all_n)
    share = F.col("toxic") / F.col("n")
    part = lambda count, p, base: F.when(count > 0, count * F.log(p / base)).otherwise(0.0)
    strength = 2 * (part(F.col("toxic"), share, rate) + part(F.col("n") - F.col("toxic"), 1 - share, 1 - rate))
    chance = 2 * np.log(max(counts.count(), 2))
    marks = counts.where(share > F.sqrt(rate)).select("term", strength.alias("strength")).where(F.col("strength") > float(chance)).collect()
    return {r.term: 2 * float(np.sqrt(r.strength / chance)) for r in marks}


class Vocabulary(NamedTuple):
    """The sorted keys of all terms of the index."""

    keys: np.ndarray

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, place in the vocabulary and count of each known term of each text."""
        doc, place, keys = word_terms(texts)
        term = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[term] == keys
        found = [(doc[hit], term[place[hit], i]) for i in range(keys.shape[1]) for hit in [np.flatnonzero(known[place, i])]]
        pairs, counts = np.unique(np.concatenate([d << 32 | t for d, t in found]), return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def document_counts(rows: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """In how many texts each term of the vocabulary occurs."""
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(shared.value.keys), np.int64)
        for batch in text_slices(batches, "text"):
            found += np.bincount(shared.value.counts(batch.column("text"))[1], minlength=len(found))
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["term", "n"])

    sums = rows.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(vocabulary.keys), np.int64)
    counts[sums.column("term").to_numpy()] = sums.column("n").to_numpy()
    return counts


def spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start to before its end, one span after the other, and the span of each place."""
    sizes = ends - starts
    span = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(span)) + (starts - np.cumsum(sizes) + sizes)[span], span


class BlockMaxIndex(NamedTuple):
    """Weights of the examples' terms: a row over all examples for each common term, postings for the others.

    Postings are cut into blocks of ``BLOCK`` examples. ``ranks`` has the place of each example in the order given to
    ``build``, which decides ties. Cosines are rounded to 12 digits, so that ties don't depend on the order of summing.
    """

    ranks: np.ndarray
    blocks: int
    common: np.ndarray     # by term: its row in ``dense``, -1 for a term with postings
    dense: np.ndarray
    rows: np.ndarray       # examples, by term
    weights: np.ndarray    # their weights
    lists: np.ndarray      # by term: where its pieces start
    pieces: np.ndarray     # by term and block: where the postings start
    owners: np.ndarray     # their block
    highest: np.ndarray    # their largest weight

    @classmethod
    def build(cls, examples: int, example: np.ndarray, term: np.ndarray, weight: np.ndarray, terms: int, often: float = 0.05) -> BlockMaxIndex:
        """Index ``weight`` by ``example`` and ``term``; terms in more than ``often`` of the examples are common."""
        blocks = -(-examples // BLOCK)
        frequent = np.flatnonzero(np.bincount(term, minlength=terms) > often * examples)
        common = np.full(terms, -1, np.int32)
        common[frequent] = np.arange(len(frequent))
        dense, full = np.zeros((len(frequent), blocks * BLOCK)), common[term] >= 0
        dense[common[term[full]], example[full]] = weight[full]
        # Examples that share their main direction, mostly a language, and then their strongest term become neighbours:
        # blocks of another language are never read, and a block is all good or all bad.
        strongest, by_weight = np.full(examples, -1), np.lexsort((weight, example))
        strongest[example[by_weight]] = term[by_weight]
        main = np.abs(np.linalg.eigh(dense @ dense.T)[1][:, -8:].T @ dense[:, :examples]).argmax(axis=0) if len(frequent) else strongest
        ranks = np.lexsort((strongest, main))
        dense[:, :examples] = dense[:, ranks]
        row = np.argsort(ranks)[example[~full]].astype(np.int32)
        term, weight = term[~full], weight[~full]
        by_term = np.lexsort((row, term))
        row, term, weight = row[by_term], term[by_term], weight[by_term]
        piece, first = np.unique(term * blocks + row // BLOCK, return_index=True)
        highest = np.maximum.reduceat(weight, first) if len(first) else np.zeros(0)
        return cls(np.append(ranks, np.full(blocks * BLOCK - examples, examples)), blocks, common, dense, row, weight,
                   np.searchsorted(piece, np.arange(terms + 1) * blocks).astype(np.int32), np.append(first, len(row)).astype(np.int32),
                   (piece % max(blocks, 1)).astype(np.int32), highest)

    def nearest(self, doc: np.ndarray, terms: np.ndarray, weights: np.ndarray, n: int, k: int, without: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each of ``n`` texts, the ``k`` examples of highest cosine above 0 and these cosines.

        Examples are named by their place in the order given. ``without`` has one example per text that is left out.
        """
        found = []
        for first in range(0, n, 256):
            part = slice(*np.searchsorted(doc, (first, first + 256)))
            own, term, weight = doc[part] - first, terms[part], weights[part]
            full = self.common[term] >= 0
            texts = np.zeros((min(256, n - first), len(self.dense)))
            texts[own[full], self.common[term[full]]] = weight[full]
            sums, own, term, weight = texts @ self.dense, own[~full], term[~full], weight[~full]
            cuts = np.searchsorted(own, np.arange(len(texts) + 1))
            found += [self._nearest(term[a:b], weight[a:b], sums[i], k, -1 if without is None else without[first + i])
                      for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
        return found

    def _nearest(self, terms: np.ndarray, weights: np.ndarray, sums: np.ndarray, k: int, without: int) -> tuple[np.ndarray, np.ndarray]:
        """Add the postings of one text to the ``sums`` of its common terms, best blocks first."""
        pieces, own = spans(self.lists[terms], self.lists[terms + 1])
        block, weights, sums = self.owners[pieces], weights[own], sums.reshape(self.blocks, BLOCK)
        bounds = np.bincount(block, weights * self.highest[pieces], self.blocks) + sums.max(axis=1) + 1e-11
        order = np.argsort(-bounds, kind="stable")
        turn = np.argsort(order)[block]
        best, score, at, step = np.zeros(0, np.int64), np.zeros(0), 0, 4
        while at < self.blocks and bounds[order[at]] >= (score[-1] if len(best) == k else 2e-11):
            now, blocks = np.flatnonzero((turn >= at) & (turn < at + step)), order[at:at + step]
            places, own = spans(self.pieces[pieces[now]], self.pieces[pieces[now] + 1])
            total = sums[blocks].ravel() + np.bincount((turn[now] - at)[own] * BLOCK + self.rows[places] % BLOCK, weights[now][own] * self.weights[places], len(blocks) * BLOCK)
            good = np.flatnonzero(total > (score[-1] - 1e-11 if len(best) == k else 1e-11))
            if len(good) > k + 1:  # the text itself may be among them
                good = good[total[good] >= np.partition(total[good], -k - 1)[-k - 1] - 1e-11]
            names = self.ranks[blocks[good // BLOCK] * BLOCK + good % BLOCK]
            best, score = np.append(best, names[names != without]), np.append(score, np.round(total[good][names != without], 12))
            ranked = np.lexsort((best, -score))[:k]
            best, score = best[ranked], score[ranked]
            at, step = at + step, step * 2
        return best, score


class Model(NamedTuple):
    """What scoring needs: the terms and their weights, the index, the examples, and the fitted curve."""

    vocabulary: Vocabulary
    weights: np.ndarray
    index: BlockMaxIndex
    names: pa.Array
    labels: np.ndarray
    k: int
    curve: tuple[float, float] = (1.0, 0.0)

    def votes(self, doc: np.ndarray, terms: np.ndarray, weights: np.ndarray, n: int, without: np.ndarray | None = None) -> tuple[np.ndarray, list]:
        """Log odds of toxic among each text's neighbours, weighted by squared similarity, with one vote for the rate of all examples."""
        near = self.index.nearest(doc, terms, weights, n, self.k, without)
        rate = (self.labels.sum() + 0.5) / (len(self.labels) + 1)
        p = np.array([(score ** 2 @ self.labels[best] + rate) / (score @ score + 1) for best, score in near])
        return np.log(p / (1 - p)), near


def weigh(doc: np.ndarray, counts: np.ndarray, term_weights: np.ndarray, n: int) -> np.ndarray:
    """Weights of the terms of ``n`` texts; each text's have length 1."""
    weights = (1 + np.log(counts)) * term_weights
    return weights / np.sqrt(np.bincount(doc, weights ** 2, n))[doc]


def fit_curve(votes: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton's method with slightly softened labels."""
    toxic = labels.sum()
    goal = np.where(labels > 0, (toxic + 1) / (toxic + 2), 1 / (len(labels) - toxic + 2))
    x, w = np.stack([votes, np.ones(len(votes))], 1), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2), x.T @ (p - goal) + 1e-2 * (w - [1, 0]))
    return float(max(w[0], 0.05)), float(w[1])


def fit(rows: DataFrame, known: DataFrame, k: int) -> Model:
    """Learn from the labelled rows; document frequencies count every row."""
    examples = example_terms(rows.join(F.broadcast(known), "key"))
    marks = marking_terms(examples)
    used = lambda x: (x["terms"].bitwiseAND(1) == 0) | x["terms"].isin(list(marks))
    table = examples.orderBy("key", "group").select("key", "label", F.filter(F.arrays_zip("terms", "counts"), used).alias("t")).select(
        "key", "label", "t.terms", "t.counts").toArrow().combine_chunks()
    names, labels, lists, counts = (x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x for x in table.columns)
    keys, place = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
    vocabulary = Vocabulary(keys)
    weights = np.log((rows.count() + 1) / np.maximum(document_counts(rows, vocabulary), 1))
    for term, extra in marks.items():
        weights[np.searchsorted(keys, np.int64(term).view(np.uint64))] *= extra
    example, n = pc.list_parent_indices(lists).to_numpy(), len(names)
    values = weigh(example, counts.flatten().to_numpy(), weights[place], n)
    model = Model(vocabulary, weights, BlockMaxIndex.build(n, example, place, values, len(keys)), names, labels.to_numpy().astype(float), k)
    return model._replace(curve=fit_curve(model.votes(example, place, values, n, np.arange(n))[0], model.labels))


def score_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
                   k: int = 15, max_examples: int = 5_000) -> DataFrame:
    """Score every row of ``docs``: ``key``, ``score`` (0 to 1) and ``evidence``, its nearest examples.

    ``labels`` marks some documents by ``key`` as toxic (1) or not (0). The model is fitted on at most ``max_examples`` of
    them, chosen by a hash of the key; every text is scored whole, and document frequencies count every text. Rows of
    ``labels`` with a null are ignored; if a key is labelled twice, toxic wins. Among equally near examples the smaller key
    comes first. Texts that share no word with an example, null and empty ones included, have no evidence and get the score
    of the rate of all examples. Equal texts get equal scores. Without toxic examples every score is 0.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna().groupBy("key").agg(F.max("label").alias("label"))
    known = rows.select("key").distinct().join(known, "key").orderBy(F.xxhash64("key"), "key").limit(max_examples)
    known, kind = stored(known, "labelled"), docs.schema[key].dataType.simpleString()
    evidence_type = f"array<struct<key:{kind},label:int,cosine:double>>"
    if known.where("label > 0").isEmpty():
        return rows.select(F.col("key").alias(key), F.lit(0.0).alias("score"), F.array().cast(evidence_type).alias("evidence"))
    shared = docs.sparkSession.sparkContext.broadcast(fit(rows, known, k))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        slope, shift = model.curve
        for batch in text_slices(batches, "text"):
            doc, terms, counts = model.vocabulary.counts(batch.column("text"))
            votes, found = model.votes(doc, terms, weigh(doc, counts, model.weights[terms], batch.num_rows), batch.num_rows)
            best, cosines = zip(*found)
            near, ends = np.concatenate(best), np.cumsum([0, *map(len, best)])
            evidence = pa.StructArray.from_arrays([model.names.take(pa.array(near)), pa.array(model.labels[near].astype(np.int32)),
                                                   pa.array(np.concatenate(cosines))], ["key", "label", "cosine"])
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(1 / (1 + np.exp(-slope * votes - shift))),
                                              pa.ListArray.from_arrays(pa.array(ends, pa.int32()), evidence)], ["key", "score", "evidence"])

    return rows.mapInArrow(run, f"key {kind}, score double, evidence {evidence_type}").withColumnRenamed("key", key)


def toxic_documents(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones; the others are held out."""
    labels = read(spark, data_dir, "labels").where(~held_out("doc_id", 3, 1))
    return score_toxicity(read(spark, data_dir, "documents"), labels).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
