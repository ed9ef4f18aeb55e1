"""Identify the language of texts by averaged subword embeddings.

A text is the average of the embeddings of its byte n-grams, which are hashed into buckets; a linear
softmax turns the average into language probabilities. Embeddings and softmax are trained together by
stochastic gradient descent on a bounded sample of labelled texts. As both are linear, prediction adds up one
ready score per bucket and language. The probabilities are calibrated on a part of the sample that training
leaves out, and so is the probability below which a prediction should be rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import held_out, read, text_slices
from .words import LETTERS, LOWER

#: Hash buckets, embedding length and n-gram sizes.
BUCKETS, DIMENSIONS, SIZES = 1 << 14, 16, (2, 3, 4)
#: Bytes whose n-grams are looked up at a time.
BLOCK = 1 << 19
GAP = b" " * max(SIZES)
UNKNOWN = "und"

_CLEAN = np.where(LETTERS, LOWER, 32).astype(np.uint32)


def text_grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and bucket of every n-gram, block by block.

    Everything but letters counts as a space, so n-grams see where words begin and end. N-grams with two
    spaces in a row are left out, and with them all that would span two texts.
    """
    texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    starts = np.cumsum([0] + [len(x) + len(GAP) for x in texts])
    data = np.frombuffer(GAP.join(texts) + GAP, np.uint8)
    for first in range(0, len(data), BLOCK):
        letters = _CLEAN[data[first:first + BLOCK + max(SIZES) - 1]]
        pairs = (letters[:-1] != 32) | (letters[1:] != 32)
        code, good = letters, np.ones(len(letters), bool)
        for n in range(2, max(SIZES) + 1):
            code = (code[:-1] << np.uint32(8)) + letters[n - 1:]
            good = good[:-1] & pairs[n - 2:]
            if n in SIZES:
                at = np.flatnonzero(good[:BLOCK])
                hashed = (code[at] ^ np.uint32(n * 0x5BD1E995 & 0xFFFFFFFF)) * np.uint32(0x9E3779B1)
                yield np.searchsorted(starts, at + first, "right") - 1, (hashed >> np.uint32(18)).astype(np.int32)


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray       # by bucket and language
    bias: np.ndarray
    accept: float            # predictions below this probability should be rejected

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Probabilities by text and language."""
        sums, n = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for text, bucket in text_grams(texts):
            n += np.bincount(text, minlength=len(texts))
            heads = np.flatnonzero(np.diff(text, prepend=-1))
            if len(heads):
                sums[text[heads]] += np.add.reduceat(self.scores[bucket], heads, axis=0, dtype=np.float64)
        return softmax(sums / np.maximum(n, 1)[:, None] + self.bias)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train(rows: list[np.ndarray], counts: list[np.ndarray], labels: np.ndarray, languages: list[str], epochs: int = 8,
          rate: float = 0.1, batch: int = 32, precision: float = 0.99, seed: int = 0) -> Model:
    """Fit embeddings and softmax by gradient steps that AdaGrad scales, then calibrate on every eighth text."""
    random, c = np.random.default_rng(seed), len(languages)
    embed = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    soft, bias = random.normal(0, 0.1, (DIMENSIONS, c)).astype(np.float32), np.zeros(c, np.float32)
    squares = [np.full_like(x, 1e-8) for x in (embed, soft, bias)]

    def averages(some: np.ndarray) -> np.ndarray:
        x = np.zeros((len(some), BUCKETS), np.float32)
        for i, row in enumerate(some):
            x[i, rows[row]] = counts[row] / counts[row].sum()
        return x

    order = random.permutation(len(rows))
    check, learn = order[::8], np.delete(order, np.s_[::8])
    for _ in range(epochs):
        for at in range(0, len(learn), batch):
            some = learn[at:at + batch]
            x = averages(some)
            hidden = x @ embed
            error = softmax(hidden @ soft + bias).astype(np.float32)
            error[np.arange(len(some)), labels[some]] -= 1
            used = np.flatnonzero(x.any(0))
            steps = (x[:, used].T @ (error @ soft.T), hidden.T @ error, error.sum(0))
            for weights, square, where, step in zip((embed, soft, bias), squares, (used, slice(None), slice(None)), steps):
                square[where] += step ** 2
                weights[where] -= rate * step / np.sqrt(square[where])
        random.shuffle(learn)

    logits = np.concatenate([averages(check[i:i + batch]) @ embed @ soft + bias for i in range(0, len(check), batch)])
    heat = min(np.geomspace(0.05, 20, 60), key=lambda t: -np.log(softmax(logits / t)[np.arange(len(check)), labels[check]] + 1e-9).sum())
    chances = softmax(logits / heat)
    best, right = chances.max(1), chances.argmax(1) == labels[check]
    ranked = np.argsort(-best)
    precise = np.flatnonzero(np.cumsum(right[ranked]) >= precision * np.arange(1, len(ranked) + 1))
    accept = float(best[ranked[precise[-1]]]) if len(precise) else 1.0
    return Model(languages, (embed @ soft / heat).astype(np.float32), bias / heat, accept)


def fit(examples: DataFrame, per_language: int) -> Model | None:
    """Train on about ``per_language`` texts of each language, chosen by a hash; None without examples.

    ``examples`` has ``key``, ``text`` and ``lang``.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", BLOCK):
            found = [np.unique(text.astype(np.int64) << 32 | bucket, return_counts=True) for text, bucket in text_grams(batch.column("text"))]
            pairs, counts = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(pairs, kind="stable")
            heads = np.flatnonzero(np.diff(pairs[order], prepend=-1))
            pairs, counts = pairs[order][heads], np.add.reduceat(counts[order], heads) if len(heads) else counts
            starts = pa.array(np.searchsorted(pairs >> 32, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.ListArray.from_arrays(starts, pa.array((pairs & 0xFFFFFFFF).astype(np.int32))),
                                              pa.ListArray.from_arrays(starts, pa.array(counts.astype(np.int32)))], ["lang", "buckets", "counts"])

    sizes = {r.lang: r["count"] for r in examples.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, per_language / sizes[k])]), F.col("lang"))
    chosen = examples.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share * (1 << 30))
    rows = chosen.select("lang", "text").mapInArrow(run, "lang string, buckets array<int>, counts array<int>").where("size(buckets) > 0").toArrow()
    split = lambda name: [x.values.to_numpy() for x in rows.column(name)]
    labels = np.searchsorted(languages, rows.column("lang").to_pylist()) if len(rows) else np.zeros(0, int)
    return train(split("buckets"), split("counts"), labels, languages) if len(rows) > 1 else None


def identify_language(docs: DataFrame, examples: DataFrame, per_language: int = 1_000, text: str = "text", key: str = "doc_id",
                      lang: str = "lang") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` and ``accepted`` for every row of ``docs``.

    ``examples`` has texts with their language; rows without text or language are ignored. ``score`` is the
    calibrated probability of the predicted language. ``accepted`` is false where the score is so low that fewer
    than 99% of such predictions were right in calibration. Texts without a letter, null and empty ones
    included, and all texts if nothing could be learned, are ``und`` with score 0. Whole texts are read, and only texts.
    """
    known = examples.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).dropna(subset=["text", "lang"])
    shared = docs.sparkSession.sparkContext.broadcast(fit(known, per_language))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in text_slices(batches, "text", BLOCK):
            worded = batch.column("worded").to_numpy(zero_copy_only=False).astype(bool)
            chances = model.predict(batch.column("text")) if model else np.zeros((batch.num_rows, 1))
            worded &= model is not None
            best, score = chances.argmax(1), np.where(worded, chances.max(1), 0.0)
            names = [model.languages[i] if w else UNKNOWN for i, w in zip(best, worded)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(names), pa.array(score), pa.array(worded & (score >= (model.accept if model else 1)))],
                                             ["key", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("worded"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, lang_pred string, score double, accepted boolean").withColumnRenamed("key", key)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; the others are held out."""
    docs = read(spark, data_dir, "documents")
    return identify_language(docs, docs.where(~held_out("doc_id", 5, 0))).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score", "accepted")
