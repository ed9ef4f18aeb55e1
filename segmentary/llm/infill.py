"""Rearrange documents so that a model learns to fill in the middle.

A document is cut at two line boundaries into prefix, middle and suffix. The middle goes last, behind marks
that tell the parts apart, either after the suffix (``psm``: prefix, suffix, middle) or with the suffix first
(``spm``). A hash of the document's key decides on cuts and form, so reruns agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, text_slices

#: Marks before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")


def _check_marks(marks: tuple[str, str, str]) -> None:
    """Marks can be found again only if none can begin inside the text before another one, or inside another one."""
    for mark in marks:
        tails = [mark[i:] for i in range(1, len(mark))]
        if not mark or marks.count(mark) > 1 or any(m.startswith(t) or t.startswith(m) for m in marks for t in tails):
            raise ValueError(f"the marks {marks} are empty, equal or overlap")


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The lines of all texts, each with its line feed, the row that each line is from, and its ordinal there."""
    pieces = pc.split_pattern(texts, "\n")
    rows, values = pc.list_parent_indices(pieces).to_numpy(), pc.list_flatten(pieces)
    last = np.append(rows[1:] != rows[:-1], True)[:len(rows)]
    lines = pc.binary_join_element_wise(values, pc.if_else(pa.array(last), pa.scalar("", values.type), pa.scalar("\n", values.type)), pa.scalar("", values.type))
    there = ~last | (pc.binary_length(values).to_numpy() > 0)
    rows = rows[there]
    return lines.filter(pa.array(there)), rows, np.arange(len(rows)) - np.searchsorted(rows, rows)


def _joined(lines: pa.Array, rows: np.ndarray, chosen: np.ndarray, n: int) -> pa.Array:
    """The chosen lines of each of ``n`` rows as one text."""
    starts = np.searchsorted(rows[chosen], np.arange(n + 1))
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(starts, pa.int64()), lines.filter(pa.array(chosen))), pa.scalar("", lines.type))


def rearrange(texts: pa.Array, draws: np.ndarray, rate: int, spm_rate: int, marks: tuple[str, str, str]) -> dict[str, pa.Array]:
    """Cut and rearrange a batch of texts; ``draws`` has four random integers per text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    lines, rows, ordinal = split_lines(texts)
    n = np.bincount(rows, minlength=len(texts))
    cuts = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
    prefix, suffix = (_joined(lines, rows, chosen, len(texts)) for chosen in (ordinal < cuts[rows, 0], ordinal >= cuts[rows, 1]))
    middle = _joined(lines, rows, (ordinal >= cuts[rows, 0]) & (ordinal < cuts[rows, 1]), len(texts))
    marked = pc.match_substring_regex(texts, "|".join(map(re.escape, marks))).to_numpy(zero_copy_only=False)
    plain = pa.array((n == 0) | marked | (draws[:, 2] % 100 >= rate))
    spm = pa.array(draws[:, 3] % 100 < spm_rate)
    p, s, m, none = (pa.scalar(x, pa.large_string()) for x in (*marks, ""))
    output = pc.if_else(spm, pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, none),
                        pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, none))
    no = pa.scalar(None, pa.int64())
    return {"n": pa.array(n, pa.int64()), "form": pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")),
            "prefix_chars": pc.if_else(plain, no, pc.utf8_length(prefix)), "middle_chars": pc.if_else(plain, no, pc.utf8_length(middle)),
            "output": pc.if_else(plain, texts, output)}


def fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 7, rate: int = 100, spm_rate: int = 50,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Rearrange whole texts for training on fill-in-the-middle.

    Returns the key, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, one row per row of
    ``docs``; other columns are left out. ``rate`` percent of the texts are rearranged, ``spm_rate`` percent of them with
    the suffix first. Empty texts and texts that contain a mark stay ``plain``; a null text counts as empty. Rows with the
    same key are cut by the same random numbers; a null key counts as an empty one.
    """
    _check_marks(marks)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = F.transform(F.sequence(F.lit(1), F.lit(25), F.lit(8)), lambda i: F.conv(F.substring(F.col("digest"), i, F.lit(8)), 16, 10).cast("long"))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), digest.alias("digest")).select("key", "text", draws.alias("draws"))
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            numbers = batch.column("draws").flatten().to_numpy().reshape(-1, 4)
            yield pa.RecordBatch.from_pydict({"key": batch.column("key"), **rearrange(batch.column("text"), numbers, rate, spm_rate, marks)})

    return rows.mapInArrow(run, f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output string").withColumnRenamed("key", key)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that a rearranged output was made from."""
    parts = F.split(output, "|".join(map(re.escape, marks)))
    prefix, suffix = (F.when(form == "spm", parts[a]).otherwise(parts[b]) for a, b in ((2, 1), (1, 2)))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))


def infill_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged, with digests of the training text and of the text restored from it."""
    done = fill_in_middle(read(spark, data_dir, "documents"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
