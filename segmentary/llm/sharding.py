"""Assign documents to output shards of nearly equal bytes, keeping equal texts together.

Texts are placed on a ring of hash cells. The cells, in order, are the atomic groups: a shard is a run of
cells, so equal texts always share a shard, and a text's shard follows from its hash. The number of cells
is fixed, so the partition is computed on a table that doesn't grow with the documents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import hash_part, read, with_row_number

CELLS = 1 << 16
#: Bytes that a record needs beside its text.
RECORD_BYTES = 16


def _reach(ends: list[int], capacity: int, shards: int) -> list[int]:
    """Groups packed after each shard when every shard takes all groups that fit."""
    cuts = [0]
    for _ in range(shards):
        cuts.append(bisect_right(ends, ends[cuts[-1]] + capacity) - 1)
    return cuts


def partition(sizes: list[int], shards: int) -> list[int]:
    """Cut ordered group sizes into ``shards`` runs whose largest sum is the smallest possible.

    The capacity is found by binary search, with a greedy check of each guess. Many partitions may keep to
    it; each cut is placed where the shard comes nearest to an equal share of what is left, within the
    range that still lets all groups fit. Returns the first group of each shard after the first one.
    """
    ends = [0, *accumulate(sizes)]
    groups, low, high = len(sizes), max(sizes, default=0), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _reach(ends, middle, shards)[-1] >= groups:
            high = middle
        else:
            low = middle + 1
    backwards = [0, *accumulate(reversed(sizes))]
    earliest = [groups - x for x in reversed(_reach(backwards, low, shards))]
    cuts, at = [], 0
    for shard in range(1, shards):
        latest = bisect_right(ends, ends[at] + low) - 1
        share = ends[at] + (ends[-1] - ends[at]) / (shards - shard + 1)
        near = bisect_left(ends, share)
        if near > at and share - ends[near - 1] < ends[min(near, groups)] - share:
            near -= 1
        at = max(at, earliest[shard], min(near, latest))
        cuts.append(at)
    return cuts


def shard_documents(docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id",
                    carried: tuple[str, ...] = ()) -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs``, with its ``carried`` columns.

    ``size`` is the text's UTF-8 bytes plus 16. ``slot`` numbers a shard's rows from 0 without gaps, in an
    order that depends only on the keys. A null text counts as empty. A text with so many copies that they
    exceed a shard's equal share fills a shard alone. Repeated rows each get a slot; rows with a null
    key are placed like others. With fewer groups than shards some shards stay empty. ``docs`` is read three
    times and never copied, so it should be a table and not a long computation.
    """
    content = F.coalesce(text, F.lit(""))
    rows = docs.select(F.col(key).alias("key"), (F.octet_length(content) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
                       F.crc32(content.cast("binary")).alias("text_crc32"), F.pmod(F.xxhash64(content), F.lit(CELLS)).cast("int").alias("cell"),
                       F.struct(F.lit(0).alias("_"), *carried).alias("row"))
    cells = {r.cell: r for r in rows.groupBy("cell").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    cuts = partition([cells[i].size if i in cells else 0 for i in range(CELLS)], shards)
    placed = rows.withColumn("shard", F.size(F.filter(F.lit(cuts).cast("array<int>"), lambda cut: cut <= F.col("cell"))))
    placed = placed.withColumn("part", hash_part(sum(r.n for r in cells.values()), "key"))
    return with_row_number(placed, "slot", ["shard"], ["part"], [F.col("key"), F.col("cell"), F.col("text_crc32")]).select(
        F.col("key").alias(key), *[F.col("row")[c].alias(c) for c in carried], "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes; ``law`` names the rule that the shards follow."""
    return shard_documents(read(spark, data_dir, "documents"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
