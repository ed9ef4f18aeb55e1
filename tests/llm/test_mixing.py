"""Copies per document against a plain run of systematic sampling."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from segmentary.llm import mixing


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts of few sizes, with missing sources and texts, repeated rows and clashing column names."""
    rows = [(i, None if i % 50 == 0 else "w " * (i % 7), [None, "a", "b", "ünï"][min(i % 11, 3)], i, 1, 2, "x") for i in range(3000)]
    return spark.createDataFrame(rows + rows[:40], "doc_id long, text string, source string, row long, size int, part int, line string")


def plain_copies(rows, targets):
    """Copies by key and source: one random offset per source, and a copy for each whole number passed."""
    lines, taken = defaultdict(list), defaultdict(list)
    for r in rows:
        lines[r.source].append(((r.text or "").count("w"), r.hash % 2 ** 64, r.doc_id))
    for source, line in lines.items():
        words = sum(size for size, *_ in line)
        rate, at = (targets[source][0] / words if words else 0), targets[source][1]
        for i, (_, _, key) in enumerate(sorted(line)):
            taken[source, key].append(math.floor(rate * (i + 1) + at) - math.floor(rate * i + at))
    return {k: sorted(v) for k, v in taken.items()}


@pytest.mark.parametrize("crowd", [100_000, 50])
def test_copies_equal_plain_sampling(spark, docs, monkeypatch, crowd):
    monkeypatch.setattr(mixing, "CROWD", crowd)
    got = mixing.sample_copies(docs, mixing.count_words("text"), seed=3).select(
        "row.doc_id", "row.source", "target", "copies", (F.pmod(F.xxhash64("row.source", F.lit(3)), F.lit(1 << 20)) / (1 << 20)).alias("offset")).collect()
    found = defaultdict(list)
    for r in got:
        found[r.source, r.doc_id].append(r.copies)
    rows = docs.select("*", F.xxhash64("doc_id").alias("hash")).collect()
    assert {k: sorted(v) for k, v in found.items()} == plain_copies(rows, {r.source: (r.target, r.offset) for r in got})


def test_few_parts_are_summed_up(spark, docs, monkeypatch):
    monkeypatch.setattr(mixing, "CROWD", 50)
    rows = docs.select("source", (F.col("doc_id") % 5).alias("size"), F.col("doc_id").alias("key"))
    parts = mixing._with_parts(rows, rows.groupBy("source", "size").agg(F.count("*").alias("n"))).groupBy("line", "size", "part").count()
    sizes = [r["count"] for r in parts.collect()]
    assert len(sizes) < 100 and max(sizes) < 100 and sum(sizes) == 3040
