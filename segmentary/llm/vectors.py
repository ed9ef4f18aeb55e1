"""Group near-duplicate vectors by Euclidean locality-sensitive hashing.

Vectors of length 1 are projected on random directions, and each projection is cut into steps of equal width. Vectors
that agree in all steps of a table share a bucket there. Every pair in a bucket is then checked by its exact cosine.
Equal vectors are merged beforehand. Large buckets are split into blocks that are compared block by block, and a task
returns sums and classes of its vectors, never their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, stored
from .components import connected_components, merge_labels
from .words import mix

#: Width of a step of a projection. Vectors are 0 to 2 apart.
STEP = 1.5
#: Vectors that a task compares at a time, all with all.
BLOCK = 512


def same_step(distance: float) -> float:
    """The chance that two vectors ``distance`` apart fall into the same step of a random projection."""
    u = STEP / distance
    return math.erf(u / math.sqrt(2)) - math.sqrt(2 / math.pi) / u * (1 - math.exp(-u * u / 2))


def table_plan(n: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Projections per table and number of tables for ``n`` vectors.

    There are so many projections that a vector meets a few unrelated ones per table, and so many tables that a pair just
    similar enough meets in one of them with a chance of ``recall``.
    """
    projections = max(1, math.ceil(math.log(max(n, 2) / 16) / -math.log(same_step(math.sqrt(2)))))
    near = same_step(math.sqrt(2 - 2 * min_cosine)) ** projections
    return projections, math.ceil(math.log(1 - recall) / math.log1p(-near))


def unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal, non-zero size as rows of length 1."""
    x = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = x.flatten().to_numpy().astype(np.float64).reshape(len(x), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def bucket_keys(x: np.ndarray, projections: int, tables: int, seed: int) -> np.ndarray:
    """The bucket of each row in each table, as 64-bit keys."""
    rand = np.random.default_rng([seed, x.shape[1]])
    directions, shift = rand.standard_normal((x.shape[1], tables * projections)), rand.random(tables * projections)
    weights = rand.integers(1, 1 << 62, projections, np.uint64) * np.uint64(2) + np.uint64(1)
    steps = np.floor(x @ directions / STEP + shift).astype(np.int64).astype(np.uint64).reshape(len(x), tables, projections)
    return mix((steps * weights).sum(axis=2, dtype=np.uint64)).astype(np.int64)


def compare_block(rows: pa.Table, min_cosine: float) -> pa.Table:
    """Links among the rows of one block, or between the rows of two.

    A pair that shares a bucket in several tables is counted in the first of them. Returns ``node``, the number of rows that
    it is linked with here, and ``root``, one node of its class here.
    """
    within, rows = rows.column("low")[0] == rows.column("high")[0], rows.sort_by("side")
    x, copies, table = unit_rows(rows.column("vector")), rows.column("copies").to_numpy(), rows.column("table")[0].as_py()
    labels = rows.column("label").combine_chunks().dictionary_encode().indices.to_numpy()
    keys = rows.column("keys").combine_chunks().flatten().to_numpy().reshape(len(x), -1)
    split = len(x) - int(rows.column("side").to_numpy().sum())
    a, b = np.nonzero(x[:split] @ (x if within else x[split:]).T >= min_cosine)
    a, b = (a[a < b], b[a < b]) if within else (a, b + split)
    same = (labels[a] == labels[b]) & (keys[a, table] == keys[b, table])
    a, b = a[same], b[same]
    for earlier in range(table):
        new = keys[a, earlier] != keys[b, earlier]
        a, b = a[new], b[new]
    n = np.zeros(len(x), np.int64)
    np.add.at(n, a, copies[b])
    np.add.at(n, b, copies[a])
    linked = np.flatnonzero(n)
    roots, nodes = merge_labels(np.arange(len(x)), a, b), rows.column("node")
    return pa.table({"node": nodes.take(pa.array(linked)), "n": pa.array(n[linked]), "root": nodes.take(pa.array(roots[linked]))})


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.93, recall: float = 0.99, seed: int = 0, vector: str = "embedding",
                           label: str = "label", key: str = "vec_id") -> DataFrame:
    """Link vectors with the same label and a cosine of ``min_cosine`` or more.

    Returns the key, ``n_links`` (rows linked directly) and ``component_id`` (smallest key reachable by links), one row per
    row. Each link found is exact; a pair at the limit is found with a chance of ``recall``, closer ones more surely. Rows
    without a label, and vectors that are null, empty, zero or hold null, NaN or infinite components link with nothing.
    Vectors of different size don't link either. Repeated rows are linked like any others, by their own number. A null key is
    reported as the component only where no linked row has a key.
    """
    fit = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    rows = rows.withColumn("code", F.when(F.col("label").isNotNull() & fit, F.struct(F.xxhash64("label", "vector").alias("a"), F.xxhash64(F.lit(1), "label", "vector").alias("b"))))
    place = F.struct(F.col("key").isNull().alias("unnamed"), "key")
    distinct = stored(rows.where("code is not null").groupBy("code").agg(
        F.min(place).alias("place"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .select(F.struct("place.*", "code").alias("node"), "copies", "label", "vector", F.size("vector").alias("dims")), "vectors")
    projections, tables = table_plan(distinct.count(), min_cosine, recall)
    links = stored(_links(distinct, min_cosine, projections, tables, seed), "vector-links")
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = distinct.select("node", "copies").join(counts, "node", "left").join(roots, "node", "left").select(
        F.col("node.code").alias("code"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node")["key"].alias("component"))
    return rows.select("key", "code").join(classes, "code", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("key")).otherwise(F.col("component")).alias("component_id"))


def _links(distinct: DataFrame, min_cosine: float, projections: int, tables: int, seed: int) -> DataFrame:
    """Links found in all tables, summed up by block."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("dims").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                keys = bucket_keys(unit_rows(part.column("vector")), projections, tables, seed)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * tables, pa.int32()), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "keys"])

    known = stored(distinct.mapInArrow(hashed, distinct.withColumn("keys", F.lit(None).cast("array<long>")).schema), "vector-keys")
    entries = known.select("node", "label", "dims", F.posexplode("keys").alias("table", "bucket"))
    bucket = ["label", "dims", "table", "bucket"]
    shared = stored(entries.groupBy(*bucket).agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    packs = (shared.agg(F.sum("size")).first()[0] or 0) // (BLOCK * tables) + 1
    # Small buckets are compared many at a time. A large one is cut into blocks, and each block meets each other one.
    blocks = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("node"), blocks)
    pack = F.when(blocks == 1, F.pmod(F.xxhash64("label", "bucket"), F.lit(packs))).otherwise(F.xxhash64("label", "bucket"))
    live = entries.join(shared, bucket).select("node", "table", pack.alias("pack"), own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    placed = live.select("node", "table", "pack", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         (F.col("own") > F.col("other")).cast("int").alias("side"))
    schema = known.select("node", F.lit(0).cast("long").alias("n"), F.col("node").alias("root")).schema
    return placed.join(known, "node").groupBy("dims", "table", "pack", "low", "high").applyInArrow(lambda rows: compare_block(rows, min_cosine), schema)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings of each label; the first vector of each group is kept."""
    found = near_duplicate_vectors(read(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
