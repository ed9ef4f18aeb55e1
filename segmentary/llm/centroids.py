"""Cluster vectors around centroids by Lloyd's algorithm, with the dimensions split among tasks.

The vectors are stored in tiles: some thousand rows by some dimensions. In each round, a tile's task adds up squared
distances to its slice of the centroids. The sums of a row's tiles are added, which gives the nearest centroid, and
each slice of the centroids is then replaced by the means of its own dimensions. No task needs whole centroids. All
arithmetic is on integers, so the result doesn't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, stored

#: Rows and dimensions of a tile.
TILE_ROWS, TILE_WIDTH = 4096, 32
#: Components beyond this size could make squared distances exceed 64 bits.
LARGEST = 1 << 27


def _numbers(column: pa.Array, width: int) -> np.ndarray:
    """A list column, or one list of it, as a matrix."""
    return column.flatten().to_numpy().reshape(-1, width)


def _lists(values: np.ndarray) -> pa.Array:
    """One row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, values.size], pa.int32()), pa.array(values.ravel()))


def make_tiles(vectors: DataFrame, width: int) -> DataFrame:
    """Store ``key`` and ``vector`` (whole numbers) as tiles: ``chunk`` (of rows), ``slice`` (of dimensions), ``keys`` and ``values``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(first, TILE_ROWS)
                matrix, keys = _numbers(part.column("vector"), width), pa.ListArray.from_arrays([0, part.num_rows], part.column("key"))
                for at in range(0, width, TILE_WIDTH):
                    yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk]), "slice": pa.array([at // TILE_WIDTH], pa.int32()),
                                                      "keys": keys, "values": _lists(matrix[:, at:at + TILE_WIDTH])})
                chunk += 1

    kind = vectors.schema["key"].dataType.simpleString()
    return stored(vectors.mapInArrow(run, f"chunk long, slice int, keys array<{kind}>, values array<long>"), "tiles")


def slices(centroids: DataFrame) -> DataFrame:
    """The centroids' numbers by slice, cluster after cluster; one row per slice."""
    ordered = F.sort_array(F.collect_list(F.struct("cluster", "place", "value")))
    return centroids.groupBy(F.floor(F.col("place") / TILE_WIDTH).cast("int").alias("slice")).agg(ordered["value"].alias("centres"))


def nearest(tiles: DataFrame, centroids: DataFrame, k: int) -> DataFrame:
    """``chunk``, ``clusters`` and ``distances`` (squared), in the order of the chunk's rows; ties go to the smaller number."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                centres = batch.column("centres").slice(i, 1).flatten().to_numpy().reshape(k, -1)
                x = _numbers(batch.column("values").slice(i, 1), centres.shape[1])
                sums = (x * x).sum(1)[:, None] - 2 * (x @ centres.T) + (centres * centres).sum(1)
                yield pa.RecordBatch.from_pydict({"chunk": batch.column("chunk").slice(i, 1), "sums": _lists(sums)})

    def add(tile_sums: pa.Table) -> pa.Table:
        total = sum(_numbers(x, k) for x in (tile_sums.column("sums").slice(i, 1).combine_chunks() for i in range(tile_sums.num_rows)))
        return pa.table({"chunk": tile_sums.column("chunk").slice(0, 1), "clusters": _lists(total.argmin(1).astype(np.int32)), "distances": _lists(total.min(1))})

    placed = tiles.select("chunk", "slice", "values").join(slices(centroids), "slice").select("chunk", "values", "centres")
    sums = placed.mapInArrow(partial, "chunk long, sums array<long>")
    return sums.groupBy("chunk").applyInArrow(add, "chunk long, clusters array<int>, distances array<long>")


def moved(tiles: DataFrame, found: DataFrame, centroids: DataFrame, k: int, width: int) -> DataFrame:
    """Centroids at the means of their vectors, rounded down; one without vectors stays."""

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((width, k), np.int64), np.zeros((width, k), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                cluster = batch.column("clusters").slice(i, 1).flatten().to_numpy()
                x = batch.column("values").slice(i, 1).flatten().to_numpy().reshape(len(cluster), -1)
                first = batch.column("slice")[i].as_py() * TILE_WIDTH
                np.add.at(sums[first:first + TILE_WIDTH].T, cluster, x)
                counts[first:first + TILE_WIDTH] += np.bincount(cluster, minlength=k)
        place, cluster = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(cluster, pa.int32()), "place": pa.array(place, pa.int32()),
                                          "total": pa.array(sums[place, cluster]), "n": pa.array(counts[place, cluster])})

    parts = tiles.select("chunk", "slice", "values").join(found.select("chunk", "clusters"), "chunk").mapInArrow(
        totals, "cluster int, place int, total long, n long")
    before = centroids.select("cluster", "place", F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("n"), "value")
    sums = parts.withColumn("value", F.lit(None).cast("long")).union(before).groupBy("cluster", "place").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"), F.max("value").alias("value"))
    mean = F.expr("(total - pmod(total, n)) div n")
    return stored(sums.select("cluster", "place", F.when(F.col("n") > 0, mean).otherwise(F.col("value")).alias("value")), "centroids")


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1,
                    vector: str = "embedding", key: str = "vec_id") -> tuple[DataFrame, DataFrame]:
    """Cluster vectors by their components times ``scale``, rounded down to whole numbers.

    Returns one table with the key, ``cluster`` and ``distance`` (squared), and one with the centroids' numbers: ``cluster``,
    ``place`` (of the dimension) and ``value``. Vectors that are null, have another number of components than ``width`` or
    hold null, NaN or infinite ones are left out of the result. The first centroids are the ``k`` vectors whose keys have the
    smallest hashes; with fewer vectors there are fewer clusters. Repeated rows count as often as they occur.
    """
    good = (F.size(vector) == width) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fits = F.forall("vector", lambda x: F.abs(x) <= LARGEST)
    whole = vectors.where(good).select(F.col(key).alias("key"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    whole = whole.withColumn("vector", F.when(fits, F.col("vector")).otherwise(F.raise_error(F.lit(f"components times {scale} exceed {LARGEST}"))))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))).cast("binary"), 256)
    first = whole.orderBy(digest, "vector").limit(k).select("vector").collect()
    spark, k = vectors.sparkSession, len(first)
    centroids = stored(spark.createDataFrame([(c, p, v) for c, row in enumerate(first) for p, v in enumerate(row.vector)],
                                             "cluster int, place int, value long"), "centroids")
    if not k:
        return whole.select(F.col("key").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    tiles = make_tiles(whole, width)
    for _ in range(rounds):
        centroids = moved(tiles, nearest(tiles, centroids, k), centroids, k, width)
    rows = tiles.where("slice = 0").select("chunk", "keys").join(nearest(tiles, centroids, k), "chunk")
    return rows.select(F.inline(F.arrays_zip("keys", "clusters", "distances"))).toDF(key, "cluster", "distance"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding, with the spread of each cluster and of all."""
    found, centroids = cluster_vectors(read(spark, data_dir, "embeddings"))
    found = stored(found, "clusters")
    numbers = F.sort_array(F.collect_list(F.struct("place", "value")))["value"]
    names = centroids.groupBy("cluster").agg(F.sha2(F.array_join(numbers.cast("array<string>"), ",").cast("binary"), 256).alias("centroid_sha256"))
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.agg(F.sum("distance")).first()[0]
    return (found.join(spread.join(names, "cluster"), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256"))
