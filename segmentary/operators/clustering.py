"""K-Means clustering of customers on the scaled features.

All fits, for every number of clusters and every seeded restart, start from k-means++ centres and are moved together:
a pass over the customers adds up the members of each cluster of each fit. The restart with the lowest inertia is kept.
Clusters are then renumbered from best to worst customers by the centroid's ``frequency_scaled + monetary_log_scaled -
recency_log_scaled``, so ids and names are stable across fits. Assignment to a centroid table is a plain projection.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import stored
from .features import SCALED

#: Steps per unit in which the members of a cluster are added up.
STEPS = 2.0 ** 30
#: A pass is a job over all partitions, so few customers stay in few of them.
ROWS_PER_PARTITION = 100_000
#: The sums of up to so many tasks are added by the driver, which saves a shuffle in each pass.
FEW_TASKS = 16

# Names of the four clusters, best to worst, when k = 4.
FOUR_CLUSTER_NAMES = ["Loyal", "Regular", "At-Risk", "Lost"]

CENTROID_SCHEMA = T.StructType([T.StructField("cluster", T.IntegerType())] +
                               [T.StructField(c, T.DoubleType()) for c in SCALED])


@dataclass
class KMeansFit:
    centroids: DataFrame        # cluster, recency_log_scaled, frequency_scaled, monetary_log_scaled
    assignments: DataFrame      # customer_id, cluster, sq_distance
    inertia: float
    seed: int
    restarts: int


def centroid_score(r: float, f: float, m: float) -> float:
    """Higher is better: frequent, high-spending, recent customers."""
    return f + m - r


def centroids_frame(spark, centers: list[tuple[float, float, float]]) -> DataFrame:
    """Centroid table numbered in the given order."""
    return spark.createDataFrame([(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(centers)],
                                 CENTROID_SCHEMA)


def _nearest(centers: list[tuple[int, tuple[float, ...]]]) -> Column:
    """Squared distance ``d`` and number ``c`` of the nearest centre; ties go to the lowest number."""
    dists = []
    for number, center in centers:
        d = sum((F.col(c) - F.lit(float(x))) * (F.col(c) - F.lit(float(x))) for c, x in zip(SCALED, center))
        dists.append(F.struct(d.alias("d"), F.lit(int(number)).alias("c")))
    return F.array_min(F.array(*dists))


def assign(scaled: DataFrame, centroids: DataFrame) -> DataFrame:
    """Nearest centroid (ties to the lowest id) and squared Euclidean distance for every customer.

    The centroid table is small (k rows) and becomes literals in one projection.
    """
    best = nearest_centroid(centroids)
    return scaled.select("customer_id", best["c"].cast("int").alias("cluster"), best["d"].alias("sq_distance"))


def nearest_centroid(centroids: DataFrame) -> Column:
    """Squared distance ``d`` and number ``c`` of each customer's nearest centroid, as a projection of the scaled features."""
    rows = centroids.collect()
    if not rows:
        raise ValueError("no centroids")
    return _nearest([(row["cluster"], tuple(row[c] for c in SCALED)) for row in rows])


def _uniform(codes: np.ndarray, salt: int) -> np.ndarray:
    """A repeatable random number above 0 and up to 1 for each 64-bit code."""
    x = codes.view(np.uint64) + np.uint64(salt * 0x9E3779B97F4A7C15 % 2 ** 64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return ((x ^ x >> np.uint64(31)) >> np.uint64(11)).astype(float) / 2.0 ** 53 + 2.0 ** -54


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(c).to_numpy() for c in SCALED])


def spread_starts(points: DataFrame, most: int, restarts: int, seed: int) -> list[np.ndarray]:
    """For each restart, up to ``most`` centres drawn by k-means++; their first k are a start for k clusters.

    Each centre is a customer drawn in proportion to the squared distance from the centres before it: the one with the
    smallest exponential random key, divided by that distance. So one aggregation draws the next centre of all restarts,
    and a seed gives the same centres under any partitioning. Drawing stops when no customer is left apart from the centres.
    """
    starts: list[np.ndarray] = [np.zeros((0, len(SCALED))) for _ in range(restarts)]
    for step in range(most):
        def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, rows = _matrix(batch), []
                for r, chosen in enumerate(starts if len(batch) else []):
                    if len(chosen) < step:
                        continue
                    apart = np.min([((x - c) ** 2).sum(axis=1) for c in chosen], axis=0) if step else np.ones(len(x))
                    key = np.full(len(x), np.inf)
                    np.divide(-np.log(_uniform(batch.column("code").to_numpy(), (seed + r) * 1_000_003 + step)), apart, out=key, where=apart > 0)
                    best = int(key.argmin())
                    if key[best] < np.inf:
                        rows.append((r, float(key[best]), list(map(float, x[best]))))
                yield pa.RecordBatch.from_pylist([dict(zip(("restart", "key", "x"), row)) for row in rows], pa.schema(
                    [("restart", pa.int32()), ("key", pa.float64()), ("x", pa.list_(pa.float64()))]))

        drawn = points.mapInArrow(draw, "restart int, key double, x array<double>")
        if points.rdd.getNumPartitions() > FEW_TASKS:
            drawn = drawn.groupBy("restart").agg(F.min(F.struct("key", "x")).alias("d")).select("restart", "d.*")
        found = {row.restart: row.x for row in sorted(drawn.collect(), key=lambda row: (row.key, row.x), reverse=True)}
        if not found:
            break
        starts = [np.vstack([chosen, found[r]]) if r in found else chosen for r, chosen in enumerate(starts)]
    return starts


def _lloyd(points: DataFrame, centers: dict[tuple[int, int], np.ndarray], max_iter: int) -> dict[tuple[int, int], tuple[np.ndarray, float]]:
    """Run all fits at once: a pass over the customers moves the centres of every fit that hasn't settled yet.

    Sums are kept in whole steps of 2^-30, so they don't depend on the order of adding, and a fit has settled when a pass
    repeats them. Returns each fit's centres and its gain: the squared distances that its centres save against the origin.
    """
    done: dict[tuple[int, int], tuple[np.ndarray, float]] = {}
    state: dict[tuple[int, int], list] = {fit: [] for fit in centers}
    tasks = points.rdd.getNumPartitions()
    for turn in range(max_iter):
        open_fits = [(fit, centers[fit]) for fit in state if fit not in done]
        if not open_fits:
            break

        def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((sum(len(c) for _, c in open_fits), 1 + len(SCALED)), np.int64)
            for batch in batches:
                x, at = _matrix(batch), 0
                steps = np.rint(x * STEPS)
                for _, c in open_fits:
                    own = ((c * c).sum(axis=1) - 2 * (x @ c.T)).argmin(axis=1)
                    part = [np.bincount(own, minlength=len(c)), *(np.bincount(own, column, len(c)) for column in steps.T)]
                    total[at:at + len(c)] += np.column_stack(part).astype(np.int64)
                    at += len(c)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), *map(pa.array, total.T.copy())], ["place", "n", *SCALED])

        parts = points.mapInArrow(sums, ", ".join(["place int", "n long", *(f"{c} long" for c in SCALED)]))
        if tasks > FEW_TASKS:
            parts = parts.groupBy("place").agg(F.sum("n").alias("n"), *[F.sum(F.col(c).cast("decimal(19,0)")).alias(c) for c in SCALED])
        found, at = defaultdict(lambda: [0] * (1 + len(SCALED))), 0
        for place, *values in parts.collect():
            found[place] = [a + int(b) for a, b in zip(found[place], values)]
        for fit, old in open_fits:
            own = [found[at + i] for i in range(len(old))]
            at += len(old)
            means = np.array([[value / n / STEPS for value in total] if n else center for (n, *total), center in zip(own, old)])
            gain = float(sum(n * (mean ** 2).sum() for (n, *_), mean in zip(own, means)))
            if own == state[fit] or turn == max_iter - 1:
                done[fit] = means, gain
            state[fit], centers[fit] = own, means
    return done


def fit_each(scaled: DataFrame, ks: Iterable[int], restarts: int = 10, max_iter: int = 300, seed: int = 42,
             partitions: int | None = None) -> dict[int, KMeansFit]:
    """The best of ``restarts`` fits for each k, all fitted in the same passes over one cached table.

    The returned centroids are the means of the final members, renumbered best to worst. With fewer distinct points
    than k there are fewer centroids, one for each of them.
    """
    ks = sorted(set(ks))
    if not ks:
        return {}
    points = stored(scaled.select(F.xxhash64("customer_id").alias("code"), *SCALED), "points")
    points = points.repartition(partitions or points.count() // ROWS_PER_PARTITION + 1, "code").persist()
    try:
        starts = spread_starts(points, ks[-1], restarts, seed)
        if not len(starts[0]):
            raise ValueError("there are no customers to cluster")
        fits = _lloyd(points, {(k, r): start[:k] for k in ks for r, start in enumerate(starts)}, max_iter)
        results = {}
        for k in ks:
            best = max(range(restarts), key=lambda r: (fits[k, r][1], -r))
            centers, _ = _member_means(points, list(map(tuple, fits[k, best][0])))
            centers = sorted(centers, key=lambda c: -centroid_score(*c))
            centroids = centroids_frame(scaled.sparkSession, centers)
            results[k] = KMeansFit(centroids, assign(scaled, centroids), _member_means(points, centers)[1], seed + best, restarts)
        return results
    finally:
        points.unpersist()


def _member_means(points: DataFrame, centers: list[tuple[float, ...]]) -> tuple[list[tuple[float, ...]], float]:
    """The mean of each centre's nearest customers, and the inertia around the given centres."""
    near = _nearest(list(enumerate(centers)))
    rows = points.select(near["c"].alias("cluster"), near["d"].alias("d"), *SCALED).groupBy("cluster").agg(
        F.sum("d").alias("d"), *[F.avg(c).alias(c) for c in SCALED]).collect()
    means = {row.cluster: tuple(row[c] for c in SCALED) for row in rows}
    return [means.get(i, c) for i, c in enumerate(centers)], float(sum(row.d for row in rows))


def fit_kmeans(scaled: DataFrame, k: int = 4, restarts: int = 10, max_iter: int = 300, seed: int = 42,
               partitions: int | None = None) -> KMeansFit:
    """The best of ``restarts`` seeded fits for one k. The result is the same on every run."""
    n = scaled.count()
    if n < k:
        raise ValueError(f"{n} customers cannot form {k} clusters")
    return fit_each(scaled, [k], restarts, max_iter, seed, partitions)[k]


def cluster_names(assignments: DataFrame, k: int, names: dict[int, str] | None = None) -> DataFrame:
    """``customer_id, cluster, cluster_label``: Loyal, Regular, At-Risk, Lost for k = 4, else 'Cluster c'."""
    if names is None and k == 4:
        names = dict(enumerate(FOUR_CLUSTER_NAMES))
    if names:
        mapping = F.create_map(*[x for c, nm in sorted(names.items()) for x in (F.lit(c), F.lit(nm))])
        label = F.coalesce(mapping[F.col("cluster")], F.concat(F.lit("Cluster "), F.col("cluster").cast("string")))
    else:
        label = F.concat(F.lit("Cluster "), F.col("cluster").cast("string"))
    return assignments.select("customer_id", "cluster", label.alias("cluster_label"))
