"""K-Means fits, the sweep over k and the queries built on them, against plain NumPy on small customers."""

import numpy as np
import pytest

from segmentary.operators import clustering
from segmentary.operators.features import SCALED
from segmentary.plans import jobs

SCHEMA = "customer_id long, " + ", ".join(f"{c} double" for c in SCALED)


@pytest.fixture(scope="module")
def x():
    rand = np.random.default_rng(4)
    return np.vstack([rand.normal(c, 1.0, (60, 3)) for c in ([0, 0, 0], [4, 0, 0], [0, 6, 1], [9, 9, 9], [2, -7, 3])])


@pytest.fixture(scope="module")
def scaled(spark, x):
    return spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(x)], SCHEMA)


def plain_silhouette(x, labels):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    scores = []
    for i, own in enumerate(labels):
        means = {g: d[i, labels == g].sum() / ((labels == g).sum() - (g == own) or 1) for g in set(labels)}
        a, b = means.pop(own), min(means.values())
        scores.append((b - a) / max(a, b) if (labels == own).sum() > 1 else 0.0)
    return float(np.mean(scores))


def plain_inertia(x, k, rand, restarts=20):
    """The lowest inertia over many random starts."""
    best = np.inf
    for _ in range(restarts):
        centers = x[rand.choice(len(x), k, replace=False)]
        for _ in range(100):
            own = ((x[:, None] - centers) ** 2).sum(2).argmin(1)
            centers = np.array([x[own == c].mean(0) if (own == c).any() else centers[c] for c in range(k)])
        best = min(best, ((x - centers[own]) ** 2).sum())
    return best


def test_all_fits_keep_the_laws_of_kmeans(spark, x, scaled):
    fits = clustering.fit_each(scaled, range(2, 11), restarts=5)
    rand = np.random.default_rng(1)
    for k, fit in fits.items():
        centers = np.array([[row[c] for c in SCALED] for row in fit.centroids.orderBy("cluster").collect()])
        own = np.array([r.cluster for r in fit.assignments.orderBy("customer_id").collect()])
        assert len(centers) == k and set(own) == set(range(k))
        assert (own == ((x[:, None] - centers) ** 2).sum(2).argmin(1)).all()
        assert np.allclose(centers, [x[own == c].mean(0) for c in range(k)])
        assert np.isclose(fit.inertia, ((x - centers[own]) ** 2).sum()) and fit.inertia <= 1.02 * plain_inertia(x, k, rand)
        scores = centers @ [-1, 1, 1]
        assert (np.diff(scores) <= 0).all()


def test_starts_repeat_under_any_partitioning_and_spread(scaled):
    points = scaled.selectExpr("xxhash64(customer_id) as code", *SCALED)
    starts = [clustering.spread_starts(points.repartition(n), 6, 4, seed=9) for n in (1, 5)]
    assert all((a == b).all() for a, b in zip(*starts)) and len({a.tobytes() for a in starts[0]}) == 4
    for centers in starts[0]:
        assert len(np.unique(centers, axis=0)) == 6
    few = points.limit(1)
    assert [len(c) for c in clustering.spread_starts(few.union(few), 3, 2, seed=1)] == [1, 1]


def test_draws_follow_the_squared_distance(spark):
    """One customer at 0, one at 1 and one at 3: after 0, the others are drawn in the ratio 1 to 9."""
    points = spark.createDataFrame([(10, 0.0, 0.0, 0.0), (20, 1.0, 0.0, 0.0), (30, 3.0, 0.0, 0.0)], SCHEMA.replace("customer_id", "code"))
    starts = clustering.spread_starts(points.coalesce(1), 2, 3000, seed=5)
    after = [c[1, 0] for c in starts if c[0, 0] == 0]
    assert 850 < len(after) < 1150 and 0.86 < np.mean(np.array(after) == 3.0) < 0.94


def test_sums_of_many_tasks_are_added_on_the_cluster(scaled, monkeypatch):
    direct = clustering.fit_each(scaled, [3, 4], restarts=2, partitions=3)
    monkeypatch.setattr(clustering, "FEW_TASKS", 1)
    shuffled = clustering.fit_each(scaled, [3, 4], restarts=2, partitions=3)
    for k, fit in direct.items():
        assert fit.inertia == pytest.approx(shuffled[k].inertia) and fit.seed == shuffled[k].seed


def test_fewer_distinct_points_than_clusters(spark):
    same = spark.createDataFrame([(i, float(i % 2), 0.0, 0.0) for i in range(9)], SCHEMA)
    fit = clustering.fit_kmeans(same, k=4, restarts=2)
    assert fit.centroids.count() == 2 and fit.inertia == 0.0
    with pytest.raises(ValueError):
        clustering.fit_kmeans(same, k=10)


def test_evaluation_queries_agree(spark, sf0001):
    sweep = {r.k: r for r in jobs.kmeans_sweep(spark, sf0001).collect()}
    comparison = {r.method: r for r in jobs.cluster_evaluation(spark, sf0001).collect()}
    assert set(sweep) == set(range(2, 11)) and set(comparison) == {"rules", "kmeans"}
    assert comparison["kmeans"].segments == 4 and comparison["kmeans"].silhouette == pytest.approx(sweep[4].silhouette)
    inertia = [sweep[k].inertia for k in range(2, 11)]
    assert inertia == sorted(inertia, reverse=True)
    fixed = {r.method: r for r in jobs.method_comparison(spark, sf0001).collect()}
    assert fixed["rules"].silhouette == pytest.approx(comparison["rules"].silhouette)
    assert fixed["rules"].silhouette == pytest.approx(jobs.silhouette_exact(spark, sf0001).first().silhouette)
