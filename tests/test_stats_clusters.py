"""Statistics, silhouettes and K-Means against NumPy brute force on small made-up inputs."""

import math

import numpy as np
import pytest

from segmentary.operators import clustering, features


def _rfm(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, recency int, frequency long, monetary double")


def test_robust_scaler_zero_iqr(spark):
    rows = [(i, 0, 1, 0.0) for i in range(7)] + [(7, 0, 5, 0.0)]
    feats = features.log_features(_rfm(spark, rows))
    scaled, scaler = features.robust_scale(feats)
    fit = {r["feature"]: r for r in scaler.collect()}
    assert fit["frequency"]["iqr"] == 1.0 and fit["frequency"]["median"] == 1.0
    assert sorted(r["frequency_scaled"] for r in scaled.collect()) == [0.0] * 7 + [4.0]


def _brute_silhouette(x, labels, squared=False):
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    if not squared:
        d = np.sqrt(d)
    groups = sorted(set(labels))
    if len(groups) < 2:
        return 0.0
    s = []
    labels = np.array(labels)
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == g].mean() for g in groups if g != labels[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def _points(spark, seed=1, n=60):
    rng = np.random.default_rng(seed)
    x = np.vstack([rng.normal(0, 1, (n // 2, 3)), rng.normal(3, 1, (n // 2 - 1, 3)), [[9.0, 9.0, 9.0]]])
    x[1] = x[0]  # two customers with identical features are distinct points
    labels = ["a"] * (n // 2) + ["b"] * (n // 2 - 1) + ["solo"]
    rows = [(i, *map(float, x[i]), labels[i]) for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id long, recency_log_scaled double, frequency_scaled double, "
                                     "monetary_log_scaled double, g string")
    return x, labels, df


def test_kmeans_recovers_blobs_and_laws(spark):
    rng = np.random.default_rng(7)
    centres = np.array([[-5.0, 0, 0], [0, 5.0, 0], [5.0, 0, 0], [0, -5.0, 5.0]])
    x = np.vstack([c + rng.normal(0, 0.3, (40, 3)) for c in centres])
    rows = [(i, *map(float, x[i])) for i in range(len(x))]
    df = spark.createDataFrame(rows, "customer_id long, recency_log_scaled double, frequency_scaled double, "
                                     "monetary_log_scaled double")
    fit = clustering.fit_kmeans(df, k=4, restarts=3, partitions=4)
    assign = {r["customer_id"]: (r["cluster"], r["sq_distance"]) for r in fit.assignments.collect()}
    cents = {r["cluster"]: np.array([r["recency_log_scaled"], r["frequency_scaled"], r["monetary_log_scaled"]])
             for r in fit.centroids.collect()}
    for b in range(4):
        members = {assign[i][0] for i in range(b * 40, (b + 1) * 40)}
        assert len(members) == 1
    for c, centre in cents.items():
        idx = [i for i in assign if assign[i][0] == c]
        assert np.allclose(x[idx].mean(axis=0), centre)
    for i, (c, d) in assign.items():
        dists = [((x[i] - cents[j]) ** 2).sum() for j in range(4)]
        assert c == int(np.argmin(dists)) and d == pytest.approx(min(dists))
    scores = [cents[c][1] + cents[c][2] - cents[c][0] for c in range(4)]
    assert scores == sorted(scores, reverse=True)
    named = {r["cluster"]: r["cluster_label"] for r in clustering.cluster_names(fit.assignments, 4).collect()}
    assert named == {0: "Loyal", 1: "Regular", 2: "At-Risk", 3: "Lost"}
