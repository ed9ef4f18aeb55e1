"""Near-duplicate vectors and centroid clusters against brute force, on made-up vectors that include odd ones."""

import hashlib
import math

import numpy as np
import pytest

from segmentary.llm import centroids, vectors

SCHEMA = "vec_id long, embedding array<double>, label int, n int, node int, slice int, value double"


def clustered(rand, n, dims=64, spread=0.03):
    """Vectors around few centres, so that many pairs lie on both sides of the limit."""
    centres = rand.standard_normal((n // 20 + 1, dims))
    x = centres[rand.integers(0, len(centres), n)] + rand.standard_normal((n, dims)) * spread * rand.integers(1, 12, (n, 1))
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def rows():
    rand = np.random.default_rng(3)
    found = [list(map(float, x)) for x in clustered(rand, 600)]
    found += [found[0]] * 30 + [[2 * x for x in found[0]], None, [], [0.0] * 64, [math.nan] + found[1][1:], [math.inf] + found[1][1:], [None] + found[1][1:], found[1][:63], found[1][:63], [-x for x in found[2]]]
    made = [(1000 - i, x, [0, 1, None][min(i % 7, 2)] if i % 7 > 4 else 0, 1, 2, 3, 4.0) for i, x in enumerate(found)]
    return made + made[5:8]


def brute_force(rows, least):
    """Links and smallest reachable id per row, by comparing all pairs."""
    fit = [i for i, r in enumerate(rows) if r[1] and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1])]
    links = {i: set() for i in range(len(rows))}
    for a in fit:
        for b in fit:
            if a != b and rows[a][2] == rows[b][2] and len(rows[a][1]) == len(rows[b][1]):
                x, y = np.array(rows[a][1]), np.array(rows[b][1])
                if x @ y / math.sqrt((x @ x) * (y @ y)) >= least:
                    links[a].add(b)
    low = {i: rows[i][0] for i in links}
    while (new := {i: min([low[i], *(low[j] for j in links[i])]) for i in links}) != low:
        low = new
    return sorted((rows[i][0], len(links[i]), low[i]) for i in links)


def test_links_and_groups_of_vectors(spark, rows, monkeypatch):
    expected = brute_force(rows, 0.93)
    assert sum(n for _, n, _ in expected) > 2000
    for block in (vectors.BLOCK, 16):  # 16: large buckets are split
        monkeypatch.setattr(vectors, "BLOCK", block)
        got = vectors.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), recall=1 - 1e-9).collect()
        assert sorted(map(tuple, got)) == expected


def test_recall_of_pairs_near_the_limit():
    rand = np.random.default_rng(1)
    x = rand.standard_normal((4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side = rand.standard_normal((4000, 64))
    side -= (side * x).sum(1, keepdims=True) * x
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    y = 0.93 * x + math.sqrt(1 - 0.93 ** 2) * side
    for n in (1_000, 1_000_000):
        plan = vectors.table_plan(n, 0.93, 0.95)
        met = (vectors.bucket_keys(x, *plan, 0) == vectors.bucket_keys(y, *plan, 0)).any(axis=1).mean()
        assert 0.92 < met < 0.98
        strangers = (vectors.bucket_keys(x, *plan, 0) == vectors.bucket_keys(x[::-1], *plan, 0)).mean()
        assert strangers * n < 50


def lloyd(rows, k, rounds):
    kept = [(i, np.array([math.floor(64 * x) for x in v])) for i, v, *_ in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), tuple(v)) for i, v in kept)
    centres = [np.array(v) for _, v in order[:k]]
    for step in range(rounds + 1):
        found = [(int(d.argmin()), int(d.min())) for d in (np.array([((v - c) ** 2).sum() for c in centres]) for _, v in kept)]
        if step < rounds:
            for c in range(len(centres)):
                own = [v for (_, v), (mine, _) in zip(kept, found) if mine == c]
                centres[c] = np.array([int(x) // len(own) for x in sum(own)]) if own else centres[c]
    return sorted((i, *f) for (i, _), f in zip(kept, found)), [list(map(int, c)) for c in centres]


@pytest.mark.parametrize("k, tile", [(16, 4096), (5, 7), (2000, 100)])
def test_clusters_equal_plain_lloyd(spark, rows, monkeypatch, k, tile):
    monkeypatch.setattr(centroids, "TILE_ROWS", tile)
    some = rows if k < 100 else rows[:40] + rows[600:]  # with fewer vectors than clusters, each gets its own
    got, centres = centroids.cluster_vectors(spark.createDataFrame(some, SCHEMA).repartition(3), k=k)
    expected, means = lloyd(some, k, 3)
    assert sorted(map(tuple, got.collect())) == expected
    numbers = {(r.cluster, r.place): r.value for r in centres.collect()}
    assert numbers == {(c, p): v for c, x in enumerate(means) for p, v in enumerate(x)}


def test_empty_tables_and_too_large_components(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vectors.near_duplicate_vectors(empty).count() == 0
    found, centres = centroids.cluster_vectors(empty)
    assert (found.count(), centres.count(), found.columns) == (0, 0, ["vec_id", "cluster", "distance"])
    with pytest.raises(Exception, match="exceed"):
        centroids.cluster_vectors(spark.createDataFrame([(1, [1e12] * 64, 1, 1, 1, 1, 1.0)], SCHEMA))


def test_queries_over_a_folder(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet")
    rows = [tuple(r) for r in table.select("vec_id", "embedding", "label").collect()]
    got = vectors.embedding_groups(spark, odd).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == brute_force(rows, 0.93)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    expected, means = lloyd(rows, 16, 3)
    got = centroids.embedding_clusters(spark, odd).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == expected
    for r in got:
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, means[r.cluster])).encode()).hexdigest()
        assert r.inertia == sum(d for *_, d in expected) and r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)
