"""Order statistics, rank-quartile scores and rule labels against brute-force Python."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmentary.functions.scores import clip_score
from segmentary.operators import ranking, rules, scoring


def brute_bins(values):
    """Scores 1..4 of (value, id) pairs by rank, ties broken by id (reference formula)."""
    n = len(values)
    order = sorted(range(n), key=lambda i: (values[i][0], values[i][1]))
    out = {}
    for k, i in enumerate(order, start=1):
        out[values[i][1]] = max(1, math.ceil(4 * (k - 1) / (n - 1)))
    return out


def test_bin_formula_small_n():
    assert [scoring.bin_of_rank(k, 2) for k in (1, 2)] == [1, 4]
    assert [scoring.bin_of_rank(k, 3) for k in (1, 2, 3)] == [1, 2, 4]
    assert [scoring.bin_of_rank(k, 6) for k in range(1, 7)] == [1, 1, 2, 3, 4, 4]
    assert [scoring.bin_of_rank(k, 7) for k in range(1, 8)] == [1, 1, 2, 2, 3, 4, 4]
    for n in range(2, 300):
        ks = scoring.boundary_ranks(n)
        for k in range(1, n + 1):
            assert scoring.bin_of_rank(k, n) == 1 + sum(k > b for b in ks)


@pytest.mark.parametrize("band_limit", [200_000, 7])
def test_order_statistics_with_ties(spark, band_limit):
    rng = random.Random(5)
    rows = [("a", float(rng.choice([1, 1, 1, 2, 3, 5, 8, 8, 13]))) for _ in range(400)]
    rows += [("b", rng.random()) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, v double")
    targets = [(("a",), 0, 1), (("a",), 1, 200), (("a",), 2, 400), (("b",), 0, 150), (("b",), 1, 151)]
    got = ranking.order_statistics(df, ["k"], "v", targets, band_limit=band_limit, grid=8)
    for (key, tid, rank) in targets:
        vals = sorted(v for k, v in rows if k == key[0])
        v, lt, eq = got[(key, tid)]
        assert v == vals[rank - 1]
        assert lt == sum(x < v for x in vals) and eq == sum(x == v for x in vals)


@pytest.mark.parametrize("band_limit", [200_000, 5])
def test_interpolated_quantiles_match_numpy(spark, band_limit):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.integers(0, 20, 333).astype(float), [1, 2, 3, 10]])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    q = ranking.interpolated_quantiles(df, [], "v", [0.25, 0.5, 0.75], band_limit=band_limit)[()]
    for p in (0.25, 0.5, 0.75):
        assert q[p] == pytest.approx(float(np.percentile(vals, p * 100)), abs=1e-12)
    small = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    q = ranking.interpolated_quantiles(small, [], "v", [0.25, 0.5, 0.75])[()]
    assert (q[0.5], q[0.75] - q[0.25]) == (2.5, 3.0)


def _rfm(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, recency int, frequency long, monetary double")


@pytest.mark.parametrize("n", [2, 3, 5, 6, 7, 10, 11])
def test_quartile_scores_match_brute_force(spark, n):
    rng = random.Random(n)
    rows = [(1000 + 7 * i, rng.choice([0, 5, 5, 30, 90]), rng.choice([1, 1, 2, 4]),
             float(rng.choice([10.0, 10.0, 99.5, 250.25]))) for i in range(n)]
    got = {r["customer_id"]: r for r in scoring.quartile_scores(_rfm(spark, rows), band_limit=3).collect()}
    fb = brute_bins([(r[2], r[0]) for r in rows])
    mb = brute_bins([(r[3], r[0]) for r in rows])
    rb = brute_bins([(r[1], r[0]) for r in rows])
    for cid, rec, freq, mon in rows:
        row = got[cid]
        assert (row["r"], row["f"], row["m"]) == (5 - rb[cid], fb[cid], mb[cid])
        assert row["rfm_segment"] == f"{row['r']}{row['f']}{row['m']}"
        assert row["rfm_score"] == row["r"] + row["f"] + row["m"]


def test_quartile_scores_fixture_with_ties(spark):
    # Ten customers covering every default segment; ties straddle bin edges (made up for the test).
    rows = [(1, 1, 12, 1500.0), (2, 2, 1, 10.0), (3, 5, 5, 300.0), (4, 5, 8, 1000.0), (5, 20, 2, 50.0),
            (6, 40, 10, 1200.0), (7, 60, 2, 90.0), (8, 90, 9, 900.0), (9, 120, 1, 20.0), (10, 200, 5, 300.0)]
    labeled = rules.label_segments(scoring.quartile_scores(_rfm(spark, rows)))
    got = {r["customer_id"]: (r["rfm_segment"], r["segment_label"]) for r in labeled.collect()}
    assert got == {1: ("444", "Champions"), 2: ("411", "New"), 3: ("422", "Potential"), 4: ("334", "Loyal"),
                   5: ("311", "Potential"), 6: ("244", "Can't Lose Them"), 7: ("222", "Needs Attention"),
                   8: ("143", "Can't Lose Them"), 9: ("111", "Lost"), 10: ("133", "Lost")}
    alt = rules.label_segments(scoring.quartile_scores(_rfm(spark, rows)), rules.ALTERNATIVE_RULES)
    assert {r["customer_id"]: r["segment_label"] for r in alt.collect()}[2] == "Potential"


def test_single_customer_uses_cut_offs_and_empty_input(spark):
    one = scoring.quartile_scores(_rfm(spark, [(7, 29, 11, 1000.01)])).collect()
    assert (one[0]["r"], one[0]["f"], one[0]["m"]) == (4, 4, 4)
    assert scoring.quartile_scores(_rfm(spark, [])).count() == 0


def test_threshold_boundaries(spark):
    rows = [(i, r, f, m) for i, (r, f, m) in enumerate(
        [(29, 11, 1000.01), (30, 10, 1000.0), (59, 5, 500.0), (60, 4, 499.99), (89, 1, 100.0), (90, 0, 99.99)])]
    got = sorted((r["customer_id"], r["r"], r["f"], r["m"])
                 for r in scoring.threshold_scores(_rfm(spark, rows)).collect())
    assert [x[1] for x in got] == [4, 3, 3, 2, 2, 1]
    assert [x[2] for x in got] == [4, 3, 3, 2, 2, 1]
    assert [x[3] for x in got] == [4, 3, 3, 2, 2, 1]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(0.0,), (2.9,), (7.0,), (None,), (-1.0,), (12.0,)], "s double")
    assert [r[0] for r in df.select(clip_score(F.col("s"))).collect()] == [1, 2, 4, None, 1, 4]


def test_all_64_triples_both_orders(spark):
    triples = [(i, r, f, m) for i, (r, f, m) in enumerate(
        (r, f, m) for r in range(1, 5) for f in range(1, 5) for m in range(1, 5))]
    df = spark.createDataFrame(triples, "customer_id long, r int, f int, m int")
    a = {x["customer_id"]: x["segment_label"] for x in rules.label_segments(df).collect()}
    b = {x["customer_id"]: x["segment_label"] for x in rules.label_segments(df, rules.ALTERNATIVE_RULES).collect()}
    for cid, r, f, m in triples:
        fm = (f + m) / 2
        expected = next(rule.segment for rule in rules.DEFAULT_RULES
                        if rule.r_low < r <= rule.r_high and rule.fm_low < fm <= rule.fm_high)
        assert a[cid] == expected
        assert (a[cid] == b[cid]) or (r, f, m) == (4, 1, 1)
    assert "Uncategorized" not in a.values()
    from collections import Counter
    assert Counter(a.values()) == {"Lost": 13, "Needs Attention": 13, "Can't Lose Them": 6, "New": 1,
                                   "Champions": 3, "Potential": 11, "Loyal": 17}


def test_rule_sets_order_and_null_scores(spark):
    # A made-up rule table: equal precedence is broken by segment name.
    table = spark.createDataFrame([
        ("s", "Zeta", 5, 0.0, 4.0, 0.0, 4.0), ("s", "Alpha", 5, 0.0, 4.0, 0.0, 4.0),
        ("s", "Top", 9, 3.0, 4.0, 3.0, 4.0), ("t", "Only", 1, 3.5, 4.0, 3.5, 4.0)],
        "rule_set string, segment string, precedence int, r_low double, r_high double, fm_low double, "
        "fm_high double")
    sets = rules.rule_sets_from_table(table)
    assert [r.segment for r in sets["s"]] == ["Top", "Alpha", "Zeta"]
    scored = spark.createDataFrame([(1, 4, 4, 4), (2, 1, 1, 1), (3, None, 2, 2)],
                                   "customer_id long, r int, f int, m int")
    got = {(r["customer_id"], r["rule_set"]): r["segment_label"]
           for r in rules.label_with_rule_sets(scored, sets).collect()}
    assert got == {(1, "s"): "Top", (1, "t"): "Only", (2, "s"): "Alpha", (2, "t"): "Uncategorized",
                   (3, "s"): "Uncategorized", (3, "t"): "Uncategorized"}


def test_approx_scores_close_to_exact(spark):
    rng = random.Random(11)
    rows = [(i, rng.randint(0, 1000), rng.choice([1] * 10 + [2, 3, 5, 8]), round(rng.random() * 900, 2))
            for i in range(3000)]
    df = _rfm(spark, rows)
    exact = {r["customer_id"]: r for r in scoring.quartile_scores(df).collect()}
    approx = {r["customer_id"]: r for r in scoring.approx_quartile_scores(df).collect()}
    n = len(rows)
    for metric, col in (("frequency", "f"), ("monetary", "m"), ("recency", "r")):
        order = sorted(rows, key=lambda x: (x[{"recency": 1, "frequency": 2, "monetary": 3}[metric]], x[0]))
        for k, row in enumerate(order, start=1):
            cid = row[0]
            if exact[cid][col] != approx[cid][col]:
                assert min(abs(k - b) for b in (n / 4, n / 2, 3 * n / 4)) <= 0.01 * n
                assert abs(exact[cid][col] - approx[cid][col]) == 1
