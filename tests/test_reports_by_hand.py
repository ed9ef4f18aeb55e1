"""Reports and readers against values worked out by hand."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from segmentary.operators import clustering, ranking, reports, rfm, rules

END = dt.date(2024, 4, 30)


@pytest.fixture(scope="module")
def clean(spark):
    rows = [(1, "2024-01-05", 10, "Toys"), (1, "2024-01-05", 5, " toys"), (1, "2024-03-01", 20, "Food"), (2, "2024-01-31", 7, "Food"),
            (3, "2024-03-30", 1, "Food"), (None, "2023-12-01", 99, "Toys")]
    return spark.createDataFrame([(c, dt.date.fromisoformat(d), Decimal(a), g) for c, d, a, g in rows],
                                 "customer_id long, order_date date, amount decimal(27,7), product_category string")


def test_tenure(clean):
    got = {r.customer_id: (r.recency, r.frequency, r.monetary, r.tenure) for r in rfm.rfm_tenure(clean, END).collect()}
    assert got == {1: (60, 2, 35.0, 116), 2: (90, 1, 7.0, 90), 3: (31, 1, 1.0, 31)}


def test_cohorts(clean):
    got = {(r.cohort_month.month, r.month_no): tuple(r)[2:] for r in rfm.cohort_retention(clean, END).collect()}
    assert got == {(1, 0): (2, 2, 1.0, 22.0), (1, 1): (2, 0, 0.0, 0.0), (1, 2): (2, 1, 0.5, 20.0), (1, 3): (2, 0, 0.0, 0.0),
                   (3, 0): (1, 1, 1.0, 1.0), (3, 1): (1, 0, 0.0, 0.0)}


def test_category_affinity(spark, clean):
    labels = spark.createDataFrame([(1, "A"), (2, "B"), (3, "B")], "customer_id long, segment_label string")
    got = {(r.segment_label, r.category): tuple(r)[2:] for r in reports.category_affinity(clean, labels).collect()}
    # Of 5 lines 2 are toys; segment A has 2 of its 3 there, segment B buys only food.
    assert got == {("A", "toys"): (2, pytest.approx(2 / 3), 0.4, pytest.approx(5 / 3)), ("B", "food"): (2, 1.0, 0.6, pytest.approx(5 / 3))}


def test_segment_with_two_ranges_keeps_both(spark):
    table = spark.createDataFrame([("s", "Edge", 1, 0.0, 1.0, 0.0, 4.0), ("s", "Edge", 1, 3.0, 4.0, 0.0, 4.0)],
                                  "rule_set string, segment string, precedence int, r_low double, r_high double, fm_low double, fm_high double")
    scored = spark.createDataFrame([(r, r, 2, 2) for r in (1, 2, 4)], "customer_id long, r int, f int, m int")
    got = rules.label_with_rule_sets(scored, rules.rule_sets_from_table(table)).collect()
    assert {r.customer_id: r.segment_label for r in got} == {1: "Edge", 2: rules.UNCATEGORIZED, 4: "Edge"}


def test_exact_quantiles_with_a_heavy_value_and_a_long_tail(spark):
    rand = random.Random(1)
    values = [0.0] * 9500 + [rand.random() for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ranks = [1, 9500, 9501, 9600, 10_000]
    got = ranking.order_statistics(df, [], "v", [((), i, rank) for i, rank in enumerate(ranks)], band_limit=20)
    assert [got[((), i)][0] for i in range(len(ranks))] == [sorted(values)[rank - 1] for rank in ranks]
    assert got[((), 1)][1:] == (0, 9500)


def test_fewer_distinct_points_than_clusters(spark):
    rows = [(i, float(i % 2), 0.0, 0.0) for i in range(20)]
    scaled = spark.createDataFrame(rows, "customer_id long, " + ", ".join(f"{c} double" for c in clustering.SCALED))
    fit = clustering.fit_kmeans(scaled, k=4, restarts=2)
    assert fit.inertia == 0 and fit.assignments.select("cluster").distinct().count() == 2
