"""Basket rules and repurchase reminders against plain SQL, brute force and values worked out by hand."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from segmentary.operators import baskets


def test_rules_of_all_sizes_equal_brute_force(spark):
    rand = random.Random(3)
    receipts = [sorted(rand.sample(range(9, 16), rand.randint(1, 5))) for _ in range(200)]
    count = Counter(s for r in receipts for n in range(1, 6) for s in itertools.combinations(r, n))
    # 7 % of 200 receipts are exactly 14, which 0.07 * 200 overshoots in floating point.
    expected = {("+".join(map(str, a)), c): (n, n / count[a], n / count[a] / (count[(c,)] / 200))
                for s, n in count.items() if len(s) > 1 and n >= 14
                for c in s for a in [tuple(x for x in s if x != c)] if 4 * n >= count[a]}
    assert 14 in count.values() and any(k[0].count("+") > 0 for k in expected)
    got = baskets.basket_rules(spark.createDataFrame([(r,) for r in receipts], "items array<long>"), "0.07", "0.25").collect()
    assert {(r.antecedent, r.consequent): r.baskets for r in got} == {k: v[0] for k, v in expected.items()}
    for r in got:
        assert (r.confidence, r.lift) == pytest.approx(expected[r.antecedent, r.consequent][1:])


def test_only_products_in_frequent_pairs_are_searched(spark):
    receipts = [[1, 2], [1, 2, 3], [1, 3, 4], [2, 4], [3], [4]]
    df = spark.createDataFrame([(r,) for r in receipts], "items array<long>")
    assert sorted(sorted(r["items"]) for r in baskets._narrowed(df, [1, 2, 3], 2).collect()) == [[1, 2], [1, 2, 3], [1, 3]]
    assert baskets._narrowed(df, [1, 2, 3, 4], 3).count() == 0
    assert baskets.basket_rules(df, "0.5").count() == 0


def test_reminders_by_hand(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    bought = {(1, 5): [0, 10, 10, 15], (1, 6): [0, 3], (2, 5): [0, 1, 3, 30], (None, 5): [0, 1, 2]}
    rows = [(c, p, day(n)) for (c, p), days in bought.items() for n in days]
    got = baskets.repurchase_reminders(spark.createDataFrame(rows, "customer_id long, product_id long, order_date date"))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 5, 3, day(15), 7.5, day(23)), (2, 5, 4, day(30), 2.0, day(32))]


def test_no_lines_no_rules(spark):
    assert baskets.basket_rules(spark.createDataFrame([], "items array<long>")).count() == 0
