"""Migration, month-end snapshots and the data-quality report against plain SQL of the same results."""

import datetime as dt
from decimal import Decimal

import pytest

from segmentary.operators import history


def test_label_that_returns_starts_a_new_period(spark):
    days = [dt.date(2024, m, 28) for m in (1, 2, 3, 4)]
    rows = [(1, d, label) for d, label in zip(days, "AABA")] + [(2, days[2], "B"), (2, days[3], "B")]
    got = history.segment_history(spark.createDataFrame(rows, "customer_id long, snapshot_date date, segment_label string"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "A", days[0], days[1], 2, False), (1, "A", days[3], days[3], 1, True), (1, "B", days[2], days[2], 1, False),
        (2, "B", days[2], days[3], 2, True)]
