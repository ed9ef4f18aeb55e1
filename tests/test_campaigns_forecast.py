"""Campaign figures worked out by hand, and forecasts against what customers did next."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from segmentary.operators import campaigns, forecast
from segmentary.plans.jobs import Inputs

from .conftest import data_root


def test_campaign_figures_by_hand(spark):
    labeled = spark.createDataFrame([(i, "A" if i < 6 else "B") for i in range(1, 9)], "customer_id long, segment_label string")
    # Customer 8 belongs to neither group, and segment B has no control group.
    members = spark.createDataFrame([(1, True), (2, True), (3, True), (4, False), (5, False), (6, True)], "customer_id long, contacted boolean")
    lines = spark.createDataFrame([(1, 10.0), (1, 20.0), (2, 60.0), (4, 10.0), (6, 5.0), (8, 99.0), (None, 7.0)], "customer_id long, amount double")
    got = {r.segment_label: tuple(r)[1:] for r in campaigns.campaign_results(labeled, members, lines).collect()}
    assert got["A"] == pytest.approx((3, 2, 2 / 3, 0.5, 30.0, 5.0, 25.0, 1.96 * math.sqrt(900 / 3 + 50 / 2)))
    assert got["B"] == (1, 0, 1.0, None, 5.0, None, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_recency_and_the_overall_share(spark, folder):
    data_dir, as_of = os.path.join(data_root(), folder), dt.date(2024, 9, 30)
    clean = Inputs(spark, data_dir).clean
    found = forecast.forecast_returns(clean, as_of)
    rows = found.customers.collect()
    later = {r[0] for r in clean.filter("order_date > '2024-09-30'").select("customer_id").distinct().collect()}
    recency = {r[0]: r[1] for r in clean.filter("order_date <= '2024-09-30'").groupBy("customer_id").agg({"order_date": "max"}).collect() if r[0]}
    assert sorted(r.customer_id for r in rows) == sorted(recency)
    p, y = np.array([r.return_probability for r in rows]), np.array([r.customer_id in later for r in rows])
    last = np.array([recency[r.customer_id].toordinal() for r in rows])
    share = lambda score: np.mean((score[y][:, None] > score[~y]) + 0.5 * (score[y][:, None] == score[~y]))
    assert share(p) > share(last) - 0.01
    assert np.mean((p - y) ** 2) < 0.55 * y.mean() * (1 - y.mean())
    quality = found.quality.first()
    assert quality.auc > quality.recency_auc - 0.02 and quality.squared_error < 0.6 * quality.share_squared_error


def test_forecast_without_a_past(spark):
    schema = "customer_id long, order_date date"
    assert forecast.forecast_returns(spark.createDataFrame([], schema), "2024-09-30").customers.count() == 0
    new = forecast.forecast_returns(spark.createDataFrame([(1, dt.date(2024, 9, 15)), (2, dt.date(2024, 10, 2))], schema), "2024-09-30")
    assert [tuple(r) for r in new.customers.collect()] == [(1, 0.5)] and new.model is None


def test_forecast_after_an_observed_query(spark):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 3
    days = [(i, dt.date(2024, 1, 1) + dt.timedelta(days=30 * n + i)) for i in range(1, 9) for n in range(9 if i % 2 else 3)]
    found = forecast.forecast_returns(spark.createDataFrame(days, "customer_id long, order_date date"), "2024-09-30")
    chance = {r.customer_id: r.return_probability for r in found.customers.collect()}
    assert min(chance[i] for i in (1, 3, 5, 7)) > max(chance[i] for i in (2, 4, 6, 8))
