"""CSV round trips, dated exports, restart-safe ingestion, the incremental RFM state and streaming jobs."""

import datetime as dt
import glob
import os
import shutil
from decimal import Decimal

from pyspark.sql import functions as F

from segmentary.operators import cleaning, rfm as rfm_ops
from segmentary.operators.incremental import batch_totals
from segmentary.plans import jobs
from segmentary.sources import tables


def _landing(spark, data_dir, folder):
    purchases = tables.read_purchases(spark, data_dir).withColumn(
        "_unit", F.date_format("received_at", "yyyy-MM"))
    purchases.write.partitionBy("_unit").parquet(folder)
    stamps = {r["_unit"]: r["t"] for r in purchases.groupBy("_unit").agg(F.min("received_at").alias("t")).collect()}
    for d in os.listdir(folder):
        if d.startswith("_unit="):
            t = stamps[d.split("=", 1)[1]].timestamp()
            for f in os.listdir(os.path.join(folder, d)):
                os.utime(os.path.join(folder, d, f), (t, t))
    return folder


def test_batch_totals_sum_days_before_listing_them(spark):
    day, later = dt.date(2024, 1, 5), dt.date(2024, 2, 1)
    rows = [("a", 1, day, Decimal(2)), ("a", 1, day, Decimal(3)), ("a", 1, later, Decimal(1)), ("b", 1, day, Decimal(4))]
    totals = batch_totals(spark.createDataFrame(rows, "batch_id string, customer_id long, order_date date, amount decimal(27,7)"))
    assert sorted((r.batch_id, r.last_date, sorted(r.days), r.amount) for r in totals.collect()) == [
        ("a", later, [day, later], 6), ("b", day, [day], 4)]
    assert "collect_set" not in totals._jdf.queryExecution().toString()


def _purchases(spark, rows, path):
    """Made-up purchase lines of product 1: ``(customer, date text, received at)``."""
    lines = [(customer, day, 1, Decimal(2), dt.datetime.fromisoformat(at + "+00:00"), "till") for customer, day, at in rows]
    spark.createDataFrame(lines, tables.PURCHASES_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_window_validation(spark, sf0001):
    import pytest
    with pytest.raises(ValueError):
        cleaning.check_window("2024-12-31", "2024-01-01")
    rfm = rfm_ops.rfm_table(cleaning.clean_transactions(
        tables.read_purchases(spark, sf0001), tables.read_catalogue(spark, sf0001), "2023-01-01", "2023-01-31"),
        "2023-01-31")
    assert rfm.filter("recency < 0 OR recency > 30").count() == 0
