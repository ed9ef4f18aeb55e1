"""Outlying customers, date columns, and statistics of awkward customer tables, with values worked out by hand."""

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from segmentary.operators import scoring
from segmentary.plans import jobs


def test_outliers_equal_the_counts_of_the_box_plots(spark, sf0001):
    found = jobs.outlier_customers(spark, sf0001).collect()
    boxes = {(r.segment_label, r.metric): r for r in jobs.segment_box_stats(spark, sf0001).collect()}
    counts = Counter((r.segment_label, r.metric) for r in found)
    assert found and all(counts[k] == box.outliers for k, box in boxes.items())
    assert len({(r.customer_id, r.metric) for r in found}) == len(found)
    for r in found:
        box = boxes[r.segment_label, r.metric]
        assert (r.whisker_low, r.whisker_high) == (box.whisker_low, box.whisker_high) and not r.whisker_low <= r.value <= r.whisker_high


def test_every_text_column_is_tried_as_dates(spark, odd):
    got = {(r.table_name, r.column_name): r for r in jobs.parse_date_columns(spark, odd).collect()}
    assert set(got) == {("purchases", "order_date"), ("purchases", "source_file"), ("catalogue", "product_name"), ("catalogue", "category")}
    texts = [r.order_date for r in spark.read.parquet(f"{odd}/purchases.parquet").select("order_date").collect()]
    dates = []
    for text in texts:
        if text and re.fullmatch(r"\d{1,2}-\d{1,2}-\d{4}", text):
            day, month, year = map(int, text.split("-"))
            try:
                dates.append(dt.date(year, month, day))
            except ValueError:
                pass
    r = got["purchases", "order_date"]
    assert (r.row_count, r.parsed, r.failed, r.first_date, r.last_date) == (len(texts), len(dates), len(texts) - len(dates), min(dates), max(dates))
    assert all(r.parsed == 0 and r.first_date is None and r.failed == r.row_count for k, r in got.items() if k[1] != "order_date")


def test_missing_date_column_is_reported(spark):
    from segmentary.operators import cleaning

    with pytest.raises(ValueError, match="Datum"):
        cleaning.parse_date_columns(spark.createDataFrame([("1-2-2023",)], "Date string"), ["Date", "Datum"])


@pytest.mark.parametrize("n", [6, 9, 30])
def test_few_tied_customers_get_exact_scores(spark, n):
    """Far from n/4, n/2 and 3n/4 by rank, approximate scores must equal exact ones; in tables this small that is everywhere but there."""
    rows = [(i, i // 3, 1 if i < n // 2 else 2, float(i % 3)) for i in range(n)]
    rfm = spark.createDataFrame(rows, "customer_id long, recency int, frequency long, monetary double")
    exact, near = ({r.customer_id: r for r in f(rfm).collect()} for f in (scoring.quartile_scores, scoring.approx_quartile_scores))
    for metric, score in (("recency", "r"), ("frequency", "f"), ("monetary", "m")):
        ranked = [r.customer_id for r in rfm.orderBy(metric, "customer_id").collect()]
        for k, i in enumerate(ranked, 1):
            if all(abs(k - b * n / 4) > 0.01 * n for b in (1, 2, 3)):
                assert exact[i][score] == near[i][score], (metric, k)
