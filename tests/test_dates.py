"""Purchase dates near a window are looked up, all others parsed; both ways give the same dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from segmentary.functions import dates
from segmentary.operators import cleaning
from segmentary.sources import tables


@pytest.mark.parametrize("window", [(dt.date(2024, 2, 28), dt.date(2024, 3, 1)), (dt.date(1, 1, 1), dt.date(9999, 12, 31))])
def test_looked_up_dates_equal_parsed_ones(spark, window):
    texts = ["29-2-2024", "29-02-2024", "1-3-2024", "01-3-2024", "1-03-2024", "01-03-2024", "30-2-2024", "001-3-2024", " 1-3-2024", "1-3-2024 ",
             "1-3-24", "2024-3-1", "1/3/2024", "29-2-2023", "5-6-1871", "31-12-9999", "01-01-0001", "", None]
    lines = spark.createDataFrame([(t,) for t in texts], "order_date_text string")
    got = dates.parse_near(lines, *window).withColumn("parsed", dates.parse_day_month_year("order_date_text"))
    assert got.count() == len(texts) and got.filter(~F.col("order_date").eqNullSafe(F.col("parsed"))).count() == 0
    assert got.filter("order_date = DATE '2024-03-01'").count() == 4


def test_cleaning_looks_dates_up(spark):
    lines, catalogue = spark.createDataFrame([], tables.PURCHASES_SCHEMA), spark.createDataFrame([], tables.CATALOGUE_SCHEMA)
    clean = cleaning.clean_transactions(lines, catalogue, "2022-01-01", "2024-12-31")
    assert "dd-MM-yyyy" in clean._jdf.queryExecution().logical().toString()
