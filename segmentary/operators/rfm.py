"""Recency, frequency and monetary value per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import MONEY, money_double
from .cleaning import as_date

RFM_COLUMNS = ["customer_id", "recency", "frequency", "monetary"]


def customer_days(clean: DataFrame, keep_null_customer: bool = False) -> DataFrame:
    """Clean lines collapsed to one row per (customer, purchase day) with the exact day amount.

    This first level of the two-level aggregation is combined map-side, so a hot card (thousands of
    lines a day) shrinks to one row per day before any shuffle by customer.
    """
    lines = clean if keep_null_customer else clean.filter(F.col("customer_id").isNotNull())
    return lines.groupBy("customer_id", "order_date").agg(F.sum("amount").alias("day_amount"))


def rfm_table(clean: DataFrame, report_to) -> DataFrame:
    """One row per non-null customer of the clean lines: ``customer_id, recency, frequency, monetary``.

    One aggregation with a distinct count: Spark combines lines per (customer, day) inside each task and
    shuffles once by customer, so a hot card reaches the shuffle as at most one row per day and task.
    """
    end = F.lit(as_date(report_to))
    per_customer = clean.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_date").alias("last_date"),
        F.count_distinct("order_date").alias("frequency"),
        F.sum("amount").alias("total"),
    )
    return per_customer.select(
        "customer_id",
        F.greatest(F.datediff(end, "last_date"), F.lit(0)).cast("int").alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        money_double("total").alias("monetary"),
    )


def rfm_overview(clean: DataFrame, report_to) -> DataFrame:
    """Customers, revenue, latest clean date (window end if none) and recency sanity flags, in one row."""
    end = F.lit(as_date(report_to))
    days = customer_days(clean, keep_null_customer=True)
    per_customer = days.groupBy("customer_id").agg(
        F.max("order_date").alias("last_date"), F.sum("day_amount").alias("total"))
    known = F.col("customer_id").isNotNull()
    recency = F.greatest(F.datediff(end, "last_date"), F.lit(0))
    agg = per_customer.agg(
        F.count_if(known).alias("customers"),
        F.sum(F.when(known, F.bround("total", 2).cast(MONEY))).alias("revenue"),
        F.max("last_date").alias("max_date"),
        F.coalesce(F.bool_or(F.when(known, recency < 0)), F.lit(False)).alias("any_negative_recency"),
        F.bool_and(F.when(known, recency == 0)).alias("_all_zero"),
        F.count("*").alias("_groups"),
    )
    return agg.select(
        F.col("customers").cast("bigint"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("total_revenue"),
        F.coalesce(F.col("max_date"), end).alias("max_clean_date"),
        "any_negative_recency",
        ((F.col("_groups") > 0) & F.coalesce(F.col("_all_zero"), F.lit(True))).alias("all_zero_recency"),
    )


def rfm_tenure(clean: DataFrame, report_to) -> DataFrame:
    """The RFM table with ``tenure``, the days from each customer's first clean purchase to the window's end."""
    first = clean.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.min("order_date").alias("first_date"))
    tenure = F.datediff(F.lit(as_date(report_to)), "first_date").cast("int").alias("tenure")
    return rfm_table(clean, report_to).join(first, "customer_id").select("customer_id", "recency", "frequency", "monetary", tenure)


def cohort_retention(clean: DataFrame, report_to) -> DataFrame:
    """Customers and revenue of each first-purchase month, month by month up to the window's end.

    Lines are summed per customer and month first. Months without purchases have a row too.
    """
    month = F.trunc("order_date", "month").cast("date")
    monthly = clean.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", month.alias("month")).agg(F.sum("amount").alias("amount"))
    cohorts = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    number = lambda later: F.months_between(later, F.col("cohort_month")).cast("int")
    active = monthly.join(cohorts, "customer_id").groupBy("cohort_month", number(F.col("month")).alias("month_no")).agg(
        F.count("*").alias("active"), F.sum("amount").alias("amount"))
    months = F.sequence(F.lit(0), number(F.trunc(F.lit(as_date(report_to)), "month")))
    grid = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_customers")).withColumn("month_no", F.explode(months))
    return grid.join(active, ["cohort_month", "month_no"], "left").select(
        "cohort_month", "month_no", "cohort_customers", F.coalesce("active", F.lit(0)).cast("bigint").alias("active_customers"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_customers")).alias("retention"),
        F.coalesce(money_double("amount"), F.lit(0.0)).alias("revenue"))
