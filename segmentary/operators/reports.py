"""Segment and cluster reports.

Every report is a hash aggregate over customer rows (combined map-side) followed by arithmetic on a table
with one row per group. Shares of a total use a window over that small aggregated table only.
Money is summed as DECIMAL, so reports are exact and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import MONEY, cents, pct, ratio_half_even
from .ranking import BAND_LIMIT, interpolated_quantiles
from .rules import BUSINESS_ORDER


def _all() -> Window:
    """A window over the whole (small, aggregated) table."""
    return Window.partitionBy()


def segment_summary(labeled: DataFrame, group_col: str = "segment_label") -> DataFrame:
    """Distinct customers, shares of customers and revenue, and mean RFM per group; 1 dp half to even.

    The overall distinct count comes from the same ``rollup`` aggregation, so ids repeated across groups
    are still counted once in the total.
    """
    agg = labeled.rollup(group_col).agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum(F.col("monetary").cast(MONEY)).alias("_revenue"),
        F.sum(F.col("recency").cast("decimal(38,0)")).alias("_r"),
        F.sum(F.col("frequency").cast("decimal(38,0)")).alias("_f"),
        F.sum(cents("monetary")).alias("_m"),
        F.count("monetary").alias("_n"),
        F.grouping(group_col).alias("_total"),
    )
    with_totals = agg.withColumn(
        "_all_customers", F.max(F.when(F.col("_total") == 1, F.col("customer_count"))).over(_all())
    ).withColumn("_all_revenue", F.max(F.when(F.col("_total") == 1, F.col("_revenue"))).over(_all()))
    return with_totals.filter(F.col("_total") == 0).select(
        group_col,
        F.col("customer_count").cast("bigint"),
        pct("customer_count", "_all_customers").alias("customer_distribution"),
        pct("_revenue", "_all_revenue").alias("revenue_distribution"),
        ratio_half_even("_r", "_n", 1).alias("recency_mean"),
        ratio_half_even("_f", "_n", 1).alias("frequency_mean"),
        ratio_half_even("_m", F.col("_n") * 100, 1).alias("monetary_mean"),
    )


def _median_table(labeled: DataFrame, group_col: str, approx: bool, accuracy: int,
                  band_limit: int) -> DataFrame:
    metrics = ["recency", "frequency", "monetary"]
    long = labeled.select(group_col, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        [group_col], metrics, "metric", "value")
    if approx:
        return long.groupBy(group_col).pivot("metric", metrics).agg(
            F.percentile_approx("value", 0.5, accuracy)).select(
            group_col, *[F.col(m).alias(f"{m}_median") for m in metrics])
    quant = interpolated_quantiles(long, [group_col, "metric"], "value", [0.5], band_limit=band_limit)
    rows = {}
    for (g, metric), qs in quant.items():
        rows.setdefault(g, {})[metric] = qs[0.5]
    spark = labeled.sparkSession
    schema = T.StructType([labeled.schema[group_col]] + [T.StructField(f"{m}_median", T.DoubleType())
                                                          for m in metrics])
    return spark.createDataFrame([(g, *[v.get(m) for m in metrics]) for g, v in rows.items()], schema)


def segment_summary_detailed(labeled: DataFrame, group_col: str = "segment_label", approx: bool = False,
                             accuracy: int = 10_000, band_limit: int = BAND_LIMIT) -> DataFrame:
    """Counts, means, medians and total revenue (2 dp) and customer and revenue shares (1 dp) per group.

    Medians are exact by default (interpolated between the two middle values of an even count);
    ``approx=True`` uses ``percentile_approx`` for groups too large for exact medians.
    """
    agg = labeled.groupBy(group_col).agg(
        F.count("*").alias("customer_count"),
        F.sum(F.col("recency").cast("decimal(38,0)")).alias("_r"),
        F.sum(F.col("frequency").cast("decimal(38,0)")).alias("_f"),
        F.sum(cents("monetary")).alias("_m"),
        F.count("monetary").alias("_n"),
        F.sum(F.col("monetary").cast(MONEY)).alias("_rev"),
    )
    medians = _median_table(labeled, group_col, approx, accuracy, band_limit)
    joined = agg.join(F.broadcast(medians), group_col, "left")
    rounded = joined.select(
        group_col, F.col("customer_count").cast("bigint"),
        ratio_half_even("_r", "_n", 2).alias("recency_mean"),
        F.bround(F.col("recency_median").cast("decimal(38,4)"), 2).cast("double").alias("recency_median"),
        ratio_half_even("_f", "_n", 2).alias("frequency_mean"),
        F.bround(F.col("frequency_median").cast("decimal(38,4)"), 2).cast("double").alias("frequency_median"),
        ratio_half_even("_m", F.col("_n") * 100, 2).alias("monetary_mean"),
        F.bround(F.col("monetary_median").cast("decimal(38,4)"), 2).cast("double").alias("monetary_median"),
        F.bround("_rev", 2).alias("_rev2"),
    )
    return rounded.select(
        "*",
        pct("customer_count", F.sum("customer_count").over(_all())).alias("customer_pct"),
        pct("_rev2", F.sum("_rev2").over(_all())).alias("revenue_pct"),
    ).select(group_col, "customer_count", "recency_mean", "recency_median", "frequency_mean",
             "frequency_median", "monetary_mean", "monetary_median",
             F.col("_rev2").cast("double").alias("total_revenue"), "customer_pct", "revenue_pct")


def segment_distribution(labeled: DataFrame, group_col: str = "segment_label") -> DataFrame:
    """Rows per label and their percentage of all rows (1 dp)."""
    counts = labeled.groupBy(group_col).agg(F.count("*").alias("customers"))
    return counts.select(group_col, F.col("customers").cast("bigint"),
                         pct("customers", F.sum("customers").over(_all())).alias("pct"))


def segment_headline(detailed: DataFrame, label: str = "Champions") -> DataFrame:
    """Total customers and one segment's (default Champions) share of customers and of revenue."""
    return detailed.agg(
        F.coalesce(F.sum("customer_count"), F.lit(0)).cast("bigint").alias("total_customers"),
        F.coalesce(F.max(F.when(F.col("segment_label") == label, F.col("customer_pct"))), F.lit(0.0))
        .alias("champions_pct"),
        F.coalesce(F.max(F.when(F.col("segment_label") == label, F.col("revenue_pct"))), F.lit(0.0))
        .alias("champions_revenue_pct"),
    )


def segment_order(summary: DataFrame, order: list[str] = BUSINESS_ORDER,
                  group_col: str = "segment_label", by: str = "business",
                  size_col: str = "customer_count") -> DataFrame:
    """Add ``position`` 1..n to a (small) summary.

    ``by="business"``: known labels in business order first, others after by label (binary order);
    ``"size_asc"`` / ``"size_desc"``: by ``size_col`` (as for bar and pie charts), ties by label;
    ``"label"``: by the grouping value itself (for example a cluster id).
    """
    label = F.col(group_col).cast("binary") if isinstance(summary.schema[group_col].dataType, T.StringType) \
        else F.col(group_col)
    if by == "business":
        known = F.array_position(F.array(*[F.lit(s) for s in order]), F.col(group_col))
        keys = [F.when(known > 0, known).otherwise(F.lit(len(order) + 1)), label]
    elif by == "size_asc":
        keys = [F.col(size_col).asc(), label]
    elif by == "size_desc":
        keys = [F.col(size_col).desc(), label]
    elif by == "label":
        keys = [label]
    else:
        raise ValueError(f"unknown order {by!r}")
    return summary.withColumn("position", F.row_number().over(Window.orderBy(*keys)).cast("int"))


def rfm_code_distribution(scored: DataFrame) -> DataFrame:
    """Customers, revenue (2 dp) and share of customers (1 dp) per three-digit score code."""
    agg = scored.groupBy("rfm_segment").agg(
        F.count("*").alias("customers"), F.sum(F.col("monetary").cast(MONEY)).alias("_rev"))
    return agg.select("rfm_segment", F.col("customers").cast("bigint"),
                      F.bround("_rev", 2).cast("double").alias("revenue"),
                      pct("customers", F.sum("customers").over(_all())).alias("customer_pct"))


def segment_top_customers(labeled: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-spending customers of each segment (ties by customer id).

    ``row_number() <= n`` lets Spark keep only the top rows of each group inside every task before the
    shuffle (a partial window group limit), so a segment holding a third of all customers ships ``n`` rows
    per task, not its whole membership.
    """
    w = Window.partitionBy("segment_label").orderBy(F.col("monetary").desc(), F.col("customer_id").asc())
    return labeled.withColumn("rank_in_segment", F.row_number().over(w)).filter(
        F.col("rank_in_segment") <= n).select(
        "segment_label", F.col("rank_in_segment").cast("int"), "customer_id", "monetary", "recency", "frequency")


def segment_category_mix(clean: DataFrame, labeled: DataFrame) -> DataFrame:
    """Lines, distinct customers and revenue (2 dp) per segment and normalised product category.

    Lines are first combined per (customer, category) so the join to the customer labels carries one
    row per customer and category, however many lines a hot card has.
    """
    category = F.coalesce(F.lower(F.trim(F.col("product_category"))), F.lit("(none)"))
    per_customer = clean.filter(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", category.alias("category")).agg(
        F.count("*").alias("_lines"), F.sum("amount").alias("_amount"))
    joined = per_customer.join(labeled.select("customer_id", "segment_label"), "customer_id", "inner")
    agg = joined.groupBy("segment_label", "category").agg(
        F.sum("_lines").alias("lines"), F.count("*").alias("customers"), F.sum("_amount").alias("_rev"))
    return agg.select("segment_label", "category", F.col("lines").cast("bigint"),
                      F.col("customers").cast("bigint"), F.bround("_rev", 2).cast("double").alias("revenue"))


def crosstab(left: DataFrame, right: DataFrame, left_col: str = "segment_label",
             right_col: str = "cluster_label") -> DataFrame:
    """Customers per (left label, right label) pair and their share of the left label (1 dp)."""
    joined = left.select("customer_id", left_col).join(right.select("customer_id", right_col), "customer_id")
    counts = joined.groupBy(left_col, right_col).agg(F.count("*").alias("customers"))
    return counts.select(left_col, right_col, F.col("customers").cast("bigint"),
                         pct("customers", F.sum("customers").over(Window.partitionBy(left_col)))
                         .alias("pct_of_segment"))


def segment_value_trend(clean: DataFrame, labeled: DataFrame) -> DataFrame:
    """Per current segment and purchase month: revenue (2 dp), active customers and lines.

    Shows whether the customers now in a segment have been spending more or less over time. Lines are
    combined per (customer, month) before the join to the labels, so a hot card adds one row per month.
    """
    per_customer = clean.filter(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", F.date_trunc("month", "order_date").cast("date").alias("month")).agg(
        F.count("*").alias("_lines"), F.sum("amount").alias("_amount"))
    joined = per_customer.join(labeled.select("customer_id", "segment_label"), "customer_id", "inner")
    agg = joined.groupBy("segment_label", "month").agg(
        F.sum("_amount").alias("_rev"), F.count("*").alias("active_customers"), F.sum("_lines").alias("lines"))
    return agg.select("segment_label", "month", F.bround("_rev", 2).cast("double").alias("revenue"),
                      F.col("active_customers").cast("bigint"), F.col("lines").cast("bigint"))


def category_affinity(clean: DataFrame, labeled: DataFrame) -> DataFrame:
    """Categories that a segment buys more often than all customers do, by share of lines, with the lift."""
    mix = segment_category_mix(clean, labeled).select("segment_label", "category", "lines")
    total = lambda *keys: F.sum("lines").over(Window.partitionBy(*keys))
    counted = mix.select("*", total("segment_label").alias("segment_lines"), total("category").alias("category_lines"), total().alias("all_lines"))
    # Whole numbers are compared, so that equal shares never pass by rounding.
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    above = whole("lines") * whole("all_lines") > whole("segment_lines") * whole("category_lines")
    segment_share, overall_share = F.col("lines") / F.col("segment_lines"), F.col("category_lines") / F.col("all_lines")
    return counted.where(above).select("segment_label", "category", "lines", segment_share.alias("segment_share"),
                                       overall_share.alias("overall_share"), (segment_share / overall_share).alias("lift"))
