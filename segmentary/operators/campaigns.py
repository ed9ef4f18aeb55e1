"""What a campaign achieved, measured against customers who were left out on purpose."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def campaign_results(labeled: DataFrame, members: DataFrame, outcome: DataFrame) -> DataFrame:
    """Returning customers and mean spend of contacted customers and the control group, per segment.

    ``labeled`` holds each customer's segment at the time of the campaign, ``members`` one row per customer of either
    group (``customer_id``, ``contacted``), and ``outcome`` the clean lines of the period in which the campaign could work.
    ``spend_margin`` is the half width of the 95 % confidence interval of ``spend_gain``. Figures of an empty
    group are null, and so is the margin if a group has one customer.
    """
    spend = outcome.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(F.sum("amount").cast("double").alias("spend"))
    judged = (labeled.select("customer_id", "segment_label").join(members.select("customer_id", "contacted"), "customer_id")
              .join(spend, "customer_id", "left"))
    figures = []
    for name, test in (("contacted", F.col("contacted")), ("control", ~F.col("contacted"))):
        own = F.when(test, F.coalesce("spend", F.lit(0.0)))
        figures += [F.count_if(test).alias(name), F.avg(F.when(test, F.col("spend").isNotNull().cast("int"))).alias(f"{name}_return"),
                    F.avg(own).alias(f"{name}_spend"), F.var_samp(own).alias(f"_{name}_variance")]
    return judged.groupBy("segment_label").agg(*figures).select(
        "segment_label", "contacted", "control", "contacted_return", "control_return", "contacted_spend", "control_spend",
        (F.col("contacted_spend") - F.col("control_spend")).alias("spend_gain"),
        (1.96 * F.sqrt(F.try_divide("_contacted_variance", "contacted") + F.try_divide("_control_variance", "control"))).alias("spend_margin"))
