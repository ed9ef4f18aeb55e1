"""Marketing recommendations from the playbook table.

The playbook is a small configuration table (one row per segment name); it is broadcast after a size
check and joined by exact label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scores import clip_score
from .rules import DEFAULT_RULES, rule_label, fm_score

# Recommendation used when a label has no playbook row.
FALLBACK_STRATEGY = "Unclassified"
FALLBACK_DESCRIPTION = "Customer not yet classified"
FALLBACK_PRIORITY = "P4 Low"
FALLBACK_ACTIONS = ["Further analysis needed"]

PLAYBOOK_FIELDS = ["strategy", "description", "priority", "characteristics", "business_value", "actions"]


def _playbook(playbook: DataFrame) -> DataFrame:
    return playbook.select("segment_label", *PLAYBOOK_FIELDS)


def customer_recommendations(labeled: DataFrame, playbook: DataFrame) -> DataFrame:
    """Every labelled customer with strategy, description, priority and ordered actions (fallback if none)."""
    joined = labeled.select("customer_id", "segment_label").join(_playbook(playbook), "segment_label", "left")
    return joined.select(
        "customer_id", "segment_label",
        F.coalesce("strategy", F.lit(FALLBACK_STRATEGY)).alias("strategy"),
        F.coalesce("description", F.lit(FALLBACK_DESCRIPTION)).alias("description"),
        F.coalesce("priority", F.lit(FALLBACK_PRIORITY)).alias("priority"),
        F.coalesce("actions", F.array(*[F.lit(a) for a in FALLBACK_ACTIONS])).alias("actions"),
    )


def customer_actions(recommendations: DataFrame) -> DataFrame:
    """One row per customer and recommended action, numbered from 1 in playbook order."""
    return recommendations.select(
        "customer_id", "segment_label", "priority", F.posexplode("actions").alias("pos", "action")
    ).select("customer_id", "segment_label", "priority", (F.col("pos") + 1).cast("int").alias("action_no"),
             "action")


def campaign_target_list(recommendations: DataFrame, rfm: DataFrame, priority_prefix: str = "P1") -> DataFrame:
    """Customers whose segment has the top priority, with strategy, first action and RFM values."""
    top = recommendations.filter(F.col("priority").startswith(priority_prefix))
    return top.join(rfm.select("customer_id", "monetary", "recency"), "customer_id", "inner").select(
        "customer_id", "segment_label", "strategy",
        F.try_element_at("actions", F.lit(1)).alias("first_action"),
        F.col("monetary").cast("double"), F.col("recency").cast("int"),
    )


def segment_insights(summary: DataFrame, playbook: DataFrame) -> DataFrame:
    """Each present segment's size and value with its playbook description, traits, value and strategy."""
    return summary.join(_playbook(playbook), "segment_label", "inner").select(
        "segment_label", "customer_count", "customer_pct", "revenue_pct", "monetary_mean",
        "description", "characteristics", "business_value", "strategy")


def classify_prescored(scores: DataFrame, playbook: DataFrame) -> DataFrame:
    """Supplied r, f, m scores to a clamped score, a segment, an ``r-f-m`` text and a strategy."""
    clipped = scores.select(
        "customer_id",
        clip_score(F.col("r")).alias("r"), clip_score(F.col("f")).alias("f"), clip_score(F.col("m")).alias("m"))
    labeled = clipped.withColumn("segment_label", rule_label(DEFAULT_RULES, fm=fm_score())).withColumn(
        "score_text", F.concat_ws("-", "r", "f", "m")).withColumn(
        "score_text", F.when(F.col("r").isNotNull() & F.col("f").isNotNull() & F.col("m").isNotNull(),
                             F.col("score_text")))
    pb = _playbook(playbook).select("segment_label", "strategy", "priority")
    return labeled.join(pb, "segment_label", "left").select(
        "customer_id", "r", "f", "m", "segment_label", "score_text",
        F.coalesce("strategy", F.lit(FALLBACK_STRATEGY)).alias("strategy"),
        F.coalesce("priority", F.lit(FALLBACK_PRIORITY)).alias("priority"))
