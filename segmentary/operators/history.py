"""Segments over time: migration between periods and month-end snapshots.

Several periods are scored in one pass: RFM rows carry a period key and quartile scores are ranked
within each period (``quartile_scores(..., group_cols=[period])``), so a year-over-year comparison or 36
month-end snapshots cost a handful of distributed aggregations, not one full run per period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import MONEY, money_double
from .cleaning import as_date, clean_transactions
from .rules import DEFAULT_RULES, label_segments
from .scoring import quartile_scores

ABSENT = "Absent"


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every month end from the month of ``first`` to the month of ``last``."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


def rfm_for_periods(clean: DataFrame, periods: list[tuple[str, dt.date, dt.date]]) -> DataFrame:
    """RFM rows per (period, customer) for several report windows, from one set of clean lines.

    ``clean`` must hold the clean lines of a window covering every period; lines are tagged with each
    period whose window contains them (periods are few and fixed by the caller).
    """
    tags = F.array(*[
        F.when(F.col("order_date").between(F.lit(lo), F.lit(hi)), F.struct(F.lit(name).alias("period"),
                                                                             F.lit(hi).alias("period_end")))
        for name, lo, hi in periods])
    tagged = clean.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "order_date", "amount", F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("_p"))
    agg = tagged.groupBy(F.col("_p.period").alias("period"), "customer_id").agg(
        F.max("_p.period_end").alias("period_end"), F.max("order_date").alias("last_date"),
        F.count_distinct("order_date").alias("frequency"), F.sum("amount").alias("total"))
    return agg.select("period", "customer_id",
                      F.greatest(F.datediff("period_end", "last_date"), F.lit(0)).cast("int").alias("recency"),
                      F.col("frequency").cast("bigint"), money_double("total").alias("monetary"))


def segment_migration(purchases: DataFrame, catalogue: DataFrame, first: tuple, second: tuple,
                      rules=DEFAULT_RULES) -> DataFrame:
    """Customers per (label in the first period, label in the second); ``Absent`` where a customer is missing.

    Each period is segmented independently (scores ranked among that period's customers only).
    """
    lo = min(as_date(first[0]), as_date(second[0]))
    hi = max(as_date(first[1]), as_date(second[1]))
    clean = clean_transactions(purchases, catalogue, lo, hi)
    rfm = rfm_for_periods(clean, [("p1", as_date(first[0]), as_date(first[1])),
                                  ("p2", as_date(second[0]), as_date(second[1]))]).persist()
    labeled = label_segments(quartile_scores(rfm, ["period"]), rules)
    per_customer = labeled.groupBy("customer_id").agg(
        F.max(F.when(F.col("period") == "p1", F.col("segment_label"))).alias("from_label"),
        F.max(F.when(F.col("period") == "p2", F.col("segment_label"))).alias("to_label"))
    return per_customer.groupBy(F.coalesce("from_label", F.lit(ABSENT)).alias("from_label"),
                                F.coalesce("to_label", F.lit(ABSENT)).alias("to_label")).agg(
        F.count("*").cast("bigint").alias("customers"))


def snapshot_rfm(clean: DataFrame, snapshots: list[dt.date]) -> DataFrame:
    """RFM per (snapshot date, customer) as it stood at each snapshot, in one pass.

    Lines are combined per (customer, month); every customer then gets one row per snapshot from its
    first purchase on, and running totals over those rows (a window of at most ``len(snapshots)`` rows
    per customer) give the figures at each snapshot.
    """
    snaps = sorted(snapshots)
    monthly = clean.filter(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", F.last_day("order_date").alias("snapshot_date")).agg(
        F.count_distinct("order_date").alias("_days"), F.sum("amount").alias("_amount"),
        F.max("order_date").alias("_last"))
    snap_arr = F.array(*[F.lit(s) for s in snaps])
    first = monthly.groupBy("customer_id").agg(F.min("snapshot_date").alias("_first"))
    grid = first.select("customer_id", F.explode(F.filter(snap_arr, lambda s: s >= F.col("_first")))
                        .alias("snapshot_date"))
    filled = grid.join(monthly, ["customer_id", "snapshot_date"], "left")
    w = Window.partitionBy("customer_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    running = filled.select(
        "customer_id", "snapshot_date",
        F.sum(F.coalesce("_days", F.lit(0))).over(w).alias("frequency"),
        F.sum(F.coalesce("_amount", F.lit(0).cast("decimal(27,7)"))).over(w).alias("_total"),
        F.max("_last").over(w).alias("_last"))
    return running.select(
        "snapshot_date", "customer_id",
        F.greatest(F.datediff("snapshot_date", "_last"), F.lit(0)).cast("int").alias("recency"),
        F.col("frequency").cast("bigint"), money_double("_total").alias("monetary"))


def labeled_snapshots(purchases: DataFrame, catalogue: DataFrame, date_from, date_to, rules=DEFAULT_RULES) -> DataFrame:
    """Every known customer's scores and segment at every month end (window start to that month end)."""
    lo, hi = as_date(date_from), as_date(date_to)
    snaps = [s for s in month_ends(lo, hi) if s <= hi]
    clean = clean_transactions(purchases, catalogue, lo, hi)
    rfm = snapshot_rfm(clean, snaps).persist()
    return label_segments(quartile_scores(rfm, ["snapshot_date"]), rules)


def segment_history(snapshots: DataFrame) -> DataFrame:
    """Each customer's segments as periods of month ends, from labelled snapshots.

    Month ends in a row with the same label form one period, so periods neither overlap nor leave gaps. The
    latest snapshot of all tells which periods are current.
    """
    by_date = Window.partitionBy("customer_id").orderBy("snapshot_date")
    last = snapshots.agg(F.max("snapshot_date")).first()[0]
    changed = ~F.col("segment_label").eqNullSafe(F.lag("segment_label").over(by_date))
    periods = snapshots.select("customer_id", "snapshot_date", "segment_label", changed.cast("int").alias("changed")).select(
        "customer_id", "snapshot_date", "segment_label", F.sum("changed").over(by_date).alias("period"))
    return periods.groupBy("customer_id", "period", "segment_label").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"),
        F.count("*").cast("int").alias("months")).select(
        "customer_id", "segment_label", "valid_from", "valid_to", "months", (F.col("valid_to") == F.lit(last)).alias("is_current"))


def monthly_segment_snapshots(purchases: DataFrame, catalogue: DataFrame, date_from, date_to,
                              rules=DEFAULT_RULES) -> DataFrame:
    """Segment sizes and revenue at every month end of the window (window start to that month end)."""
    return labeled_snapshots(purchases, catalogue, date_from, date_to, rules).groupBy("snapshot_date", "segment_label").agg(
        F.count("*").cast("bigint").alias("customers"),
        F.bround(F.sum(F.col("monetary").cast(MONEY)), 2).cast("double").alias("revenue"))
