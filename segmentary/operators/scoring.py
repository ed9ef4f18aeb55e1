"""Scoring customers 1 to 4 on recency, frequency and monetary value.

Quartile scores follow ranks: each metric is ranked 1..n ascending with ties broken by customer id, and
rank ``k`` gets ``bin = max(1, ceil(4 (k - 1) / (n - 1)))`` (``r`` is reversed: ``5 - bin``). This is not
``ntile(4)``: for n = 6 the bins are 1,1,2,3,4,4. Because a bin only changes at three ranks
``K_b = 1 + floor(b (n - 1) / 4)``, it is enough to find the exact ``(value, customer_id)`` keys at those
ranks (see :mod:`.ranking`) and compare every customer with them: no global sort, no single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scores import (clip_score, score_code, score_sum, threshold_f, threshold_m,
                                threshold_r)
from .ranking import BAND_LIMIT, group_sizes, rank_cut_keys

METRICS = ["recency", "frequency", "monetary"]
SCORED_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "r", "f", "m", "rfm_segment", "rfm_score"]


def boundary_ranks(n: int) -> list[int]:
    """The last rank of bins 1, 2 and 3 for ``n >= 2`` customers."""
    return [1 + (b * (n - 1)) // 4 for b in (1, 2, 3)]


def bin_of_rank(k: int, n: int) -> int:
    """Reference formula of the bin of rank ``k`` among ``n >= 2`` (used by tests)."""
    return max(1, -(-4 * (k - 1) // (n - 1)))


def _with_code(df: DataFrame) -> DataFrame:
    r, f, m = F.col("r"), F.col("f"), F.col("m")
    return df.withColumn("rfm_segment", score_code(r, f, m)).withColumn("rfm_score", score_sum(r, f, m))


def threshold_scores(rfm: DataFrame) -> DataFrame:
    """Scores from fixed cut-offs; works for any number of customers."""
    out = rfm.withColumn("r", threshold_r(F.col("recency"))) \
        .withColumn("f", threshold_f(F.col("frequency"))) \
        .withColumn("m", threshold_m(F.col("monetary")))
    return _with_code(out)


def clip_scores(scored: DataFrame) -> DataFrame:
    """Externally supplied scores clamped to 1..4 and truncated; NULL stays NULL."""
    out = scored.withColumn("r", clip_score(F.col("r"))) \
        .withColumn("f", clip_score(F.col("f"))) \
        .withColumn("m", clip_score(F.col("m")))
    return _with_code(out)


def _long_metrics(rfm: DataFrame, group_cols: list[str]) -> DataFrame:
    typed = rfm.select(*group_cols, "customer_id", *[F.col(m).cast("double").alias(m) for m in METRICS])
    return typed.unpivot(group_cols + ["customer_id"], METRICS, "metric", "value")


def _cut_table(spark, rfm: DataFrame, group_cols: list[str], sizes: dict, cuts: dict) -> DataFrame:
    fields = [rfm.schema[c] for c in group_cols] + [T.StructField("_n", T.LongType())]
    for m in METRICS:
        for b in (1, 2, 3):
            fields += [T.StructField(f"_{m}_v{b}", T.DoubleType()), T.StructField(f"_{m}_i{b}", rfm.schema["customer_id"].dataType)]
    rows = []
    for key, n in sizes.items():
        row = list(key) + [n]
        for m in METRICS:
            for b in (1, 2, 3):
                v, i = cuts.get((key + (m,), b), (None, None))
                row += [v, i]
        rows.append(tuple(row))
    return spark.createDataFrame(rows, T.StructType(fields))


def _bin(metric: str) -> Column:
    v, i = F.col(metric).cast("double"), F.col("customer_id")
    above = [((v > F.col(f"_{metric}_v{b}")) | ((v == F.col(f"_{metric}_v{b}")) & (i > F.col(f"_{metric}_i{b}"))))
             .cast("int") for b in (1, 2, 3)]
    return F.lit(1) + above[0] + above[1] + above[2]


def _apply_cuts(rfm: DataFrame, cut_table: DataFrame, group_cols: list[str]) -> DataFrame:
    if group_cols:
        joined = rfm.join(F.broadcast(cut_table), on=group_cols, how="inner")
    else:
        # One group: its single row of cut keys becomes literals, a plain projection.
        row = cut_table.first()
        joined = rfm.select("*", *[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in cut_table.schema.fields])
    single = F.col("_n") == 1
    out = joined.select(
        *group_cols, *[c for c in rfm.columns if c not in group_cols],
        F.when(single, threshold_r(F.col("recency"))).otherwise(5 - _bin("recency")).cast("int").alias("r"),
        F.when(single, threshold_f(F.col("frequency"))).otherwise(_bin("frequency")).cast("int").alias("f"),
        F.when(single, threshold_m(F.col("monetary"))).otherwise(_bin("monetary")).cast("int").alias("m"),
    )
    return _with_code(out)


def quartile_scores(rfm: DataFrame, group_cols: list[str] | None = None, band_limit: int = BAND_LIMIT
                    ) -> DataFrame:
    """Exact rank-quartile scores, separately within each group of ``group_cols`` (e.g. a snapshot date).

    A group with one customer is scored with the fixed cut-offs. Customer ids must be unique per group.
    """
    group_cols = list(group_cols or [])
    spark = rfm.sparkSession
    sizes = group_sizes(rfm, group_cols)
    targets = []
    for key, n in sizes.items():
        if n >= 2:
            for m in METRICS:
                for b, k in zip((1, 2, 3), boundary_ranks(n)):
                    targets.append((key + (m,), b, k))
    long = _long_metrics(rfm, group_cols)
    long_sizes = {key + (m,): n for key, n in sizes.items() for m in METRICS}
    cuts = rank_cut_keys(long, group_cols + ["metric"], "value", "customer_id", targets, band_limit=band_limit,
                         sizes=long_sizes)
    return _apply_cuts(rfm, _cut_table(spark, rfm, group_cols, sizes, cuts), group_cols)


def approx_quartile_scores(rfm: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Quartile scores from approximate cut keys, in three aggregations whatever the customer count.

    The value at each boundary rank comes from ``percentile_approx``; ties at that value are split by an
    approximate quantile of their customer ids, so a large tie is still cut near the right rank. A
    customer can only be scored differently from the exact method when its rank lies within about
    ``n / accuracy`` of a boundary. Customer ids must be numbers here.
    """
    spark = rfm.sparkSession
    n = rfm.count()
    sizes = {(): n}
    if n < 2:
        return _apply_cuts(rfm, _cut_table(spark, rfm, [], sizes, {}), [])
    ks = boundary_ranks(n)
    probs = [(k - 0.5) / n for k in ks]
    long = _long_metrics(rfm, [])
    approx = {r["metric"]: r["q"] for r in long.groupBy("metric").agg(
        F.percentile_approx("value", probs, accuracy).alias("q")).collect()}
    cand = spark.createDataFrame(
        [(m, b, float(approx[m][b - 1])) for m in METRICS for b in (1, 2, 3)],
        "metric string, _b int, _v double")
    counts = long.join(F.broadcast(cand), on="metric").groupBy("metric", "_b").agg(
        F.count_if(F.col("value") < F.col("_v")).alias("lt"),
        F.count_if(F.col("value") == F.col("_v")).alias("eq")).collect()
    local = {}
    for r in counts:
        k = ks[r["_b"] - 1]
        eq = max(1, r["eq"])
        local[(r["metric"], r["_b"])] = min(max(k - r["lt"], 1), eq) / eq
    ties = long.join(F.broadcast(cand), on="metric").filter(F.col("value") == F.col("_v"))
    frac = spark.createDataFrame([(m, b, p) for (m, b), p in local.items()], "metric string, _b int, _p double")
    id_rows = ties.join(F.broadcast(frac), on=["metric", "_b"]).groupBy("metric", "_b").agg(
        F.percentile_approx("customer_id", F.array(*[F.lit(i / 1000) for i in range(1001)]), accuracy)
        .alias("q"), F.first("_p").alias("p")).collect()
    cuts = {}
    for r in id_rows:
        q = r["q"]
        idx = min(len(q) - 1, int(r["p"] * 1000))  # rounded down: just above the position lies the next id
        cuts[((r["metric"],), r["_b"])] = (float(approx[r["metric"]][r["_b"] - 1]), int(q[idx]))
    return _apply_cuts(rfm, _cut_table(spark, rfm, [], sizes, cuts), [])
