"""Clustering features: log transform and robust scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ranking import BAND_LIMIT, interpolated_quantiles

FEATURES = ["recency_log", "frequency", "monetary_log"]
SCALED = ["recency_log_scaled", "frequency_scaled", "monetary_log_scaled"]


def log_features(rfm: DataFrame) -> DataFrame:
    """``ln(1 + recency)``, frequency as DOUBLE (not logged) and ``ln(1 + monetary)``."""
    return rfm.select("customer_id",
                      F.log1p(F.col("recency").cast("double")).alias("recency_log"),
                      F.col("frequency").cast("double").alias("frequency"),
                      F.log1p(F.col("monetary").cast("double")).alias("monetary_log"))


def fit_robust_scaler(features: DataFrame, approx: bool = False, accuracy: int = 10_000,
                      band_limit: int = BAND_LIMIT) -> DataFrame:
    """Fitted ``feature, q1, median, q3, iqr`` (IQR of 0 replaced by 1), one row per feature.

    Exact quartiles interpolate linearly at position ``p (n - 1)``; ``approx=True`` takes actual values
    from ``percentile_approx`` instead, for customer counts too large for exact quantiles.
    """
    spark = features.sparkSession
    long = features.select(*FEATURES).unpivot([], FEATURES, "feature", "value").filter(F.col("value").isNotNull())
    if approx:
        q = long.groupBy("feature").agg(F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"))
        fitted = q.select("feature", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                          F.col("q")[2].alias("q3"))
        rows = [(r["feature"], float(r["q1"]), float(r["median"]), float(r["q3"])) for r in fitted.collect()]
    else:
        quant = interpolated_quantiles(long, ["feature"], "value", [0.25, 0.5, 0.75], band_limit=band_limit)
        rows = [(f, q[0.25], q[0.5], q[0.75]) for (f,), q in quant.items()]
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("q1", T.DoubleType()),
                           T.StructField("median", T.DoubleType()), T.StructField("q3", T.DoubleType()),
                           T.StructField("iqr", T.DoubleType())])
    order = {f: i for i, f in enumerate(FEATURES)}
    out = []
    for f, q1, med, q3 in sorted(rows, key=lambda r: order[r[0]]):
        iqr = q3 - q1
        out.append((f, q1, med, q3, iqr if iqr != 0 else 1.0))
    return spark.createDataFrame(out, schema)


def apply_robust_scaler(features: DataFrame, scaler: DataFrame) -> DataFrame:
    """``(x - median) / iqr`` for each feature, using a fitted scaler table (three rows, broadcast)."""
    params = {r["feature"]: (r["median"], r["iqr"]) for r in scaler.collect()}
    if not params:
        return features.select("customer_id", *[F.lit(None).cast("double").alias(s) for s in SCALED])
    return features.select("customer_id", *[
        ((F.col(f) - F.lit(params[f][0])) / F.lit(params[f][1])).alias(s) for f, s in zip(FEATURES, SCALED)])


def robust_scale(features: DataFrame, approx: bool = False) -> tuple[DataFrame, DataFrame]:
    """Scaled features and the fitted scaler table."""
    scaler = fit_robust_scaler(features, approx=approx)
    return apply_robust_scaler(features, scaler), scaler
