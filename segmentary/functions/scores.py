"""Score expressions: fixed cut-offs, clamping and the three-digit code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed cut-offs of the threshold scoring: score 4, 3, 2; anything else scores 1.
# recency: < 30, < 60, < 90 days; frequency: > 10, >= 5, >= 1 days; monetary: > 1000, >= 500, >= 100.


def threshold_r(recency: Column) -> Column:
    return (F.when(recency < 30, 4).when(recency < 60, 3).when(recency < 90, 2).otherwise(1)).cast("int")


def threshold_f(frequency: Column) -> Column:
    return (F.when(frequency > 10, 4).when(frequency >= 5, 3).when(frequency >= 1, 2).otherwise(1)).cast("int")


def threshold_m(monetary: Column) -> Column:
    return (F.when(monetary > 1000, 4).when(monetary >= 500, 3).when(monetary >= 100, 2).otherwise(1)).cast("int")


def clip_score(score: Column) -> Column:
    """Clamp to 1..4 and truncate toward zero; NULL stays NULL (``least``/``greatest`` would skip it)."""
    return F.when(score.isNotNull(), F.least(F.lit(4.0), F.greatest(F.lit(1.0), score)).cast("int"))


def score_code(r: Column, f: Column, m: Column) -> Column:
    """Three-digit code such as '431'; NULL when any score is NULL."""
    return F.concat(r.cast("string"), f.cast("string"), m.cast("string"))


def score_sum(r: Column, f: Column, m: Column) -> Column:
    return (r + f + m).cast("int")
