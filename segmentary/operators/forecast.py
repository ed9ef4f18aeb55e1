"""How likely customers are to buy again, learned from what earlier customers did next."""

from __future__ import annotations

import calendar
import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored, work_path
from .cleaning import as_date

#: Purchase days are counted over this many last days each.
RECENT = (30, 90, 180, 365)
FEATURES = ["recency", "frequency", "tenure", "gap", "overdue", *[f"last_{n}" for n in RECENT]]


@dataclass
class ReturnForecast:
    customers: DataFrame                     # customer_id, return_probability
    quality: DataFrame | None                # figures on the latest period, from a model that hasn't seen it
    model: LogisticRegressionModel | None    # None if no customer is old enough to learn from


def purchase_days(clean: DataFrame) -> DataFrame:
    """Each customer's purchase days in ascending order; the calendar bounds their number."""
    return clean.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(F.array_sort(F.collect_set("order_date")).alias("days"))


def months_before(day: dt.date, months: int) -> dt.date:
    """The same day ``months`` earlier; the last day of a month leads to the last day of a month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, last if day.day == calendar.monthrange(day.year, day.month)[1] else min(day.day, last))


def days_between(days: str, after: Column, upto: Column) -> Column:
    return F.size(F.filter(days, lambda day: (day > after) & (day <= upto)))


def rhythm_features(days: DataFrame, as_of: dt.date) -> DataFrame:
    """What was known on ``as_of`` about the rhythm of each customer who had bought by then, on a log scale.

    ``gap`` is the mean number of days between purchase days, ``overdue`` the current silence in such gaps.
    """
    end = F.lit(as_of)
    known = days.withColumn("seen", F.filter("days", lambda day: day <= end)).filter(F.size("seen") > 0)
    measured = known.select(
        "customer_id", "days", "seen", F.datediff(end, F.element_at("seen", -1)).alias("recency"), F.size("seen").alias("frequency"),
        F.datediff(end, F.get("seen", F.lit(0))).alias("tenure"))
    # One purchase day has no gap; the customer's next purchase is taken to be a year away.
    gap = F.when(F.col("frequency") > 1, (F.col("tenure") - F.col("recency")) / (F.col("frequency") - 1)).otherwise(365.0)
    counts = {f"last_{n}": days_between("seen", F.date_sub(end, n), end) for n in RECENT}
    measured = measured.withColumn("gap", gap).withColumn("overdue", F.col("recency") / F.col("gap")).withColumns(counts)
    logs = measured.select("customer_id", "days", "recency", *[F.log1p(c).alias(f"_{c}") for c in FEATURES])
    return VectorAssembler(inputCols=[f"_{c}" for c in FEATURES], outputCol="features").transform(logs).select(
        "customer_id", "days", "recency", "features")


def fit_returns(examples: DataFrame) -> LogisticRegressionModel:
    """The model as read back from the shared folder.

    A model fresh from its fit holds on to the session, which tasks can't take along once the session has observed a query.
    """
    path = work_path(examples.sparkSession, "models", f"returns-{uuid.uuid4().hex[:12]}")
    LogisticRegression(labelCol="returned", regParam=1e-4).fit(examples).save(path)
    return LogisticRegressionModel.load(path)


def predict_return(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``return_probability``; for any customers with ``rhythm_features``."""
    return model.transform(rows).withColumn("return_probability", vector_to_array("probability")[1]).drop(
        "rawPrediction", "probability", "prediction")


def _quality(scored: DataFrame) -> DataFrame:
    """AUC and mean squared error of the forecast beside those of recency alone and of the overall share."""
    auc = lambda rows: BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="returned", numBins=0).evaluate(rows)
    by_model = auc(scored.withColumn("score", F.col("return_probability")))
    by_recency = auc(scored.withColumn("score", -F.col("recency").cast("double")))
    error = F.avg(F.pow(F.col("return_probability") - F.col("returned"), 2))
    return scored.agg(F.count("*").alias("customers"), F.avg("returned").alias("returning_share"), F.lit(by_model).alias("auc"),
                      F.lit(by_recency).alias("recency_auc"), error.alias("squared_error"), F.var_pop("returned").alias("share_squared_error"))


def forecast_returns(clean: DataFrame, as_of, months: int = 3, periods: int = 4) -> ReturnForecast:
    """How likely each customer is to buy again in the ``months`` after ``as_of``.

    A logistic regression learns from the last ``periods`` stretches of that length before ``as_of``: what was known about
    each customer at the start, and whether the customer came back. Its quality is measured on the latest stretch with a
    model fitted to the earlier ones. ``clean`` may hold later lines; they are ignored. With nothing to learn from,
    every customer gets 0.5.
    """
    as_of = as_date(as_of)
    days = stored(purchase_days(clean.filter(F.col("order_date") <= F.lit(as_of))), "purchase-days")
    starts, examples = [months_before(as_of, n * months) for n in range(periods + 1)], None
    for number, (end, start) in enumerate(zip(starts, starts[1:])):
        came_back = (days_between("days", F.lit(start), F.lit(end)) > 0).cast("double")
        rows = rhythm_features(days, start).select("recency", "features", came_back.alias("returned"), F.lit(number).alias("period"))
        examples = rows if examples is None else examples.unionByName(rows)
    examples = stored(examples, "return-examples")
    current, earlier, latest = rhythm_features(days, as_of), examples.filter("period > 0"), examples.filter("period = 0")
    if examples.isEmpty():
        return ReturnForecast(current.select("customer_id", F.lit(0.5).alias("return_probability")), None, None)
    quality = None if earlier.isEmpty() else _quality(predict_return(fit_returns(earlier), latest))
    model = fit_returns(examples)
    return ReturnForecast(predict_return(model, current).select("customer_id", "return_probability"), quality, model)
