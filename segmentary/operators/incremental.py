"""A per-customer RFM state table kept current by merging batches of new clean lines.

State per customer: latest purchase day, the set of distinct purchase days (bounded by the calendar, not
by the data volume) and the exact money total. Merges commute, so late lines simply add.

A merge appends the new batches' totals per customer as one small folder, ``totals/<number>``, and rewrites no
other customer. It counts once ``ledger/<number>``, the ids of all batches merged so far, is written: a merge
that crashed before is simply done again. After every ``fold_after`` merges the state is folded into
``folded/<number>``, so a reader combines one full table with few small ones. Folders below the newest number
in ``folded`` are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import money_double

STATE_SCHEMA = "customer_id long, last_date date, days array<date>, amount decimal(38,7)"


def finished_folders(spark: SparkSession, parent: str) -> list[str]:
    """Names of the folders below ``parent`` whose write has succeeded, in order."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{parent}/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(status.getPath().getParent().getName() for status in found or [])


def batch_totals(lines: DataFrame) -> DataFrame:
    """Latest day, distinct days and money total of each customer in each batch.

    Lines are summed per day first, so that few rows are left when days are put into arrays.
    """
    daily = lines.groupBy("batch_id", "customer_id", "order_date").agg(F.sum("amount").alias("amount"))
    return daily.groupBy("batch_id", "customer_id").agg(
        F.max("order_date").alias("last_date"), F.collect_list("order_date").alias("days"),
        F.sum("amount").cast("decimal(38,7)").alias("amount"))


class RfmState:
    """RFM state under ``root`` (a folder on shared storage), with one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, fold_after: int = 20):
        self.spark, self.root, self.fold_after = spark, root.rstrip("/"), fold_after
        self.merges = int(max(finished_folders(spark, f"{self.root}/ledger"), default=0))
        folds = [int(name) for name in finished_folders(spark, f"{self.root}/folded")]
        self.folded = max(folds, default=0)
        self.merged = {r["batch_id"] for r in spark.read.parquet(self._path("ledger", self.merges)).collect()} \
            if self.merges else set()

    def _path(self, kind: str, number: int) -> str:
        return f"{self.root}/{kind}/{number:09d}"

    def merge(self, lines: DataFrame) -> int:
        """Merge clean lines (``batch_id, customer_id, order_date, amount``); returns the number of new batches.

        Lines of batches merged before are skipped. Each batch keeps totals of its own, so a call may bring one
        new day or catch up on many.
        """
        number = self.merges + 1
        new = lines.filter(F.col("customer_id").isNotNull() & ~F.col("batch_id").isin(sorted(self.merged)))
        batch_totals(new).write.mode("overwrite").parquet(self._path("totals", number))
        ids = {r["batch_id"] for r in
               self.spark.read.parquet(self._path("totals", number)).select("batch_id").distinct().collect()}
        if not ids:
            return 0
        ledger = self.spark.createDataFrame([(i,) for i in sorted(self.merged | ids)], "batch_id string")
        ledger.coalesce(1).write.mode("overwrite").parquet(self._path("ledger", number))
        self.merges, self.merged = number, self.merged | ids
        if number - self.folded >= self.fold_after:
            self.state().write.mode("overwrite").parquet(self._path("folded", number))
            self.folded = number
        return len(ids)

    def state(self) -> DataFrame:
        """One row per customer after all merged batches."""
        parts = [self._path("totals", n) for n in range(self.folded + 1, self.merges + 1)]
        if self.folded:
            parts.append(self._path("folded", self.folded))
        if not parts:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(*parts).groupBy("customer_id").agg(
            F.max("last_date").alias("last_date"), F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
            F.sum("amount").cast("decimal(38,7)").alias("amount"))

    def read(self) -> DataFrame:
        """``customer_id, last_date, frequency, monetary`` (monetary rounded half to even when read)."""
        return self.state().select("customer_id", "last_date", F.size("days").cast("bigint").alias("frequency"),
                                   money_double("amount").alias("monetary"))
