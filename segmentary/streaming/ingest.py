"""Restart-safe loading of purchase upload files into a validated purchase-lines table.

The landing folder is read as a file stream, whose checkpoint remembers which files were taken, and written
through Spark's file sink, which commits each batch once. So a restart neither skips nor repeats a file.
Loaded and rejected lines are partitions of one table; counts per file are a query over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import AMOUNT_COLUMNS, FLAG_COLUMNS
from ..sources.tables import PURCHASES_SCHEMA
from .purchases import flagged

LOADED_COLUMNS = ["customer_id", "order_date", "product_id", "quantity", "product_name", "product_price",
                  "product_category", "amount", "received_at", "source_file"]


class PurchaseIngest:
    """Loads the new files of ``landing`` into the table below ``table_dir``."""

    def __init__(self, spark: SparkSession, landing: str, table_dir: str, catalogue: DataFrame):
        self.spark, self.landing, self.catalogue = spark, landing, catalogue
        self.table, self.checkpoint = f"{table_dir.rstrip('/')}/lines", f"{table_dir.rstrip('/')}/progress"

    def run(self, files_per_batch: int = 10_000) -> None:
        """Load every file that has landed since the last run, in any subfolder, oldest first."""
        files = (self.spark.readStream.schema(PURCHASES_SCHEMA).option("recursiveFileLookup", "true")
                 .option("maxFilesPerTrigger", files_per_batch).parquet(self.landing))
        # The path comes percent-encoded; its plus signs are literal.
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        lines = flagged(files.withColumn("landed_file", path), self.catalogue, extra=("landed_file",))
        query = (lines.withColumnRenamed("clean", "loaded").writeStream.format("parquet").partitionBy("loaded")
                 .option("path", self.table).option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def all_lines(self) -> DataFrame:
        """Loaded and rejected lines with their flags and ``landed_file``."""
        return self.spark.read.parquet(self.table).withColumn("loaded", F.col("loaded").cast("boolean"))

    def lines(self) -> DataFrame:
        """The loaded purchase lines."""
        return self.all_lines().filter("loaded").select(*LOADED_COLUMNS)

    def quarantine(self) -> DataFrame:
        """The rejected lines with their reasons."""
        return self.all_lines().filter("NOT loaded").select(*AMOUNT_COLUMNS, *FLAG_COLUMNS)

    def file_counts(self) -> DataFrame:
        """Loaded and rejected lines per landed file: ``landed_file, loaded, rejected``. Empty files have no row."""
        return self.all_lines().groupBy("landed_file").agg(
            F.count_if("loaded").alias("loaded"), F.count_if(~F.col("loaded")).alias("rejected"))
