"""Typed readers for the store's tables.

Readers return the canonical column names used throughout the library:

* purchases: ``customer_id, order_date_text, product_id, quantity, received_at, source_file``
* catalogue: ``product_id, product_name, product_price, product_category``

Parquet scans keep predicate pushdown and column pruning: only the columns a later step selects are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PURCHASE_COLUMNS = ["customer_id", "order_date_text", "product_id", "quantity", "received_at", "source_file"]
CATALOGUE_COLUMNS = ["product_id", "product_name", "product_price", "product_category"]

PURCHASES_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date_text", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.DecimalType(12, 3)),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

# Uploaded purchases, whose customer ids may be any text.
UPLOAD_SCHEMA = T.StructType([T.StructField("customer_id", T.StringType()), *PURCHASES_SCHEMA.fields[1:]])

CATALOGUE_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_price", T.DecimalType(14, 4)),
    T.StructField("product_category", T.StringType()),
])

MEMBER_SCORES_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("r", T.DoubleType()),
    T.StructField("f", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
])

SEGMENT_RULES_SCHEMA = T.StructType([
    T.StructField("rule_set", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("precedence", T.IntegerType()),
    T.StructField("r_low", T.DoubleType()),
    T.StructField("r_high", T.DoubleType()),
    T.StructField("fm_low", T.DoubleType()),
    T.StructField("fm_high", T.DoubleType()),
])

PLAYBOOK_SCHEMA = T.StructType([
    T.StructField("segment_label", T.StringType()),
    T.StructField("strategy", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("characteristics", T.StringType()),
    T.StructField("business_value", T.StringType()),
    T.StructField("actions", T.ArrayType(T.StringType())),
])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table exactly as it is, with its own column names."""
    return spark.read.parquet(table_path(data_dir, name))


def to_canonical(df: DataFrame, names: list[str], schema: T.StructType) -> DataFrame:
    """Name the first columns by position and cast them to the library's types; later columns keep theirs."""
    cols = df.columns
    if len(cols) < len(names):
        raise ValueError(f"expected at least {len(names)} columns, got {len(cols)}: {cols}")
    renamed = df.toDF(*(names + cols[len(names):]))
    return renamed.select(
        *[renamed[f.name].cast(f.dataType).alias(f.name) for f in schema.fields],
        *[renamed[c] for c in renamed.columns[len(names):] if c not in schema.fieldNames()],
    )


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchase lines, columns named by position."""
    return to_canonical(raw_table(spark, data_dir, "purchases"), PURCHASE_COLUMNS, PURCHASES_SCHEMA)


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product catalogue, columns named by position (name, price and category keep their raw text)."""
    return to_canonical(raw_table(spark, data_dir, "catalogue"), CATALOGUE_COLUMNS, CATALOGUE_SCHEMA)


def read_member_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers scored elsewhere: ``customer_id, r, f, m``."""
    return to_canonical(raw_table(spark, data_dir, "member_scores"), MEMBER_SCORES_SCHEMA.fieldNames(),
                        MEMBER_SCORES_SCHEMA)


def read_segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternative rule sets mapping scores to segment names."""
    return raw_table(spark, data_dir, "segment_rules").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in SEGMENT_RULES_SCHEMA.fields])


def read_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing recommendation per segment name."""
    return raw_table(spark, data_dir, "playbook").select(*PLAYBOOK_SCHEMA.fieldNames())
