"""Helpers shared by the corpus operators: reading, cutting lineage, bounded text batches, numbering."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_path

#: Text bytes that a task turns into NumPy arrays at a time.
SLICE_BYTES = 4 << 20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    This cuts the lineage, so that a lost executor costs a re-read and not a recomputation, and gives the
    optimizer the table's true size.
    """
    path = work_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that takes no part in fitting."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def text_slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about ``most`` text bytes; a longer text gets a slice of its own."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, end to end, and where each row starts; a null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def hash_part(rows: int, *columns: str) -> Column:
    """A hash bucket of the given columns, in as many buckets as keep each below about 100,000 of ``rows``."""
    return F.pmod(F.xxhash64(*columns), F.lit(rows // 100_000 + 1))


def with_row_number(df: DataFrame, name: str, within: list[str], parts: list[str], order: list[Column]) -> DataFrame:
    """Number rows 0, 1, 2 ... without gaps inside each ``within`` group, ordered by ``parts``, then ``order``.

    A group may hold any share of the table: its rows are sorted part by part, in parallel, and each part
    starts where the parts before it end. Only the table of part sizes is summed up group by group. The
    key columns must not be null: plain equality lets the join reuse the partitioning of the sorted rows.
    """
    keys = within + parts
    sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    before = Window.partitionBy(*within).orderBy(*parts).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*[F.col(k).alias(f"_{k}") for k in keys],
                          F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    same = [F.col(k) == F.col(f"_{k}") for k in keys]
    return (df.withColumn("_inside", inside).join(starts, same)
            .withColumn(name, F.col("_start") + F.col("_inside"))
            .drop("_inside", "_start", *[f"_{k}" for k in keys]))
