"""Session helpers: sensible defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "segmentary", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the library: UTC time, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_PRIVATE_DIRS: dict[int, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage and is always honoured. Only when it is unset (a
    local session, tests) is a private folder created, once per Spark context, and registered as the
    context's checkpoint folder; the setting itself is never changed.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        key = id(sc._jsc)
        if key not in _PRIVATE_DIRS:
            _PRIVATE_DIRS[key] = tempfile.mkdtemp(prefix="segmentary-ckpt-")
        configured = _PRIVATE_DIRS[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder, for intermediate tables that must survive executor loss."""
    return os.path.join(checkpoint_dir(spark), *parts)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table below the shared checkpoint folder and read it back, which cuts its lineage."""
    path = work_path(df.sparkSession, "tables", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
