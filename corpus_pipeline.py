"""From raw documents to shards of training text.

Each stage works on all documents that the stage before it kept. Between stages the documents are written
to the shared checkpoint folder and read again. The filters tell rows apart by their place in the Parquet files, so
every row is judged by itself, also if its ``doc_id`` is null or repeated; they need documents that were just read.
Without documents the result is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentary.llm import decontamination, mixing, sharding, simhash, toxicity
from segmentary.llm.common import held_out, read, stored

MOST_TOXIC, SHARDS = 0.7, 40


def _with_row(docs: DataFrame) -> DataFrame:
    """The documents with the place of each row, its file and its number there, in ``_row``."""
    return docs.select("*", F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("_row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are toxic with a probability of 0.7 or more."""
    rows = _with_row(docs)
    labels = read(spark, sf_dir, "labels").where(~held_out("doc_id", 3, 1)).select("doc_id", "toxic")
    known = rows.select("doc_id", "_row").join(labels, "doc_id")
    toxic = toxicity.score_toxicity(rows, known, key="_row").where(F.col("score") >= MOST_TOXIC)
    return rows.join(toxic.select("_row"), "_row", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id if any has one."""
    rows = _with_row(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("place")
    copies = simhash.near_duplicates(rows.select(order, "text"), shingle=4, max_distance=4, key="place").where("place._row <> component_id._row")
    return rows.join(copies.select("place._row"), "_row", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item, or a whole shorter item."""
    rows = _with_row(docs)
    leaks = decontamination.contamination(rows.select(F.col("_row").alias("doc_id"), "text"), read(spark, sf_dir, "benchmark")).where("n_hit > 0")
    return rows.join(leaks.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the mixed documents out to shards of nearly equal bytes."""
    return sharding.shard_documents(docs, SHARDS, carried=tuple(c for c in docs.columns if c != "doc_id"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
