"""Mix sources to target weights by systematic sampling.

Each source gets a target number of words. Its documents are lined up by size, each with the same expected
number of copies, and the expected copies are summed along the line from one random offset. A document is
emitted once for every whole number that the sum passes in it. Neighbours in the line have similar sizes,
so the words taken stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read, stored, with_row_number

WEIGHTS = (3, 1, 2)
#: Rows of one source and size that are lined up by one task. Only larger groups are split, so that there are few parts to sum up.
CROWD = 100_000


def count_words(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, have the ``weights`` in turn and divide ``share`` times the sum of
    sizes by weight. No target exceeds ``most`` times its source's size; what is left over is divided among the other
    sources by weight, until no target is above. This works on one row per source.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.lit(list(weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1).cast("double")
    limited = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    # Sources reach their limit in the order of limit / weight. The common level (words per unit of weight) is the
    # highest of those found by taking the first 0, 1, 2 ... of them as full.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = F.max("level").over(Window.partitionBy())
    return (limited.withColumn("level", (total - full) / rest)
            .select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target")))


def sample_copies(docs: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                  seed: int = 0, source: str = "source", key: str = "doc_id") -> DataFrame:
    """Decide how many copies of each row the mix takes.

    Returns ``row`` (all columns of ``docs``), ``size``, ``source_size``, ``target`` and ``copies``. Rows without a source form a
    source of their own. Each row of a source is expected target / source_size times and gets that number
    rounded down or up. A source without any words gets no copies. The result depends only on the rows and ``seed``.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), size.cast("long").alias("size"), F.col(key).alias("key"))
    sizes = stored(rows.groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    sums = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sums, weights, share, most).withColumnRenamed("source", "of")
    lined = with_row_number(_with_parts(rows, sizes), "place", ["line"], ["size", "part"], [F.col("high"), F.xxhash64("key"), F.col("key")])
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(expected * (F.col("place") + 1) + offset) - F.floor(expected * F.col("place") + offset)
    return lined.join(targets, F.col("source").eqNullSafe(F.col("of"))).select("row", "size", "source_size", "target", copies.alias("copies"))


def _with_parts(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add the name of a row's ``line``, ``high`` (half a hash of its key) and its ``part`` of the rows of one source and size.

    Parts are ranges of the hash, so the order of rows doesn't depend on their number.
    """
    line = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("line")  # no source is a name of its own
    crowds = sizes.where(F.col("n") > CROWD).select(line, "size", F.ceil(F.col("n") / CROWD).alias("parts"))
    placed = rows.select("*", line, F.shiftrightunsigned(F.xxhash64("key"), 32).alias("high")).join(crowds, ["line", "size"], "left")
    return placed.withColumn("part", F.coalesce(F.shiftright(F.col("high") * F.col("parts"), 32), F.lit(0))).drop("parts")


def mix(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as many times as it is taken, with unchanged columns."""
    taken = sample_copies(docs, count_words(text), **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", count_words("text").alias("words"))
    return sample_copies(stored(docs, "words"), F.col("words")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
