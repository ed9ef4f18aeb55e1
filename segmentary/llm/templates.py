"""Drop lines that follow a template found in many documents, such as notices and log lines.

A tree of fixed depth sorts lines by their number of tokens and their first tokens; numbers are fields from the
start. Within a leaf, lines that have a stretch of tokens in common are compared with one line among them, the
stretch's leader. Those that agree with it in most places share its template, and the places where they differ are
fields. So a leaf has as many templates as it has groups of similar lines. Any other line is a template of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import let, read, stored

FIELD = "*"
#: From this many tokens on, two similar lines are enough for a template; fewer tokens may agree by chance.
LONG = 10
#: A line of fewer tokens is long as well from this many characters on; some scripts have no spaces.
LONG_CHARS = 60
#: Lengths of the stretches that lines are compared by, in parts of a line. Longer ones bring fewer unrelated lines together.
SPANS = (1, 2, 4)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _tokens(line: Column) -> Column:
    """The line's tokens, joined by single spaces, with a field for each run of digits.

    A line without letters, such as a row of numbers, has nothing that a template could hold on to, and keeps its digits.
    Lines that need no change, most of them, only pay for the test.
    """
    spaced = F.trim(F.when(line.rlike(r"[\t\x0B\f\r]|  "), F.regexp_replace(line, r"[ \t\x0B\f\r]+", " ")).otherwise(line))
    return F.when(line.rlike("[0-9]") & line.rlike(r"\p{L}"), F.regexp_replace(spaced, "[0-9]+", FIELD)).otherwise(spaced)


def parse_lines(docs: DataFrame, depth: int, text: str, key: str) -> DataFrame:
    """Each document's distinct lines that have a token: ``key``, ``line`` (a hash), ``tokens``, tree ``leaf`` and whether it is ``long``."""
    lines = docs.select(F.col(key).alias("key"), F.explode(F.array_distinct(_lines(F.col(text)))).alias("line"))
    parsed = lines.select("key", F.xxhash64("line").alias("line"), _tokens(F.col("line")).alias("tokens")).where("tokens <> ''")
    count = F.length("tokens") - F.length(F.replace("tokens", F.lit(" "), F.lit("")))
    return parsed.withColumn("leaf", F.xxhash64(count, F.substring_index("tokens", " ", depth))).withColumn(
        "own", F.xxhash64("tokens")).withColumn("long", (count + 1 >= LONG) | (F.length("tokens") >= LONG_CHARS))


def _stretches(tokens: Column, depth: int, similarity: float) -> Column:
    """Hashes of stretches of a line's tokens after the first ``depth``, which all lines of a leaf share.

    The line is cut into one part more than places may differ, so similar lines have at least one part in common.
    With fewer places than that, all lines of the leaf are similar and share the empty stretch.
    """
    def hashes(tokens: Column) -> Column:
        rest, differ = F.size(tokens) - depth, F.floor((1 - similarity) * F.size(tokens) + 1e-9).cast("int")
        start = lambda part: (depth + F.floor(part * rest / (differ + 1))).cast("int")
        spans = [F.transform(F.filter(F.sequence(F.lit(0), differ), lambda part, span=span: part + span <= differ + 1), lambda part, span=span: F.xxhash64(
            part, F.lit(span), F.slice(tokens, start(part) + 1, start(part + span) - start(part)))) for span in SPANS]
        return F.when(rest > differ, F.concat(*spans)).when(rest > 0, F.array(F.lit(0).cast("long")))

    return let(F.split(tokens, " "), hashes)


def _similar(tokens: Column, others: Column, similarity: float) -> Column:
    """Whether two lines of equally many tokens agree in enough places; places where both have a mere number don't count."""
    same = F.zip_with(F.split(tokens, " "), F.split(others, " "), lambda a, b: F.when((a != b) | (a != FIELD), a == b))
    return let(same, lambda found: F.size(F.filter(found, lambda x: x)) >= similarity * F.size(F.filter(found, lambda x: x.isNotNull())))


def leaf_templates(lines: DataFrame, depth: int, similarity: float) -> DataFrame:
    """``own`` and ``template`` of the lines that share a template with other lines of their leaf.

    A line joins the leader that most lines are similar to, among those that it is similar to itself.
    """
    lines = lines.where(F.col("tokens").rlike(r"\p{L}"))
    several = stored(lines.groupBy("leaf").agg(F.min("own").alias("a"), F.max("own").alias("b")).where("a <> b").select("leaf"), "several")
    # Grouped by line, not by leaf, so that Spark may split a leaf that holds a line found everywhere.
    # The leaves grow with the corpus, so they are merged at every size and never sent to all executors.
    texts = stored(lines.join(several.hint("merge"), "leaf").groupBy("own").agg(F.first("leaf").alias("leaf"), F.first("tokens").alias("tokens")), "leaves")
    stretches = texts.select("leaf", "own", F.explode(_stretches(F.col("tokens"), depth, similarity)).alias("stretch"))
    leaders = stretches.groupBy("leaf", "stretch").agg(F.min("own").alias("leader"), F.max("own").alias("last")).where("leader <> last")
    pairs = stretches.join(leaders, ["leaf", "stretch"]).where("own <> leader").select("own", "leader").distinct()
    tokens = texts.select("own", "tokens")
    led = pairs.join(tokens, "own").join(tokens.select(F.col("own").alias("leader"), F.col("tokens").alias("others")), "leader")
    led = stored(led.where(_similar(F.col("tokens"), F.col("others"), similarity)).select(
        "own", "leader", (F.size(F.split("tokens", " ")) >= LONG).alias("long")), "led")
    sizes = led.groupBy("leader").agg((F.count("*") + 1).alias("n"), F.first("long").alias("long")).where("long or n > 2").select("leader", "n")
    joined = led.select("own", "leader").join(sizes, "leader").unionByName(sizes.withColumn("own", F.col("leader")))
    return joined.groupBy("own").agg(F.max_by("leader", F.struct("n", "leader")).alias("template"))


def drop_recurring_lines(docs: DataFrame, depth: int = 3, similarity: float = 0.7, min_documents: int = 2, min_short: int = 10,
                         text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, the remaining ``text`` and ``n_dropped`` lines for every row of ``docs``.

    A template is recurring if lines of at least ``min_documents`` documents follow it, or of ``min_short`` if its lines have
    fewer than ten words: short lines, such as a closing brace or a word of thanks, also meet by chance. Its lines stay in the
    document with the smallest key and are dropped from all others. Blank lines stay. A null text stays null. Rows
    with a null key are left as they are; rows that share a key count as one document.
    """
    lines = stored(parse_lines(docs.where(F.col(key).isNotNull()), depth, text, key), "lines", compression="zstd")
    shared = leaf_templates(lines, depth, similarity)
    named = lines.select("key", "line", "own", "long").join(shared, "own", "left").select("key", "line", "long", F.coalesce("template", "own").alias("template"))
    named = stored(named, "templates")
    found = named.groupBy("template", "key").agg(F.max("long").alias("long")).groupBy("template").agg(
        F.count("*").alias("n"), F.max("long").alias("long"), F.min("key").alias("first"))
    recurring = found.where(F.col("n") >= F.when(F.col("long"), min_documents).otherwise(min_short)).select("template", "first")
    dropped = (named.join(recurring, "template").where("key <> first")
               .groupBy("key").agg(F.collect_set("line").alias("dropped")))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(dropped, "key", "left")
    left = F.filter(_lines(F.col("text")), lambda line: ~F.array_contains("dropped", F.xxhash64(line)))
    return (rows.withColumn("left", F.when(F.col("dropped").isNotNull(), left))
            .select(F.col("key").alias(key), F.when(F.col("left").isNull(), F.col("text")).otherwise(F.array_join("left", "\n")).alias("text"),
                    F.coalesce(F.size(_lines(F.col("text"))) - F.size("left"), F.lit(0)).cast("long").alias("n_dropped")))


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs in other documents."""
    return drop_recurring_lines(read(spark, data_dir, "documents"))
