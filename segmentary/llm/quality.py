"""Quality rules on texts, and verdicts on the hosts that the texts come from.

A text fails when it is very short or mostly repeats itself. A host's failure rate is shrunk towards the
rate of all hosts, by a beta distribution fitted to the hosts, so that a host with few texts isn't judged
by chance. All texts of a host with a high rate are rejected, since its other texts are rarely better.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import let, read, stored

SPACES, SYMBOLS = " \t\n\x0b\f\r", "#*$%&|<>"


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _words(text: Column) -> Column:
    return F.filter(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text, each word counted once."""
    def of_windows(hashes: Column) -> Column:
        def of_sorted(windows: Column) -> Column:
            again = F.filter(windows, lambda w, i: (w["hash"] == F.get(windows, i - 1)["hash"]) | (w["hash"] == F.get(windows, i + 1)["hash"]))
            return F.size(F.array_distinct(F.flatten(F.transform(again, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))))

        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        # Most texts repeat no window, and need no sorting.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(placed, lambda w: F.when(F.size(w) > 0, of_sorted(w)).otherwise(0)))

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return let(windows, of_windows)


def text_measures(text: Column) -> Column:
    """A struct with the measures that the rules use; a null text has no words.

    ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, SPACES) != "")
    return let(_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(_without(text, SPACES)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words")))


def host_rates(texts: DataFrame) -> DataFrame:
    """``host`` and its shrunken failure ``rate``, from rows of ``host`` and ``failed``.

    The beta distribution has the mean failure rate of all texts and the spread of the hosts' rates beyond
    what chance gives. Without such a spread every host gets nearly the mean.
    """
    hosts = stored(texts.groupBy("host").agg(F.count("*").alias("n"), F.count_if("failed").alias("failures")), "hosts")
    n, failures, count = hosts.agg(F.sum("n"), F.sum("failures"), F.count("*")).first()
    mean = (failures or 0) / n if n else 0.0
    spread = hosts.agg(F.sum(F.col("n") * F.pow(F.col("failures") / F.col("n") - mean, 2))).first()[0] or 0.0
    chance = mean * (1 - mean) * max(count - 1, 0)
    beyond = max(spread - chance, 0.0) / n if n else 0.0
    weight = min(mean * (1 - mean) / beyond - 1, 1e6) if beyond > 0 else 1e6
    weight = max(weight, 1.0)
    return hosts.select("host", ((F.col("failures") + mean * weight) / (F.col("n") + weight)).alias("rate"))


def judge_quality(docs: DataFrame, min_words: int = 50, most_repeated: int = 50, most_failures: float = 0.5,
                  text: str = "text", host: str = "source", key: str = "doc_id") -> DataFrame:
    """``key``, the measures, ``base_failed``, ``host_rate`` and ``kept`` for every row of ``docs``.

    A text fails with fewer than ``min_words`` words, or with over ``most_repeated`` percent of its words in repeated
    windows. Texts that fail aren't kept, nor are those of hosts whose shrunken failure rate is above
    ``most_failures``. Rows without a host are judged together as one host.
    """
    measured = docs.select(F.col(key).alias("key"), F.col(host).alias("host"), text_measures(F.col(text)).alias("m")).select("key", "host", "m.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = stored(measured.withColumn("failed", failed), "measures")
    rates = host_rates(measured).withColumnRenamed("host", "of")
    return measured.join(rates, F.col("host").eqNullSafe(F.col("of"))).select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.col("failed").alias("base_failed"), F.col("rate").alias("host_rate"), (~F.col("failed") & (F.col("rate") <= most_failures)).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document; its source is its host."""
    return judge_quality(read(spark, data_dir, "documents"))
