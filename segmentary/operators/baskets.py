"""Products that are bought together on one receipt, and products that a customer buys again and again."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored


def baskets(clean: DataFrame) -> DataFrame:
    """``items``, the distinct products of each receipt of a known customer.

    The lines carry no receipt number: those of one customer, day and upload file that arrived in the same second are a receipt.
    """
    second = F.date_trunc("second", "received_at")
    return clean.filter("customer_id IS NOT NULL AND product_id IS NOT NULL").groupBy(
        "customer_id", "order_date", "source_file", second.alias("second")).agg(F.collect_set("product_id").alias("items")).select("items")


def _name(items: Column) -> Column:
    return F.array_join(F.array_sort(items).cast("array<string>"), "+")


def _narrowed(receipts: DataFrame, frequent: list, needed: int) -> DataFrame:
    """Receipts with two or more products that are in frequent pairs, and only these products.

    All pairs of a frequent set are frequent, so every such set keeps all its receipts. Most receipts don't matter for any set.
    """
    def cut(products: list) -> DataFrame:
        return receipts.select(F.filter("items", lambda item: item.isin(products)).alias("items")).filter(F.size("items") > 1)

    pairs = cut(frequent).select("items", F.explode("items").alias("a")).select(
        "a", F.explode(F.filter("items", lambda item: item > F.col("a"))).alias("b")).groupBy("a", "b").count().filter(F.col("count") >= needed)
    return cut([r["item"] for r in pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct().collect()])


def basket_rules(receipts: DataFrame, min_support: str = "0.001", min_confidence: str = "0.1") -> DataFrame:
    """Rules "who buys the antecedent also buys the consequent", from sets of two or more products of any size.

    A set counts if at least ``min_support`` of all receipts contain it, a rule if at least ``min_confidence`` of the
    receipts with its antecedent contain its consequent as well. Both limits are decimal texts, compared exactly.
    Returns ``antecedent`` (ids in ascending order, joined by ``+``), ``consequent``, ``baskets``, ``confidence`` and ``lift``.
    """
    receipts = stored(receipts, "baskets")
    total = receipts.count()
    support, confidence = Fraction(min_support), Fraction(min_confidence)
    needed = max(1, math.ceil(support * total))
    alone = stored(receipts.select(F.explode("items").alias("consequent")).groupBy("consequent").agg(
        F.count("*").alias("_alone")).filter(F.col("_alone") >= needed), "frequent-products")
    narrowed = stored(_narrowed(receipts, [r["consequent"] for r in alone.collect()], needed), "narrowed-baskets")
    # Half a receipt less than needed, so that no rounding in the product with their number can raise the limit.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (needed - 0.5) / max(narrowed.count(), 1))).fit(narrowed)
    sets = model.freqItemsets.filter((F.size("items") > 1) & (F.col("freq") >= needed)).select("items", F.col("freq").alias("baskets"))
    found = stored(sets.unionByName(alone.select(F.array("consequent").alias("items"), F.col("_alone").alias("baskets"))).select(
        "items", _name(F.col("items")).alias("name"), "baskets"), "frequent-sets")
    rules = found.filter(F.size("items") > 1).select("items", "baskets", F.explode("items").alias("consequent")).select(
        _name(F.array_remove("items", F.col("consequent"))).alias("antecedent"), "consequent", "baskets")
    # Every part of a frequent set is frequent, so both joins find all their rows.
    before = found.select(F.col("name").alias("antecedent"), F.col("baskets").alias("_before"))
    share = F.col("baskets") / F.col("_before")
    return (rules.join(before, "antecedent").join(alone, "consequent")
            .filter(F.col("baskets") * confidence.denominator >= F.col("_before") * confidence.numerator)
            .select("antecedent", "consequent", "baskets", share.alias("confidence"), (share / (F.col("_alone") / F.lit(total))).alias("lift")))


def repurchase_reminders(clean: DataFrame, min_days: int = 3) -> DataFrame:
    """When each customer will need a product again: the last purchase day plus the median gap between purchase days.

    One row per customer and product with at least ``min_days`` purchase days. A half day is rounded up. The days
    of one customer and product are at most those of the calendar, however many lines there are.
    """
    days = clean.filter("customer_id IS NOT NULL AND product_id IS NOT NULL").groupBy("customer_id", "product_id").agg(
        F.array_sort(F.collect_set("order_date")).alias("days")).filter(F.size("days") >= max(min_days, 2))
    gaps = F.array_sort(F.transform(F.slice("days", F.lit(2), F.size("days") - 1), lambda day, i: F.datediff(day, F.get("days", i))))
    middle = lambda extra: F.get("gaps", F.floor((F.size("gaps") - 1 + extra) / 2).cast("int"))
    usual = days.withColumn("gaps", gaps).select(
        "customer_id", "product_id", F.size("days").cast("bigint").alias("purchase_days"), F.element_at("days", -1).alias("last_date"),
        ((middle(0) + middle(1)) / 2).alias("usual_gap"))
    return usual.withColumn("due_date", F.date_add("last_date", F.floor(F.col("usual_gap") + 0.5).cast("int")))
