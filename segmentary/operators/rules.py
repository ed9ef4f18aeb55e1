"""Rule-based segment labels from r, f and m scores.

With ``fm = (f + m) / 2`` a rule fits when ``r_low < r <= r_high`` and ``fm_low < fm <= fm_high``. Rules
are tried in order and the first fit wins; a customer no rule fits is ``Uncategorized``. A rule list
compiles into one ``CASE WHEN`` expression, so labelling is a projection with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNCATEGORIZED = "Uncategorized"


@dataclass(frozen=True)
class Rule:
    segment: str
    r_low: float
    r_high: float
    fm_low: float
    fm_high: float


# The seven default segments as (segment, r_low, r_high, fm_low, fm_high), in the order they are tried.
DEFAULT_RULES = [
    Rule("Lost", 0, 1, 0, 3),
    Rule("Needs Attention", 1, 2, 0, 3),
    Rule("Can't Lose Them", 0, 2, 3, 4),
    Rule("New", 3, 4, 0, 1),
    Rule("Champions", 3, 4, 3, 4),
    Rule("Potential", 2, 4, 0, 2),
    Rule("Loyal", 2, 4, 2, 4),
]

# The alternative order of the same seven rules; it differs only at r=4, f=1, m=1 (Potential, not New).
ALTERNATIVE_ORDER = ["Champions", "Loyal", "Potential", "New", "Can't Lose Them", "Needs Attention", "Lost"]
ALTERNATIVE_RULES = [next(r for r in DEFAULT_RULES if r.segment == s) for s in ALTERNATIVE_ORDER]

# Business reading order of the default segments.
BUSINESS_ORDER = ["Champions", "Loyal", "Potential", "New", "Can't Lose Them", "Needs Attention", "Lost"]


def fm_score(f: Column | str = "f", m: Column | str = "m") -> Column:
    f = F.col(f) if isinstance(f, str) else f
    m = F.col(m) if isinstance(m, str) else m
    return (f + m) / F.lit(2.0)


def rule_label(rules: list[Rule], r: Column | str = "r", fm: Column | None = None) -> Column:
    """First fitting rule's segment, else ``Uncategorized`` (also when a score is NULL)."""
    r = F.col(r) if isinstance(r, str) else r
    fm = fm if fm is not None else fm_score()
    expr = None
    for rule in rules:
        cond = (r > rule.r_low) & (r <= rule.r_high) & (fm > rule.fm_low) & (fm <= rule.fm_high)
        expr = F.when(cond, F.lit(rule.segment)) if expr is None else expr.when(cond, F.lit(rule.segment))
    return F.lit(UNCATEGORIZED) if expr is None else expr.otherwise(F.lit(UNCATEGORIZED))


def label_segments(scored: DataFrame, rules: list[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add ``fm_score`` and ``segment_label`` to a table of scores."""
    return scored.withColumn("fm_score", fm_score()).withColumn("segment_label", rule_label(rules))


def rule_sets_from_table(rules_table: DataFrame) -> dict[str, list[Rule]]:
    """Rule sets of a ``segment_rules`` table, each ordered by precedence descending, then segment name.

    A segment may have several rules, one for each of its ranges. The table is configuration that becomes
    expressions, so it is read on the driver.
    """
    rows = rules_table.collect()
    sets: dict[str, list] = {}
    for row in rows:
        sets.setdefault(row["rule_set"], []).append(row)
    out = {}
    for name, rs in sets.items():
        ordered = sorted(rs, key=lambda x: (-x["precedence"], x["segment"].encode("utf-8")))
        out[name] = [Rule(x["segment"], x["r_low"], x["r_high"], x["fm_low"], x["fm_high"]) for x in ordered]
    return out


def label_with_rule_sets(scored: DataFrame, rule_sets: dict[str, list[Rule]]) -> DataFrame:
    """One row per (customer, rule set) with that set's label; a projection and an ``inline``."""
    fm = fm_score()
    labels = F.array(*[
        F.struct(F.lit(name).alias("rule_set"), rule_label(rules, fm=fm).alias("segment_label"))
        for name, rules in sorted(rule_sets.items())
    ])
    return scored.select("customer_id", "r", "f", "m", F.inline(labels)).select(
        "customer_id", "rule_set", "r", "f", "m", "segment_label")
