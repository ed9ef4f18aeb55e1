"""Exact and approximate order statistics without a global sort.

A global ``Window.orderBy`` moves every row into one task. Instead, the value at a given rank is found by
narrowing a bracket ``[lo, hi]`` around it: approximate quantiles (``percentile_approx``) of the rows
still inside the bracket propose a narrower one, exact counts confirm it, and once the bracket holds few
enough rows its value histogram is built and the rank is read off exactly. Each
round is one or two aggregations over the data; only brackets and counts reach the driver.

All functions take a "long" table of ``key columns + value`` and a list of targets
``(key tuple, target id, 1-based rank)``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows left in all brackets together at which narrowing ends.
BAND_LIMIT = 200_000
# Number of approximate quantiles proposed per bracket and narrowing round.
GRID = 256


@dataclass
class _Target:
    key: tuple
    tid: int
    rank: int
    slot: int = 0           # position among the targets of its key
    lo: object = None       # bracket bounds (None = unbounded)
    hi: object = None
    below: int = 0          # rows of the key with value < lo
    band: int = 0           # rows of the key with lo <= value <= hi
    value: object = None
    count_lt: int | None = None
    count_eq: int | None = None


def _key_schema(df: DataFrame, key_cols: list[str]) -> list[T.StructField]:
    return [df.schema[c] for c in key_cols]


def _between(value: Column, lo: str, hi: str) -> Column:
    return (F.col(lo).isNull() | (value >= F.col(lo))) & (F.col(hi).isNull() | (value <= F.col(hi)))


def _with_brackets(values: DataFrame, key_cols: list[str], value_col: str, targets: list[_Target]) -> DataFrame:
    """Every row beside the brackets of its key, one pair of columns ``_lo<slot>, _hi<slot>`` per target.

    Rows are not copied per target: the aggregations look at all brackets of a row at once.
    """
    slots = range(1 + max(t.slot for t in targets))
    bounds: dict[tuple, dict[int, tuple]] = {}
    for t in targets:
        bounds.setdefault(t.key, {})[t.slot] = (t.lo, t.hi)
    kind = values.schema[value_col].dataType
    fields = [T.StructField(f"{side}{i}", kind) for i in slots for side in ("_lo", "_hi")]
    # A key with fewer targets repeats one of its brackets, which adds no rows to look at.
    rows = [key + tuple(v for i in slots for v in found.get(i, next(iter(found.values())))) for key, found in bounds.items()]
    brackets = values.sparkSession.createDataFrame(rows, T.StructType(_key_schema(values, key_cols) + fields))
    return values.join(F.broadcast(brackets), on=key_cols, how="inner")


def order_statistics(values: DataFrame, key_cols: list[str], value_col: str,
                     targets: list[tuple[tuple, int, int]], band_limit: int = BAND_LIMIT,
                     grid: int = GRID, sizes: dict | None = None
                     ) -> dict[tuple[tuple, int], tuple]:
    """Exact value at each target rank.

    ``targets`` holds ``(key, target_id, rank)`` with ``1 <= rank <= rows of key``; NULL values must be
    filtered out beforehand. ``sizes`` (rows per key) may be passed when already known. Returns ``{(key, target_id): (value, count_lt, count_eq)}`` where the counts
    are the rows of the key with a smaller and an equal value.
    """
    if not targets:
        return {}
    if not key_cols:
        inner = order_statistics(values.withColumn("_all", F.lit(0)), ["_all"], value_col,
                                 [((0,), tid, rank) for _, tid, rank in targets], band_limit, grid,
                                 None if sizes is None else {(0,): sizes.get((), 0)})
        return {((), tid): v for ((_, tid), v) in inner.items()}
    spark = values.sparkSession
    values = values.select(*key_cols, value_col)
    state = [_Target(tuple(k), tid, rank) for k, tid, rank in targets]
    if sizes is None:
        sizes = {tuple(r[:-1]): r[-1] for r in values.groupBy(*key_cols).count().collect()}
    for t in state:
        t.band = sizes.get(t.key, 0)
        if not 1 <= t.rank <= t.band:
            raise ValueError(f"rank {t.rank} outside 1..{t.band} for key {t.key}")

    taken: dict[tuple, int] = {}
    for t in state:
        t.slot = taken.get(t.key, 0)
        taken[t.key] = t.slot + 1
    slots, v = range(max(taken.values())), F.col(value_col)

    per_target = max(1, band_limit // max(1, len(state)))
    settled = {id(t) for t in state if t.band <= per_target}
    # Every round settles a bracket or shrinks it by a tenth at least.
    while wide := [t for t in state if id(t) not in settled]:
        probs = [i / grid for i in range(grid + 1)]
        used = range(1 + max(t.slot for t in wide))
        proposals = _with_brackets(values, key_cols, value_col, wide).groupBy(*key_cols).agg(*[
            F.percentile_approx(F.when(_between(v, f"_lo{i}", f"_hi{i}"), v), probs, 4 * grid).alias(f"_q{i}")
            for i in used]).collect()
        by_key = {tuple(r[c] for c in key_cols): r for r in proposals}
        previous = {id(t): (t.lo, t.hi, t.below, t.band) for t in wide}
        for t in wide:
            q = by_key[t.key][f"_q{t.slot}"]
            local = t.rank - t.below
            i_lo = max(0, math.floor((local - 1) / t.band * grid) - 2)
            i_hi = min(grid, math.ceil(local / t.band * grid) + 2)
            t.lo, t.hi = q[i_lo], q[i_hi]
        counted = _with_brackets(values, key_cols, value_col, wide).groupBy(*key_cols).agg(*[
            F.count_if(test).alias(f"{name}{i}") for i in used for name, test in (
                ("_below", v < F.col(f"_lo{i}")), ("_band", _between(v, f"_lo{i}", f"_hi{i}")))]).collect()
        by_key = {tuple(r[c] for c in key_cols): r for r in counted}
        for t in wide:
            below, band = by_key[t.key][f"_below{t.slot}"], by_key[t.key][f"_band{t.slot}"]
            old_lo, old_hi, old_below, old_band = previous[id(t)]
            if not below < t.rank <= below + band:
                # The proposal missed (approximation error); keep the previous bracket and settle.
                t.lo, t.hi, t.below, t.band = old_lo, old_hi, old_below, old_band
                settled.add(id(t))
                continue
            t.below, t.band = below, band
            # A bracket of one value, or one that a heavily tied value keeps from shrinking, is settled as it is.
            if band <= per_target or t.lo == t.hi or band * 10 > old_band * 9:
                settled.add(id(t))

    in_any = reduce(or_, [_between(v, f"_lo{i}", f"_hi{i}") for i in slots])
    histogram = (_with_brackets(values, key_cols, value_col, state).filter(in_any)
                 .groupBy(*key_cols, value_col).agg(F.count("*").alias("_n")))
    kind = values.schema[value_col].dataType
    ranks = spark.createDataFrame([t.key + (t.tid, t.rank - t.below, t.lo, t.hi) for t in state], T.StructType(
        _key_schema(values, key_cols) + [T.StructField("_target", T.IntegerType()), T.StructField("_rank", T.LongType()),
                                         T.StructField("_lo", kind), T.StructField("_hi", kind)]))
    upto = Window.partitionBy(*key_cols, "_target").orderBy(value_col)
    found = (histogram.join(F.broadcast(ranks), key_cols).filter(_between(v, "_lo", "_hi"))
             .withColumn("_upto", F.sum("_n").over(upto))
             .filter("_upto >= _rank and _upto - _n < _rank").collect())
    below = {(t.key, t.tid): t.below for t in state}
    out = {}
    for r in found:
        at = (tuple(r[c] for c in key_cols), r["_target"])
        out[at] = (r[value_col], below[at] + r["_upto"] - r["_n"], r["_n"])
    return out


def group_sizes(values: DataFrame, key_cols: list[str]) -> dict[tuple, int]:
    """Rows per key (one small aggregation)."""
    if not key_cols:
        return {(): values.count()}
    return {tuple(r[:-1]): r[-1] for r in values.groupBy(*key_cols).count().collect()}


def interpolated_quantiles(values: DataFrame, key_cols: list[str], value_col: str, probs: list[float],
                           band_limit: int = BAND_LIMIT) -> dict[tuple, dict[float, float]]:
    """Quantiles by linear interpolation at position ``p * (n - 1)`` of the sorted values, per key.

    Exact; returns ``{key: {p: value}}``. Keys with no rows are absent.
    """
    values = values.filter(F.col(value_col).isNotNull())
    sizes = group_sizes(values, key_cols)
    targets, plan = [], {}
    for key, n in sizes.items():
        for j, p in enumerate(probs):
            h = p * (n - 1)
            r1 = math.floor(h) + 1
            r2 = min(r1 + 1, n)
            targets.append((key, 2 * j, r1))
            targets.append((key, 2 * j + 1, r2))
            plan[(key, j)] = h - math.floor(h)
    stats = order_statistics(values, key_cols, value_col, targets, band_limit=band_limit, sizes=sizes)
    out: dict[tuple, dict[float, float]] = {}
    for key in sizes:
        res = {}
        for j, p in enumerate(probs):
            v1 = float(stats[(key, 2 * j)][0])
            v2 = float(stats[(key, 2 * j + 1)][0])
            frac = plan[(key, j)]
            res[p] = v1 + frac * (v2 - v1) if frac else v1
        out[key] = res
    return out


def _text_part(text: Column, number: int) -> Column:
    """Six bytes of a text, from byte ``6 * number``, as a number that sorts as they do and is exact as a DOUBLE."""
    part = F.substring(text.cast("binary"), 6 * number + 1, 6)
    return F.conv(F.rpad(F.hex(part), 12, "0"), 16, 10).cast("long") * 8 + F.octet_length(part)


def _ids_at(rows: DataFrame, key_cols: list[str], id_col: str, ranks: dict[tuple, int], sizes: dict[tuple, int],
            band_limit: int) -> dict[tuple, object]:
    """The id at one rank of each key. Text ids are found six bytes at a time, among the ids that share the bytes before."""
    def search(df: DataFrame, col: str) -> dict[tuple, tuple]:
        found = order_statistics(df, key_cols, col, [(k, 0, rank) for k, rank in ranks.items()], band_limit=band_limit, sizes=sizes)
        return {k: found[(k, 0)] for k in ranks}

    if not isinstance(rows.schema[id_col].dataType, T.StringType):
        return {k: found[0] for k, found in search(rows, id_col).items()}
    fields, number = _key_schema(rows, key_cols) + [T.StructField("_part", T.LongType())], 0
    while True:
        parts = rows.select(*key_cols, id_col, _text_part(F.col(id_col), number).alias("_part"))
        found = search(parts, "_part")
        shared = rows.sparkSession.createDataFrame([k + (value,) for k, (value, _, _) in found.items()], T.StructType(fields))
        rows = parts.join(F.broadcast(shared), key_cols + ["_part"]).drop("_part")
        ranks = {k: ranks[k] - less for k, (_, less, _) in found.items()}
        sizes = {k: equal for k, (_, _, equal) in found.items()}
        # An empty part means that all bytes have been compared.
        if all(equal == 1 or value == 0 for value, _, equal in found.values()):
            return {tuple(r[:-1]): r[-1] for r in rows.groupBy(*key_cols).agg(F.min(id_col)).collect()}
        number += 1


def rank_cut_keys(long: DataFrame, key_cols: list[str], value_col: str, id_col: str,
                  targets: list[tuple[tuple, int, int]], band_limit: int = BAND_LIMIT,
                  sizes: dict | None = None) -> dict[tuple[tuple, int], tuple]:
    """Exact ``(value, id)`` of the row at each rank when rows are ordered by value, then id.

    Ids are numbers or texts (in the order of their bytes), unique within a key. A first search finds each target's value and how many rows sort
    before it; a second search over the ids of the rows holding that value finds the id, so a value shared
    by a third of all rows is handled like any other.
    """
    if not targets:
        return {}
    first = order_statistics(long, key_cols, value_col, targets, band_limit=band_limit, sizes=sizes)
    spark = long.sparkSession
    fields = _key_schema(long, key_cols) + [
        T.StructField("_tid", T.IntegerType()),
        T.StructField(value_col, long.schema[value_col].dataType),
    ]
    picked = [(tuple(k), tid, rank) + tuple(first[(tuple(k), tid)]) for k, tid, rank in targets]
    ties = spark.createDataFrame([k + (tid, v) for k, tid, _, v, _, _ in picked], T.StructType(fields))
    tied_rows = long.join(F.broadcast(ties), on=key_cols + [value_col], how="inner")
    ids = _ids_at(tied_rows, key_cols + ["_tid"], id_col, {k + (tid,): rank - lt for k, tid, rank, _, lt, _ in picked},
                  {k + (tid,): eq for k, tid, _, _, _, eq in picked}, band_limit)
    return {(k, tid): (v, ids[k + (tid,)]) for k, tid, _, v, _, _ in picked}
