"""Cleaning of raw purchase lines.

The chain is ``rename_positional -> parse_dates -> filter_report_window -> enrich_products -> line_amount``
and ``clean_transactions`` keeps the valid lines. ``flag_lines`` keeps every line with the reasons it
fails, which feeds the quarantine table and the audit counters in a single pass.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_day_month_year, parse_near
from ..sources.tables import CATALOGUE_COLUMNS, PURCHASE_COLUMNS

PARSED_COLUMNS = ["customer_id", "order_date", "product_id", "quantity", "received_at", "source_file",
                  "order_date_text"]
ENRICHED_COLUMNS = PARSED_COLUMNS + ["product_name", "product_price", "product_category"]
AMOUNT_COLUMNS = ENRICHED_COLUMNS + ["amount"]
FLAG_COLUMNS = ["bad_date", "outside_window", "missing_name", "null_amount", "non_positive_amount"]


def as_date(value) -> _dt.date:
    """Accept a ``date`` or ISO ``yyyy-MM-dd`` text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def check_window(date_from, date_to) -> tuple[_dt.date, _dt.date]:
    """Validate a report window; both ends are inclusive and ``from`` may not be after ``to``."""
    lo, hi = as_date(date_from), as_date(date_to)
    if lo > hi:
        raise ValueError(f"report window starts after it ends: {lo} > {hi}")
    return lo, hi


def rename_positional(df: DataFrame, names: list[str] = PURCHASE_COLUMNS[:4]) -> DataFrame:
    """Rename the first ``len(names)`` columns by position; later columns keep their names. No value changes."""
    cols = df.columns
    if len(cols) < len(names):
        raise ValueError(f"expected at least {len(names)} columns, got {cols}")
    return df.toDF(*(list(names) + cols[len(names):]))


def parse_dates(purchases: DataFrame) -> DataFrame:
    """Add ``order_date`` parsed from ``order_date_text`` (NULL when invalid); keep the original text."""
    return purchases.select(
        "customer_id",
        parse_day_month_year("order_date_text").alias("order_date"),
        "product_id", "quantity", "received_at", "source_file", "order_date_text",
    )


def observe_invalid_dates(parsed: DataFrame, seen: Observation) -> DataFrame:
    """Count the lines whose date is missing or invalid as ``invalid_dates`` of ``seen``, while they pass by."""
    return parsed.observe(seen, F.count_if(F.col("order_date").isNull()).alias("invalid_dates"))


def filter_report_window(parsed: DataFrame, date_from, date_to) -> DataFrame:
    """Lines with a valid date inside ``[date_from, date_to]``, both ends inclusive."""
    lo, hi = check_window(date_from, date_to)
    return parsed.filter(F.col("order_date").between(F.lit(lo), F.lit(hi)))


def catalogue_lookup(catalogue: DataFrame) -> DataFrame:
    """The catalogue columns used for enrichment; broadcast when its size is proven small."""
    return catalogue.select(*CATALOGUE_COLUMNS)


def enrich_products(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left equi-join on ``product_id``.

    A repeated catalogue id yields one row per catalogue row; a NULL or unknown id yields one row with NULL
    catalogue columns. The catalogue does not grow with the purchases, so it is normally broadcast and
    hot products cause no skew.
    """
    cat = catalogue_lookup(catalogue)
    return lines.join(cat, on="product_id", how="left").select(*ENRICHED_COLUMNS)


def line_amount(enriched: DataFrame) -> DataFrame:
    """``amount = quantity * product_price`` as an exact DECIMAL; NULL when either factor is NULL."""
    return enriched.withColumn("amount", F.col("quantity") * F.col("product_price"))


def clean_transactions(purchases: DataFrame, catalogue: DataFrame, date_from, date_to) -> DataFrame:
    """Valid purchase lines: in-window date, known named product and a positive amount.

    Returns are dropped, not netted; identical lines are all kept; lines without a customer stay.
    """
    parsed = parse_near(purchases, *check_window(date_from, date_to)).select(*PARSED_COLUMNS)
    windowed = filter_report_window(parsed, date_from, date_to)
    return line_amount(enrich_products(windowed, catalogue)).filter(
        (F.col("amount") > 0) & F.col("product_name").isNotNull()
    )


def flag_lines(purchases: DataFrame, catalogue: DataFrame, date_from, date_to) -> DataFrame:
    """Every purchase line joined to the catalogue (one row per match, one when unmatched) with its flags.

    Flags: ``bad_date`` (invalid date), ``outside_window`` (valid date outside the window),
    ``missing_name``, ``null_amount``, ``non_positive_amount`` and ``clean``. ``first_match`` marks one
    joined row per purchase line, so line-level counts stay exact when catalogue ids repeat.
    """
    lo, hi = check_window(date_from, date_to)
    cat = catalogue.select(*CATALOGUE_COLUMNS).withColumn(
        "_match_no",
        F.row_number().over(Window.partitionBy("product_id").orderBy(*CATALOGUE_COLUMNS[1:])),
    )
    parsed = parse_near(purchases, lo, hi).select(*PARSED_COLUMNS)
    joined = parsed.join(cat, on="product_id", how="left")
    amount = F.col("quantity") * F.col("product_price")
    return joined.select(
        "customer_id", "order_date_text", "product_id", "quantity", "received_at", "source_file",
        "order_date", "product_name", "product_price", "product_category",
        amount.alias("amount"),
        F.coalesce(F.col("_match_no") == 1, F.lit(True)).alias("first_match"),
        F.col("order_date").isNull().alias("bad_date"),
        (F.col("order_date").isNotNull() & ~F.col("order_date").between(F.lit(lo), F.lit(hi)))
        .alias("outside_window"),
        F.col("product_name").isNull().alias("missing_name"),
        amount.isNull().alias("null_amount"),
        F.coalesce(amount <= 0, F.lit(False)).alias("non_positive_amount"),
    ).withColumn(
        "clean",
        ~F.col("bad_date") & ~F.col("outside_window") & ~F.col("missing_name") & ~F.col("null_amount")
        & ~F.col("non_positive_amount"),
    )


def quarantine_lines(purchases: DataFrame, catalogue: DataFrame, date_from, date_to) -> DataFrame:
    """Every joined line that cleaning removes, with the five reasons it fails."""
    flagged = flag_lines(purchases, catalogue, date_from, date_to)
    return flagged.filter(~F.col("clean")).select(
        "customer_id", "order_date_text", "product_id", "quantity", "received_at", "source_file",
        "product_name", "amount", *FLAG_COLUMNS,
    )


def _audit_counts(mode: str) -> list:
    """The counters of flagged lines that an audit is made of."""
    in_window = ~F.col("bad_date") & ~F.col("outside_window")
    line_level_bad = F.col("first_match") & (F.col("bad_date") | F.col("outside_window"))
    if mode == "default":
        bad, looked_at = line_level_bad, in_window
    elif mode == "all_lines":
        bad, looked_at = F.col("first_match") & F.col("outside_window"), F.lit(True)
    else:
        raise ValueError(f"unknown audit mode {mode!r}")
    return [F.count_if(bad).alias("bad_date"),
            F.count_if(looked_at & F.col("non_positive_amount")).alias("non_positive_amount"),
            F.count_if(looked_at & F.col("missing_name")).alias("missing_name"),
            F.count_if(line_level_bad).alias("_bad_lines"), F.count_if(in_window).alias("_in_window_rows"),
            F.count_if(F.col("clean")).alias("clean_rows")]


def cleaning_audit(purchases: DataFrame, catalogue: DataFrame, date_from, date_to,
                   mode: str = "default") -> DataFrame:
    """Counters of removed lines, in one pass over the joined lines.

    ``mode="default"``: ``bad_date`` counts invalid or out-of-window lines; the amount and name counters
    look at in-window joined rows. ``mode="all_lines"``: ``bad_date`` counts only valid dates outside the
    window and the amount and name counters look at all joined rows. ``counter_sum`` adds the three
    (overlaps count twice); ``removed`` is the true number of removed rows and ``clean_rows`` the clean ones.
    """
    return flag_lines(purchases, catalogue, date_from, date_to).agg(*_audit_counts(mode)).select(
        "bad_date", "non_positive_amount", "missing_name",
        (F.col("bad_date") + F.col("non_positive_amount") + F.col("missing_name")).alias("counter_sum"),
        (F.col("_bad_lines") + F.col("_in_window_rows") - F.col("clean_rows")).alias("removed"),
        "clean_rows",
    )


def clean_and_audit(purchases: DataFrame, catalogue: DataFrame, date_from, date_to, seen: Observation,
                    mode: str = "default") -> DataFrame:
    """The clean lines, with the counters of :func:`cleaning_audit` gathered by ``seen`` in the same pass.

    Read them with :func:`observed_audit` once the lines have been computed.
    """
    flagged = flag_lines(purchases, catalogue, date_from, date_to).observe(seen, *_audit_counts(mode))
    return flagged.filter("clean").select(*AMOUNT_COLUMNS)


def observed_audit(seen: Observation) -> dict:
    """The audit counters gathered by :func:`clean_and_audit`."""
    counts = seen.get
    audit = {name: counts[name] for name in ("bad_date", "non_positive_amount", "missing_name")}
    return audit | {"counter_sum": sum(audit.values()), "clean_rows": counts["clean_rows"],
                    "removed": counts["_bad_lines"] + counts["_in_window_rows"] - counts["clean_rows"]}


def catalogue_audit(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows that would spoil line amounts, with one flag per problem; repeats kept."""
    cat = catalogue.select(
        F.col("product_id"), F.col("product_name"), F.col("product_price").alias("price"),
        F.col("product_category").alias("category"),
    )
    per_id = cat.groupBy("product_id").agg(F.count("*").alias("_rows"))
    flagged = cat.join(per_id, on="product_id", how="left").select(
        "product_id", "product_name", "price", "category",
        (F.col("product_id").isNotNull() & (F.col("_rows") > 1)).alias("repeated_id"),
        F.col("product_name").isNull().alias("missing_name"),
        F.col("price").isNull().alias("missing_price"),
        F.coalesce(F.col("price") <= 0, F.lit(False)).alias("non_positive_price"),
        F.col("product_id").isNull().alias("missing_id"),
    )
    return flagged.filter(
        F.col("repeated_id") | F.col("missing_name") | F.col("missing_price") | F.col("non_positive_price")
        | F.col("missing_id")
    )


def parse_date_columns(df: DataFrame, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse day-month-year text in ``columns`` (default: every string column) into dates.

    Returns the table with those columns replaced by dates (NULL when invalid) and a one-row-per-column
    table of failures: ``column_name, failures`` (non-null texts that did not parse), from one aggregation. A column
    that the table lacks is an error.
    """
    from pyspark.sql import types as T

    if missing := [c for c in columns or [] if c not in df.columns]:
        raise ValueError(f"no column {', '.join(missing)} among {', '.join(df.columns)}")
    cols = columns if columns is not None else [f.name for f in df.schema.fields
                                                 if isinstance(f.dataType, T.StringType)]
    parsed = df.select(*[parse_day_month_year(F.col(f"`{c}`")).alias(c) if c in cols else F.col(f"`{c}`")
                         for c in df.columns])
    if not cols:
        return parsed, df.sparkSession.createDataFrame([], "column_name string, failures long")
    fails = df.agg(*[F.count_if(F.col(f"`{c}`").isNotNull() & parse_day_month_year(F.col(f"`{c}`")).isNull())
                     .alias(f"_f{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', _f{i}" for i, c in enumerate(cols))
    return parsed, fails.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, failures)")


def date_column_profile(converted: DataFrame, columns: list[str]) -> DataFrame:
    """How many values of each converted column are dates: ``column_name, row_count, parsed, failed, first_date, last_date``."""
    per_column = [F.struct(F.lit(c).alias("column_name"), F.count("*").alias("row_count"), F.count(F.col(f"`{c}`")).alias("parsed"),
                           F.count_if(F.col(f"`{c}`").isNull()).alias("failed"), F.min(F.col(f"`{c}`")).alias("first_date"),
                           F.max(F.col(f"`{c}`")).alias("last_date")) for c in columns]
    return converted.agg(F.array(*per_column).alias("found")).select(F.inline("found"))
