"""Parsing of day-month-year purchase dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A valid purchase date is D-M-YYYY: day and month of one or two ASCII digits, a four-digit year.
DAY_MONTH_YEAR_TEXT = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
DAY_MONTH_YEAR_PATTERN = "d-M-yyyy"

# Days before the end of a window whose texts are looked up, so that the table of them stays small.
LOOKED_UP_DAYS = 20_000


def parse_day_month_year(text: Column | str) -> Column:
    """Date of a D-M-YYYY text, or NULL when the text has another shape or names no real calendar day.

    Leading or trailing spaces, a time suffix, two-digit years, ISO or slash forms are all invalid.
    ``try_to_date`` never raises, so the expression is safe under ANSI mode.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(DAY_MONTH_YEAR_TEXT), F.try_to_date(col, DAY_MONTH_YEAR_PATTERN))


def parse_near(lines: DataFrame, date_from: dt.date, date_to: dt.date) -> DataFrame:
    """Add ``order_date``, the date that :func:`parse_day_month_year` gives for ``order_date_text``.

    Texts of days in the window are looked up in a small table, which is much faster than parsing them. All others are parsed.
    """
    days = min((date_to - date_from).days + 1, LOOKED_UP_DAYS)
    day = F.date_sub(F.lit(date_to), F.col("id").cast("int"))
    spellings = F.array_distinct(F.array(*[F.date_format(day, p) for p in ("d-M-yyyy", "dd-M-yyyy", "d-MM-yyyy", "dd-MM-yyyy")]))
    known = lines.sparkSession.range(0, days, 1, 1).select(day.alias("_day"), F.explode(spellings).alias("order_date_text"))
    return lines.join(F.broadcast(known), "order_date_text", "left").withColumn(
        "order_date", F.coalesce("_day", parse_day_month_year("order_date_text"))).drop("_day")
