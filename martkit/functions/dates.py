"""Date columns: strict ISO parsing, integer date keys, calendar attributes
and generated calendars.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing is evaluated in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_iso_date(c: str | Column) -> Column:
    """The date named by text that is exactly a valid ``yyyy-MM-dd`` date.

    Padded text, a time part, other layouts, impossible days, empty text and
    null all give null; nothing raises, whatever the ANSI setting.
    """
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def strict_date_time(c: str | Column) -> Column:
    """A zone-less timestamp from trimmed ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text.

    The date must be a real calendar day and the time a real time of day;
    anything else becomes null.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(ISO_DATE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def date_key(c: str | Column) -> Column:
    """Date to the integer ``yyyyMMdd`` (null stays null)."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_of_key(key: str | Column) -> Column:
    """Year of a ``yyyyMMdd`` integer key."""
    return F.floor(_col(key) / 10000).cast("int")


def month_of_key(key: str | Column) -> Column:
    """``yyyyMM`` of a ``yyyyMMdd`` integer key."""
    return F.floor(_col(key) / 100).cast("int")


def quarter_no(month: str | Column) -> Column:
    """Calendar quarter 1 to 4 of a month number."""
    return F.floor((_col(month) + 2) / 3).cast("int")


def with_date_attributes(df: DataFrame, date_col: str = "Date") -> DataFrame:
    """Add Year, MonthNo, Month (full English name), QuarterNo, Quarter ('Qtr 1') and Day."""
    d = F.col(date_col)
    return df.withColumns({
        "Year": F.year(d).cast("int"),
        "MonthNo": F.month(d).cast("int"),
        "Month": F.date_format(d, "MMMM"),
        "QuarterNo": quarter_no(F.month(d)),
        "Quarter": F.concat(F.lit("Qtr "), quarter_no(F.month(d)).cast("string")),
        "Day": F.dayofmonth(d).cast("int"),
    })


def calendar_between_years(years: DataFrame, first_col: str = "first_year",
                           last_col: str = "last_year", date_col: str = "Date") -> DataFrame:
    """Every day of the whole years from ``first_col`` to ``last_col`` of each input row.

    Years are exploded first and spread over the cluster before days are
    generated, so an open-ended range (a 9999 sentinel) becomes thousands of
    small year tasks rather than one task with millions of days.  Null
    bounds give no rows.
    """
    year_rows = (years
                 .where(F.col(first_col).isNotNull() & F.col(last_col).isNotNull())
                 .select(F.explode(F.sequence(F.col(first_col).cast("int"),
                                              F.col(last_col).cast("int"))).alias("year"))
                 .distinct())
    return (year_rows
            .select(F.explode(F.sequence(F.make_date("year", F.lit(1), F.lit(1)),
                                         F.make_date("year", F.lit(12), F.lit(31)))).alias(date_col)))


def calendar_covering(df: DataFrame, date_col: str, out_col: str = "Date") -> DataFrame:
    """Every day from 1 January of the earliest year of ``date_col`` to 31 December of the latest.

    One pass computes the bounds (a global aggregate, partial per task);
    the calendar itself is generated on the executors.
    """
    bounds = df.agg(F.min(F.year(date_col)).alias("first_year"),
                    F.max(F.year(date_col)).alias("last_year"))
    return calendar_between_years(bounds, date_col=out_col)
