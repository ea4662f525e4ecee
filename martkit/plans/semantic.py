"""Semantic-model queries: report values, sort orders, date attributes and calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.dates import calendar_covering, month_of_key, date_key, strict_iso_date, with_date_attributes


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """The distinct values of the listed columns (a report's table visual)."""
    return df.select(*cols).distinct()


def sort_by_ordinal(df: DataFrame, ordinal: str, label: str) -> DataFrame:
    """Distinct ``(ordinal, label)`` pairs ordered by the ordinal, then the label.

    Month names sort by month number, not alphabetically.  The sort is a
    range-partitioned global sort, so it scales; only the (small) distinct
    pairs are sorted.
    """
    return df.select(ordinal, label).distinct().orderBy(ordinal, label)


def valid_invoice_dates(headers: DataFrame, date_col: str = "InvoiceDate") -> DataFrame:
    """Distinct strictly valid ``yyyy-MM-dd`` invoice dates as ``Date``."""
    return (headers.select(strict_iso_date(date_col).alias("Date"))
                   .where(F.col("Date").isNotNull()).distinct())


def date_attributes(headers: DataFrame) -> DataFrame:
    """Calendar attributes of every distinct valid invoice date."""
    return with_date_attributes(valid_invoice_dates(headers))


def invoice_calendar(headers: DataFrame) -> DataFrame:
    """Every day of the whole years spanned by the valid invoice dates; none when there are none."""
    dates = headers.select(strict_iso_date("InvoiceDate").alias("d"))
    return calendar_covering(dates, "d", "Date")


def join_on_date_part(rows: DataFrame, ts_col: str, calendar: DataFrame,
                      calendar_date_col: str = "Date", calendar_cols=("DateKey", "Year", "MonthName")) -> DataFrame:
    """Attach calendar columns by the date part of a timestamp, ignoring time of day.

    Every input row is kept (left join); days the calendar lacks get nulls.
    The calendar is the small side: a fixed-size date table, distinct rows.
    """
    cal = (calendar.select(strict_iso_date(calendar_date_col).alias("_day"), *calendar_cols).distinct())
    return rows.join(cal, F.to_date(F.col(ts_col)) == F.col("_day"), "left").drop("_day")


def approx_distinct_by_month(headers: DataFrame, value_col: str = "CustomerID",
                             date_col: str = "InvoiceDate", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ``value_col`` per invoice month (``yyyyMM``), null month its own group.

    HyperLogLog++ sketches merge map-side, so the shuffle carries one small
    sketch per month per task.  With ``rsd=0.01`` an error above 5% is a
    five-sigma event.
    """
    month = month_of_key(date_key(strict_iso_date(date_col)))
    return (headers.groupBy(month.alias("InvoiceMonth"))
                   .agg(F.approx_count_distinct(value_col, rsd).alias("approx_customers")))
