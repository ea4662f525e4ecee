"""Semantic-model and column-shaping jobs over a zone of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.jobs.reference_sql import iso_date
from martkit.operators.clean import cast_columns as cast_typed
from martkit.operators.clean import rename_columns as rename
from martkit.operators.unions import union_all as stack
from martkit.plans import semantic
from martkit.sources.tables import read_table


def distinct_values(spark: SparkSession, zone: str) -> DataFrame:
    """The report query: distinct values of the date dimension's Date column."""
    return semantic.distinct_values(read_table(spark, zone, "calendar_dates"), "Date")


DISTINCT_VALUES_SQL = "SELECT DISTINCT Date FROM calendar_dates"


def sort_by_ordinal(spark: SparkSession, zone: str) -> DataFrame:
    """Month labels in calendar order by month number."""
    return semantic.sort_by_ordinal(read_table(spark, zone, "calendar_dates"), "MonthNumber", "MonthName")


SORT_BY_ORDINAL_SQL = "SELECT DISTINCT MonthNumber, MonthName FROM calendar_dates ORDER BY MonthNumber, MonthName"


def date_attributes(spark: SparkSession, zone: str) -> DataFrame:
    """Year, month, quarter and day attributes of every valid invoice date."""
    return semantic.date_attributes(read_table(spark, zone, "invoice_headers"))


DATE_ATTRIBUTES_SQL = f"""WITH d AS (SELECT DISTINCT {iso_date('InvoiceDate')} AS Date FROM invoice_headers)
SELECT Date, CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS MonthNo,
       monthname(Date) AS Month, CAST(floor((month(Date) + 2) / 3) AS INTEGER) AS QuarterNo,
       'Qtr ' || CAST(floor((month(Date) + 2) / 3) AS INTEGER) AS Quarter, CAST(day(Date) AS INTEGER) AS Day
FROM d WHERE Date IS NOT NULL"""


def calendar(spark: SparkSession, zone: str) -> DataFrame:
    """Every day of the whole years spanned by the valid invoice dates."""
    return semantic.invoice_calendar(read_table(spark, zone, "invoice_headers"))


CALENDAR_SQL = f"""WITH d AS (SELECT {iso_date('InvoiceDate')} AS d FROM invoice_headers),
b AS (SELECT min(year(d)) AS y0, max(year(d)) AS y1 FROM d)
SELECT CAST(g.generate_series AS DATE) AS Date
FROM b, generate_series(make_date(b.y0, 1, 1), make_date(b.y1, 12, 31), INTERVAL 1 DAY) AS g
WHERE b.y0 IS NOT NULL"""


def join_on_date_part(spark: SparkSession, zone: str) -> DataFrame:
    """Invoice lines with calendar attributes of the date part of their edit time."""
    lines = read_table(spark, zone, "invoice_lines").select("InvoiceLineID", "LastEditedWhen")
    return semantic.join_on_date_part(lines, "LastEditedWhen", read_table(spark, zone, "calendar_dates"))


JOIN_ON_DATE_PART_SQL = f"""WITH cal AS (SELECT DISTINCT {iso_date('Date')} AS day, DateKey, Year, MonthName
                                   FROM calendar_dates)
SELECT l.InvoiceLineID, l.LastEditedWhen, cal.DateKey, cal.Year, cal.MonthName
FROM invoice_lines l LEFT JOIN cal ON CAST(l.LastEditedWhen AS DATE) = cal.day"""


def approx_distinct_customers_by_month(spark: SparkSession, zone: str) -> DataFrame:
    """Approximate distinct buying customers per invoice month."""
    return semantic.approx_distinct_by_month(read_table(spark, zone, "invoice_headers"))


def cast_columns(spark: SparkSession, zone: str) -> DataFrame:
    """Invoice dates cast from text to date-times; values that do not convert become null."""
    headers = read_table(spark, zone, "invoice_headers").select("InvoiceID", "InvoiceDate")
    return cast_typed(headers, {"InvoiceDate": "timestamp_ntz"})


CAST_COLUMNS_SQL = """SELECT InvoiceID,
  CASE WHEN regexp_full_match(trim(InvoiceDate), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
       THEN coalesce(try_strptime(trim(InvoiceDate), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(InvoiceDate), '%Y-%m-%d'))
  END AS InvoiceDate
FROM invoice_headers"""

RENAME_SPEC = " Date|CalendarDate, MonthName|Month,Month|MonthLabel,Nope|Other"


def rename_columns(spark: SparkSession, zone: str) -> DataFrame:
    """The date table with columns renamed by an ``old|new`` list applied left to right."""
    return rename(read_table(spark, zone, "calendar_dates"), RENAME_SPEC)


RENAME_COLUMNS_SQL = """SELECT DateKey, Date AS CalendarDate, Day, MonthName AS MonthLabel, MonthNumber, Year
FROM calendar_dates"""


def union_all(spark: SparkSession, zone: str) -> DataFrame:
    """Invoice ids of headers and lines stacked by position, duplicates kept."""
    headers = read_table(spark, zone, "invoice_headers").select("InvoiceID", "CustomerID")
    lines = read_table(spark, zone, "invoice_lines").select("InvoiceID", F.lit(None).alias("CustomerID"))
    return stack(headers, lines)


UNION_ALL_SQL = """SELECT InvoiceID, CustomerID FROM invoice_headers
UNION ALL SELECT InvoiceID, NULL FROM invoice_lines"""
