"""Data-quality jobs over a zone of raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.jobs.reference_sql import CURRENT_CUSTOMERS, CURRENT_HEADERS, CURRENT_LINES, iso_date
from martkit.operators import quality
from martkit.operators.current import LINE_RANK
from martkit.plans import checks
from martkit.session import work_area
from martkit.sinks.files import write_parquet
from martkit.sources.tables import read_table

RAW_TABLES = ("invoice_lines", "invoice_headers", "customer_accounts", "customer_categories", "buying_groups",
              "delivery_methods", "cities", "state_provinces", "countries", "people", "calendar_dates", "run_log")
FIRST_COLUMNS = {"invoice_lines": "InvoiceLineID", "invoice_headers": "InvoiceID",
                 "customer_accounts": "CustomerID", "customer_categories": "CustomerCategoryID",
                 "buying_groups": "BuyingGroupID", "delivery_methods": "DeliveryMethodID", "cities": "CityID",
                 "state_provinces": "StateProvinceID", "countries": "CountryID", "people": "PersonID",
                 "calendar_dates": "DateKey", "run_log": "notebook"}
NOT_NULL_COLUMNS = ("InvoiceID", "CustomerID", "InvoiceDate", "SalespersonPersonID")
UNIQUE_CHECKS = (("invoice_headers", "InvoiceID"), ("invoice_lines", "InvoiceLineID"),
                 ("customer_accounts", "CustomerID"), ("people", "PersonID"))


def check_not_null(spark: SparkSession, zone: str) -> DataFrame:
    """Rows where each required invoice-header column is null."""
    return quality.null_failures(read_table(spark, zone, "invoice_headers"), NOT_NULL_COLUMNS)


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS INTEGER) AS failures FROM invoice_headers"
    for c in NOT_NULL_COLUMNS)


def check_unique(spark: SparkSession, zone: str) -> DataFrame:
    """Key values that occur more than once, per checked key column."""
    parts = [quality.unique_failures(read_table(spark, zone, t), c)
             .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "failures")
             for t, c in UNIQUE_CHECKS]
    return reduce(DataFrame.unionByName, parts)


CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS INTEGER) AS failures "
    f"FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
    for t, c in UNIQUE_CHECKS)


def check_report(spark: SparkSession, zone: str) -> DataFrame:
    """Not-null and unique verdicts for every table's first column (24 rows).

    The report is returned for inspection; :func:`martkit.operators.quality.enforce`
    is the gate that fails a run on it.
    """
    return quality.check_report({t: read_table(spark, zone, t) for t in RAW_TABLES})


CHECK_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT check_name, failures, failures <> 0 AS should_warn, failures <> 0 AS should_error FROM (
  SELECT 'not_null_{t}_{c}' AS check_name, CAST(count_if({c} IS NULL) AS INTEGER) AS failures FROM {t}
  UNION ALL
  SELECT 'unique_{t}_{c}', CAST(count(*) AS INTEGER)
  FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))"""
    for t, c in FIRST_COLUMNS.items())


def duplicate_keys(spark: SparkSession, zone: str) -> DataFrame:
    """Invoice ids carried by more than one header row, with their row counts."""
    return quality.duplicate_keys(read_table(spark, zone, "invoice_headers"), "InvoiceID")


DUPLICATE_KEYS_SQL = """SELECT InvoiceID AS unique_field, count(*) AS n_records FROM invoice_headers
WHERE InvoiceID IS NOT NULL GROUP BY InvoiceID HAVING count(*) > 1"""


def trusted_quality_report(spark: SparkSession, zone: str) -> DataFrame:
    """Rows, distinct rows, null and repeated first-column values of every raw table."""
    parts = [quality.table_quality(read_table(spark, zone, t), t, FIRST_COLUMNS[t]) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


TRUSTED_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
  (SELECT count(*) FROM {t} WHERE {c} IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys"""
    for t, c in FIRST_COLUMNS.items())


def orphan_invoice_lines(spark: SparkSession, zone: str) -> DataFrame:
    """Current invoice lines that no header row carries."""
    return checks.orphan_invoice_lines(read_table(spark, zone, "invoice_lines"),
                                       read_table(spark, zone, "invoice_headers"))


ORPHAN_INVOICE_LINES_SQL = f"""WITH {CURRENT_LINES}
SELECT InvoiceLineID, InvoiceID, StockItemID, SourceFile FROM cur_lines l
WHERE NOT EXISTS (SELECT 1 FROM invoice_headers h WHERE h.InvoiceID = l.InvoiceID)"""


def customers_missing_geography(spark: SparkSession, zone: str) -> DataFrame:
    """Current customers whose delivery geography breaks, with the first broken step."""
    return checks.customers_missing_geography(read_table(spark, zone, "customer_accounts"),
                                              read_table(spark, zone, "cities"),
                                              read_table(spark, zone, "state_provinces"),
                                              read_table(spark, zone, "countries"))


CUSTOMERS_MISSING_GEOGRAPHY_SQL = f"""WITH {CURRENT_CUSTOMERS},
g AS (SELECT c.CustomerID, c.DeliveryCityID, ci.CityID AS city_hit, ci.StateProvinceID AS prov_id,
             sp.StateProvinceID AS prov_hit, co.CountryID AS country_hit
      FROM cur_customers c
      LEFT JOIN cities ci ON c.DeliveryCityID = ci.CityID
      LEFT JOIN state_provinces sp ON ci.StateProvinceID = sp.StateProvinceID
      LEFT JOIN countries co ON sp.CountryID = co.CountryID),
b AS (SELECT CustomerID, DeliveryCityID,
        CASE WHEN DeliveryCityID IS NULL THEN 'no_city_id' WHEN city_hit IS NULL THEN 'unknown_city'
             WHEN prov_id IS NULL THEN 'no_province_id' WHEN prov_hit IS NULL THEN 'unknown_province'
             WHEN country_hit IS NULL THEN 'unknown_country' END AS break_level FROM g)
SELECT * FROM b WHERE break_level IS NOT NULL"""


def invoice_date_quarantine(spark: SparkSession, zone: str) -> DataFrame:
    """Quarantined invoice headers (invoice date not a valid yyyy-MM-dd date) with a reason.

    Loadable rows go to a trusted table and quarantined rows to a side
    table, both under the session's work area; the side table is returned.
    """
    good, bad = checks.split_invoice_dates(read_table(spark, zone, "invoice_headers"))
    root = work_area(spark, "quarantine")
    write_parquet(good, f"{root}/invoice_headers.parquet")
    write_parquet(bad, f"{root}/invoice_headers_quarantine.parquet")
    return spark.read.parquet(f"{root}/invoice_headers_quarantine.parquet") \
                .select("InvoiceID", "InvoiceDate", "SourceFile", "reason")


INVOICE_DATE_QUARANTINE_SQL = f"""SELECT InvoiceID, InvoiceDate, SourceFile,
  CASE WHEN InvoiceDate IS NULL THEN 'null' WHEN trim(InvoiceDate) = '' THEN 'blank' ELSE 'unparseable' END AS reason
FROM (SELECT DISTINCT * FROM invoice_headers) WHERE {iso_date('InvoiceDate')} IS NULL"""

EXTRACT_TABLES = ("invoice_lines", "invoice_headers", "customer_accounts")


def extract_row_counts(spark: SparkSession, zone: str) -> DataFrame:
    """Rows and distinct rows per landed raw file of the three extract tables."""
    parts = [quality.rows_per_group(read_table(spark, zone, t), "SourceFile")
             .select(F.lit(t).alias("table_name"), "SourceFile", "rows", "distinct_rows") for t in EXTRACT_TABLES]
    return reduce(DataFrame.unionByName, parts)


EXTRACT_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, SourceFile, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY SourceFile""" for t in EXTRACT_TABLES)


def column_profile(spark: SparkSession, zone: str) -> DataFrame:
    """Exact non-null and approximate distinct counts of every column of the large raw tables."""
    parts = [quality.column_profile(read_table(spark, zone, t), t) for t in ("invoice_lines", "invoice_headers")]
    return reduce(DataFrame.unionByName, parts)


def late_arriving_lines(spark: SparkSession, zone: str, days: int = 3) -> DataFrame:
    """Invoice lines that landed more than three days after their invoice date."""
    return checks.late_arriving_lines(read_table(spark, zone, "invoice_lines"),
                                      read_table(spark, zone, "invoice_headers"), days)


_LANDED = ("make_date(CAST(regexp_extract(d.SourceFile, '([0-9]{4})/([0-9]{2})/([0-9]{2})', 1) AS INTEGER), "
           "CAST(regexp_extract(d.SourceFile, '([0-9]{4})/([0-9]{2})/([0-9]{2})', 2) AS INTEGER), "
           "CAST(regexp_extract(d.SourceFile, '([0-9]{4})/([0-9]{2})/([0-9]{2})', 3) AS INTEGER))")

LATE_ARRIVING_LINES_SQL = f"""WITH {CURRENT_HEADERS},
d AS (SELECT DISTINCT * FROM invoice_lines),
x AS (SELECT d.InvoiceLineID, d.InvoiceID, {iso_date('h.InvoiceDate')} AS invoice_date, {_LANDED} AS landed
      FROM d JOIN cur_headers h ON d.InvoiceID = h.InvoiceID)
SELECT InvoiceLineID, InvoiceID, invoice_date, landed, CAST(date_diff('day', invoice_date, landed) AS INTEGER) AS days_late
FROM x WHERE invoice_date IS NOT NULL AND date_diff('day', invoice_date, landed) > 3"""


def invoice_line_reconciliation(spark: SparkSession, zone: str) -> DataFrame:
    """Every raw invoice line's outcome on its way into the sales fact, per raw file, with the money involved."""
    return checks.invoice_line_reconciliation(read_table(spark, zone, "invoice_lines"), read_table(spark, zone, "invoice_headers"))


_LINE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ("LastEditedWhen", "SourceFile", *LINE_RANK))

INVOICE_LINE_RECONCILIATION_SQL = f"""WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ALL_COLUMNS) AS copy FROM invoice_lines),
ranked AS (SELECT *, row_number() OVER (PARTITION BY InvoiceLineID, copy > 1 ORDER BY {_LINE_ORDER}) AS place FROM numbered)
SELECT SourceFile, CASE WHEN copy > 1 THEN 'repeated' WHEN place > 1 THEN 'superseded'
    WHEN InvoiceID IN (SELECT InvoiceID FROM invoice_headers) THEN 'loaded' ELSE 'no_header' END AS outcome,
  count(*) AS "rows", sum(CASE WHEN NOT isnan(ExtendedPrice) THEN ExtendedPrice END) AS ExtendedPrice
FROM ranked GROUP BY 1, 2""".replace("ALL_COLUMNS", ", ".join(("InvoiceLineID", "LastEditedWhen", "SourceFile", *LINE_RANK)))
