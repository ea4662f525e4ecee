"""Sink jobs: write a raw table in a format or save mode and read back what was stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.unions import union_tagged as stack_tagged
from martkit.plans.ingest import landed_date
from martkit.plans.star import dim_sales_person
from martkit.session import work_area
from martkit.sinks import files as sinks
from martkit.sinks.catalog import ensure_database, overwrite_table as refresh
from martkit.sinks.files import SAVE_MODES, try_write
from martkit.sources.readers import read_csv, read_json, read_orc
from martkit.sources.tables import read_table

AS_OF = dt.date(2026, 1, 1)


def write_csv(spark: SparkSession, zone: str) -> DataFrame:
    """Invoice headers written as CSV with a header and read back as text."""
    path = f"{work_area(spark, 'csv')}/invoice_headers.csv"
    sinks.write_csv(read_table(spark, zone, "invoice_headers"), path)
    return read_csv(spark, path, header=True)


WRITE_CSV_SQL = """SELECT CAST(InvoiceID AS VARCHAR) AS InvoiceID, CAST(CustomerID AS VARCHAR) AS CustomerID,
  CAST(BillToCustomerID AS VARCHAR) AS BillToCustomerID, CAST(OrderID AS VARCHAR) AS OrderID,
  CAST(DeliveryMethodID AS VARCHAR) AS DeliveryMethodID, CAST(SalespersonPersonID AS VARCHAR) AS SalespersonPersonID,
  InvoiceDate, CAST(CustomerPurchaseOrderNumber AS VARCHAR) AS CustomerPurchaseOrderNumber,
  CAST(IsCreditNote AS VARCHAR) AS IsCreditNote, CreditNoteReason, Comments,
  strftime(LastEditedWhen, '%Y-%m-%d %H:%M:%S') AS LastEditedWhen, SourceFile
FROM invoice_headers"""


def write_orc(spark: SparkSession, zone: str) -> DataFrame:
    """Invoice headers written as ORC and read back unchanged."""
    path = f"{work_area(spark, 'orc')}/invoice_headers.orc"
    sinks.write_orc(read_table(spark, zone, "invoice_headers"), path)
    return read_orc(spark, path)


WRITE_ORC_SQL = "SELECT * FROM invoice_headers"


def write_json(spark: SparkSession, zone: str) -> DataFrame:
    """Invoice headers written as JSON lines and read back with the table's schema."""
    headers = read_table(spark, zone, "invoice_headers")
    path = f"{work_area(spark, 'json')}/invoice_headers.json"
    sinks.write_json(headers, path)
    return read_json(spark, path, schema=headers.schema)


WRITE_JSON_SQL = "SELECT * FROM invoice_headers"


def write_modes(spark: SparkSession, zone: str) -> DataFrame:
    """Each save mode applied to a target already holding the 2022-2023 customer extracts."""
    customers = read_table(spark, zone, "customer_accounts")
    year = F.year(landed_date("SourceFile"))
    first, second = customers.where(year.isin(2022, 2023)), customers.where(~year.isin(2022, 2023))
    root = work_area(spark, "modes")
    rows = []
    for mode in SAVE_MODES:
        target = f"{root}/{mode}"
        sinks.write_parquet(first, target)
        outcome = try_write(second, target, mode)
        rows.append((mode, outcome, spark.read.parquet(target).count()))
    return spark.createDataFrame(rows, "mode string, outcome string, row_count bigint")


WRITE_MODES_SQL = """WITH c AS (SELECT CAST(regexp_extract(SourceFile, '([0-9]{4})/[0-9]{2}/[0-9]{2}', 1) AS INTEGER) AS y
                   FROM customer_accounts),
n AS (SELECT CAST(count_if(y IN (2022, 2023)) AS BIGINT) AS a,
             CAST(count_if(y NOT IN (2022, 2023)) AS BIGINT) AS b FROM c)
SELECT 'append' AS mode, 'written' AS outcome, a + b AS row_count FROM n
UNION ALL SELECT 'overwrite', 'written', b FROM n
UNION ALL SELECT 'ignore', 'written', a FROM n
UNION ALL SELECT 'error', 'failed', a FROM n
UNION ALL SELECT 'errorifexists', 'failed', a FROM n"""


def overwrite_replace_schema(spark: SparkSession, zone: str) -> DataFrame:
    """A customer table overwritten by invoice headers, whose schema replaces the old one."""
    target = f"{work_area(spark, 'replace')}/target"
    sinks.write_parquet(read_table(spark, zone, "customer_accounts"), target)
    sinks.overwrite_replace_schema(read_table(spark, zone, "invoice_headers"), target)
    return spark.read.parquet(target)


OVERWRITE_REPLACE_SCHEMA_SQL = "SELECT * FROM invoice_headers"


def overwrite_merge_schema(spark: SparkSession, zone: str, as_of: dt.date = AS_OF) -> DataFrame:
    """A people table overwritten by the salesperson dimension, keeping the old columns."""
    people = read_table(spark, zone, "people")
    target = f"{work_area(spark, 'merge')}/target"
    sinks.write_parquet(people, target)
    sinks.overwrite_merge_schema(spark, dim_sales_person(people, as_of), target)
    return spark.read.parquet(target)


OVERWRITE_MERGE_SCHEMA_SQL = """SELECT CAST(NULL AS BIGINT) AS PersonID, FullName, CAST(NULL AS VARCHAR) AS PreferredName,
  CAST(NULL AS BOOLEAN) AS IsEmployee, CAST(NULL AS BOOLEAN) AS IsSalesperson, CAST(NULL AS VARCHAR) AS EmailAddress,
  CAST(NULL AS VARCHAR) AS PhoneNumber, CAST(NULL AS TIMESTAMP) AS ValidFrom, CAST(NULL AS TIMESTAMP) AS ValidTo,
  PersonID AS SalesPersonKey, DATE '2026-01-01' AS ETL_Curated
FROM people WHERE IsSalesperson"""


def write_parquet(spark: SparkSession, zone: str) -> DataFrame:
    """Invoice lines written as Parquet to a fresh folder and read back."""
    path = f"{work_area(spark, 'parquet')}/invoice_lines.parquet"
    sinks.write_parquet(read_table(spark, zone, "invoice_lines"), path)
    return spark.read.parquet(path)


WRITE_PARQUET_SQL = "SELECT * FROM invoice_lines"


def overwrite_table(spark: SparkSession, zone: str) -> DataFrame:
    """A catalog table fully refreshed twice, ending with the invoice headers."""
    ensure_database(spark, "trusted_zone", work_area(spark, "trusted_db"))
    refresh(read_table(spark, zone, "customer_accounts"), "trusted_zone.sales_invoices")
    refresh(read_table(spark, zone, "invoice_headers"), "trusted_zone.sales_invoices")
    return spark.table("trusted_zone.sales_invoices")


OVERWRITE_TABLE_SQL = "SELECT * FROM invoice_headers"


def union_tagged(spark: SparkSession, zone: str) -> DataFrame:
    """Edit times of the three extract tables stacked by name, tagged with namespace and table."""
    frames = {("raw_zone", t): read_table(spark, zone, t).select("SourceFile", "LastEditedWhen")
              for t in ("invoice_lines", "invoice_headers", "customer_accounts")}
    return stack_tagged(frames)


UNION_TAGGED_SQL = " UNION ALL ".join(
    f"SELECT 'raw_zone' AS namespace, '{t}' AS tableName, SourceFile, LastEditedWhen FROM {t}"
    for t in ("invoice_lines", "invoice_headers", "customer_accounts"))
