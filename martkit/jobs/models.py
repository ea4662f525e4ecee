"""Model jobs: materialized tables and views over the raw zone, and a tested three-wave build.

Models live in a catalog database whose storage is a work folder under the
session's checkpoint root; the raw table a model reads is registered as a
temporary view named after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.plans.models import Run, not_null_test, run_waves, unique_test
from martkit.session import work_area
from martkit.sinks.catalog import ensure_database, materialize_table as build_table, materialize_view as build_view
from martkit.sinks.tables import work_database
from martkit.sources.tables import read_table

MODEL_DB = "models"
BATCH_ID = "batch-2026-01-01"
JOB_NAME = "model_build"

CUSTOMER_INVOICES_MODEL = """
WITH per_invoice AS (
  SELECT CustomerID, InvoiceID, bool_or(IsCreditNote) AS is_credit
  FROM invoice_headers
  GROUP BY CustomerID, InvoiceID
)
SELECT CustomerID,
       count(InvoiceID) AS invoices,
       count_if(is_credit AND InvoiceID IS NOT NULL) AS credit_notes
FROM per_invoice
GROUP BY CustomerID
"""


def _model_db(spark: SparkSession, zone: str) -> None:
    ensure_database(spark, MODEL_DB, work_area(spark, "models_db"))
    read_table(spark, zone, "invoice_headers").createOrReplaceTempView("invoice_headers")


def materialize_table(spark: SparkSession, zone: str) -> DataFrame:
    """Customer invoice counts rebuilt as a model table (dropped and recreated)."""
    _model_db(spark, zone)
    return build_table(spark, f"{MODEL_DB}.model_customer_invoices", CUSTOMER_INVOICES_MODEL)


MATERIALIZE_TABLE_SQL = """SELECT CustomerID, count(DISTINCT InvoiceID) AS invoices,
  count(DISTINCT CASE WHEN IsCreditNote THEN InvoiceID END) AS credit_notes
FROM invoice_headers GROUP BY CustomerID"""


def materialize_view(spark: SparkSession, zone: str) -> DataFrame:
    """A stored view of the credit-note invoices over a model table of all invoice headers."""
    _model_db(spark, zone)
    build_table(spark, f"{MODEL_DB}.model_invoices", "SELECT InvoiceID, CustomerID, IsCreditNote FROM invoice_headers")
    return build_view(spark, f"{MODEL_DB}.model_credit_invoices",
                      f"SELECT * FROM {MODEL_DB}.model_invoices WHERE IsCreditNote = true")


MATERIALIZE_VIEW_SQL = "SELECT InvoiceID, CustomerID, IsCreditNote FROM invoice_headers WHERE IsCreditNote"


def model_build_and_test(spark: SparkSession, zone: str, batch_id: str = BATCH_ID,
                         job: str = JOB_NAME) -> DataFrame:
    """Build the invoice model and its credit-note view in three waves, testing both; the run log."""
    _model_db(spark, zone)
    table, view = f"{MODEL_DB}.model_invoices", f"{MODEL_DB}.model_credit_notes"
    waves = [
        [Run.build("build_table", lambda: build_table(
            spark, table, "SELECT InvoiceID, CustomerID, IsCreditNote FROM invoice_headers"))],
        [Run.build("build_view", lambda: build_view(
            spark, view, f"SELECT * FROM {table} WHERE IsCreditNote = true")),
         Run("not_null_table", not_null_test(spark, table, "InvoiceID")),
         Run("unique_table", unique_test(spark, table, "InvoiceID"))],
        [Run("not_null_view", not_null_test(spark, view, "InvoiceID")),
         Run("unique_view", unique_test(spark, view, "InvoiceID"))],
    ]
    log = run_waves(spark, waves, batch_id, job, f"{work_area(spark, 'model_runs')}/execution_log",
                    f"{work_database(spark, 'model_runs')}.batch")
    return log.select("notebook", "run_order", "status", "failures", "batch_id", "master_notebook")


def _verdict(name: str, order: int, failures_sql: str, gate: str = "") -> str:
    return (f"SELECT '{name}' AS notebook, {order} AS run_order, "
            f"CASE WHEN f > 0 THEN 'error' ELSE 'success' END AS status, CAST(f AS INTEGER) AS failures, "
            f"'{BATCH_ID}' AS batch_id, '{JOB_NAME}' AS master_notebook FROM ({failures_sql}) {gate}")


_NN = "SELECT count_if(InvoiceID IS NULL) AS f FROM {src}"
_UN = "SELECT count(*) AS f FROM (SELECT InvoiceID FROM {src} WHERE InvoiceID IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"
_VIEW = "(SELECT * FROM invoice_headers WHERE IsCreditNote)"
_WAVE1_OK = (f"WHERE ({_NN.format(src='invoice_headers')}) = 0 AND "
             f"({_UN.format(src='invoice_headers')}) = 0")

MODEL_BUILD_AND_TEST_SQL = " UNION ALL ".join([
    f"SELECT 'build_table' AS notebook, 0 AS run_order, 'success' AS status, CAST(NULL AS INTEGER) AS failures, "
    f"'{BATCH_ID}' AS batch_id, '{JOB_NAME}' AS master_notebook",
    f"SELECT 'build_view', 1, 'success', CAST(NULL AS INTEGER), '{BATCH_ID}', '{JOB_NAME}'",
    _verdict("not_null_table", 1, _NN.format(src="invoice_headers")),
    _verdict("unique_table", 1, _UN.format(src="invoice_headers")),
    _verdict("not_null_view", 2, _NN.format(src=_VIEW), _WAVE1_OK),
    _verdict("unique_view", 2, _UN.format(src=_VIEW), _WAVE1_OK),
])
