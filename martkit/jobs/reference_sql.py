"""Building blocks for reference SQL that restates what a job returns.

Each job module keeps its reference SQL as a top-level constant beside the
job; tests run it in DuckDB over the same Parquet tables (registered as views
under their table names) and compare the results with the Spark job.  The
SQL states the rules plainly: window ``row_number`` for current rows, where
the jobs use partial aggregation.
"""

from __future__ import annotations

from martkit.operators.current import CUSTOMER_RANK, HEADER_RANK, LINE_RANK

def current_cte(name: str, table: str, key: str, rank: tuple[str, ...]) -> str:
    """CTE ``name``: latest row per ``key`` by edit time, source file, then the ranked columns."""
    rest = list(rank)
    order = ", ".join(["LastEditedWhen DESC", "SourceFile DESC"] + [f"{c} DESC NULLS LAST" for c in rest])
    return (f"{name} AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {key} ORDER BY {order}) AS _rn FROM {table}) WHERE _rn = 1)")


def iso_date(expr: str) -> str:
    """SQL for the date of text that is exactly a valid yyyy-MM-dd date, else NULL."""
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END")


def date_key(expr: str) -> str:
    """SQL for the integer yyyyMMdd of a date expression."""
    return f"CAST(year({expr}) * 10000 + month({expr}) * 100 + day({expr}) AS INTEGER)"


def money_sum(expr: str) -> str:
    """SQL for a sum skipping NULL and NaN, as a DOUBLE."""
    return f"SUM(CASE WHEN NOT isnan({expr}) THEN CAST({expr} AS DOUBLE) END)"


CURRENT_LINES = current_cte("cur_lines", "invoice_lines", "InvoiceLineID", LINE_RANK)
CURRENT_HEADERS = current_cte("cur_headers", "invoice_headers", "InvoiceID", HEADER_RANK)
CURRENT_CUSTOMERS = current_cte("cur_customers", "customer_accounts", "CustomerID", CUSTOMER_RANK)

FACT = f"""fact AS (
  SELECT h.CustomerID AS CustomerKey, h.BillToCustomerID AS BillToCustomerKey,
         h.DeliveryMethodID AS DeliveryMethodKey, h.OrderID, h.InvoiceID, l.InvoiceLineID,
         h.SalespersonPersonID AS SalespersonPersonKey, h.CustomerPurchaseOrderNumber, h.IsCreditNote,
         h.CreditNoteReason, l.StockItemID AS StockItemKey, l.Quantity, l.UnitPrice, l.TaxRate, l.TaxAmount,
         l.LineProfit, l.ExtendedPrice, {date_key(iso_date('h.InvoiceDate'))} AS InvoiceDateKey,
         l.Quantity * l.UnitPrice AS SalesAmount
  FROM cur_headers h JOIN cur_lines l ON h.InvoiceID = l.InvoiceID)"""

FACT_CTES = f"WITH {CURRENT_LINES},\n{CURRENT_HEADERS},\n{FACT}"
