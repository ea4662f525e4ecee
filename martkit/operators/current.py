"""Current-row selection for tables whose rows are re-sent over time.

Raw extracts re-send a row whenever it changes in the source system, and
sometimes send the same row twice.  The current version of an id is the row
with the latest ``LastEditedWhen``; ties go to the later ``SourceFile`` text,
and any remaining tie goes to the greatest row, comparing the other columns
in a fixed rank order (nulls lowest), so the choice never depends on
partitioning.  Long free-text columns are ranked last.

Because the rank is a fixed order, a consumer that needs only some columns
may carry just the prefix of the rank up to the last column it needs: rows
that tie on that prefix are equal in every column the consumer reads, so it
gets exactly the values the full rule would give.  Reports therefore never
scan or shuffle long descriptions they do not use.

The selection is one aggregate, ``max(struct(...))`` per id, over rows
gathered by id first: most ids are sent once or twice, so folding them before
the shuffle would sort a task's whole input to save next to nothing.  Rows of
an id are compared one after another, so an id sent very often takes no more
memory than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.clean import gathered, quote

EDIT_TIME = "LastEditedWhen"
SOURCE_FILE = "SourceFile"

# Tie-break rank of the remaining columns of each extract (long text last).
LINE_RANK = ("InvoiceID", "StockItemID", "Quantity", "UnitPrice", "TaxRate", "TaxAmount", "LineProfit",
             "ExtendedPrice", "Description")
HEADER_RANK = ("CustomerID", "BillToCustomerID", "OrderID", "DeliveryMethodID", "SalespersonPersonID",
               "InvoiceDate", "CustomerPurchaseOrderNumber", "IsCreditNote", "CreditNoteReason", "Comments")
CUSTOMER_RANK = ("CustomerName", "BillToCustomerID", "CustomerCategoryID", "BuyingGroupID", "DeliveryMethodID",
                 "DeliveryCityID", "PostalCityID", "CreditLimit", "AccountOpenedDate", "StandardDiscountPercentage",
                 "IsOnCreditHold", "PhoneNumber", "WebsiteURL", "DeliveryAddressLine1")


def current_rows(df: DataFrame, ids: str | Sequence[str], order: Sequence[str] = (EDIT_TIME, SOURCE_FILE),
                 rank: Sequence[str] | None = None, needed: Sequence[str] | None = None) -> DataFrame:
    """One row per id: the latest by ``order``, then by the columns in ``rank``.

    ``rank`` defaults to table order; columns it omits are ranked after it.
    With ``needed``, only those columns (plus the ids) are returned and only
    the rank prefix they require is carried through the shuffle.  Exact
    repeats collapse to one row.
    """
    id_cols = [ids] if isinstance(ids, str) else list(ids)
    order = [c for c in order if c in df.columns]
    rest = [c for c in (rank or ()) if c in df.columns and c not in id_cols and c not in order]
    rest += [c for c in df.columns if c not in id_cols and c not in order and c not in rest]
    ranked = order + rest
    out_cols = [c for c in df.columns if c in id_cols or needed is None or c in needed]
    if needed is not None:
        last = max([ranked.index(c) for c in needed if c in ranked], default=len(order) - 1)
        ranked = ranked[:max(last + 1, len(order))]
    fields = [F.col(quote(c)).alias(f"_{i}") for i, c in enumerate(ranked)]
    best = (gathered(df.select(*[F.col(quote(c)) for c in dict.fromkeys(id_cols + ranked)]), id_cols)
              .groupBy(*[F.col(quote(c)) for c in id_cols])
              .agg(F.max(F.struct(*fields)).alias("_best")))
    pick = {c: F.col(f"_best._{i}") for i, c in enumerate(ranked)}
    return best.select(*[(F.col(quote(c)) if c in id_cols else pick[c]).alias(c) for c in out_cols])


def current_invoice_lines(lines: DataFrame, needed: Sequence[str] | None = None) -> DataFrame:
    """Current version of every invoice line (per ``InvoiceLineID``)."""
    return current_rows(lines, "InvoiceLineID", rank=LINE_RANK, needed=needed)


def current_invoice_headers(headers: DataFrame, needed: Sequence[str] | None = None) -> DataFrame:
    """Current version of every invoice header (per ``InvoiceID``)."""
    return current_rows(headers, "InvoiceID", rank=HEADER_RANK, needed=needed)


def current_customers(customers: DataFrame, needed: Sequence[str] | None = None) -> DataFrame:
    """Current version of every customer account (per ``CustomerID``)."""
    return current_rows(customers, "CustomerID", rank=CUSTOMER_RANK, needed=needed)


def current_over_time(df: DataFrame, key: str, since: str, rank: Sequence[str], last: str) -> DataFrame:
    """Which row of each ``key`` was current from when to when, as rows landed one after another.

    Column ``since`` says when a row landed.  Returns ``key``, ``since``, ``until`` (excluded, null
    while a row is still current) and the columns of ``rank`` up to ``last``; a landing that
    changed none of these, and made no other row current, gives no row.  At most one row per key
    and landing time reaches the window, however often a row was sent.
    """
    ranked = (EDIT_TIME, SOURCE_FILE, *rank[:list(rank).index(last) + 1])
    by_time = Window.partitionBy(key).orderBy(since)
    known = current_rows(df, (key, since), rank=rank, needed=ranked).withColumn("_row", F.max(F.struct(*ranked)).over(by_time))
    begins = known.withColumn("_before", F.lag("_row").over(by_time)).where(~F.col("_row").eqNullSafe(F.col("_before")))
    return begins.select(key, since, F.lead(since).over(by_time).alias("until"), *[F.col(f"_row.{c}") for c in ranked[2:]])
