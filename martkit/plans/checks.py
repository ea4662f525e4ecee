"""Domain checks on the wholesale extracts: orphans, broken geography, bad dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.dates import strict_iso_date
from martkit.operators.clean import drop_duplicates, gathered
from martkit.operators.current import LINE_RANK, current_customers, current_invoice_headers, current_invoice_lines
from martkit.plans.ingest import landed_date
from martkit.plans.star import customer_geography


def orphan_invoice_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Current lines whose InvoiceID occurs in no header row (the fact would drop them).

    A left anti join: the header side only contributes its key column.
    """
    cur = current_invoice_lines(lines, needed=("InvoiceID", "StockItemID", "SourceFile"))
    return cur.join(headers.select("InvoiceID"), "InvoiceID", "left_anti") \
              .select("InvoiceLineID", "InvoiceID", "StockItemID", "SourceFile")


def customers_missing_geography(customers: DataFrame, cities: DataFrame, provinces: DataFrame,
                                countries: DataFrame) -> DataFrame:
    """Current customers whose delivery city -> province -> country chain breaks, at its first break."""
    cur = current_customers(customers, needed=("DeliveryCityID",))
    geo = customer_geography(cur, cities, provinces, countries)
    level = (F.when(F.col("DeliveryCityID").isNull(), "no_city_id")
              .when(F.col("_city_found").isNull(), "unknown_city")
              .when(F.col("_province_id").isNull(), "no_province_id")
              .when(F.col("_province_found").isNull(), "unknown_province")
              .when(F.col("_country_found").isNull(), "unknown_country"))
    return (geo.select("CustomerID", "DeliveryCityID", level.alias("break_level"))
               .where(F.col("break_level").isNotNull()))


def quarantine_reason(date_col: str = "InvoiceDate"):
    """Why a header cannot load: 'null', 'blank' or 'unparseable'; null for a valid date."""
    text = F.col(date_col)
    return (F.when(strict_iso_date(text).isNotNull(), F.lit(None).cast("string"))
             .when(text.isNull(), "null")
             .when(F.trim(text) == "", "blank")
             .otherwise("unparseable"))


def split_invoice_dates(headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct header rows split into (loadable, quarantined with ``reason``).

    Quarantined plus loadable rows are exactly the distinct input rows.
    """
    distinct = drop_duplicates(headers).withColumn("_reason", quarantine_reason())
    good = distinct.where(F.col("_reason").isNull()).drop("_reason")
    bad = distinct.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def late_arriving_lines(lines: DataFrame, headers: DataFrame, days: int = 3) -> DataFrame:
    """Distinct line rows that landed more than ``days`` days after their invoice date.

    ``landed`` is the date of the row's ``yyyy/MM/dd`` landing folder; the
    invoice date is the current header's strictly valid date.  Lines
    without a header or a valid date are absent.  The lateness filter runs
    before the whole-row dedupe, so only late rows are shuffled for it.
    """
    dates = (current_invoice_headers(headers, needed=("InvoiceDate",))
             .select(F.col("InvoiceID").alias("_inv"), strict_iso_date("InvoiceDate").alias("invoice_date"))
             .where(F.col("invoice_date").isNotNull()))
    late = (lines.join(dates, F.col("InvoiceID") == F.col("_inv"), "inner")
                 .withColumn("landed", landed_date("SourceFile"))
                 .withColumn("days_late", F.datediff("landed", "invoice_date"))
                 .where(F.col("days_late") > days))
    return (late.dropDuplicates(lines.columns)
                .select("InvoiceLineID", "InvoiceID", "invoice_date", "landed", "days_late"))


def invoice_line_reconciliation(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """What became of every raw invoice line, per raw file: rows and money by outcome.

    Of equal rows one goes on and the others are ``repeated``.  Of the rows of a line that go
    on, the current one is ``loaded`` into the sales fact, or has ``no_header`` there; the
    others are ``superseded``.  So outcomes add up to all raw rows.  Whole rows move once, to
    the other rows of their line; only what the outcome needs moves on to the headers.
    """
    rows = gathered(lines, ["InvoiceLineID"]).groupBy(*lines.columns).agg(F.count("*").alias("_copies"))
    rank = F.struct("LastEditedWhen", "SourceFile", *LINE_RANK)
    current = F.max(rank).over(Window.partitionBy("InvoiceLineID"))
    price = F.when(~F.isnan("ExtendedPrice"), F.col("ExtendedPrice"))
    ranked = rows.withColumn("_superseded", rank != current).select(
        "InvoiceID", "SourceFile", price.alias("price"), "_copies", "_superseded")
    invoices = headers.select(F.col("InvoiceID").alias("_invoice")).distinct()
    outcome = F.when(F.col("_superseded"), "superseded").when(F.col("_invoice").isNull(), "no_header").otherwise("loaded")
    told = ranked.join(invoices, F.col("InvoiceID") == F.col("_invoice"), "left")
    share = lambda name, count: F.struct(name.alias("outcome"), count.alias("rows"))
    return (told.select("SourceFile", "price", F.explode(F.array(
                share(outcome, F.lit(1).cast("bigint")), share(F.lit("repeated"), F.col("_copies") - 1))).alias("part"))
            .where("part.rows > 0").groupBy("SourceFile", "part.outcome")
            .agg(F.sum("part.rows").alias("rows"), F.sum(F.col("price") * F.col("part.rows")).alias("ExtendedPrice")))
