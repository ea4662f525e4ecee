"""Writing the curated star schema as catalog tables: dimensions first, then the fact.

Dimensions are rebuilt whole and keep columns that their last state had.  The fact is stored
by invoice month.  It is either rebuilt, or brought up to date from the rows that landed since
the last refresh: then only months with changed lines are written again.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.clean import stamp_curated
from martkit.plans import star
from martkit.sinks.catalog import materialize_view
from martkit.sinks.files import merge_schema_frame
from martkit.sinks.tables import publish, replace_partitions, staged, stored_rows

#: Partition column of the fact: ``yyyyMM`` of the invoice date, 0 without a valid date.
INVOICE_MONTH = "InvoiceMonth"
#: View of the fact as readers know it, without storage columns; made once the fact is complete.
SALES = "Sales"


def write_dimension(df: DataFrame, database: str, name: str) -> DataFrame:
    """Replace the rows of dimension ``name``, keeping columns that only its last state had."""
    old = stored_rows(df.sparkSession, f"{database}.{name}")
    return publish(df if old is None else merge_schema_frame(df, old.schema), f"{database}.{name}")


def fact_rows(headers: DataFrame, lines: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Rows of the fact as stored: with the invoice date's text and month."""
    month = F.coalesce(F.floor(F.col("InvoiceDateKey") / 100), F.lit(0)).cast("int")
    return stamp_curated(star.sales_fact(headers, lines), as_of).withColumn(INVOICE_MONTH, month)


def write_fact(headers: DataFrame, lines: DataFrame, database: str, as_of: dt.date | None = None) -> None:
    """Rebuild FactSales in full."""
    replace_partitions(fact_rows(headers, lines, as_of), f"{database}.{star.FACT_SALES}", INVOICE_MONTH, gone=None)
    columns = ", ".join((*star.FACT_COLUMNS, "ETL_Curated"))
    materialize_view(headers.sparkSession, f"{database}.{SALES}", f"SELECT {columns} FROM {database}.{star.FACT_SALES}")


def same_line(old: str, new: str) -> Column:
    """Whether two fact rows hold equal values, apart from the load date; nulls equal, NaN equal."""
    values = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in (*star.FACT_COLUMNS, "InvoiceDate")])
    return values(old).eqNullSafe(values(new))


def refresh_fact(headers: DataFrame, lines: DataFrame, new_headers: DataFrame, new_lines: DataFrame, database: str,
                 as_of: dt.date | None = None) -> DataFrame:
    """Bring FactSales up to date with rows that landed since it was last written.

    ``headers`` and ``lines`` hold every extract row, ``new_headers`` and ``new_lines`` those of
    them that the fact doesn't know.  Lines are looked at again if a row of theirs or of their
    invoice is new; all others keep their stored rows.  An absent fact is built in full.

    Returns ``Year``, ``outcome`` (added, removed, changed or unchanged) and ``Lines``.  After a
    stop, run the same refresh again: the fact ends up the same, but lines that the first run
    had stored already count as unchanged.
    """
    spark, name = headers.sparkSession, f"{database}.{star.FACT_SALES}"
    if not spark.catalog.tableExists(f"{database}.{SALES}"):
        write_fact(headers, lines, database, as_of)
        return _by_year(spark.table(name).groupBy(INVOICE_MONTH).agg(F.count("*").alias("Lines"))
                        .withColumn("outcome", F.lit("added")))
    of_new_headers = lines.join(new_headers.select("InvoiceID").distinct(), "InvoiceID", "left_semi")
    ids = staged(of_new_headers.select("InvoiceLineID").union(new_lines.select("InvoiceLineID")).distinct())
    seen_lines = lines.join(ids, "InvoiceLineID", "left_semi")
    seen_headers = headers.join(seen_lines.select("InvoiceID").distinct(), "InvoiceID", "left_semi")
    now = staged(fact_rows(seen_headers, seen_lines, as_of))
    # Whole rows are looked up only in months that hold such lines, which ids and months alone tell.
    seen_months = [r[0] for r in spark.table(name).select("InvoiceLineID", INVOICE_MONTH).join(ids, "InvoiceLineID", "left_semi")
                   .select(INVOICE_MONTH).distinct().collect()]
    before = spark.table(name).where(F.col(INVOICE_MONTH).isin(seen_months)).join(ids, "InvoiceLineID", "left_semi").alias("old")
    outcome = F.when(F.col("old.InvoiceLineID").isNull(), "added").when(F.col("new.InvoiceLineID").isNull(), "removed") \
        .when(same_line("old", "new"), "unchanged").otherwise("changed")
    changes = staged(before.join(now.alias("new"), F.col("old.InvoiceLineID") == F.col("new.InvoiceLineID"), "full").select(
        outcome.alias("outcome"), F.col(f"old.{INVOICE_MONTH}").alias("old_month"), F.col(f"new.{INVOICE_MONTH}").alias("new_month"))
        .groupBy("outcome", "old_month", "new_month").agg(F.count("*").alias("Lines"))).where("outcome <> 'unchanged'")
    months = sorted({m for r in changes.select("old_month", "new_month").distinct().collect() for m in r if m is not None})
    if months:
        touched = F.col(INVOICE_MONTH).isin(months)
        kept = spark.table(name).where(touched).join(ids, "InvoiceLineID", "left_anti")
        replace_partitions(kept.unionByName(now.where(touched)), name, INVOICE_MONTH, gone=months)
    counted = changes.select(F.coalesce("new_month", "old_month").alias(INVOICE_MONTH), "outcome", "Lines")
    stored = spark.table(name).groupBy(INVOICE_MONTH).agg(F.count("*").alias("Lines"))
    touched_lines = counted.where("outcome <> 'removed'").select(INVOICE_MONTH, (-F.col("Lines")).alias("Lines"))
    unchanged = stored.unionByName(touched_lines).withColumn("outcome", F.lit("unchanged"))
    return _by_year(counted.unionByName(unchanged))


def _by_year(counts: DataFrame) -> DataFrame:
    year = F.when(F.col(INVOICE_MONTH) > 0, F.floor(F.col(INVOICE_MONTH) / 100)).cast("int")
    return counts.groupBy(year.alias("Year"), "outcome").agg(F.sum("Lines").alias("Lines")).where("Lines > 0")


def row_counts(spark: SparkSession, database: str, names) -> DataFrame:
    """``(table_name, row_count)`` of curated tables, counted from the stored files."""
    parts = [spark.table(f"{database}.{n}").groupBy().count()
             .select(F.lit(n).alias("table_name"), F.col("count").alias("row_count")) for n in names]
    return reduce(DataFrame.unionByName, parts)


def refresh_star_schema(trusted: dict[str, DataFrame], database: str, as_of: dt.date | None = None) -> DataFrame:
    """Rebuild the five curated tables from trusted inputs and report their row counts.

    The four dimensions are independent Spark jobs and are written
    concurrently; the fact is written after all of them succeeded.

    ``trusted`` maps table names (customer_accounts, customer_categories,
    buying_groups, cities, state_provinces, countries, calendar_dates,
    delivery_methods, people, invoice_headers, invoice_lines) to DataFrames.
    """
    t = trusted
    dimensions = {
        star.DIM_CUSTOMER: star.dim_customer(t["customer_accounts"], t["customer_categories"], t["buying_groups"],
                                             t["cities"], t["state_provinces"], t["countries"], as_of),
        star.DIM_DATE: star.dim_date(t["calendar_dates"], as_of),
        star.DIM_DELIVERY_METHODS: star.dim_delivery_method(t["delivery_methods"], as_of),
        star.DIM_SALES_PERSON: star.dim_sales_person(t["people"], as_of),
    }
    with ThreadPoolExecutor(max_workers=len(dimensions)) as pool:
        list(pool.map(lambda item: write_dimension(item[1], database, item[0]), dimensions.items()))
    write_fact(t["invoice_headers"], t["invoice_lines"], database, as_of)
    return row_counts(t["invoice_lines"].sparkSession, database, star.CURATED_TABLES)
