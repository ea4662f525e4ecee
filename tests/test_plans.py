"""Plan shape: pruned scans, pushed filters, no cartesian or nested-loop joins, partial aggregation."""

from __future__ import annotations

import re

import pytest

from martkit.jobs import quality, reports


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def read_schemas(plan: str, table: str) -> list[str]:
    out = []
    for block in plan.split("\n\n"):
        if "Scan parquet" in block and f"{table}.parquet" in block:
            out += re.findall(r"ReadSchema: (struct<.*>)", block)
    return out


@pytest.mark.parametrize("job", [reports.sales_by_region_year, reports.sales_by_stock_item,
                                 reports.sales_summary_defaults, reports.credit_notes_by_reason])
def test_reports_read_the_fact_and_no_raw_invoices(spark, sf001, capsys, job):
    plan = plan_text(job(spark, sf001), capsys)
    assert "FactSales" in plan
    assert not read_schemas(plan, "invoice_lines") and not read_schemas(plan, "invoice_headers")
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_fact_build_prunes_long_text(spark, sf001, capsys):
    from martkit.plans.star import fact_sales
    from martkit.sources.tables import read_table
    df = fact_sales(read_table(spark, sf001, "invoice_headers"), read_table(spark, sf001, "invoice_lines"))
    plan = plan_text(df, capsys)
    assert all("Description" not in s for s in read_schemas(plan, "invoice_lines"))
    assert all("Comments" not in s for s in read_schemas(plan, "invoice_headers"))


def test_orphan_check_reads_only_header_keys(spark, sf001, capsys):
    plan = plan_text(quality.orphan_invoice_lines(spark, sf001), capsys)
    assert read_schemas(plan, "invoice_headers") == ["struct<InvoiceID:bigint>"]


def test_aggregates_run_partial_before_the_shuffle(spark, sf001, capsys):
    plan = plan_text(reports.sales_by_stock_item(spark, sf001), capsys)
    assert "partial_sum" in plan


def test_incremental_filter_reaches_the_scan(spark, tmp, capsys):
    import datetime as dt
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "id int, LastEditedWhen timestamp_ntz")
    rows.write.parquet(f"{tmp}/src")
    src = spark.read.parquet(f"{tmp}/src")
    plan = plan_text(src.where(F.col("LastEditedWhen") > F.lit(dt.datetime(2023, 1, 1)).cast("timestamp_ntz")),
                     capsys)
    assert "PushedFilters: [IsNotNull(LastEditedWhen), GreaterThan(LastEditedWhen" in plan


def reading_steps(df) -> str:
    """The steps of the plan of ``df`` before its first shuffle."""
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange ")[-1]


def test_rows_of_rarely_repeated_keys_are_folded_after_the_shuffle(spark, sf001):
    from martkit.operators.clean import drop_duplicates
    from martkit.operators.current import current_invoice_lines
    from martkit.operators.quality import rows_per_group
    from martkit.sources.tables import read_table
    lines = read_table(spark, sf001, "invoice_lines")
    for df in (current_invoice_lines(lines), drop_duplicates(lines), rows_per_group(lines, "SourceFile")):
        assert "Aggregate" not in reading_steps(df) and "Scan parquet" in reading_steps(df)


def test_reconciliation_moves_whole_lines_once(spark, sf001):
    from martkit.plans.checks import invoice_line_reconciliation
    from martkit.sources.tables import read_table
    plan = invoice_line_reconciliation(read_table(spark, sf001, "invoice_lines"), read_table(spark, sf001, "invoice_headers")) \
        ._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet \[[^]]*Description", plan)) == 1


def test_churn_groups_the_fact_once(spark, sf001):
    plan = reports.customer_churn_by_quarter(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet [^ ]*factsales", plan)) == 1


def test_first_merge_moves_rows_once(spark, monkeypatch):
    from martkit.plans import ingest
    from martkit.sinks.tables import work_database
    lines, kept, plans = spark.range(500).selectExpr("id AS line", "id % 90 AS invoice"), ingest.replace_partitions, []

    def noted(rows, name, column, **how):
        placed = rows if how.get("ranged") else rows.hint("rebalance", column)
        plans.append(placed._jdf.queryExecution().executedPlan().toString())
        kept(rows, name, column, **how)

    monkeypatch.setattr(ingest, "replace_partitions", noted)
    name = f"{work_database(spark, 'unit')}.merged"
    ingest.apply_merge(lines.unionAll(lines), name, "invoice", "deleteinsert")
    assert plans[0].count("Exchange ") == 1
    assert spark.table(name).count() == 500
