"""Data tests and table profiles.

Checks are aggregates, never row-by-row loops: a table's not-null and
unique tests share one ``groupBy`` on the tested column, whose partial
aggregation collapses a hot value map-side before the shuffle.  Only verdict
rows (one per test) ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.clean import gathered, quote


class DataTestFailure(Exception):
    """Raised by :func:`enforce` when a data test reports failures."""

    def __init__(self, failed: list[tuple[str, int]]):
        self.failed = failed
        super().__init__("data tests failed: " + ", ".join(f"{n} ({k})" for n, k in failed))


def _stack(pairs: Sequence[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    """``stack`` expression turning (label, value) pairs of one row into rows."""
    args = []
    for label, value in pairs:
        args += [F.lit(label), value]
    return F.stack(F.lit(len(pairs)), *args).alias(name_col, value_col)


def null_failures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, failures)``: rows whose value is null, for each column, in one scan."""
    counts = df.agg(*[F.count_if(F.col(quote(c)).isNull()).cast("int").alias(f"_{i}")
                      for i, c in enumerate(columns)])
    return counts.select(_stack([(c, F.col(f"_{i}")) for i, c in enumerate(columns)],
                                "column_name", "failures"))


def duplicate_keys(df: DataFrame, column: str, value_name: str = "unique_field",
                   count_name: str = "n_records") -> DataFrame:
    """Each non-null value seen in two or more rows, with its row count (exact repeats counted)."""
    c = F.col(quote(column))
    return (df.where(c.isNotNull()).groupBy(c.alias(value_name))
              .agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > 1))


def key_summary(df: DataFrame, column: str) -> DataFrame:
    """One row: ``null_rows`` and ``duplicate_values`` of a column, from one aggregate."""
    per_value = df.groupBy(F.col(quote(column)).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.count_if(F.col("_v").isNotNull() & (F.col("_n") > 1)).cast("bigint").alias("duplicate_values"))


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row, ``failures``: distinct non-null values that occur in more than one row."""
    return key_summary(df, column).select(F.col("duplicate_values").cast("int").alias("failures"))


def verdicts(summary: DataFrame, check_prefix: str) -> DataFrame:
    """not_null and unique verdict rows ``(check_name, failures, should_warn, should_error)``."""
    rows = summary.select(_stack([(f"not_null_{check_prefix}", F.col("null_rows").cast("int")),
                                  (f"unique_{check_prefix}", F.col("duplicate_values").cast("int"))],
                                 "check_name", "failures"))
    return rows.withColumns({"should_warn": F.col("failures") != 0, "should_error": F.col("failures") != 0})


def check_report(tables: Mapping[str, DataFrame], columns: Mapping[str, str] | None = None) -> DataFrame:
    """Not-null and unique tests of one key column per table, one verdict row per test.

    ``columns`` names the tested column per table; by default the table's
    first column.  ``check_name`` is ``<test>_<table>_<column>``.
    """
    parts = []
    for name, df in tables.items():
        col = (columns or {}).get(name, df.columns[0])
        parts.append(verdicts(key_summary(df, col), f"{name}_{col}"))
    return reduce(DataFrame.unionByName, parts)


def enforce(report: DataFrame, report_path: str | None = None) -> None:
    """Fail the run when any verdict has ``should_error``; only failing verdicts are collected.

    With ``report_path`` the verdicts are written there first, so a failed
    run still leaves its report behind.
    """
    if report_path is not None:
        report.write.mode("overwrite").parquet(report_path)
        report = report.sparkSession.read.parquet(report_path)
    failed = [(r["check_name"], r["failures"]) for r in report.where("should_error").collect()]
    if failed:
        raise DataTestFailure(failed)


def table_quality(df: DataFrame, table_name: str, key: str | None = None) -> DataFrame:
    """One quality line: row_count, distinct_rows, null_keys and duplicate_keys of ``key``.

    The whole-row grouping is the only wide shuffle; the key-level step runs on the
    already-grouped rows.
    """
    key = key or df.columns[0]
    rows = gathered(df, df.columns).groupBy(*[F.col(quote(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    per_key = rows.groupBy(F.col(quote(key)).alias("_k")).agg(F.sum("_n").alias("_rows"),
                                                              F.count(F.lit(1)).alias("_distinct"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col("_k").isNotNull() & (F.col("_rows") > 1)).cast("bigint").alias("duplicate_keys"))


def column_profile(df: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """Per column: exact non-null count and approximate distinct count, in one scan.

    NaN counts as a value.  HyperLogLog++ with ``rsd=0.01`` keeps every
    estimate within 5% with overwhelming probability, using a few KB of
    sketch per column per task.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        aggs += [F.count(F.col(quote(c))).alias(f"n{i}"), F.approx_count_distinct(F.col(quote(c)), rsd).alias(f"d{i}")]
    wide = df.agg(*aggs)
    args = []
    for i, c in enumerate(df.columns):
        args += [F.lit(c), F.col(f"n{i}").cast("bigint"), F.col(f"d{i}").cast("bigint")]
    return wide.select(F.lit(table_name).alias("table_name"),
                       F.stack(F.lit(len(df.columns)), *args).alias("column_name", "non_null", "approx_distinct"))


def rows_per_group(df: DataFrame, group: str) -> DataFrame:
    """Per value of ``group``: rows, and distinct rows within the group."""
    whole = gathered(df, df.columns).groupBy(*[F.col(quote(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return whole.groupBy(quote(group)).agg(F.sum("_n").cast("bigint").alias("rows"),
                                           F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
