"""Model builds with data tests, run in ordered waves and logged per run.

A build is a list of waves; each wave is a list of runs (a model
materialization or a data test).  A wave starts only when no earlier wave
had an error; runs inside a wave are independent Spark jobs and run
concurrently.  Every run appends one row to the execution log, and the
batch row is opened first and closed at the end unless a wave before the
last one failed.  Only verdict numbers (one per test) reach the driver.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import quality
from martkit.operators.runlog import close_batches, update_where
from martkit.sinks.files import write_table
from martkit.sinks.tables import publish, stored_rows

LOG_SCHEMA = ("notebook string, start_time double, status string, error string, execution_time double, "
              "run_order int, batch_id string, master_notebook string, failures int")
BATCH_SCHEMA = "batch_id string, start_time bigint, status string, master_notebook string"


@dataclass(frozen=True)
class Run:
    """One notebook run: ``action`` returns the failure count of a test, or None for a build."""

    notebook: str
    action: Callable[[], int | None]

    @classmethod
    def build(cls, notebook: str, step: Callable[[], object]) -> "Run":
        """A build run: ``step`` materializes a model; it reports no failure count."""
        def action() -> None:
            step()
        return cls(notebook, action)


def not_null_test(spark: SparkSession, relation: str, column: str) -> Callable[[], int]:
    """A test counting rows where ``column`` of a catalog relation is null."""
    return lambda: quality.null_failures(spark.table(relation), [column]).first()["failures"]


def unique_test(spark: SparkSession, relation: str, column: str) -> Callable[[], int]:
    """A test counting non-null values of ``column`` that occur in more than one row."""
    return lambda: quality.unique_failures(spark.table(relation), column).first()["failures"]


def _execute(run: Run, order: int, batch_id: str, job: str) -> tuple:
    start = time.time()
    failures, error = None, None
    try:
        failures = run.action()
        status = "error" if failures else "success"
        if failures:
            error = f"{failures} failing rows or values"
    except Exception as exc:
        status, error = "error", f"{type(exc).__name__}: {exc}"
    return (run.notebook, start, status, error, time.time() - start, order, batch_id, job,
            None if failures is None else int(failures))


def open_batch(spark: SparkSession, batches: str, batch_id: str, job: str) -> None:
    """Add an 'open' row for the batch to the batch table ``batches``."""
    row = spark.createDataFrame([(batch_id, int(time.time()), "open", job)], BATCH_SCHEMA)
    current = stored_rows(spark, batches)
    publish(row if current is None else current.unionByName(row), batches)


def close_batch(spark: SparkSession, batches: str, batch_id: str, job: str) -> None:
    """Set the batch's status to 'closed'; every other row unchanged."""
    match = (F.col("batch_id") == batch_id) & (F.col("master_notebook") == job)
    publish(update_where(spark.table(batches), match, {"status": "closed"}), batches)


def close_finished_batches(spark: SparkSession, batches: str, log: DataFrame) -> DataFrame:
    """Close, in the stored batch table, the batches whose runs all succeeded; returns the new table."""
    return publish(close_batches(spark.table(batches), log), batches)


def run_waves(spark: SparkSession, waves: Sequence[Sequence[Run]], batch_id: str, job: str,
              log_path: str, batches: str, parallelism: int = 5) -> DataFrame:
    """Run the waves in order with the failure gate; returns this batch's execution-log rows."""
    open_batch(spark, batches, batch_id, job)
    failed_waves = []
    for order, wave in enumerate(waves):
        if failed_waves:
            break
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = list(pool.map(lambda r: _execute(r, order, batch_id, job), wave))
        write_table(spark.createDataFrame(rows, LOG_SCHEMA), log_path, "parquet", "append")
        if any(r[2] != "success" for r in rows):
            failed_waves.append(order)
    if not failed_waves or failed_waves[0] == len(waves) - 1:
        close_batch(spark, batches, batch_id, job)
    return spark.read.parquet(log_path).where(F.col("batch_id") == batch_id)
