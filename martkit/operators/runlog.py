"""Run-log and batch bookkeeping for model builds and data tests.

The execution log holds one row per notebook run (``notebook, start_time,
status, error, execution_time, run_order, batch_id, master_notebook``); the
batch table one row per batch (``batch_id, start_time, status,
master_notebook``).  Outcomes are derived from the log with grouped
aggregates, so they cover every batch at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.aggregates import number_sum

BATCH_KEYS = ("batch_id", "master_notebook")


def succeeded(status_col: str = "status") -> Column:
    """True only for status exactly 'success'; null and anything else count as failed."""
    return F.col(status_col).eqNullSafe(F.lit("success"))


def batch_outcomes(log: DataFrame) -> DataFrame:
    """Succeeded and failed runs per batch, and the batch outcome.

    Rows count as stored (a row appended twice counts twice).
    """
    return (log.groupBy(*BATCH_KEYS)
               .agg(F.count_if(succeeded()).alias("succeeded"), F.count_if(~succeeded()).alias("failed"))
               .withColumn("outcome", F.when(F.col("failed") == 0, "succeeded").otherwise("failed")))


def latest_open_batch(batches: DataFrame) -> DataFrame:
    """Per job, its open batch with the greatest start time (ties to the greater batch id)."""
    best = (batches.where(F.col("status") == "open")
                   .groupBy("master_notebook")
                   .agg(F.max(F.struct("start_time", "batch_id")).alias("_b")))
    return best.select("master_notebook", F.col("_b.batch_id").alias("batch_id"),
                       F.col("_b.start_time").alias("start_time"))


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column | object]) -> DataFrame:
    """Set columns on rows where ``predicate`` is true; other rows (false or null) are unchanged."""
    def value(v):
        return v if isinstance(v, Column) else F.lit(v)
    return df.withColumns({c: F.when(predicate, value(v)).otherwise(F.col(c)) for c, v in assignments.items()})


def close_batches(batches: DataFrame, log: DataFrame) -> DataFrame:
    """Mark batches 'closed' whose runs all succeeded; every other row and column unchanged.

    The per-batch verdict is one aggregate over the log joined back on the
    batch key (one row per batch on both sides).
    """
    all_ok = (log.groupBy(*BATCH_KEYS)
                 .agg(F.bool_and(succeeded()).alias("_all_ok"))
                 .select(*[F.col(k).alias(f"_{k}") for k in BATCH_KEYS], "_all_ok"))
    cond = [F.col(k) == F.col(f"_{k}") for k in BATCH_KEYS]
    joined = batches.join(all_ok, cond[0] & cond[1], "left")
    updated = update_where(joined, F.col("_all_ok"), {"status": "closed"})
    return updated.select(*batches.columns)


def notebook_duration_stats(log: DataFrame) -> DataFrame:
    """Runs, failed runs, mean and longest execution time per notebook, over distinct log rows."""
    distinct = log.dropDuplicates()
    return (distinct.groupBy("notebook")
                    .agg(F.count(F.lit(1)).alias("runs"),
                         F.count_if(~succeeded()).alias("failed_runs"),
                         F.try_divide(number_sum("execution_time"),
                                      F.count("execution_time")).alias("avg_execution_time"),
                         F.max("execution_time").alias("max_execution_time")))


def high_watermark(df: DataFrame, column: str = "ELT_TrustedTimestamp", floor: str = "1900-01-01") -> DataFrame:
    """One row, ``MaxTimestamp``: the greatest value of ``column``, or ``floor`` when there is none."""
    return df.agg(F.coalesce(F.max(column).cast("string"), F.lit(floor)).alias("MaxTimestamp"))
