"""Run-log jobs: batch outcomes and notebook statistics over the execution log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.operators import runlog
from martkit.sources.tables import read_table


def batch_outcomes(spark: SparkSession, zone: str) -> DataFrame:
    """Succeeded and failed runs per batch and each batch's outcome."""
    return runlog.batch_outcomes(read_table(spark, zone, "run_log"))


BATCH_OUTCOMES_SQL = """SELECT batch_id, master_notebook,
  CAST(count_if(status IS NOT DISTINCT FROM 'success') AS BIGINT) AS succeeded,
  CAST(count_if(status IS DISTINCT FROM 'success') AS BIGINT) AS failed,
  CASE WHEN count_if(status IS DISTINCT FROM 'success') = 0 THEN 'succeeded' ELSE 'failed' END AS outcome
FROM run_log GROUP BY 1, 2"""


def notebook_duration_stats(spark: SparkSession, zone: str) -> DataFrame:
    """Runs, failed runs, mean and longest execution time per notebook."""
    return runlog.notebook_duration_stats(read_table(spark, zone, "run_log"))


NOTEBOOK_DURATION_STATS_SQL = """SELECT notebook, count(*) AS runs,
  CAST(count_if(status IS DISTINCT FROM 'success') AS BIGINT) AS failed_runs,
  CAST(SUM(CAST(execution_time AS DECIMAL(32,6))) AS DOUBLE) / COUNT(execution_time) AS avg_execution_time,
  max(execution_time) AS max_execution_time
FROM (SELECT DISTINCT * FROM run_log) GROUP BY notebook"""
