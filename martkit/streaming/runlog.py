"""Batch outcomes kept current while run-log rows stream in, out of order and sometimes twice.

Rows are deduplicated on their full content (a row arriving twice counts
once), then counted per batch.  The aggregate runs in complete mode and
each micro-batch overwrites the outcome table with the full current
result, so a restart from the checkpoint rewrites the same table and never
double counts.  Outcome tables are one row per batch: small next to the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martkit.operators.runlog import BATCH_KEYS, succeeded


def outcome_counts(rows: DataFrame) -> DataFrame:
    """Streaming-safe batch outcomes over distinct rows of a run-log stream."""
    return (rows.dropDuplicates()
                .groupBy(*BATCH_KEYS)
                .agg(F.count_if(succeeded()).alias("succeeded"), F.count_if(~succeeded()).alias("failed"))
                .withColumn("outcome", F.when(F.col("failed") == 0, "succeeded").otherwise("failed")))


def keep_outcomes_current(rows: DataFrame, target: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Maintain the outcome table at ``target`` from a run-log stream."""
    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (outcome_counts(rows).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
