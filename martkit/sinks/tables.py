"""Catalog tables that take new rows without losing the old ones on the way.

Rows go to a new folder first, and readers see them once the catalog points there.  So a job
that stops half-way leaves the table as it was, and a job may read the table that it writes.
Replaced rows stay in their old folders, where running readers still find them; clear those
with the storage's own retention rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import work_area
from martkit.sinks.catalog import ensure_database, evolve_table, quoted

#: Partition columns that only say where rows are stored.
LOAD_NO, KEY_PART = "load_no", "key_part"


def work_database(spark: SparkSession, name: str) -> str:
    """A new database for one run, stored in the session's shared work area."""
    database = f"{name}_{uuid.uuid4().hex[:12]}"
    ensure_database(spark, database, work_area(spark, name))
    return database


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder for rows of table ``name``, in its database's storage."""
    database, table = name.rsplit(".", 1)
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work area and read back: computed once, safe from lost executors."""
    path = work_area(df.sparkSession, "staged")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_rows(spark: SparkSession, name: str) -> DataFrame | None:
    """The rows of table ``name`` without storage columns, or None when there is no such table."""
    return spark.table(name).drop(LOAD_NO, KEY_PART) if spark.catalog.tableExists(name) else None


def publish(df: DataFrame, name: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace all rows of ``name``: ``df`` becomes a table of its own, to which the view ``name`` moves."""
    state = f"{name}_{uuid.uuid4().hex[:12]}"
    df.write.format(fmt).partitionBy(*partition_by).saveAsTable(state)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {quoted(name)} AS SELECT * FROM {quoted(state)}")
    return df.sparkSession.table(name)


def _partitioned(df: DataFrame, name: str, column: str, fmt: str) -> str:
    """Make sure that ``name`` exists with the columns of ``df``; returns a new folder for its rows."""
    spark, folder = df.sparkSession, new_folder(df.sparkSession, name)
    if spark.catalog.tableExists(name):
        evolve_table(spark, name, df.schema)
    else:
        spark.createDataFrame([], df.schema).write.format(fmt).partitionBy(column) \
            .option("path", f"{folder}-first").saveAsTable(name)
    return folder


def replace_partitions(df: DataFrame, name: str, column: str, gone: Sequence[int] | None = (),
                       fmt: str = "parquet", ranged: bool = False) -> None:
    """Make the rows of ``df`` the only ones in the partitions of ``name`` that they fall into.

    ``column`` is the integer partition column, never null.  Partitions listed in ``gone`` lose
    their rows if ``df`` has none for them; None stands for all partitions.  The files of other
    partitions stay as they are.  Partitions move to the new rows one after another, so after a
    stop some are new and some old: run the same replacement again.  ``ranged`` says that each
    task holds a range of ``column`` already, so rows are written where they are.
    """
    spark = df.sparkSession
    folder = _partitioned(df, name, column, fmt)
    placed = df if ranged else df.hint("rebalance", column)  # few files, none too large
    placed.write.format(fmt).partitionBy(column).save(folder)
    written = {r[0] for r in spark.read.format(fmt).schema(df.schema).load(folder).select(column).distinct().collect()}
    present = {int(r[0].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {quoted(name)}").collect()}
    part = lambda value: f"PARTITION ({quoted(column)} = {value})"
    for value in sorted(written & present):
        spark.sql(f"ALTER TABLE {quoted(name)} {part(value)} SET LOCATION '{folder}/{column}={value}'")
    if new := sorted(written - present):
        spark.sql(f"ALTER TABLE {quoted(name)} ADD " + " ".join(f"{part(v)} LOCATION '{folder}/{column}={v}'" for v in new))
    if empty := sorted((present if gone is None else present & set(gone)) - written):
        spark.sql(f"ALTER TABLE {quoted(name)} DROP " + ", ".join(map(part, empty)))
    spark.catalog.refreshTable(name)


def append_load(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Add the rows of ``df`` to ``name`` as one partition, all at once or not at all.

    Earlier loads are never rewritten.  Of two writers that append at the same time one fails.
    """
    spark = df.sparkSession
    folder = _partitioned(df.withColumn(LOAD_NO, F.lit(0)), name, LOAD_NO, fmt)
    df.write.format(fmt).save(folder)
    loads = [int(r[0].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {quoted(name)}").collect()]
    spark.sql(f"ALTER TABLE {quoted(name)} ADD PARTITION ({LOAD_NO} = {max(loads, default=0) + 1}) LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
