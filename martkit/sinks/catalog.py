"""Catalog tables and views: model materializations, schema evolution, snapshots.

Models are SQL statements or DataFrames materialized as catalog tables
(full rebuild) or views (stored queries that always read current rows).
Table data lives under the database location, which callers point at the
shared storage of the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """A table name with each of its parts quoted for SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if absent, optionally at a given storage location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)}{where}")


def overwrite_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Full refresh of a catalog table: replace its rows (and schema) with ``df``."""
    df.write.format(fmt).mode("overwrite").saveAsTable(name)


def append_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Append ``df`` to a catalog table, creating it when absent."""
    df.write.format(fmt).mode("append").saveAsTable(name)


def materialize_table(spark: SparkSession, name: str, query: str | DataFrame, fmt: str = "parquet") -> DataFrame:
    """Rebuild table ``name`` from a query (CTEs allowed): drop it if present, create it from the result.

    Building twice, or after the source changed, leaves exactly the latest
    result.
    """
    df = spark.sql(query) if isinstance(query, str) else query
    spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")
    df.write.format(fmt).saveAsTable(name)
    return spark.table(name)


def materialize_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a stored view; reading it always reflects the current rows of its sources."""
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(name)} AS {query}")
    return spark.table(name)


def evolve_table(spark: SparkSession, name: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Create ``name`` with ``schema`` if absent, else add the columns it lacks at the end.

    Existing rows are not rewritten: they read new columns as null.  A second
    run changes nothing.
    """
    if not spark.catalog.tableExists(name):
        spark.createDataFrame([], schema).write.format(fmt).saveAsTable(name)
        return spark.table(name)
    present = {f.name.lower() for f in spark.table(name).schema.fields}
    missing = [f for f in schema.fields if f.name.lower() not in present]
    if missing:
        cols = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in missing)
        spark.sql(f"ALTER TABLE {quoted(name)} ADD COLUMNS ({cols})")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def catalog_snapshot(spark: SparkSession, database: str) -> DataFrame:
    """Every column of every table in ``database``: namespace, table, column, type and position.

    Identifiers are lower-cased.  Only catalog metadata is read, never
    table rows, so the listing is built from the schemas the catalog holds.
    """
    rows = []
    for table in spark.catalog.listTables(database):
        if table.isTemporary:
            continue
        fields = spark.table(f"{quoted(database)}.{quoted(table.name)}").schema.fields
        rows += [(database.lower(), table.name.lower(), f.name.lower(), f.dataType.simpleString(), i + 1)
                 for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "namespace string, table_name string, col_name string, "
                                       "data_type string, ordinal int")
