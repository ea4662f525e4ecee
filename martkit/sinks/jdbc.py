"""Staging tables in an external SQL database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def staging_table(schema: str, table: str) -> str:
    """Name of the staging table for ``schema.table``: ``stg.<schema>_<table>``."""
    return f"stg.{schema}_{table}"


def write_staging(df: DataFrame, url: str, schema: str, table: str, properties: dict[str, str],
                  num_partitions: int | None = None) -> str:
    """Truncate and reload ``stg.<schema>_<table>``, keeping the table definition.

    Overwrite with ``truncate`` empties the table instead of dropping it, so
    grants and column types set in the database survive.  Connection options
    come from the caller and are never logged.  ``num_partitions`` bounds the
    number of concurrent connections.  Returns the staging table name.
    """
    target = staging_table(schema, table)
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.option("truncate", "true").jdbc(url, target, mode="overwrite", properties=properties)
    return target
