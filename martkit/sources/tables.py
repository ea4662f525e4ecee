"""Reading named tables from a zone folder (one Parquet dataset per table)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(zone: str, name: str, fmt: str = "parquet") -> str:
    """Path of table ``name`` in ``zone``: ``<zone>/<name>.<fmt>``."""
    return f"{zone.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, zone: str, name: str) -> DataFrame:
    """Read one Parquet table of a zone; filters and projections push into the scan."""
    return spark.read.parquet(table_path(zone, name))


def read_tables(spark: SparkSession, zone: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several tables of a zone by name."""
    return {n: read_table(spark, zone, n) for n in names}
