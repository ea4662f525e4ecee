"""Stacking tables: positional union, and by-name union with source tags."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Positional union keeping duplicates; an untyped null column takes the other side's type."""
    return reduce(DataFrame.union, others, first)


def union_tagged(frames: Mapping[tuple[str, str], DataFrame], namespace_col: str = "namespace",
                 table_col: str = "tableName") -> DataFrame:
    """Stack same-shaped frames by column name, tagging each row with its namespace and table.

    ``frames`` maps ``(namespace, table)`` to a DataFrame.  Columns missing
    from a frame read as null.  No rows move between partitions.
    """
    tagged = [df.select(F.lit(ns).alias(namespace_col), F.lit(table).alias(table_col), *df.columns)
              for (ns, table), df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
