"""Inventory of a zone folder: each entry read with the reader its extension names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.readers import file_format, read_raw


def zone_entries(spark: SparkSession, folder: str) -> list[str]:
    """Names of the direct children of ``folder`` (files or table folders), hidden ones skipped."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def scan_zone(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, format, row_count)`` for every entry of a zone folder.

    The reader is chosen from the last extension before any compression
    suffix; unknown extensions are read as headerless CSV.  Each entry is
    counted by its own Spark job; only the per-entry counts reach the driver.
    """
    parts = []
    for name in zone_entries(spark, folder):
        fmt = file_format(name)
        df = read_raw(spark, f"{folder.rstrip('/')}/{name}", infer_schema=False)
        parts.append(df.groupBy().count().select(F.lit(name).alias("file_name"), F.lit(fmt).alias("format"),
                                                 F.col("count").alias("row_count")))
    if not parts:
        return spark.createDataFrame([], "file_name string, format string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
