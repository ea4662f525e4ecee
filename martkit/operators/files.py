"""File manifests and drift: SHA-256 fingerprints of landed files, compared by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POLICIES = ("bypass", "warn", "error")


class FingerprintDrift(Exception):
    """Raised under the 'error' policy when any file is not 'same'."""


def _relative(path_col: str, root: str):
    base = F.regexp_replace(F.col(path_col), r"^file:(//)?", "")
    root_clean = root.replace("file://", "").replace("file:", "").rstrip("/")
    return F.substring(base, len(root_clean) + 2, 1 << 30)


def file_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """``(hash, file)``: lower-case hex SHA-256 of each file's bytes, path relative to ``root``.

    Files are read whole, one row each, in parallel across tasks.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "content"))
    return files.select(F.sha2("content", 256).alias("hash"), _relative("path", root).alias("file"))


def fingerprint_drift(stored: DataFrame, current: DataFrame, policy: str = "warn") -> DataFrame:
    """Compare two ``(hash, file)`` manifests by path: same, changed, added or removed.

    ``warn`` reports; ``error`` reports and then fails unless every file is
    'same' (see :func:`enforce_drift`); ``bypass`` compares nothing and
    returns no rows.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown drift policy {policy!r}; expected one of {POLICIES}")
    s = stored.select(F.col("file").alias("_sf"), F.col("hash").alias("stored_hash"))
    c = current.select(F.col("file").alias("_cf"), F.col("hash").alias("current_hash"))
    if policy == "bypass":
        s = s.where(F.lit(False))
        c = c.where(F.lit(False))
    joined = s.join(c, F.col("_sf") == F.col("_cf"), "full")
    status = (F.when(F.col("_cf").isNull(), "removed")
               .when(F.col("_sf").isNull(), "added")
               .when(F.col("stored_hash").eqNullSafe(F.col("current_hash")), "same")
               .otherwise("changed"))
    return joined.select(F.coalesce("_sf", "_cf").alias("file"), "stored_hash", "current_hash",
                         status.alias("status"))


def enforce_drift(report: DataFrame, policy: str = "warn", report_path: str | None = None) -> None:
    """Under the 'error' policy, fail when any file is not 'same' (only those rows are collected).

    With ``report_path`` the report is written there first, so a failed run
    still leaves its report behind.
    """
    if report_path is not None:
        report.write.mode("overwrite").parquet(report_path)
        report = report.sparkSession.read.parquet(report_path)
    if policy != "error":
        return
    bad = report.where(F.col("status") != "same").select("file", "status").limit(20).collect()
    if bad:
        raise FingerprintDrift("files drifted: " + ", ".join(f"{r['file']} ({r['status']})" for r in bad))
