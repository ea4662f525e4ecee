"""Writing tables to storage: formats, save modes and schema handling.

Tables are folders of files written by Spark's committer, so a failed job
leaves no partial table behind and a rerun with ``overwrite`` rewrites the
same result.  A table format with transactional merges is not assumed: the
mutation operators return the next state and these sinks write it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from martkit.session import path_exists

SAVE_MODES = ("append", "overwrite", "ignore", "error", "errorifexists")
SECOND_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: Sequence[str] | None = None, options: dict[str, str] | None = None) -> None:
    """Write ``df`` to ``path`` in ``fmt`` under a standard save mode."""
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    writer = df.write.format(fmt).mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", timestamp_format: str = SECOND_TIMESTAMP,
              options: dict[str, str] | None = None) -> None:
    """CSV with a header; timestamps to the second; text kept exactly (quotes doubled, spaces kept)."""
    opts = {**CSV_WRITE_OPTIONS, "timestampFormat": timestamp_format,
            "timestampNTZFormat": timestamp_format, **(options or {})}
    write_table(df, path, "csv", mode, options=opts)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON lines, one object per row; timestamps keep their microseconds."""
    write_table(df, path, "json", mode, options={"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})


def write_orc(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """ORC files."""
    write_table(df, path, "orc", mode)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Parquet files."""
    write_table(df, path, "parquet", mode)


def existing_schema(spark: SparkSession, path: str, fmt: str = "parquet"):
    """Schema of the table at ``path``, or None when there is none (reads metadata only)."""
    if not path_exists(spark, path):
        return None
    return spark.read.format(fmt).load(path).schema


def merge_schema_frame(df: DataFrame, old_schema) -> DataFrame:
    """``df`` reshaped to the old columns in their order (missing ones null), then its new columns."""
    if old_schema is None:
        return df
    new_names = {c.lower(): c for c in df.columns}
    cols = []
    for f in old_schema.fields:
        if f.name.lower() in new_names:
            cols.append(F.col(f"`{new_names[f.name.lower()]}`").alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    old_names = {f.name.lower() for f in old_schema.fields}
    cols += [F.col(f"`{c}`") for c in df.columns if c.lower() not in old_names]
    return df.select(*cols)


def overwrite_merge_schema(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite the rows of a table but keep its columns.

    Old columns stay in their order and read as null for the new rows; new
    columns are added last.  Only the old schema is read, never its rows, so
    overwriting the same path is safe.
    """
    write_table(merge_schema_frame(df, existing_schema(spark, path, fmt)), path, fmt, "overwrite")


def overwrite_replace_schema(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite a table; the new schema replaces the old one."""
    write_table(df, path, fmt, "overwrite")


def try_write(df: DataFrame, path: str, mode: str, fmt: str = "parquet") -> str:
    """Write under ``mode`` and report ``'written'`` or ``'failed'`` (target exists under error modes)."""
    try:
        write_table(df, path, fmt, mode)
        return "written"
    except AnalysisException:
        return "failed"


def with_batch_tags(df: DataFrame, batch_id, job_name: str, load_epoch=None) -> DataFrame:
    """Tag rows with a batch id, the job name and an optional load time in epoch seconds.

    Each tag may be a literal or a Column (for example a per-row batch id).
    """
    def as_col(v):
        return v if not isinstance(v, (str, int, float)) and v is not None else F.lit(v)
    tags = {"batch_id": as_col(batch_id).cast("string"), "job_name": F.lit(job_name)}
    if load_epoch is not None:
        tags["load_epoch"] = as_col(load_epoch).cast("bigint")
    return df.withColumns(tags)
