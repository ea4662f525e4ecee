"""Readers for raw and trusted files: CSV, Parquet, ORC, JSON, whole texts, JDBC.

Every reader returns a lazy DataFrame; Spark splits the files over the
cluster, and Parquet/ORC scans receive pushed-down filters and pruned
columns.  Schemas may be declared to skip inference (one pass instead of
two over text sources).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

COMPRESSION_SUFFIXES = (".gz", ".gzip", ".bz2", ".snappy", ".zst", ".lz4", ".deflate", ".xz", ".zlib")
KNOWN_FORMATS = ("csv", "parquet", "orc", "json")
FORMAT_LABELS = {"csv": "csv", "parquet": "parquet", "orc": "orc", "json": "json", "jsonl": "json",
                 "ndjson": "json", "delta": "delta", "txt": "headerless", "dat": "headerless"}

# How extracts are quoted: RFC 4180 style, a doubled quote inside a quoted field.  An empty
# unquoted field is null and a quoted empty field ("") is empty text: the null marker is set
# to a character that never appears in text, so only truly empty fields map to null.
NULL_MARKER = "\u0000"
CSV_READ_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "nullValue": NULL_MARKER}


def file_format(path: str) -> str:
    """Reader for a raw file: its last extension before any compression suffix.

    ``a.csv.gz`` is CSV; ``a.csv.parquet`` is Parquet; an unknown extension
    falls back to ``'headerless'`` (CSV whose first line is data).
    """
    name = posixpath.basename(path.rstrip("/")).lower()
    for suffix in COMPRESSION_SUFFIXES:
        if name.endswith(suffix):
            name = name[: -len(suffix)]
            break
    ext = name.rsplit(".", 1)[-1] if "." in name else ""
    return ext if ext in KNOWN_FORMATS else "headerless"


def read_csv(spark: SparkSession, path: str, header: bool = True, infer_schema: bool = False,
             schema: StructType | str | None = None, encoding: str | None = None,
             options: dict[str, str] | None = None) -> DataFrame:
    """CSV with (or without) a header, as text columns unless inferred or declared.

    Quoted fields may span lines and double their quotes.  Empty unquoted
    fields read as null.  Inference takes one pass over the files; inferred
    timestamps are read zone-less.
    """
    opts = {**CSV_READ_OPTIONS, "header": str(header).lower(), **(options or {})}
    if encoding:
        opts["encoding"] = encoding
    reader = spark.read.options(**opts)
    if infer_schema and schema is None:
        schema = zone_free(spark.read.options(**opts, inferSchema="true").csv(path).schema)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def zone_free(schema: StructType) -> StructType:
    """An inferred schema with its time-zone timestamps replaced by zone-less ones.

    Extract timestamps carry no zone; reading them as session-zone instants
    would shift wall-clock times that fall in a daylight-saving gap.
    """
    return StructType([StructField(f.name, TimestampNTZType(), f.nullable) if isinstance(f.dataType, TimestampType)
                       else f for f in schema.fields])


def read_csv_headerless(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> DataFrame:
    """CSV of unknown layout: text columns ``_c0 ...``, the first line being data."""
    return read_csv(spark, path, header=False, options=options)


STANDARD_CHARSETS = ("iso-8859-1", "us-ascii", "utf-16", "utf-16be", "utf-16le", "utf-32", "utf-8")


def allow_code_page(spark: SparkSession, encoding: str) -> None:
    """Let the session's file sources use ``encoding``.

    Spark accepts only a few standard charsets unless the Java charsets
    setting is on; a legacy code page such as windows-1252 switches it on for
    this session (it only widens the accepted set).
    """
    if encoding.lower() not in STANDARD_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def read_csv_encoded(spark: SparkSession, path: str, schema: StructType | str,
                     encoding: str = "windows-1252") -> DataFrame:
    """CSV in a legacy code page, first row as header, typed by a declared schema.

    Every line break ends a row (no multi-line fields); a field that does not
    convert to its type becomes null.
    """
    allow_code_page(spark, encoding)
    return read_csv(spark, path, header=True, schema=schema, encoding=encoding,
                    options={"multiLine": "false", "mode": "PERMISSIVE",
                             "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"})


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              multi_line: bool = False, recursive: bool = False) -> DataFrame:
    """JSON lines by default; ``multi_line`` for files holding one document or one array.

    ``recursive`` reads every file in the folder tree under ``path``.
    """
    reader = spark.read.option("multiLine", str(multi_line).lower())
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    reader = reader.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    """ORC files."""
    return spark.read.orc(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files."""
    return spark.read.parquet(path)


def read_raw(spark: SparkSession, path: str, schema: StructType | str | None = None,
             infer_schema: bool = True, multi_line: bool = True) -> DataFrame:
    """Read a raw file choosing the reader from its extension (see :func:`file_format`).

    ``multi_line`` off lets Spark split large CSV files over many tasks; only files
    without line breaks inside fields may be read so.  CSV files of one folder must have
    their columns in the same order; reading fails on a header that differs.
    """
    fmt = file_format(path)
    if fmt == "csv":
        options = {"multiLine": str(multi_line).lower(), "enforceSchema": "false"}
        return read_csv(spark, path, header=True, infer_schema=infer_schema, schema=schema, options=options)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "orc":
        return spark.read.orc(path)
    if fmt == "json":
        return read_json(spark, path, schema)
    return read_csv_headerless(spark, path)


def read_zone_file(spark: SparkSession, path: str, label: str | None = None) -> DataFrame:
    """Read a trusted or curated file by a format label, or by extension when no label is given.

    ``delta`` works only where its package is installed.
    """
    if label is None:
        return read_raw(spark, path)
    fmt = FORMAT_LABELS.get(label.strip().lower())
    if fmt is None:
        raise ValueError(f"unknown file format label {label!r}")
    if fmt == "headerless":
        return read_csv_headerless(spark, path)
    if fmt == "csv":
        return read_csv(spark, path, infer_schema=True)
    if fmt == "json":
        return read_json(spark, path)
    return spark.read.format(fmt).load(path)


CONTROL_COLUMNS = ("InputRawBlobFile", "OutputTrustedBlobFile", "OutputTrustedFileFormat",
                   "OutputTrustedFileWriteMode", "KeyColumns", "TargetName", "Workspace", "Raw_Lakehouse",
                   "Trusted_Lakehouse")
CONTROL_OPTIONAL = ("ToDateColumns", "NullConversionColumns", "RenameColumns", "ColumnTypes", "MultiLine",
                    "LatestBy")


def read_control_table(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the ingest control CSV files under ``path``, recursively, as strings.

    Fields are double-quoted where needed with backslash escapes.  Optional
    columns absent from the files are added as nulls.
    """
    df = (spark.read.option("header", "true").option("quote", '"').option("escape", "\\")
          .option("nullValue", NULL_MARKER).option("recursiveFileLookup", "true").csv(path))
    for c in CONTROL_COLUMNS + CONTROL_OPTIONAL:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df.select(*CONTROL_COLUMNS, *CONTROL_OPTIONAL)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Each text file under ``path`` as one value ``content`` with its full path ``file_name``."""
    return (spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content")))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as ``(file_name, directory)``, directory relative to ``root``.

    File contents are never read: only the listing's path column is selected.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
               .select("path"))
    base = F.regexp_replace(F.col("path"), r"^file:(//)?", "")
    root_clean = root.replace("file://", "").replace("file:", "").rstrip("/")
    rel = F.substring(base, len(root_clean) + 2, 1 << 30)
    return listing.select(F.regexp_extract(rel, r"([^/]*)$", 1).alias("file_name"),
                          F.regexp_replace(F.regexp_extract(rel, r"^(.*)/[^/]*$", 1), "/$", "").alias("directory"))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A table of an external SQL database, optionally read in parallel ranges of a numeric column.

    The bounds only split the work: rows outside them and rows with a null
    partition value are still read, each exactly once.  Connection options
    come from the caller and are never logged.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions, properties=properties)
