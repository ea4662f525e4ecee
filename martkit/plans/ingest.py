"""Loading raw extracts into trusted catalog tables.

The raw-to-trusted load reads a file, counts it, drops repeated rows, casts
to declared types, renames, parses dates, zeroes nulls, stamps lineage and writes the
trusted table under a save mode or a merge.  Control rows can name many files for tables in
several lakehouses (databases).  Loads, merges and appends can all be repeated after a stop:
a merge or an overwrite gives the same table again, and an append shows all its rows or none.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.operators import clean, merge
from martkit.operators.current import current_rows
from martkit.sinks.catalog import ensure_database
from martkit.sinks.files import SAVE_MODES, with_batch_tags
from martkit.sinks.tables import KEY_PART, append_load, publish, replace_partitions, staged, stored_rows
from martkit.sources.readers import read_control_table, read_raw

MERGE_MODES = ("upsert", "merge", "deleteinsert", "delete_insert", "delete-insert")
#: Partitions of a merged table; a merge rewrites those that its keys fall into.
KEY_PARTS = 64
LANDED_PATTERN = r"([0-9]{4})/([0-9]{2})/([0-9]{2})"


@dataclass(frozen=True)
class LoadSpec:
    """One raw-to-trusted load: which raw file, where to, how, and which cleaning lists."""

    raw_root: str
    raw_file: str
    #: The trusted table, as ``database.table``.
    target: str
    fmt: str = "parquet"
    mode: str = "overwrite"
    key_columns: str | None = None
    rename_columns: str | None = None
    to_date_columns: str | None = None
    null_conversion_columns: str | None = None
    target_name: str | None = None
    #: For an upsert: of a file's rows with one key, the greatest by these columns counts.
    latest_by: str | None = None
    partition_by: tuple[str, ...] = ()
    #: Types of text columns under their raw names, as in ``"id bigint, price double"``.
    column_types: str | None = None
    #: Whether fields of a CSV file may hold line breaks; without them, large files split.
    multi_line: bool = True

    @property
    def raw_path(self) -> str:
        return f"{self.raw_root.rstrip('/')}/{self.raw_file.lstrip('/')}"


def clean_raw(df: DataFrame, rename: str | None = None, to_date: str | None = None,
              null_columns: str | None = None, types: str | None = None, repeats: bool = False) -> DataFrame:
    """Drop repeated rows, cast to ``types``, then rename, parse dates and zero nulls.

    ``types`` uses the raw names, the other lists the new ones.  Rows are compared before
    the cast, so rows that differ only in how a value is written all stay.  With ``repeats``
    repeated rows stay, for a caller that folds them later.
    """
    return (df.transform(lambda d: d if repeats else clean.drop_duplicates(d))
              .transform(lambda d: with_types(d, types))
              .transform(lambda d: clean.rename_columns(d, rename))
              .transform(lambda d: clean.parse_dates(d, to_date))
              .transform(lambda d: clean.fill_null_zero(d, null_columns)))


def with_types(df: DataFrame, types: str | None) -> DataFrame:
    """``df`` with the columns that ``types`` declares cast; text that does not convert becomes null."""
    declared = StructType.fromDDL(types).fields if types else []
    missing = [f.name for f in declared if clean.resolve(df, f.name) is None]
    if missing:
        raise ValueError(f"typed columns not found: {missing}")
    return df.withColumns({name: F.col(clean.quote(name)).try_cast(f.dataType)
                           for f in declared if (name := clean.resolve(df, f.name))}) if declared else df


def raw_to_trusted(spark: SparkSession, spec: LoadSpec, load_instant: dt.datetime,
                   zone: str = "Australia/Sydney", raw: DataFrame | None = None) -> int:
    """Load one raw file into its trusted table; returns the source row count before cleaning.

    An empty source writes nothing and leaves an existing target untouched.
    The count is a pass of its own, so tasks that run again never count twice.
    CSV columns stay text unless ``column_types`` declares them: codes keep their
    leading zeros.  ``overwrite`` reruns give the same table; ``upsert`` and
    ``delete-insert`` merge on ``key_columns``.  ``partition_by`` lays an overwritten target
    out in folders by those columns so later reads prune partitions.
    """
    src = raw if raw is not None else read_raw(spark, spec.raw_path, infer_schema=False, multi_line=spec.multi_line)
    rows = src.count()
    if not rows:
        return 0
    mode = spec.mode.strip().lower()
    # Such merges keep one of equal rows, or of rows with one key, themselves.
    folds = mode in MERGE_MODES and (bool(spec.latest_by) or mode not in ("upsert", "merge"))
    out = (clean_raw(src, spec.rename_columns, spec.to_date_columns, spec.null_conversion_columns, spec.column_types, repeats=folds)
           .transform(lambda d: clean.stamp_ingest(d, spec.raw_file, load_instant, zone)))
    if mode in MERGE_MODES:
        if not spec.key_columns:
            raise ValueError(f"write mode {spec.mode!r} needs key columns")
        apply_merge(out, spec.target, spec.key_columns, "upsert" if mode in ("upsert", "merge") else "deleteinsert",
                    spec.latest_by, fmt=spec.fmt)
    elif mode not in SAVE_MODES:
        raise ValueError(f"unknown write mode {spec.mode!r}")
    elif mode == "append":
        append_load(out, spec.target, spec.fmt)
    elif mode == "overwrite" or not spark.catalog.tableExists(spec.target):
        publish(out, spec.target, spec.fmt, spec.partition_by)
    elif mode != "ignore":
        raise ValueError(f"table {spec.target} exists")
    return rows


def apply_merge(source: DataFrame, name: str, keys: str | Sequence[str], how: str = "upsert",
                latest_by: str | Sequence[str] | None = None, part: Column | None = None, fmt: str = "parquet") -> None:
    """Merge ``source`` into table ``name``, rewriting only the partitions that its keys fall into.

    ``part`` deals keys to partitions, as an integer computed from them alone: for ids that grow
    with time, ranges of ids keep old partitions untouched.  By default it is a hash.  With
    ``latest_by``, of source rows with one key the greatest by those columns counts.  A missing
    table is created from the source.  Merging the same source again changes nothing, unless
    rows have null keys: those match nothing and are inserted.
    """
    spark, keys = source.sparkSession, merge.key_list(keys)
    if part is None:
        part = F.pmod(F.xxhash64(*[F.col(clean.quote(k)).cast("string") for k in keys]), F.lit(KEY_PARTS))
    if latest_by:
        source = current_rows(source, keys, order=merge.key_list(latest_by))
    source = source.withColumn(KEY_PART, F.coalesce(part, F.lit(-1)).cast("int"))
    ranged = how == "deleteinsert" and not spark.catalog.tableExists(name)
    if ranged:
        rows = clean.drop_duplicates(source, ranges_from=KEY_PART)
    elif not spark.catalog.tableExists(name):
        rows = source
    else:
        source = staged(source)
        parts = [r[0] for r in source.select(KEY_PART).distinct().collect()]
        target = spark.table(name).where(F.col(KEY_PART).isin(parts))
        rows = merge.delete_insert(target, source, keys) if how == "deleteinsert" \
            else merge.upsert(target, source, keys, check=not latest_by)
    replace_partitions(rows, name, KEY_PART, fmt=fmt, ranged=ranged)


def control_specs(control: DataFrame, raw_root: str) -> list[LoadSpec]:
    """Control rows to load specs (control rows are few: one per file to load).

    Targets are tables of their lakehouse's database, so equal names in two lakehouses stay apart.
    """
    specs = []
    for r in control.collect():
        specs.append(LoadSpec(
            raw_root=raw_root, raw_file=r["InputRawBlobFile"],
            target=f"{r['Trusted_Lakehouse'] or 'trusted'}.{r['OutputTrustedBlobFile'] or r['TargetName']}",
            fmt=(r["OutputTrustedFileFormat"] or "parquet").strip().lower(),
            mode=(r["OutputTrustedFileWriteMode"] or "overwrite").strip().lower(),
            key_columns=r["KeyColumns"] or None, rename_columns=r["RenameColumns"] or None,
            to_date_columns=r["ToDateColumns"] or None, null_conversion_columns=r["NullConversionColumns"] or None,
            target_name=r["TargetName"], column_types=r["ColumnTypes"] or None, latest_by=r["LatestBy"] or None,
            multi_line=(r["MultiLine"] or "true").strip().lower() != "false"))
    return specs


LOAD_LOG_SCHEMA = "lakehouse string, table_name string, raw_file string, source_count bigint, loaded_at timestamp"


def run_loads(spark: SparkSession, specs: Sequence[LoadSpec], load_instant: dt.datetime, zone: str = "Australia/Sydney",
              parallelism: int = 4, log: str | None = None) -> list[int]:
    """Run the loads; returns their source counts.

    Loads of one table run one after another in the given order, those of different tables at
    the same time, up to ``parallelism``.  Each finished load is noted in the table ``log``, if
    given, and is skipped in later runs.  A load that stopped before it was noted runs again:
    appended rows that it had stored already are recognised by their file, and merges and
    overwrites can be repeated.  Any failed load fails the whole call after other tables finish.
    """
    done = {(f"{r.lakehouse}.{r.table_name}", r.raw_file): r.source_count for r in spark.table(log).collect()} \
        if log and spark.catalog.tableExists(log) else {}
    noting = threading.Lock()

    def load(spec: LoadSpec) -> int:
        if (spec.target, spec.raw_file) in done:
            return done[spec.target, spec.raw_file]
        appended = log and spec.mode == "append" and spark.catalog.tableExists(spec.target) \
            and not spark.table(spec.target).where(F.col("ELT_RawFile") == spec.raw_file).isEmpty()
        count = read_raw(spark, spec.raw_path, infer_schema=False, multi_line=spec.multi_line).count() if appended \
            else raw_to_trusted(spark, spec, load_instant, zone)
        if log:
            row = (*spec.target.split(".", 1), spec.raw_file, count, load_instant)
            with noting:
                append_load(spark.createDataFrame([row], LOAD_LOG_SCHEMA).coalesce(1), log)
        return count

    by_target: dict[str, list[int]] = {}
    for i, spec in enumerate(specs):
        by_target.setdefault(spec.target, []).append(i)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        loaded = list(pool.map(lambda places: [(i, load(specs[i])) for i in places], by_target.values()))
    counts = dict(pair for pairs in loaded for pair in pairs)
    return [counts[i] for i in range(len(specs))]


def ingest_from_control(spark: SparkSession, control_path: str, raw_root: str, trusted_root: str,
                        load_instant: dt.datetime, zone: str = "Australia/Sydney",
                        parallelism: int = 4, log: str | None = None) -> DataFrame:
    """Load every file named in the control CSVs; ``(target, source_count)`` per control row.

    Databases of lakehouses that do not exist yet are created in folders of ``trusted_root``.
    See :func:`run_loads` for the order of loads and for ``log``.
    """
    specs = control_specs(read_control_table(spark, control_path), raw_root)
    for lakehouse in {s.target.split(".")[0] for s in specs}:
        ensure_database(spark, lakehouse, f"{trusted_root.rstrip('/')}/{lakehouse}")
    counts = run_loads(spark, specs, load_instant, zone, parallelism, log)
    return spark.createDataFrame([(s.target_name, n) for s, n in zip(specs, counts, strict=True)],
                                 "target string, source_count bigint")


def rows_by_load(spark: SparkSession, log: str) -> DataFrame:
    """Every load noted in ``log`` with ``rows_kept``, the rows that its table still holds of its file."""
    loads = stored_rows(spark, log)
    names = [(r.lakehouse, r.table_name) for r in loads.select("lakehouse", "table_name").distinct().collect()]
    kept = [spark.table(f"{lakehouse}.{table}").groupBy(F.col("ELT_RawFile").alias("raw_file")).agg(F.count("*").alias("rows_kept"))
            .select(F.lit(lakehouse).alias("lakehouse"), F.lit(table).alias("table_name"), "raw_file", "rows_kept")
            for lakehouse, table in names]
    return loads.join(reduce(DataFrame.unionAll, kept), ["lakehouse", "table_name", "raw_file"], "left").na.fill(0, ["rows_kept"])


def landed_date(source_file: str = "SourceFile"):
    """Date of the ``yyyy/MM/dd`` folder in a landing path."""
    path = F.col(source_file)
    return F.make_date(F.regexp_extract(path, LANDED_PATTERN, 1).cast("int"),
                       F.regexp_extract(path, LANDED_PATTERN, 2).cast("int"),
                       F.regexp_extract(path, LANDED_PATTERN, 3).cast("int"))


def apply_extracts(extracts: DataFrame, name: str, key: str, file_col: str = "SourceFile",
                   extracts_per_merge: int = 500) -> DataFrame:
    """Replay daily extracts in file order onto table ``name`` by upsert on ``key``.

    Each extract loses repeated rows; a customer re-sent in a later extract
    replaces its earlier row whole.  Applying extracts one by one or many at
    a time gives the same table: the next state takes, per key, the row of
    the last pending extract that carries it (ties within one extract go to
    the latest edit, then the whole row).  ``extracts_per_merge`` bounds how many one write
    applies.  The table's last extract tells where a restart goes on, so an extract named
    before it is never applied.  Adds ``ELT_RawFile`` (the extract's path); returns the table.
    """
    spark, target = extracts.sparkSession, stored_rows(extracts.sparkSession, name)
    last = target.agg(F.max("ELT_RawFile")).first()[0] if target is not None else None
    pending = extracts if last is None else extracts.where(F.col(file_col) > last)
    files = sorted(r[0] for r in pending.select(file_col).distinct().collect())
    for start in range(0, len(files), extracts_per_merge):
        chunk = files[start:start + extracts_per_merge]
        rows = pending.where(F.col(file_col).between(chunk[0], chunk[-1])).withColumn("ELT_RawFile", F.col(file_col))
        latest = current_rows(rows, key, order=(file_col, "LastEditedWhen"))
        target = publish(latest if target is None else merge.replace_keys(target, latest, key), name)
    return target


def append_files(rows: DataFrame, name: str, job_name: str, file_col: str = "SourceFile") -> DataFrame:
    """Append each not-yet-appended file's rows to history table ``name``, tagged per file.

    Tags: ``batch_id`` = the file's landing date as ``yyyyMMdd``, ``job_name``
    and ``load_epoch`` = that date's midnight in UTC epoch seconds.  Files
    already in the history are skipped; new ones are stored in file order and all show at
    once, so a stopped run leaves none half appended.  Returns the history table.
    """
    day = landed_date(file_col)
    tagged = with_batch_tags(rows, F.date_format(day, "yyyyMMdd"), job_name,
                             F.unix_date(day).cast("bigint") * 86400)
    history = stored_rows(rows.sparkSession, name)
    if history is not None:
        tagged = tagged.join(history.select(file_col).distinct(), file_col, "left_anti").select(*tagged.columns)
    if history is None or not tagged.isEmpty():
        append_load(tagged.orderBy(file_col), name)
    return stored_rows(rows.sparkSession, name)


def incremental_append(source: DataFrame, name: str, edit_col: str = "LastEditedWhen",
                       floor: str = "1900-01-01 00:00:00") -> DataFrame:
    """Append source rows edited after the latest edit time in table ``name``; returns the rows appended.

    The watermark W is one scalar read from the target, used as a literal
    filter so the source scan skips row groups by their statistics.  No
    target row is edited after W, so the new rows cannot already be in the
    target.  They show all at once, so W never rises with some of them missing, and a
    rerun after a stop appends nothing twice.
    """
    mark = source.sparkSession.table(name).agg(F.max(edit_col)).first()[0]
    watermark = mark if mark is not None else dt.datetime.fromisoformat(floor)
    mark_text = watermark.strftime("%Y-%m-%d %H:%M:%S.%f")
    fresh = staged(source.where(F.col(edit_col) > F.lit(mark_text).cast("timestamp_ntz")).transform(clean.drop_duplicates))
    append_load(fresh, name)
    return fresh
