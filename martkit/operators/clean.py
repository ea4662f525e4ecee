"""Row cleaning steps of the raw-to-trusted load, each a DataFrame -> DataFrame.

They compose with ``DataFrame.transform`` in the order the load applies them:
drop repeated rows, rename, parse dates, zero nulls, stamp lineage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from martkit.functions.dates import strict_date_time, strict_iso_date


def quote(name: str) -> str:
    """Backtick-quote a column name for ``F.col`` / SQL."""
    return "`" + name.replace("`", "``") + "`"


def resolve(df: DataFrame, name: str) -> str | None:
    """The frame's own spelling of ``name``: exact match first, then case-insensitive."""
    if name in df.columns:
        return name
    lowered = name.lower()
    for c in df.columns:
        if c.lower() == lowered:
            return c
    return None


def split_list(spec: str | list[str] | tuple[str, ...] | None) -> list[str]:
    """Comma-separated list to trimmed, non-empty names."""
    if spec is None:
        return []
    items = spec.split(",") if isinstance(spec, str) else list(spec)
    return [s.strip() for s in items if s and s.strip()]


def gathered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with rows that agree in ``columns`` in one task, where a grouping by them then folds them.

    Grouping alone also folds rows in the tasks that read them.  Where few rows share a key that
    saves next to nothing, and a reading task must hold or spill nearly all its input.
    """
    return df.repartition(*[F.col(quote(c)) for c in columns])


def drop_duplicates(df: DataFrame, ranges_from: str | None = None) -> DataFrame:
    """Distinct over whole rows; nulls compare equal, NaN equals NaN.

    With ``ranges_from`` each task gets a range of rows ordered by that column, then the others:
    rows to be stored in partitions by it need not be moved again.
    """
    if ranges_from is None:
        return gathered(df, df.columns).dropDuplicates()
    others = [c for c in df.columns if c != ranges_from]
    return df.repartitionByRange(*[F.col(quote(c)) for c in (ranges_from, *others)]).dropDuplicates()


def parse_rename_pairs(spec: str | list[tuple[str, str]] | None) -> list[tuple[str, str]]:
    """``'old|new,old|new'`` to ``[(old, new), ...]``; a pair without ``|`` is an error."""
    if spec is None:
        return []
    if not isinstance(spec, str):
        return [(o.strip(), n.strip()) for o, n in spec]
    pairs = []
    for item in spec.split(","):
        if not item.strip():
            continue
        if "|" not in item:
            raise ValueError(f"rename pair {item.strip()!r} has no '|' separator")
        old, new = item.split("|", 1)
        if not old.strip() or not new.strip():
            raise ValueError(f"rename pair {item.strip()!r} names an empty column")
        pairs.append((old.strip(), new.strip()))
    return pairs


def rename_columns(df: DataFrame, spec: str | list[tuple[str, str]] | None) -> DataFrame:
    """Apply rename pairs left to right; a renamed column can be renamed again.

    Names are resolved like Spark does (case-insensitively); a pair naming no
    present column does nothing.  The result is one projection, whatever the
    number of pairs.
    """
    names = list(df.columns)
    for old, new in parse_rename_pairs(spec):
        hit = [i for i, n in enumerate(names) if n == old]
        if not hit:
            hit = [i for i, n in enumerate(names) if n.lower() == old.lower()]
        for i in hit[:1]:
            names[i] = new
    if names == list(df.columns):
        return df
    return df.select([F.col(quote(c)).alias(n) for c, n in zip(df.columns, names)])


def parse_dates(df: DataFrame, columns: str | list[str] | None) -> DataFrame:
    """Parse the listed text columns in place as strict ``yyyy-MM-dd`` dates (bad text -> null)."""
    cols = [resolve(df, c) or c for c in split_list(columns)]
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"date columns not found: {missing}")
    if not cols:
        return df
    return df.withColumns({c: strict_iso_date(F.col(quote(c))) for c in cols})


def fill_null_zero(df: DataFrame, columns: str | list[str] | None) -> DataFrame:
    """Null (and NaN) to 0 in the listed numeric columns; other types are untouched.

    An unknown column is an error, so a misspelt control entry fails loudly.
    """
    cols = [resolve(df, c) or c for c in split_list(columns)]
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"null-conversion columns not found: {missing}")
    numeric = [f.name for f in df.schema.fields if f.name in cols and isinstance(f.dataType, NumericType)]
    if not numeric:
        return df
    return df.na.fill(0, subset=numeric)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast named columns to declared types; values that do not convert become null.

    Text headed for ``timestamp_ntz`` must be ``yyyy-MM-dd`` or
    ``yyyy-MM-dd HH:mm:ss`` after trimming; everything else uses ``try_cast``.
    """
    exprs: dict[str, Column] = {}
    for name, type_name in types.items():
        c = resolve(df, name)
        if c is None:
            raise ValueError(f"column {name!r} not found")
        source_type = df.schema[c].dataType.simpleString()
        if type_name == "timestamp_ntz" and source_type == "string":
            exprs[c] = strict_date_time(F.col(quote(c)))
        else:
            exprs[c] = F.col(quote(c)).try_cast(type_name)
    return df.withColumns(exprs)


def load_time_text(load_instant: dt.datetime, zone: str) -> Column:
    """A load instant shown as local wall-clock text ``yyyy-MM-dd HH:mm:ss`` in ``zone``.

    A naive ``load_instant`` is taken as UTC.  The conversion is a literal
    expression, independent of the session time zone.
    """
    if load_instant.tzinfo is not None:
        load_instant = load_instant.astimezone(dt.timezone.utc).replace(tzinfo=None)
    utc = F.lit(load_instant.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    return F.date_format(local, "yyyy-MM-dd HH:mm:ss")


def stamp_ingest(df: DataFrame, raw_path: str, load_instant: dt.datetime,
                 zone: str = "Australia/Sydney") -> DataFrame:
    """Append lineage: ``ELT_RawFile`` (the raw path as given) and ``ELT_TrustedTimestamp``."""
    return df.withColumns({
        "ELT_RawFile": F.lit(raw_path),
        "ELT_TrustedTimestamp": load_time_text(load_instant, zone),
    })


def stamp_curated(df: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Append the load date as ``ETL_Curated`` (today when not given)."""
    value = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    return df.withColumn("ETL_Curated", value)
