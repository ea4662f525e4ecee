"""Test helpers: the test-data folder, and comparison with DuckDB results."""

from __future__ import annotations

import math
import os

import duckdb

RAW_TABLES = ("invoice_lines", "invoice_headers", "customer_accounts", "customer_categories", "buying_groups",
              "delivery_methods", "cities", "state_provinces", "countries", "people", "calendar_dates", "run_log", "salesperson_targets")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def norm(v):
    """A value that sums in another order still equal: 10 significant digits."""
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{round(v, 9):.10g}") + 0.0
    return v


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


DUCK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DOUBLE": "double", "BOOLEAN": "boolean",
              "DATE": "date", "TIMESTAMP": "timestamp_ntz", "BLOB": "binary"}


def duck_rows(zone: str, sql: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{zone}/{t}.parquet')")
    types = [(r[0], DUCK_TYPES.get(r[1], r[1])) for r in con.execute(f"DESCRIBE {sql}").fetchall()]
    res = con.execute(sql)
    return types, [tuple(norm(v) for v in r) for r in res.fetchall()]


def assert_same_rows(df, zone: str, sql: str, ordered: bool = False):
    """The DataFrame equals the DuckDB result of ``sql``: names and types, and rows as a multiset (or in order)."""
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    types, want = duck_rows(zone, sql)
    assert df.dtypes == types
    if ordered:
        assert got == want
    else:
        assert sorted(got, key=_key) == sorted(want, key=_key)
