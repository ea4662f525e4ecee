"""Current-row selection and the merge operators against brute-force expectations."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from martkit.operators.current import current_rows

T0 = dt.datetime(2024, 1, 1)


def test_current_row_latest_edit_then_file_then_whole_row(spark):
    rows = [
        (1, "a", T0, "f/2024/01/01"),
        (1, "b", T0 + dt.timedelta(hours=1), "f/2024/01/01"),
        (1, "c", T0 + dt.timedelta(hours=1), "f/2024/01/02"),
        (2, "x", T0, "f/2024/01/01"),
        (2, "x", T0, "f/2024/01/01"),
        (3, None, T0, "f/2024/01/01"),
        (3, "z", T0, "f/2024/01/01"),
    ]
    df = spark.createDataFrame(rows, "id int, v string, LastEditedWhen timestamp_ntz, SourceFile string")
    got = sorted((r.id, r.v, r.SourceFile) for r in current_rows(df, "id").collect())
    assert got == [(1, "c", "f/2024/01/02"), (2, "x", "f/2024/01/01"), (3, "z", "f/2024/01/01")]
    assert current_rows(df, "id").columns == df.columns


def test_current_rows_match_brute_force_on_random_rows(spark):
    rng = random.Random(7)
    rows = [(rng.randint(1, 30), rng.choice(["a", "b", None]), T0 + dt.timedelta(minutes=rng.randint(0, 3)),
             f"f/{rng.randint(1, 3)}") for _ in range(400)]
    df = spark.createDataFrame(rows, "id int, v string, LastEditedWhen timestamp_ntz, SourceFile string")

    def rank(r):
        return (r[2], r[3], (r[1] is not None, r[1] or ""))
    want = {k: max(g, key=rank) for k, g in itertools.groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0])}
    got = {r.id: (r.id, r.v, r.LastEditedWhen, r.SourceFile) for r in current_rows(df, "id").collect()}
    assert got == want


def _frame(spark, rows):
    return spark.createDataFrame(rows, "k int, v string")


def _sorted(df):
    return sorted(((r.k, r.v) for r in df.collect()), key=lambda t: (t[0] is None, t[0] or 0, t[1] or ""))
