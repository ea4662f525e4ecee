"""Dates, cleaning steps and sums on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from martkit.functions.aggregates import number_sum
from martkit.functions.dates import (calendar_between_years, calendar_covering, date_key, strict_date_time,
                                     strict_iso_date, with_date_attributes)
from martkit.operators import clean


def test_strict_iso_date_rejects_everything_but_exact_valid_days(spark):
    texts = ["2024-02-29", "2024-02-30", "2024-5-3", "2024-02-29\n", "2024-05-03 10:00:00", " 2024-05-03", "junk", "", None,
             "03/05/2024", "2023-13-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.d for r in df.select("t", strict_iso_date("t").alias("d")).collect()}
    assert got["2024-02-29"] == dt.date(2024, 2, 29)
    assert all(got[t] is None for t in texts[1:])


def test_strict_date_time_accepts_date_or_second_precision(spark):
    texts = [" 2024-05-03 ", "2024-05-03 10:11:12", "2024-05-03T10:11:12", "2024-02-30", "2024-05-03 25:00:00",
             "n/a", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(strict_date_time("t").alias("d")).collect()]
    assert got[0] == dt.datetime(2024, 5, 3)
    assert got[1] == dt.datetime(2024, 5, 3, 10, 11, 12)
    assert got[2:] == [None] * 6


def test_date_key_and_attributes(spark):
    df = spark.createDataFrame([(dt.date(2024, 11, 5),)], "Date date")
    row = with_date_attributes(df).select("*", date_key("Date").alias("k")).first()
    assert (row.k, row.Year, row.MonthNo, row.Month, row.QuarterNo, row.Quarter, row.Day) == \
        (20241105, 2024, 11, "November", 4, "Qtr 4", 5)


def test_calendar_covers_whole_years_including_leap_day(spark):
    one = spark.createDataFrame([(dt.date(2024, 6, 1),)], "d date")
    days = calendar_covering(one, "d").collect()
    assert len(days) == 366
    assert {r.Date for r in days} >= {dt.date(2024, 1, 1), dt.date(2024, 2, 29), dt.date(2024, 12, 31)}


def test_calendar_of_nothing_is_empty(spark):
    empty = spark.createDataFrame([(None,)], "d date")
    assert calendar_covering(empty, "d").count() == 0


def test_open_ended_calendar_is_generated_per_year(spark):
    bounds = spark.createDataFrame([(2020, 2023), (2022, 2024)], "first_year int, last_year int")
    assert calendar_between_years(bounds).count() == 366 + 365 + 365 + 365 + 366


def test_rename_pairs_apply_left_to_right(spark):
    df = spark.createDataFrame([(1, 2)], "a int, keep int")
    out = clean.rename_columns(df, " a|b, b|c ,nope|x")
    assert out.columns == ["c", "keep"]
    with pytest.raises(ValueError):
        clean.rename_columns(df, "a|b,broken")


def test_fill_null_zero_numeric_only_and_unknown_column_fails(spark):
    df = spark.createDataFrame([(None, float("nan"), None), (3, 1.5, "x")], "i int, d double, s string")
    rows = clean.fill_null_zero(df, "i, d, s").collect()
    assert (rows[0].i, rows[0].d, rows[0].s) == (0, 0.0, None)
    assert (rows[1].i, rows[1].d) == (3, 1.5)
    with pytest.raises(ValueError):
        clean.fill_null_zero(df, "missing")


def test_parse_dates_in_place(spark):
    df = spark.createDataFrame([("2024-01-31", "x"), ("bad", "y")], "D string, other string")
    rows = clean.parse_dates(df, "d").collect()
    assert [r.D for r in rows] == [dt.date(2024, 1, 31), None]


def test_stamp_ingest_shows_load_time_in_zone(spark):
    df = spark.createDataFrame([(1,)], "x int")
    winter = dt.datetime(2026, 1, 1, 0, 0, tzinfo=dt.timezone.utc)
    summer = dt.datetime(2026, 7, 1, 0, 0, tzinfo=dt.timezone.utc)
    a = clean.stamp_ingest(df, "Files/raw/a.csv", winter).first()
    b = clean.stamp_ingest(df, "Files/raw/a.csv", summer, "Australia/Sydney").first()
    assert (a.ELT_RawFile, a.ELT_TrustedTimestamp) == ("Files/raw/a.csv", "2026-01-01 11:00:00")
    assert b.ELT_TrustedTimestamp == "2026-07-01 10:00:00"


def test_cast_columns_turns_bad_values_into_nulls(spark):
    df = spark.createDataFrame([("12", "2024-01-02"), ("x", "2024-02-30")], "n string, t string")
    rows = clean.cast_columns(df, {"n": "int", "t": "timestamp_ntz"}).collect()
    assert [(r.n, r.t) for r in rows] == [(12, dt.datetime(2024, 1, 2)), (None, None)]


def test_number_sum_skips_nan_and_null_at_any_magnitude(spark):
    df = spark.createDataFrame([(v,) for v in [1e-7] * 10 + [None, float("nan")]], "x double").repartition(5)
    row = df.agg(number_sum("x").alias("s"), number_sum("x", skip_nan=False).alias("n")).first()
    assert row.s == pytest.approx(1e-6)
    assert math.isnan(row.n)
    odd = spark.createDataFrame([(1.0, None), (float("inf"), None)], "x double, y double")
    assert tuple(odd.agg(number_sum("x"), number_sum("y")).first()) == (float("inf"), None)


def test_drop_duplicates_treats_nulls_and_nan_as_equal(spark):
    df = spark.createDataFrame([(None, float("nan")), (None, float("nan")), (1, 1.0)], "a int, b double")
    assert clean.drop_duplicates(df).count() == 2
    assert df.select(F.lit(1)).count() == 3
