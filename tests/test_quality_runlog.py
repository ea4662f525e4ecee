"""Data tests, quality lines and run-log bookkeeping on small built rows."""

from __future__ import annotations

import pytest

from martkit.operators import quality, runlog


def test_not_null_counts_rows_unique_counts_values(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "id int")
    assert quality.null_failures(df, ["id"]).first().failures == 2
    assert quality.unique_failures(df, "id").first().failures == 1
    assert [(r.unique_field, r.n_records) for r in quality.duplicate_keys(df, "id").collect()] == [(1, 3)]


def test_check_report_and_gate(spark, tmp):
    good = spark.createDataFrame([(1,), (4,)], "id int")
    bad = spark.createDataFrame([(1,), (None,)], "id int")
    report = quality.check_report({"good": good, "bad": bad})
    rows = {r.check_name: (r.failures, r.should_warn, r.should_error) for r in report.collect()}
    assert rows == {"not_null_good_id": (0, False, False), "unique_good_id": (0, False, False),
                    "not_null_bad_id": (1, True, True), "unique_bad_id": (0, False, False)}
    quality.enforce(quality.check_report({"good": good}))
    with pytest.raises(quality.DataTestFailure):
        quality.enforce(report, f"{tmp}/verdicts")
    assert spark.read.parquet(f"{tmp}/verdicts").count() == 4


def test_table_quality_line(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c"), (2, None)], "k int, v string")
    r = quality.table_quality(df, "t").first()
    assert (r.table_name, r.row_count, r.distinct_rows, r.null_keys, r.duplicate_keys) == ("t", 5, 4, 1, 1)


def test_column_profile_counts(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, None), (2, 1.0)], "a int, b double")
    got = {r.column_name: (r.non_null, r.approx_distinct) for r in quality.column_profile(df, "t").collect()}
    assert got == {"a": (3, 2), "b": (2, 2)}


LOG = [("n1", 10.2, "success", None, 1.0, 0, "b1", "job"),
       ("n2", 11.0, "error", "boom", 2.0, 1, "b1", "job"),
       ("n1", 20.9, "success", None, None, 0, "b2", "job"),
       ("n2", 21.0, None, None, 4.0, 1, "b2", "job"),
       ("n1", 30.0, "success", None, 3.0, 0, "b3", "job"),
       ("n1", 30.0, "success", None, 3.0, 0, "b3", "job")]
LOG_SCHEMA = ("notebook string, start_time double, status string, error string, execution_time double, "
              "run_order int, batch_id string, master_notebook string")


def test_batch_outcomes_null_status_fails(spark):
    log = spark.createDataFrame(LOG, LOG_SCHEMA)
    got = {r.batch_id: (r.succeeded, r.failed, r.outcome) for r in runlog.batch_outcomes(log).collect()}
    assert got == {"b1": (1, 1, "failed"), "b2": (1, 1, "failed"), "b3": (2, 0, "succeeded")}


def test_notebook_stats_over_distinct_rows(spark):
    log = spark.createDataFrame(LOG, LOG_SCHEMA)
    got = {r.notebook: (r.runs, r.failed_runs, r.avg_execution_time, r.max_execution_time)
           for r in runlog.notebook_duration_stats(log).collect()}
    assert got == {"n1": (3, 0, 2.0, 3.0), "n2": (2, 2, 3.0, 4.0)}


def test_latest_open_batch_and_close_batches(spark):
    batches = spark.createDataFrame([("b1", 10, "open", "job"), ("b2", 20, "open", "job"), ("b9", 20, "open", "job"),
                                     ("b3", 30, "closed", "job"), ("c1", 5, "closed", "other")],
                                    "batch_id string, start_time bigint, status string, master_notebook string")
    latest = [(r.master_notebook, r.batch_id, r.start_time) for r in runlog.latest_open_batch(batches).collect()]
    assert latest == [("job", "b9", 20)]
    log = spark.createDataFrame(LOG, LOG_SCHEMA)
    closed = {r.batch_id: r.status for r in runlog.close_batches(batches, log).collect()}
    assert closed == {"b1": "open", "b2": "open", "b9": "open", "b3": "closed", "c1": "closed"}


def test_high_watermark_floor(spark):
    empty = spark.createDataFrame([], "ELT_TrustedTimestamp string")
    nulls = spark.createDataFrame([(None,)], "ELT_TrustedTimestamp string")
    some = spark.createDataFrame([("2024-01-02 03:04:05",), ("2024-11-02 00:00:00",)], "ELT_TrustedTimestamp string")
    assert runlog.high_watermark(empty).first().MaxTimestamp == "1900-01-01"
    assert runlog.high_watermark(nulls).first().MaxTimestamp == "1900-01-01"
    assert runlog.high_watermark(some).first().MaxTimestamp == "2024-11-02 00:00:00"
