"""Loads, replays, appends, streams and model builds: reruns and restarts change nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martkit.plans import ingest, refresh
from martkit.plans.models import Run, not_null_test, run_waves, unique_test
from martkit.sinks.catalog import materialize_table, materialize_view
from martkit.sinks.tables import append_load, work_database
from martkit.sources.readers import CONTROL_COLUMNS, CONTROL_OPTIONAL, read_raw
from martkit.streaming.runlog import keep_outcomes_current

LOAD = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
CUST = "CustomerID bigint, CustomerName string, LastEditedWhen timestamp_ntz, SourceFile string"


def test_header_only_csv_counts_zero_and_leaves_target(spark, tmp):
    os.makedirs(f"{tmp}/raw")
    with open(f"{tmp}/raw/empty.csv", "w") as fh:
        fh.write("a,b\n")
    with open(f"{tmp}/raw/two.csv", "w") as fh:
        fh.write("a,b\n1,x\n1,x\n")
    target = f"{work_database(spark, 'unit')}.t"
    spec = ingest.LoadSpec(raw_root=f"{tmp}/raw", raw_file="two.csv", target=target, column_types="a int")
    assert ingest.raw_to_trusted(spark, spec, LOAD) == 2
    assert spark.table(target).count() == 1
    empty = ingest.LoadSpec(raw_root=f"{tmp}/raw", raw_file="empty.csv", target=target)
    assert ingest.raw_to_trusted(spark, empty, LOAD) == 0
    row = spark.table(target).first()
    assert (row.a, row.ELT_RawFile, row.ELT_TrustedTimestamp) == (1, "two.csv", "2026-01-01 11:00:00")


def test_csv_load_keeps_codes_dates_and_distinct_rows(spark, tmp):
    os.makedirs(f"{tmp}/raw")
    with open(f"{tmp}/raw/t.csv", "w") as fh:
        fh.write("code,day,n\n007,2024-01-02,1.0\n7,2024-01-02,1.0\n7,02/01/2024,1.0\n7,02/01/2024,1.00\n7,02/01/2024,1.00\n")
    target = f"{work_database(spark, 'unit')}.t"
    spec = ingest.LoadSpec(raw_root=f"{tmp}/raw", raw_file="t.csv", target=target, to_date_columns="day", column_types="n double")
    assert ingest.raw_to_trusted(spark, spec, LOAD) == 5
    day = dt.date(2024, 1, 2)
    got = sorted(((r.code, r.day, r.n) for r in spark.table(target).collect()), key=str)
    assert got == sorted([("007", day, 1.0), ("7", day, 1.0), ("7", None, 1.0), ("7", None, 1.0)], key=str)


def test_single_line_csv_splits_into_many_tasks(spark, tmp):
    with open(f"{tmp}/big.csv", "w") as fh:
        fh.write("a,b\n" + "1,some text\n" * 20_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        parts = read_raw(spark, f"{tmp}/big.csv", infer_schema=False, multi_line=False).select(
            F.spark_partition_id().alias("p")).groupBy("p").count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(parts) > 5 and sum(p["count"] for p in parts) == 20_000


def test_control_rows_of_two_lakehouses_stay_apart(spark):
    row = ("r.csv", "t", "parquet", "delete-insert", "k", "t", "w", "raw")
    control = spark.createDataFrame([(*row, lake, None, None, None, None, "false", None) for lake in ("a", "b")],
                                    ", ".join(f"{c} string" for c in (*CONTROL_COLUMNS, *CONTROL_OPTIONAL)))
    specs = ingest.control_specs(control, "/raw")
    assert [(s.target, s.multi_line) for s in specs] == [("a.t", False), ("b.t", False)]


def stopping(df):
    """``df`` with a first column that fails once its rows are computed."""
    first = df.columns[0]
    return df.withColumn(first, F.raise_error(F.lit("stopped")).cast(df.schema[first].dataType))


def test_failed_dimension_write_keeps_the_old_table(spark):
    database = work_database(spark, "unit")
    refresh.write_dimension(spark.createDataFrame([(1, "x")], "k int, gone string"), database, "Dim")
    new = spark.createDataFrame([(2,)], "k int")
    with pytest.raises(Exception, match="stopped"):
        refresh.write_dimension(stopping(new), database, "Dim")
    assert [r.k for r in spark.table(f"{database}.Dim").collect()] == [1]
    refresh.write_dimension(new, database, "Dim")
    assert [tuple(r) for r in spark.table(f"{database}.Dim").collect()] == [(2, None)]


def test_load_modes_merge_on_keys(spark, tmp):
    raw = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    target = f"{work_database(spark, 'unit')}.merged"
    spec = ingest.LoadSpec(raw_root=tmp, raw_file="r", target=target, mode="upsert", key_columns="k")
    ingest.raw_to_trusted(spark, spec, LOAD, raw=raw)
    ingest.raw_to_trusted(spark, spec, LOAD, raw=spark.createDataFrame([(2, "z")], "k int, v string"))
    assert sorted((r.k, r.v) for r in spark.table(target).collect()) == [(1, "a"), (2, "z")]


def test_merge_leaves_files_of_other_partitions_alone(spark):
    name = f"{work_database(spark, 'unit')}.merged"
    rows = lambda *ids: spark.createDataFrame([(i, f"v{i}") for i in ids], "id int, v string")
    files = lambda low: {r[0] for r in spark.table(name).where(F.col("id").between(low, low + 9))
                         .select("_metadata.file_path").distinct().collect()}
    ranges = F.floor(F.col("id") / 10)
    ingest.apply_merge(rows(1, 2, 11, 12), name, "id", "deleteinsert", part=ranges)
    old, late = files(0), files(10)
    with pytest.raises(Exception, match="stopped"):
        ingest.apply_merge(stopping(rows(12)), name, "id", "deleteinsert", part=F.lit(1))
    assert files(10) == late
    for _ in range(2):
        ingest.apply_merge(rows(12, 13, 25), name, "id", "deleteinsert", part=ranges)
        assert sorted(r.id for r in spark.table(name).collect()) == [1, 2, 11, 12, 13, 25]
    assert files(0) == old and not files(10) & late


def test_loads_are_neither_repeated_nor_skipped_after_a_stop(spark, tmp):
    database = work_database(spark, "unit")
    for year, ids in ((1, (1, 2)), (2, (2, 3))):
        spark.createDataFrame([(i, year) for i in (*ids, ids[0])], "k int, y int").write.parquet(f"{tmp}/{year}.parquet")
    specs = [ingest.LoadSpec(raw_root=tmp, raw_file=f"{year}.parquet", target=f"{database}.{table}", mode=mode, key_columns="k")
             for year in (1, 2, 3) for table, mode in (("history", "append"), ("latest", "delete-insert"))]
    log = f"{database}.log"
    with pytest.raises(Exception, match="3.parquet"):  # the third year has not landed
        ingest.run_loads(spark, specs, LOAD, log=log)
    ingest.raw_to_trusted(spark, specs[0], LOAD, raw=spark.createDataFrame([(9, 3)], "k int, y int").limit(0))
    spark.createDataFrame([(3, 3)], "k int, y int").write.parquet(f"{tmp}/3.parquet")
    for _ in range(2):
        assert ingest.run_loads(spark, specs, LOAD, log=log) == [3, 3, 3, 3, 1, 1]
        assert sorted((r.k, r.y) for r in spark.table(f"{database}.history").collect()) == [(1, 1), (2, 1), (2, 2), (3, 2), (3, 3)]
        assert sorted((r.k, r.y) for r in spark.table(f"{database}.latest").collect()) == [(1, 1), (2, 2), (3, 3)]
    kept = {(r.table_name, r.raw_file): r.rows_kept for r in ingest.rows_by_load(spark, log).collect()}
    assert kept[("latest", "2.parquet")] == 1 and kept[("history", "2.parquet")] == 2


def test_append_stored_before_its_note_is_not_repeated(spark, tmp):
    database = work_database(spark, "unit")
    spark.createDataFrame([(1,)], "k int").write.parquet(f"{tmp}/a.parquet")
    spec = ingest.LoadSpec(raw_root=tmp, raw_file="a.parquet", target=f"{database}.t", mode="append")
    ingest.raw_to_trusted(spark, spec, LOAD)  # stopped before the load was noted
    assert ingest.run_loads(spark, [spec], LOAD, log=f"{database}.log") == [1]
    assert spark.table(f"{database}.t").count() == 1


HEADER = ("InvoiceID bigint, CustomerID bigint, BillToCustomerID bigint, OrderID bigint, DeliveryMethodID int, "
          "SalespersonPersonID bigint, InvoiceDate string, CustomerPurchaseOrderNumber bigint, IsCreditNote boolean, "
          "CreditNoteReason string, Comments string, LastEditedWhen timestamp_ntz, SourceFile string")
LINE = ("InvoiceLineID bigint, InvoiceID bigint, StockItemID bigint, Description string, Quantity int, UnitPrice double, "
        "TaxRate double, TaxAmount double, LineProfit double, ExtendedPrice double, LastEditedWhen timestamp_ntz, SourceFile string")


def test_refreshed_fact_equals_a_full_rebuild_also_after_a_stop(spark, monkeypatch):
    at = lambda day: (dt.datetime(2024, 1, day), f"l/2024/01/{day:02d}/x")
    header = lambda i, date, day: (i, 7, 7, None, 1, None, date, None, False, None, None, *at(day))
    line = lambda i, invoice, day, n=1: (i, invoice, 5, "d", n, float("nan") if i == 1 else 2.0, 15.0, 0.3, 1.0, 2.3, *at(day))
    headers = [header(1, "2024-01-01", 1), header(2, "2024-02-01", 1), header(3, "n/a", 1),
               header(2, "2024-03-01", 5), header(4, "2024-02-09", 5)]
    lines = [line(1, 1, 1), line(2, 2, 1), line(3, 3, 1), line(4, 4, 1), line(5, 1, 1),
             line(5, 9, 5), line(3, 3, 5, n=2), line(6, 1, 5), line(1, 1, 5)]
    frames = spark.createDataFrame(headers, HEADER), spark.createDataFrame(lines, LINE)
    old = [f.where("LastEditedWhen < '2024-01-05'") for f in frames]
    new = [f.where("LastEditedWhen >= '2024-01-05'") for f in frames]
    database, rebuilt = work_database(spark, "unit"), work_database(spark, "unit")
    refresh.write_fact(*old, database, LOAD.date())
    refresh.write_fact(*frames, rebuilt, LOAD.date())
    rows = lambda name: sorted(map(str, spark.table(f"{name}.{refresh.SALES}").collect()))
    before, sql = rows(database), spark.sql

    def stop_at_new_month(text, *args, **kwargs):
        if " ADD PARTITION" in text:
            raise RuntimeError("stopped")
        return sql(text, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: stop_at_new_month(text, *a, **k))
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.refresh_fact(*frames, *new, database, LOAD.date())
    monkeypatch.undo()
    refresh.refresh_fact(*frames, *new, database, LOAD.date())
    assert rows(database) == rows(rebuilt) != before
    counts = {(r.Year, r.outcome): r.Lines for r in refresh.refresh_fact(*frames, *new, database, LOAD.date()).collect()}
    assert counts == {(2024, "unchanged"): 4, (None, "unchanged"): 1}


def test_refresh_looks_up_whole_lines_only_in_their_months(spark, monkeypatch):
    at = (dt.datetime(2024, 1, 1), "l/2024/01/01/x")
    headers = spark.createDataFrame([(i, 7, 7, None, 1, None, f"2024-0{i}-01", None, False, None, None, *at) for i in (1, 2, 3)], HEADER)
    lines = spark.createDataFrame([(i, i, 5, "d", 1, 2.0, 15.0, 0.3, 1.0, 2.3, *at) for i in (1, 2, 3)], LINE)
    database, staged, read = work_database(spark, "unit"), refresh.staged, []
    refresh.write_fact(headers, lines, database)
    monkeypatch.setattr(refresh, "staged", lambda df: read.extend(df.inputFiles()) or staged(df))
    refresh.refresh_fact(headers, lines, headers.limit(0), lines.where("InvoiceLineID = 2"), database)
    assert {f.split("InvoiceMonth=")[1].split("/")[0] for f in read if "InvoiceMonth=" in f} == {"202402"}


def _extracts(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "Ann", t, "l/2024/01/01/c.csv"), (2, "Bob", t, "l/2024/01/01/c.csv"),
            (2, "Bob", t, "l/2024/01/01/c.csv"), (1, None, t, "l/2024/01/02/c.csv"),
            (3, "Cy", t, "l/2024/01/02/c.csv"), (2, "BOB", t, "l/2024/01/03/c.csv")]
    return spark.createDataFrame(rows, CUST)


def test_extract_replay_one_by_one_equals_all_at_once_and_restart_skips(spark):
    extracts, database = _extracts(spark), work_database(spark, "unit")
    ingest.apply_extracts(extracts, f"{database}.at_once", "CustomerID")
    one = f"{database}.one"
    ingest.apply_extracts(extracts.where(~F.col("SourceFile").contains("01/03")), one, "CustomerID", extracts_per_merge=1)
    with pytest.raises(Exception, match="stopped"):
        ingest.apply_extracts(extracts.withColumn("CustomerName", F.raise_error(F.lit("stopped")).cast("string")), one, "CustomerID")
    ingest.apply_extracts(extracts, one, "CustomerID", extracts_per_merge=1)
    want = [(1, None, "l/2024/01/02/c.csv"), (2, "BOB", "l/2024/01/03/c.csv"), (3, "Cy", "l/2024/01/02/c.csv")]
    for name in ("at_once", "one"):
        got = sorted((r.CustomerID, r.CustomerName, r.ELT_RawFile) for r in spark.table(f"{database}.{name}").collect())
        assert got == want
    states = lambda: len(spark.catalog.listTables(database))
    before = states()
    ingest.apply_extracts(extracts, one, "CustomerID")
    assert states() == before


def test_history_append_skips_files_already_appended_and_stops_whole(spark):
    extracts = _extracts(spark)
    hist = f"{work_database(spark, 'unit')}.hist"
    ingest.append_files(extracts.where(F.col("SourceFile").contains("01/01")), hist, "customer_history")
    fail = F.when(F.col("SourceFile").contains("01/03"), F.raise_error(F.lit("stopped"))).otherwise(F.col("CustomerName"))
    with pytest.raises(Exception, match="stopped"):
        ingest.append_files(extracts.withColumn("CustomerName", fail.cast("string")), hist, "customer_history")
    assert spark.table(hist).count() == 3
    out = ingest.append_files(extracts, hist, "customer_history")
    assert out.count() == extracts.count()
    row = out.where("SourceFile = 'l/2024/01/02/c.csv'").first()
    assert (row.batch_id, row.job_name, row.load_epoch) == ("20240102", "customer_history", 1704153600)


def test_incremental_append_is_repeatable(spark):
    t = dt.datetime(2024, 1, 1)
    first = spark.createDataFrame([(1, "a", t, "f1")], CUST)
    later = spark.createDataFrame([(1, "a", t, "f1"), (2, "b", t + dt.timedelta(days=1), "f2"),
                                   (2, "b", t + dt.timedelta(days=1), "f2"), (3, "c", t, "f2")], CUST)
    target = f"{work_database(spark, 'unit')}.headers"
    append_load(first, target)
    assert [r.CustomerID for r in ingest.incremental_append(later, target).collect()] == [2]
    assert ingest.incremental_append(later, target).count() == 0
    assert spark.table(target).count() == 2


def _land(tmp, name, text):
    os.makedirs(os.path.dirname(f"{tmp}/landing/{name}"), exist_ok=True)
    with open(f"{tmp}/landing/{name}", "w") as fh:
        fh.write(text)


def test_streamed_outcomes_count_repeats_once(spark, tmp):
    schema = "batch_id string, master_notebook string, status string, n int"
    os.makedirs(f"{tmp}/log")
    chunks = ['{"batch_id":"b1","master_notebook":"j","status":"success","n":1}\n',
              '{"batch_id":"b1","master_notebook":"j","status":"success","n":1}\n'
              '{"batch_id":"b1","master_notebook":"j","status":null,"n":2}\n',
              '{"batch_id":"b2","master_notebook":"j","status":"success","n":3}\n']
    for i, text in enumerate(chunks):
        with open(f"{tmp}/log/{i}.json", "w") as fh:
            fh.write(text)
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").json(f"{tmp}/log")
    keep_outcomes_current(rows, f"{tmp}/out", f"{tmp}/ckpt").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{tmp}/out").collect())
    assert got == [("b1", "j", 1, 1, "failed"), ("b2", "j", 1, 0, "succeeded")]


@pytest.mark.parametrize("seed,statuses", [
    ([(1,), (4,)], {"build_table": "success", "build_view": "success", "not_null_table": "success",
                    "unique_table": "success", "not_null_view": "success", "unique_view": "success"}),
    ([(1,), (None,)], {"build_table": "success", "build_view": "success", "not_null_table": "error",
                       "unique_table": "success"}),
])
def test_model_waves_gate_on_earlier_failures(spark, tmp, seed, statuses):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS wave_models LOCATION '{tmp}/db'")
    spark.createDataFrame(seed, "id int").createOrReplaceTempView("seed_rows")
    table, view = "wave_models.first_model", "wave_models.second_model"
    waves = [[Run.build("build_table", lambda: materialize_table(spark, table, "SELECT id FROM seed_rows"))],
             [Run.build("build_view", lambda: materialize_view(spark, view, f"SELECT * FROM {table} WHERE id = 1")),
              Run("not_null_table", not_null_test(spark, table, "id")),
              Run("unique_table", unique_test(spark, table, "id"))],
             [Run("not_null_view", not_null_test(spark, view, "id")),
              Run("unique_view", unique_test(spark, view, "id"))]]
    batches = f"{work_database(spark, 'unit')}.batches"
    log = run_waves(spark, waves, "b1", "master", f"{tmp}/log", batches)
    assert {r.notebook: r.status for r in log.collect()} == statuses
    batch = spark.table(batches).first()
    assert batch.status == ("closed" if len(statuses) == 6 else "open")
