"""Writers, readers and archive handling, on rows and files built here."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import zipfile

import pytest

from martkit.operators.files import FingerprintDrift, enforce_drift, file_fingerprints, fingerprint_drift
from martkit.sinks.catalog import evolve_table, materialize_table, materialize_view
from martkit.sinks.files import overwrite_merge_schema, try_write, write_csv, write_parquet
from martkit.sources import readers


def test_merge_schema_keeps_old_columns_and_adds_new_last(spark, tmp):
    path = f"{tmp}/t"
    write_parquet(spark.createDataFrame([(1, "old")], "a int, b string"), path)
    overwrite_merge_schema(spark, spark.createDataFrame([(2, 3.5)], "a int, c double"), path)
    back = spark.read.parquet(path)
    assert back.columns == ["a", "b", "c"]
    assert [tuple(r) for r in back.collect()] == [(2, None, 3.5)]


def test_save_modes(spark, tmp):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    expected = {"append": ("written", 3), "overwrite": ("written", 2), "ignore": ("written", 1),
                "error": ("failed", 1), "errorifexists": ("failed", 1)}
    for mode, (outcome, n) in expected.items():
        path = f"{tmp}/{mode}"
        write_parquet(a, path)
        assert (try_write(b, path, mode), spark.read.parquet(path).count()) == (outcome, n)
        assert try_write(b, f"{tmp}/fresh_{mode}", mode) == "written"


def test_csv_round_trip_keeps_empty_text_apart_from_null(spark, tmp):
    # Text made up for the test: quotes, commas, line breaks, padding.
    rows = [(1, "", None, 'say "hi", then\nleave', dt.datetime(2024, 1, 2, 3, 4, 5, 678901)),
            (2, "  padded ", "x", "plain", None)]
    df = spark.createDataFrame(rows, "id int, e string, n string, t string, ts timestamp_ntz")
    write_csv(df, f"{tmp}/c")
    back = {r.id: r for r in readers.read_csv(spark, f"{tmp}/c").collect()}
    assert (back["1"].e, back["1"].n, back["1"].t, back["1"].ts) == ("", None, 'say "hi", then\nleave',
                                                                      "2024-01-02 03:04:05")
    assert back["2"].e == "  padded "


def test_file_format_by_last_extension():
    assert readers.file_format("a/b.csv.gz") == "csv"
    assert readers.file_format("a.csv.parquet") == "parquet"
    assert readers.file_format("x.json.snappy") == "json"
    assert readers.file_format("m.dat") == "headerless"
    assert readers.file_format("noext") == "headerless"


def test_control_table_backslash_escapes_recursive(spark, tmp):
    os.makedirs(f"{tmp}/ctl/a/b")
    with open(f"{tmp}/ctl/a/b/control.csv", "w") as fh:
        fh.write("InputRawBlobFile,OutputTrustedBlobFile,OutputTrustedFileFormat,OutputTrustedFileWriteMode,"
                 "KeyColumns,TargetName,Workspace,Raw_Lakehouse,Trusted_Lakehouse\n")
        fh.write('raw/x.csv,x,parquet,upsert,"id, \\"k\\"",x,ws,,""\n')
    r = readers.read_control_table(spark, f"{tmp}/ctl").first()
    assert (r.InputRawBlobFile, r.KeyColumns, r.Raw_Lakehouse, r.Trusted_Lakehouse, r.RenameColumns) == \
        ("raw/x.csv", 'id, "k"', None, "", None)


def test_code_page_1252(spark, tmp):
    with open(f"{tmp}/c.csv", "wb") as fh:
        fh.write("CityID,CityName\n1,Côte €\n2,x \nbad,y\n".encode("cp1252"))
    rows = readers.read_csv_encoded(spark, f"{tmp}/c.csv", "CityID bigint, CityName string").collect()
    assert sorted((r.CityID or 0, r.CityName) for r in rows) == [(0, "y"), (1, "Côte €"), (2, "x ")]


def _zip(path, members, stored=()):
    with zipfile.ZipFile(path, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data, compress_type=zipfile.ZIP_STORED if name in stored else zipfile.ZIP_DEFLATED)


def test_listing_and_whole_files(spark, tmp):
    os.makedirs(f"{tmp}/r/a/b")
    # Text made up for the test, with trailing spaces and line breaks.
    texts = {"r/a/b/1.txt": "line one\nline two  \n", "r/top.txt": "x"}
    for rel, text in texts.items():
        with open(f"{tmp}/{rel}", "w") as fh:
            fh.write(text)
    listing = sorted((r.directory, r.file_name) for r in readers.list_files(spark, f"{tmp}/r").collect())
    assert listing == [("", "top.txt"), ("a/b", "1.txt")]
    whole = {r.file_name.split("/r/")[-1]: r.content for r in readers.read_whole_files(spark, f"{tmp}/r").collect()}
    assert whole == {"a/b/1.txt": texts["r/a/b/1.txt"], "top.txt": "x"}


def test_fingerprints_match_hashlib_and_drift_labels(spark, tmp):
    files = {"stored": {"d/a.csv": b"1", "d/b.csv": b"2", "gone.csv": b"3"},
             "current": {"d/a.csv": b"1", "d/b.csv": b"2!", "new.csv": b"4"}}
    for side, content in files.items():
        for rel, data in content.items():
            os.makedirs(os.path.dirname(f"{tmp}/{side}/{rel}"), exist_ok=True)
            with open(f"{tmp}/{side}/{rel}", "wb") as fh:
                fh.write(data)
    stored = file_fingerprints(spark, f"{tmp}/stored")
    assert {r.file: r.hash for r in stored.collect()} == \
        {k: hashlib.sha256(v).hexdigest() for k, v in files["stored"].items()}
    current = file_fingerprints(spark, f"{tmp}/current")
    report = fingerprint_drift(stored, current)
    assert {r.file: r.status for r in report.collect()} == \
        {"d/a.csv": "same", "d/b.csv": "changed", "gone.csv": "removed", "new.csv": "added"}
    assert fingerprint_drift(stored, current, "bypass").count() == 0
    with pytest.raises(FingerprintDrift):
        enforce_drift(report, "error")
    enforce_drift(fingerprint_drift(stored, stored, "error"), "error")


def test_catalog_models_and_evolution(spark, tmp):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS unit_models LOCATION '{tmp}/db'")
    spark.createDataFrame([(1, True), (2, False)], "id int, flag boolean").createOrReplaceTempView("src_rows")
    materialize_table(spark, "unit_models.t", "WITH s AS (SELECT * FROM src_rows) SELECT id, flag FROM s")
    view = materialize_view(spark, "unit_models.v", "SELECT id FROM unit_models.t WHERE flag")
    assert [r.id for r in view.collect()] == [1]
    spark.createDataFrame([(3, True)], "id int, flag boolean").createOrReplaceTempView("src_rows")
    materialize_table(spark, "unit_models.t", "SELECT id, flag FROM src_rows")
    assert [r.id for r in spark.table("unit_models.v").collect()] == [3]
    spark.createDataFrame([("a",)], "x string").write.saveAsTable("unit_models.log")
    wide = spark.createDataFrame([], "x string, y int")
    once = evolve_table(spark, "unit_models.log", wide.schema)
    twice = evolve_table(spark, "unit_models.log", wide.schema)
    assert once.columns == twice.columns == ["x", "y"]
    assert [tuple(r) for r in twice.collect()] == [("a", None)]


def test_union_tagged_stacks_by_name(spark):
    from martkit.operators.unions import union_all, union_tagged
    a = spark.createDataFrame([("id", "int")], "col_name string, data_type string")
    b = spark.createDataFrame([("int", "x")], "data_type string, col_name string")
    out = union_tagged({("raw", "t1"): a, ("raw", "t2"): b})
    assert sorted(tuple(r) for r in out.collect()) == [("raw", "t1", "id", "int"), ("raw", "t2", "x", "int")]
    typed = spark.createDataFrame([(1, 2)], "a bigint, b bigint")
    untyped = spark.createDataFrame([(3,)], "a bigint").selectExpr("a", "NULL AS b")
    both = union_all(typed, untyped, untyped)
    assert both.schema["b"].dataType.simpleString() == "bigint" and both.count() == 3


def test_overwrite_and_append_catalog_tables(spark, tmp):
    from martkit.sinks.catalog import append_table, overwrite_table
    spark.sql(f"CREATE DATABASE IF NOT EXISTS unit_tables LOCATION '{tmp}/db'")
    overwrite_table(spark.createDataFrame([(1,)], "x int"), "unit_tables.t")
    append_table(spark.createDataFrame([(2,)], "x int"), "unit_tables.t")
    overwrite_table(spark.createDataFrame([("a", 3)], "y string, x int"), "unit_tables.t")
    assert [tuple(r) for r in spark.table("unit_tables.t").collect()] == [("a", 3)]


def test_zone_files_read_by_format_label(spark, tmp):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, v string")
    df.write.parquet(f"{tmp}/t_parquet")
    df.write.json(f"{tmp}/t_json")
    write_csv(df, f"{tmp}/t_csv")
    for label, path in (("Parquet", "t_parquet"), ("json", "t_json"), ("CSV", "t_csv")):
        got = sorted((int(r.id), r.v) for r in readers.read_zone_file(spark, f"{tmp}/{path}", label).collect())
        assert got == [(1, "a"), (2, None)]
    with pytest.raises(ValueError):
        readers.read_zone_file(spark, f"{tmp}/t_csv", "xlsx")


def test_zone_inventory_reads_compressed_and_unknown_files(spark, tmp):
    import gzip
    from martkit.sources.zone import scan_zone
    os.makedirs(f"{tmp}/zone")
    with gzip.open(f"{tmp}/zone/a.csv.gz", "wt") as fh:
        fh.write("id,v\n1,x\n2,y\n")
    with open(f"{tmp}/zone/b.dat", "w") as fh:
        fh.write("id,v\n3,z\n")
    got = sorted(tuple(r) for r in scan_zone(spark, f"{tmp}/zone").collect())
    assert got == [("a.csv.gz", "csv", 2), ("b.dat", "headerless", 2)]
