"""The command-line runner writes a job's result where it is told."""

from __future__ import annotations

import os

import pytest

from duck_compare import data_root
from martkit.__main__ import find_job, main


def test_cli_runs_a_job_and_writes_its_result(spark, tmp):
    zone = os.path.join(data_root(), "sf0.001")
    assert main(["sales_by_delivery_method", zone, f"{tmp}/out", "--format", "csv"]) == 0
    back = spark.read.option("header", "true").csv(f"{tmp}/out")
    assert back.columns == ["DeliveryMethodKey", "DeliveryMethodName", "Lines", "Quantity", "SalesAmount"]
    assert back.count() > 0


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("read_table")
