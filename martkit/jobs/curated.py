"""The curated sales fact that the reports of a raw zone share."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from martkit.plans import refresh
from martkit.session import path_state, work_area
from martkit.sinks.catalog import ensure_database
from martkit.sources.tables import read_table, table_path

FACT_INPUTS = ("invoice_headers", "invoice_lines")


def curated_fact(spark: SparkSession, zone: str) -> DataFrame:
    """FactSales of ``zone``, built on first use and again once the files of its invoices changed.

    Its database is named after the zone's path and files, so zones and their states stay
    apart.
    """
    paths = [table_path(zone, t) for t in FACT_INPUTS]
    state = " ".join(f"{p} {path_state(spark, p)}" for p in paths)
    database = f"sales_{zlib.crc32(state.encode()):08x}"
    if not spark.catalog.tableExists(f"{database}.{refresh.SALES}"):
        ensure_database(spark, database, work_area(spark, "curated"))
        refresh.write_fact(*[read_table(spark, zone, t) for t in FACT_INPUTS], database)
    return spark.table(f"{database}.{refresh.SALES}")
