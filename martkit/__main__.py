"""Run one job from the command line and write its result.

    python -m martkit JOB ZONE OUTPUT [--format parquet|csv|json|orc] [--master URL]
                            [--as-of yyyy-mm-dd]

JOB is a job name from ``martkit.jobs`` (for example ``sales_by_region_year``
or ``star_schema_refresh``); ZONE is the folder of raw Parquet tables; OUTPUT
is where the result is written (overwritten).  Rows are stamped with the actual load time, and
curated tables with today's date or ``--as-of``.  On a cluster, submit this
module with ``spark-submit`` and leave ``--master`` out.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from martkit.jobs import customers, files, ingest, models, quality, reports, runlog, semantic, star
from martkit.operators.quality import enforce
from martkit.session import build_session
from martkit.sinks.files import write_table

JOB_MODULES = (reports, star, customers, semantic, quality, runlog, ingest, files, models)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and getattr(job, "__module__", None) == module.__name__:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m martkit", description="Run a martkit job.")
    parser.add_argument("job")
    parser.add_argument("zone")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json", "orc"))
    parser.add_argument("--master", default=None)
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"martkit-{args.job}")
    job = find_job(args.job)
    now = dt.datetime.now(dt.timezone.utc)
    stamps = {"as_of": args.as_of or now.date(), "load_instant": now}
    result = job(spark, args.zone, **{k: v for k, v in stamps.items() if k in inspect.signature(job).parameters})
    write_table(result, args.output, args.format, "overwrite",
                options={"header": "true"} if args.format == "csv" else None)
    if args.job == "check_report":
        enforce(result)  # after writing, so that a failed run leaves its report
    return 0


if __name__ == "__main__":
    sys.exit(main())
