"""Command line: run one job over a store folder and show or save its result.

    python -m feedlens --list
    python -m feedlens feed_daily_report /data/app --output /warehouse/feed_report
    spark-submit --py-files feedlens.zip feedlens/__main__.py daily_slice_report /data/app \
        --report-as-of "2026-11-07 11:00"

A job name is a ``run_<name>`` function of one of the ``feedlens.plans`` modules.
"""

from __future__ import annotations

import argparse
import importlib
import os
import sys

from feedlens.settings import now

PLAN_MODULES = ["daily", "slices", "reports", "first_seen", "alerts", "ingest", "outbox", "streams",
                "scheduled", "audience", "alert_review", "rolling_users"]


def jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"feedlens.plans.{name}")
        for attr in dir(module):
            if attr.startswith("run_") and callable(getattr(module, attr)):
                found[attr[len("run_"):]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("store", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--tables", help="folder of the slice table, reports, alerts and outbox that runs keep adding to")
    parser.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    parser.add_argument("--report-as-of", dest="reportAsOf")
    parser.add_argument("--alert-as-of", dest="alertAsOf")
    parser.add_argument("--log-start", dest="logStart")
    parser.add_argument("--ingest-end", dest="ingestEnd")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.store:
        parser.error(f"give a job ({', '.join(sorted(available))}) and a store folder")

    from feedlens.session import build_session, shared_dir
    started = f"{now():%Y-%m-%d %H:%M:%S}"  # one clock for the whole run
    args.reportAsOf = args.reportAsOf or os.environ.get("FEEDLENS_REPORT_AS_OF") or started
    args.alertAsOf = args.alertAsOf or os.environ.get("FEEDLENS_ALERT_AS_OF") or started
    extra = {f"feedlens.{k}": v for k, v in vars(args).items()
             if k in ("reportAsOf", "alertAsOf", "logStart", "ingestEnd", "tables") and v}
    spark = build_session(args.master, app=f"feedlens {args.job}", extra=extra)
    result = available[args.job](spark, args.store)
    print(f"tables of this run, if any, are under {args.tables or shared_dir(spark) + '/feedlens-runs'}", file=sys.stderr)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
