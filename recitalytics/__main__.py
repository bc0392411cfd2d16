"""Command line: run one job and save its result, or run the nightly build.

    python -m recitalytics job analytics.daily_active_users --data DIR --out DIR
    python -m recitalytics nightly --data DIR --warehouse DIR [--day YYYY-MM-DD] [--now TIMESTAMP]

``--data`` is the folder holding ``recitation_log.parquet`` and the other
source tables.  The session is taken from ``spark-submit``; set
``spark.checkpoint.dir`` to shared storage.
"""

from __future__ import annotations

import argparse
import importlib
import logging
import sys

from recitalytics.session import build_session


def _job(qualified: str):
    module_name, _, function = qualified.rpartition(".")
    if not module_name:
        raise SystemExit("name a job as <module>.<function>, for example analytics.daily_active_users")
    module = importlib.import_module(f"recitalytics.jobs.{module_name}")
    job = getattr(module, function, None)
    if job is None or not callable(job):
        raise SystemExit(f"no job {function} in recitalytics.jobs.{module_name}")
    return job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="recitalytics")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--data", required=True)
    job.add_argument("--out", required=True)
    nightly = sub.add_parser("nightly", help="quarantine, build one day, validate")
    nightly.add_argument("--data", required=True)
    nightly.add_argument("--warehouse", required=True)
    nightly.add_argument("--day")
    nightly.add_argument("--now")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session()
    if args.command == "job":
        _job(args.name)(spark, args.data).write.mode("overwrite").parquet(args.out)
    else:
        from recitalytics.plans.builds import Warehouse
        from recitalytics.plans.nightly import nightly_run
        from recitalytics.sources.tables import read_raw_log

        report = nightly_run(
            spark, read_raw_log(spark, args.data), Warehouse(args.warehouse), args.day, args.now
        )
        for row in report.collect():
            print("\t".join("" if v is None else str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
