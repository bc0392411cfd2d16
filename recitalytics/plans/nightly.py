"""The nightly run as a data team schedules it: quarantine, then the audited run for one day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from recitalytics.plans.builds import Warehouse, as_date
from recitalytics.plans.pipeline import full_run
from recitalytics.plans.quarantine import quarantine_and_pass


def nightly_run(
    spark: SparkSession, raw: DataFrame, warehouse: Warehouse, day=None, now=None
) -> DataFrame:
    """Quarantine the unusable raw rows of ``day``, then run freshness, its builds and validation.

    ``day`` defaults to the day before ``now``; ``now`` defaults to the
    current wall-clock time (UTC).  The quarantine is stored under the
    warehouse as ``quarantine/raw_rows``.  Returns the run's check report.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    day = as_date(day) if day else (now - dt.timedelta(days=1)).date()
    passing = quarantine_and_pass(spark, raw, warehouse.quarantine, {day})
    return full_run(spark, raw, warehouse, day, day, now, build_from=passing)
