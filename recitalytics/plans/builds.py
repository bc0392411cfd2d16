"""Audited builds of the cleansed table, the daily mart and the lifetime summary.

A window build writes only the days of its window.  Audits run on staged
rows before anything is written, so a failed audit raises and leaves the
stored tables as they were.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recitalytics.operators import quality
from recitalytics.operators.cleanse import cleanse
from recitalytics.operators.rollups import daily_rollup, lifetime_summary
from recitalytics.plans.refresh import days_between, read_days, replace_days, stage_with_metrics
from recitalytics.schemas import CLEANSED_SPEC, DAILY_SPEC, DAY_PARTITION, LIFETIME_SPEC, TableSpec
from recitalytics.sources.tables import read_table

log = logging.getLogger(__name__)


class AuditFailed(Exception):
    """A table's audit found violations; nothing was written for that table."""


@dataclass(frozen=True)
class Warehouse:
    """Where the derived tables live: ``<root>/<layer>/<table>``."""

    root: str

    def path(self, spec: TableSpec) -> str:
        return spec.path(self.root)

    @property
    def quarantine(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine/raw_rows"

    @property
    def journal(self) -> str:
        return f"{self.root.rstrip('/')}/journal"


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def stage_and_audit(
    rows: DataFrame, spec: TableSpec, day_column: str | None = None
) -> tuple[DataFrame, set]:
    """Stage ``rows``, audit them against ``spec`` and return them with the days they cover.

    Row and NULL counts (and the set of days) are observed during the
    staging write itself; a unique audit then reads only its key column
    from the staged files.  Raises ``AuditFailed`` before anything is
    written to the table.
    """
    metrics = {"rows": F.count(F.lit(1))}
    metrics.update({f"null_{c}": F.count_if(F.col(c).isNull()) for c in spec.not_null})
    if day_column:
        metrics["days"] = F.collect_set(day_column)
    staged, seen = stage_with_metrics(rows, metrics)
    for c in spec.unique:
        seen[f"repeated_{c}"] = quality.audit_repeated_values(staged.select(c), c).count()
    failures = quality.audit_failures(seen, spec.not_null, spec.unique)
    if failures:
        raise AuditFailed(f"audit of {spec.name} failed: " + "; ".join(failures))
    log.info("audit of %s passed on %d rows", spec.name, seen["rows"])
    return staged, set(seen.get("days") or ())


def build_cleansed_window(
    spark: SparkSession, raw: DataFrame, warehouse: Warehouse, start, end
) -> DataFrame:
    """Cleanse the raw rows of ``[start, end]``, audit them and replace the window's days.

    Returns the stored cleansed rows of the window.  Raises ``AuditFailed``
    (writing nothing) on a NULL id, user, mantra or time, or a repeated id.
    """
    start, end = as_date(start), as_date(end)
    staged, days = stage_and_audit(cleanse(raw, start, end, with_day=True), CLEANSED_SPEC, DAY_PARTITION)
    path = warehouse.path(CLEANSED_SPEC)
    replace_days(spark, staged, path, CLEANSED_SPEC.schema, days_between(start, end), new_days=days)
    return read_days(spark, path, CLEANSED_SPEC.schema, start=start, end=end).select(
        *CLEANSED_SPEC.columns
    )


def build_daily_window(
    spark: SparkSession, raw: DataFrame, warehouse: Warehouse, start, end, now
) -> DataFrame:
    """Build the cleansed window, then roll it up per user, mantra and day and replace those days.

    Returns the stored daily rows of the window.
    """
    start, end = as_date(start), as_date(end)
    cleansed = build_cleansed_window(spark, raw, warehouse, start, end)
    staged, days = stage_and_audit(daily_rollup(cleansed, now, start, end), DAILY_SPEC, "event_date")
    replace_days(
        spark, staged, warehouse.path(DAILY_SPEC), DAILY_SPEC.schema, days_between(start, end), new_days=days
    )
    return read_daily(spark, warehouse, start, end)


def read_daily(spark: SparkSession, warehouse: Warehouse, start=None, end=None) -> DataFrame:
    """Stored daily rows, optionally of one window (pruned to its day folders)."""
    return read_days(
        spark, warehouse.path(DAILY_SPEC), DAILY_SPEC.schema,
        start=as_date(start) if start else None, end=as_date(end) if end else None,
    ).select(*DAILY_SPEC.columns)


def read_cleansed(spark: SparkSession, warehouse: Warehouse, start=None, end=None) -> DataFrame:
    return read_days(
        spark, warehouse.path(CLEANSED_SPEC), CLEANSED_SPEC.schema,
        start=as_date(start) if start else None, end=as_date(end) if end else None,
    ).select(*CLEANSED_SPEC.columns)


def rebuild_lifetime_summary(spark: SparkSession, warehouse: Warehouse, now) -> DataFrame:
    """Rebuild the lifetime summary from the whole stored daily table and replace it.

    The daily table is the input, not the sessions, so the rebuild reads
    one row per user, mantra and day.  Returns the stored summary.
    """
    summary, _ = stage_and_audit(lifetime_summary(read_daily(spark, warehouse), now), LIFETIME_SPEC)
    path = warehouse.path(LIFETIME_SPEC)
    summary.write.mode("overwrite").parquet(path)
    return read_table(spark, path, LIFETIME_SPEC.schema)
