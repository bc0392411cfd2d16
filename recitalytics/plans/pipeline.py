"""Whole runs: gated transformation, validation, the scheduled run, backfill and repair."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recitalytics.functions import timestamp_literal
from recitalytics.operators import quality
from recitalytics.operators.cleanse import cleanse
from recitalytics.operators.history import late_rows_after_build
from recitalytics.operators.rollups import daily_rollup
from recitalytics.plans.builds import (
    AuditFailed,
    Warehouse,
    as_date,
    build_daily_window,
    read_cleansed,
    read_daily,
    rebuild_lifetime_summary,
    stage_and_audit,
)
from recitalytics.plans.refresh import days_with_rows, replace_days, stage
from recitalytics.schemas import CHECK_REPORT, CLEANSED_SPEC, DAILY_SPEC, DAY_PARTITION

log = logging.getLogger(__name__)

def run_transformations(
    spark: SparkSession, raw: DataFrame, warehouse: Warehouse, start, end, now, freshness_row=None
) -> DataFrame:
    """Check freshness, then build the cleansed and daily windows and rebuild the lifetime summary.

    An empty raw log skips every write.  Stale data still builds; staleness
    is reported, not enforced.  Any failed audit raises, leaving the table
    whose audit failed (and the ones after it) unchanged.  A freshness row
    already computed by the caller can be passed in to save a scan.
    """
    fresh = freshness_row if freshness_row is not None else quality.freshness(raw, now).first()
    log.info("raw freshness: %s (%s rows)", fresh["status"], fresh["record_count"])
    if fresh["status"] == "empty":
        result = [("skipped", "empty raw table")]
    else:
        build_daily_window(spark, raw, warehouse, start, end, now)
        rebuild_lifetime_summary(spark, warehouse, now)
        result = [("success", None)]
    return spark.createDataFrame(result, "status string, reason string").select(
        "status", "reason", timestamp_literal(now).alias("completed_at")
    )


def validate_tables(
    spark: SparkSession, cleansed: DataFrame, daily: DataFrame, raise_on_failure: bool = True
) -> DataFrame:
    """Validate whole cleansed and daily tables; report every check, then raise on any failure."""
    return quality.enforce(spark, quality.validation_report(cleansed, daily), raise_on_failure)


def validate_all(spark: SparkSession, warehouse: Warehouse, raise_on_failure: bool = True) -> DataFrame:
    """Validate the stored cleansed table, then the stored daily table."""
    return validate_tables(
        spark, read_cleansed(spark, warehouse), read_daily(spark, warehouse), raise_on_failure
    )


def validate_window(
    spark: SparkSession, raw: DataFrame, start, end, now, raise_on_failure: bool = True
) -> DataFrame:
    """Validate what the cleansed and daily tables of a window would hold, without building them.

    No audit stops it, so every check of a window with bad rows is reported before it raises.
    """
    cleansed = stage(cleanse(raw, start, end))
    return validate_tables(spark, cleansed, daily_rollup(cleansed, now), raise_on_failure)


def full_run(
    spark: SparkSession, raw: DataFrame, warehouse: Warehouse, start, end, now,
    build_from: DataFrame | None = None,
) -> DataFrame:
    """The scheduled run: freshness, transformations for the window, validation of stored tables.

    Freshness is judged on ``raw``; the tables are built from ``build_from``
    (for example the rows a quarantine passed), or from ``raw`` itself.
    Returns a freshness row followed by every validation result.  The stored
    tables are validated also when an empty log skipped the build.  Fails on
    any failed audit or check.
    """
    fresh = quality.freshness(raw, now).first()
    freshness_row = (
        "recitation_log", "freshness", "created_at",
        0 if fresh["status"] == "fresh" else 1, fresh["status"],
    )
    source = raw if build_from is None else build_from
    run_transformations(spark, source, warehouse, start, end, now, freshness_row=fresh)
    report = validate_all(spark, warehouse, raise_on_failure=True)
    return spark.createDataFrame([freshness_row, *[tuple(r) for r in report.collect()]], CHECK_REPORT)


RUN_REPORT = "step string, entry string, value string"


def run_report(spark: SparkSession, raw: DataFrame, warehouse: Warehouse, start, end, now) -> DataFrame:
    """Carry out the scheduled run and return what each step has to report, as text.

    One row per ``step`` and ``entry``, also written to the log: freshness
    with the age in hours to two decimals, the outcome of the transformations,
    and row counts, columns and audit results of the stored tables.  Fails as
    ``full_run`` does.
    """
    now = dt.datetime.fromisoformat(now) if isinstance(now, str) else now
    fresh = quality.freshness(raw, now).first()
    full_run(spark, raw, warehouse, start, end, now)
    if fresh["status"] == "empty":
        entries = {"freshness": {"status": "empty", "record_count": 0}, "transformations": {"status": "skipped"}}
    else:
        hours = fresh["hours_since_last"]
        entries = {
            "freshness": {
                "status": fresh["status"], "latest_record": fresh["latest_record_time"],
                "hours_since_last": None if hours is None else f"{hours:.2f}", "total_records": fresh["record_count"],
            },
            "transformations": {"status": "success", "timestamp": now.isoformat()},
        }
    keys = CLEANSED_SPEC.not_null
    counts = quality.audit_counts(read_cleansed(spark, warehouse), keys, ("id",)).first()
    entries["validate_cleansed"] = {
        "num_records_validated": counts["rows"], "validation_timestamp": now.isoformat(),
        "columns": ", ".join(CLEANSED_SPEC.columns), "duplicate_count": counts["repeated_id"],
        "null_checks_passed": {c: counts[f"null_{c}"] for c in keys},
    }
    daily = read_daily(spark, warehouse).count()
    entries["validate_marts"] = {"status": "empty", "num_records": 0} if not daily else {
        "num_records_validated": daily, "validation_timestamp": now.isoformat(), "columns": ", ".join(DAILY_SPEC.columns),
    }
    rows = [(step, k, None if v is None else str(v)) for step, found in entries.items() for k, v in found.items()]
    for row in rows:
        log.info("%s: %s = %s", *row)
    return spark.createDataFrame(rows, RUN_REPORT)


def _write_days(spark: SparkSession, warehouse: Warehouse, cleansed: DataFrame, daily: DataFrame, days) -> None:
    """Replace the given days, each of which has rows, of the cleansed and daily tables."""
    replace_days(spark, cleansed, warehouse.path(CLEANSED_SPEC), CLEANSED_SPEC.schema, days, new_days=set(days))
    replace_days(spark, daily, warehouse.path(DAILY_SPEC), DAILY_SPEC.schema, days, new_days=set(days))


BACKFILL_RESULT = "event_date date, daily_rows bigint"


def backfill_missing_days(
    spark: SparkSession, raw: DataFrame, warehouse: Warehouse, start, end, now
) -> DataFrame:
    """Build exactly the days of ``[start, end]`` that have source sessions but no stored daily rows.

    Source days and stored days are both small (one entry per day), so they
    are compared on the driver.  Every missing day is audited; if any fails
    nothing is written.  Returns one row per built day with its daily row count.
    """
    start, end = as_date(start), as_date(end)
    cleansed = cleanse(raw, start, end, with_day=True)
    source_days = {r[0] for r in cleansed.select(DAY_PARTITION).distinct().collect()}
    built = days_with_rows(spark, warehouse.path(DAILY_SPEC), DAILY_SPEC.schema, start, end)
    missing = sorted(source_days - built)
    if not missing:
        return spark.createDataFrame([], BACKFILL_RESULT)
    staged = stage(cleansed.where(F.col(DAY_PARTITION).isin(missing)))
    failing = _failing_days(staged)
    if failing:
        raise AuditFailed(
            "audit failed for missing days " + ", ".join(d.isoformat() for d in sorted(failing))
        )
    daily, _ = stage_and_audit(daily_rollup(staged.drop(DAY_PARTITION), now), DAILY_SPEC)
    _write_days(spark, warehouse, staged, daily, missing)
    counts = daily.groupBy("event_date").agg(F.count(F.lit(1)).alias("daily_rows"))
    return counts.orderBy("event_date")


def _failing_days(cleansed_with_day: DataFrame) -> set[dt.date]:
    """Days whose cleansed rows break an audit on their own: a NULL key value or an id repeated that day.

    Grouping by (day, id) combines on the map side; only failing days, at
    most one row per day, reach the driver.
    """
    per_id = cleansed_with_day.groupBy(DAY_PARTITION, "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(quality.any_null(CLEANSED_SPEC.not_null)).alias("nulls"),
    )
    per_day = per_id.groupBy(DAY_PARTITION).agg(
        (F.sum("nulls") + F.count_if(F.col("n") > 1) + F.count_if(F.col("id").isNull())).alias("bad")
    )
    return {r[0] for r in per_day.where(F.col("bad") > 0).select(DAY_PARTITION).collect()}


def repair_late_days(
    spark: SparkSession, raw: DataFrame, requests: DataFrame, warehouse: Warehouse, now
) -> DataFrame:
    """Rebuild the days whose daily rows miss sessions that landed after the day's last build.

    Each late day is rebuilt as a one-day window over the current log; a day
    whose audit fails is skipped and left as stored.  All late days are
    built in one distributed pass.  Returns the daily rows written.
    """
    late = {r[0] for r in late_rows_after_build(raw, requests).select("event_date").distinct().collect()}
    if not late:
        return spark.createDataFrame([], DAILY_SPEC.schema)
    cleansed = stage(cleanse(raw, with_day=True).where(F.col(DAY_PARTITION).isin(sorted(late))))
    good = sorted(late - _failing_days(cleansed))
    skipped = sorted(late - set(good))
    if skipped:
        log.warning("late days skipped after a failed audit: %s", ", ".join(map(str, skipped)))
    if not good:
        return spark.createDataFrame([], DAILY_SPEC.schema)
    kept = cleansed.where(F.col(DAY_PARTITION).isin(good))
    daily = stage(daily_rollup(kept.drop(DAY_PARTITION), now))
    _write_days(spark, warehouse, kept, daily, good)
    return read_daily(spark, warehouse).where(F.col("event_date").isin(good))


def validate_sample(
    spark: SparkSession, cleansed: DataFrame, daily: DataFrame,
    cleansed_rows: int = 1000, daily_rows: int = 100, raise_on_failure: bool = False,
) -> DataFrame:
    """The quick validation on an arbitrary sample: up to 1,000 cleansed and 100 daily rows.

    Cheap but blind to most of the table: a repeated id is only seen when
    both copies land in the sample.  ``validate_tables`` checks whole tables.
    """
    return validate_tables(
        spark, cleansed.limit(cleansed_rows), daily.limit(daily_rows), raise_on_failure
    )
