"""Jobs that write tables, on rows that tell right results from wrong ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from recitalytics.jobs import runs
from recitalytics.operators import quality
from recitalytics.operators.cleanse import cleanse
from recitalytics.operators.rollups import daily_rollup, lifetime_summary
from recitalytics.plans.builds import Warehouse, read_daily
from recitalytics.plans.nightly import nightly_run
from recitalytics.plans.pipeline import repair_late_days
from recitalytics.plans.upsert import merge_latest_versions
from recitalytics.schemas import RAW_LOG, RUN_REQUESTS
from recitalytics.sources.tables import read_raw_log, write_table

from tests.rows import EDGE_ROWS, NOW, T, raw_rows

DAY = dt.date(2024, 3, 1)


def test_a_resent_session_is_built_once_in_its_latest_version(spark, scratch_dir):
    rows = raw_rows(spark, [
        ("1", "u", "m", "5", 1.0, T(2024, 3, 1, 8), T(2024, 3, 2, 2), 1),
        ("1", "u", "m", "7", 1.0, T(2024, 3, 1, 8), T(2024, 3, 3, 2), 2, T(2024, 3, 1, 8), T(2024, 3, 2, 9)),
        ("2", "u", "m", "1", 1.0, T(2024, 3, 1, 9), T(2024, 3, 2, 2), 1),
        ("3", None, "m", "1", 1.0, T(2024, 3, 1, 9), T(2024, 3, 2, 2), 1),
    ])
    warehouse = Warehouse(f"{scratch_dir}/tables")
    nightly_run(spark, rows, warehouse, day=DAY, now="2024-03-03 03:00:00")
    (daily,) = read_daily(spark, warehouse).collect()
    assert (daily.recitation_count, daily.total_count) == (2, 8)


def test_merging_a_load_again_changes_nothing(spark, scratch_dir):
    first = raw_rows(spark, [("1", "u", "m", "5", 1.0, T(2024, 3, 1, 8), T(2024, 3, 2, 2), 1)] * 2)
    second = raw_rows(spark, [("1", "u", "m", "6", 1.0, T(2024, 3, 1, 8), T(2024, 3, 3, 2), 2)])
    results = []
    for load in (first, second, second, first):
        merged = merge_latest_versions(spark, f"{scratch_dir}/latest", load)
        results.append([(r["count"], r.versions) for r in merged.collect()])
    assert results == [[("5", 2)], [("6", 3)], [("6", 3)], [("6", 3)]]


def test_repair_builds_the_day_that_missed_a_session(spark, scratch_dir):
    rows = raw_rows(spark, [
        ("1", "u", "m", "5", 1.0, T(2024, 3, 1, 8), T(2024, 3, 2, 2), 1),
        ("2", "u", "m", "6", 1.0, T(2024, 3, 1, 9), T(2024, 3, 5, 2), 2),  # after the build below
        ("3", "u", "m", "7", 1.0, T(2024, 3, 2, 9), T(2024, 3, 3, 2), 1),
    ])
    requests = spark.createDataFrame([(1, T(2024, 3, 3, 3), "range", DAY, dt.date(2024, 3, 2))], RUN_REQUESTS)
    repaired = repair_late_days(spark, rows, requests, Warehouse(f"{scratch_dir}/tables"), NOW).collect()
    assert [(r.event_date, r.total_count) for r in repaired] == [(DAY, 11)]


def test_appended_exports_leave_the_log_as_it_was(spark, sf0001, scratch_dir):
    log, landed = read_raw_log(spark, sf0001), runs.land_export_files(spark, sf0001)
    exports = sum(spark.read.parquet(f"{sf0001}/recitation_export_v{v}.parquet").count() for v in (1, 2))
    assert landed.count() == exports and landed.where(F.col("id").isNotNull()).count() > 0
    write_table(log, f"{scratch_dir}/raw", RAW_LOG)
    write_table(landed, f"{scratch_dir}/raw", RAW_LOG, "append", must_exist=True)
    both = spark.read.parquet(f"{scratch_dir}/raw")
    assert both.count() == log.count() + exports
    assert log.select("id", "load_id").exceptAll(both.select("id", "load_id")).count() == 0


def test_sample_validation_reports_every_check(spark, sf0001):
    report = runs.validate_on_sample(spark, sf0001).collect()
    assert {r.table_name for r in report} and len({(r.table_name, r.check_name, r.column_name) for r in report}) == len(report) > 5
    assert all(r.violations >= 0 and r.status == ("pass" if r.violations == 0 else "fail") for r in report)


def test_a_summary_that_breaks_its_laws_is_found(spark):
    cleansed = cleanse(raw_rows(spark, EDGE_ROWS))
    lifetime = lifetime_summary(daily_rollup(cleansed, NOW), NOW)

    def violations(summary):
        return sum(r.violations for r in quality.lifetime_invariants(cleansed, summary).collect())

    assert violations(lifetime) == 0
    for column in ("days_active", "total_sessions", "total_recitations"):
        assert violations(lifetime.withColumn(column, F.col(column) + 1)) > 0, column
