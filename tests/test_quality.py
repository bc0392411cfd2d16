"""Freshness, audits, profiles and whole-table validation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recitalytics.operators import quality
from recitalytics.operators.quality import QualityCheckFailed
from recitalytics.plans.pipeline import validate_tables, validate_window
from recitalytics.sources.tables import read_raw_log

from tests.rows import NOW, T, WINDOW, raw_rows


def _fresh(spark, rows, now):
    return quality.freshness(raw_rows(spark, rows), now).first()


def _created(ts):
    return ("x", "u", "m", "1", 1.0, T(2024, 1, 1), T(2024, 1, 2), 1, ts, ts)


def test_freshness_edges(spark):
    newest = T(2024, 1, 30, 23, 57, 12, 194062)
    rows = [_created(T(2024, 1, 2)), _created(newest)]
    fresh = _fresh(spark, rows, "2024-01-31 03:00:00")
    assert fresh.status == "fresh" and fresh.hours_since_last == pytest.approx(3.0466127, abs=1e-6)
    assert fresh.latest_record_time == "2024-01-30T23:57:12.194062" and fresh.record_count == 2
    exact = _fresh(spark, rows, "2024-01-31 23:57:12.194062")
    assert (exact.status, exact.hours_since_last) == ("stale", 24.0)
    ahead = _fresh(spark, rows, "2024-01-30 00:00:00")
    assert ahead.status == "fresh" and ahead.hours_since_last < 0
    whole = _fresh(spark, [_created(T(2024, 1, 2, 5, 6, 7))], "2024-01-03 00:00:00")
    assert whole.latest_record_time == "2024-01-02T05:06:07"


def test_freshness_of_empty_and_all_null(spark):
    empty = _fresh(spark, [], "2024-01-31 03:00:00")
    assert (empty.status, empty.record_count, empty.latest_record_time, empty.hours_since_last) == (
        "empty", 0, None, None)
    nulls = _fresh(spark, [_created(None)], "2024-01-31 03:00:00")
    assert (nulls.status, nulls.latest_record_time, nulls.hours_since_last) == ("stale", None, None)


def test_duplicate_keys_count_keys_not_rows(spark):
    df = spark.createDataFrame([(i,) for i in ["a", "a", "a", "b", "b", "c", None, None]], "id string")
    row = quality.duplicate_key_count(df, "id").first()
    assert (row.repeated_keys, row.surplus_rows, row.distinct_ids) == (2, 3, 3)


def test_negative_values_count_only_below_zero(spark):
    df = spark.createDataFrame([(-1,), (0,), (None,), (3,), (2000,)], "count bigint")
    row = quality.value_range_counts(df, ("count",)).first()
    assert (row.negatives, row.zeros, row.nulls, row.over_day) == (1, 1, 1, 1)


def test_null_profile_counts_every_column(spark, sf0001):
    raw = read_raw_log(spark, sf0001)
    profile = {r.column_name: (r.null_count, r.row_count) for r in quality.null_profile(raw).collect()}
    assert list(profile) == raw.columns
    total = raw.count()
    for column, (nulls, rows) in profile.items():
        assert rows == total
        assert nulls == raw.where(F.col(column).isNull()).count()


def _cleansed(spark, rows):
    from recitalytics.operators.cleanse import cleanse

    return cleanse(raw_rows(spark, rows))


def test_validation_reports_every_check_then_raises(spark):
    from recitalytics.operators.rollups import daily_rollup

    cleansed = _cleansed(spark, [
        ("a", None, "m", "1", 1.0, T(2024, 1, 1)),
        ("a", "u", "m", "1", 1.0, T(2024, 1, 1)),
        ("b", "u", None, "1", 1.0, T(2024, 1, 2)),
    ])
    daily = daily_rollup(cleansed, "2024-01-03 00:00:00")
    with pytest.raises(QualityCheckFailed) as failure:
        validate_tables(spark, cleansed, daily)
    report = failure.value.report
    checks = [(r[0], r[1], r[2], r[3], r[4]) for r in report]
    assert checks[0] == ("recitations", "non_empty", None, 0, "pass")
    assert ("recitations", "null_count", "user_id", 1, "fail") in checks
    assert ("recitations", "null_count", "mantra_name", 1, "fail") in checks
    assert ("recitations", "duplicate_keys", "id", 1, "fail") in checks
    assert [c[1] for c in checks if c[0] == "daily_recitations"] == ["required_column"] * 4 + ["non_negative"]


def test_validation_of_empty_tables(spark):
    from recitalytics.schemas import CLEANSED, DAILY

    cleansed = spark.createDataFrame([], CLEANSED)
    daily = spark.createDataFrame([], DAILY)
    with pytest.raises(QualityCheckFailed):
        validate_tables(spark, cleansed, daily)
    report = validate_tables(spark, cleansed, daily, raise_on_failure=False).collect()
    assert (report[0].check_name, report[0].violations, report[0].status) == ("non_empty", 1, "fail")
    assert (report[-1].table_name, report[-1].check_name, report[-1].status) == (
        "daily_recitations", "non_empty", "empty")


def test_missing_columns_fail_the_required_column_checks(spark):
    cleansed = spark.createDataFrame([("u",)], "user_id string")
    daily = spark.createDataFrame([("u", 1)], "user_id string, recitation_count bigint")
    report = {(r.table_name, r.check_name, r.column_name): r.violations
              for r in validate_tables(spark, cleansed, daily, raise_on_failure=False).collect()}
    assert report[("recitations", "required_column", "id")] == 1
    assert report[("daily_recitations", "required_column", "event_date")] == 1
    assert report[("daily_recitations", "required_column", "user_id")] == 0


def test_required_columns_read_the_stored_schema(spark, scratch_dir):
    from recitalytics.schemas import EXPORT_REQUIRED_COLUMNS
    from recitalytics.sources.tables import stored_columns

    path = f"{scratch_dir}/old_export"
    spark.createDataFrame([], "recitation_id string, user_id string").write.parquet(path)
    report = quality.required_columns_report(
        spark, {"old": stored_columns(spark, path)}, EXPORT_REQUIRED_COLUMNS
    ).collect()
    assert [r.present for r in report[:3]] == [True, True, False]
    assert stored_columns(spark, f"{scratch_dir}/missing") == []


def test_a_window_with_bad_rows_reports_every_check(spark):
    rows = raw_rows(spark, [("1", None, "m", "5", 1.0, T(2024, 3, 1, 8)), ("2", "u", "m", "5", 1.0, T(2024, 3, 1, 9))] * 2)
    report = validate_window(spark, rows, *WINDOW, NOW, raise_on_failure=False).collect()
    failed = {(r.check_name, r.column_name): r.violations for r in report if r.status == "fail"}
    assert failed == {("null_count", "user_id"): 2, ("duplicate_keys", "id"): 2} and len(report) == 12
    with pytest.raises(QualityCheckFailed) as raised:
        validate_window(spark, rows, *WINDOW, NOW)
    assert len(raised.value.report) == 12
