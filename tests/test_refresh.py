"""Window builds on storage: reruns, splits, emptied days, late rows, backfill and failed audits."""

from __future__ import annotations

import datetime as dt

import pytest

from recitalytics.plans.builds import (
    AuditFailed,
    Warehouse,
    build_cleansed_window,
    build_daily_window,
    read_cleansed,
    read_daily,
    rebuild_lifetime_summary,
)
from recitalytics.plans.pipeline import backfill_missing_days, run_transformations

from tests.rows import EDGE_ROWS, NOW, T, WINDOW, raw_rows

D = dt.date


def _daily(spark, warehouse):
    return sorted(
        (r.user_id, r.mantra_name, r.event_date, r.recitation_count, r.total_count, r.total_duration_minutes)
        for r in read_daily(spark, warehouse).collect()
    )


@pytest.fixture()
def edge(spark):
    return raw_rows(spark, EDGE_ROWS)


def test_rerun_and_split_give_the_same_tables(spark, edge, scratch_dir):
    once = Warehouse(f"{scratch_dir}/once")
    build_daily_window(spark, edge, once, *WINDOW, NOW)
    expected = _daily(spark, once)
    assert len(expected) == 4
    build_daily_window(spark, edge, once, *WINDOW, NOW)
    assert _daily(spark, once) == expected

    split = Warehouse(f"{scratch_dir}/split")
    build_daily_window(spark, edge, split, D(2024, 3, 1), D(2024, 3, 2), NOW)
    build_daily_window(spark, edge, split, D(2024, 3, 3), D(2024, 3, 5), NOW)
    assert _daily(spark, split) == expected
    assert read_cleansed(spark, split).count() == 6


def test_a_day_that_loses_its_rows_is_emptied(spark, edge, scratch_dir):
    warehouse = Warehouse(scratch_dir)
    build_daily_window(spark, edge, warehouse, *WINDOW, NOW)
    without_3 = raw_rows(spark, [r for r in EDGE_ROWS if r[0] != "3"])
    build_daily_window(spark, without_3, warehouse, D(2024, 3, 3), D(2024, 3, 3), NOW)
    days = {r[2] for r in _daily(spark, warehouse)}
    assert days == {D(2024, 3, 1), D(2024, 3, 2), D(2024, 3, 5)}
    life = {r.user_id: r for r in rebuild_lifetime_summary(spark, warehouse, NOW).collect()}
    assert (life["1"].days_active, life["1"].days_span) == (2, 5)
    assert read_cleansed(spark, warehouse).where("id = '3'").count() == 0


def test_a_late_row_appears_only_when_its_day_is_rebuilt(spark, edge, scratch_dir):
    warehouse = Warehouse(scratch_dir)
    build_daily_window(spark, edge, warehouse, *WINDOW, NOW)
    late = raw_rows(spark, EDGE_ROWS + [("11", "2", "b", "1", 1.0, T(2024, 3, 2, 18))])
    build_daily_window(spark, late, warehouse, D(2024, 3, 5), D(2024, 3, 5), NOW)
    count_02 = {r[2]: r[3] for r in _daily(spark, warehouse) if r[0] == "2"}
    assert count_02[D(2024, 3, 2)] == 1
    build_daily_window(spark, late, warehouse, D(2024, 3, 2), D(2024, 3, 2), NOW)
    count_02 = {r[2]: r[3] for r in _daily(spark, warehouse) if r[0] == "2"}
    assert count_02[D(2024, 3, 2)] == 2


def test_backfill_builds_only_missing_days(spark, edge, scratch_dir):
    warehouse = Warehouse(scratch_dir)
    build_daily_window(spark, edge, warehouse, D(2024, 3, 1), D(2024, 3, 2), NOW)
    before = _daily(spark, warehouse)
    built = backfill_missing_days(spark, edge, warehouse, *WINDOW, NOW).collect()
    assert [(r.event_date, r.daily_rows) for r in built] == [(D(2024, 3, 3), 1), (D(2024, 3, 5), 1)]
    after = _daily(spark, warehouse)
    assert set(before) <= set(after) and len(after) == 4
    assert backfill_missing_days(spark, edge, warehouse, *WINDOW, NOW).count() == 0


def test_failed_audit_raises_and_leaves_tables_unchanged(spark, edge, scratch_dir):
    warehouse = Warehouse(scratch_dir)
    build_daily_window(spark, edge, warehouse, *WINDOW, NOW)
    rebuild_lifetime_summary(spark, warehouse, NOW)
    before = (_daily(spark, warehouse), read_cleansed(spark, warehouse).count())
    bad = raw_rows(spark, EDGE_ROWS + [("12", None, "b", "1", 1.0, T(2024, 3, 2, 12))])
    with pytest.raises(AuditFailed):
        build_daily_window(spark, bad, warehouse, D(2024, 3, 2), D(2024, 3, 2), NOW)
    repeated = raw_rows(spark, EDGE_ROWS + [("6", "2", "b", "1", 1.0, T(2024, 3, 2, 12))])
    with pytest.raises(AuditFailed):
        build_cleansed_window(spark, repeated, warehouse, *WINDOW)
    assert (_daily(spark, warehouse), read_cleansed(spark, warehouse).count()) == before


def test_backfill_with_a_failing_day_writes_nothing(spark, edge, scratch_dir):
    warehouse = Warehouse(scratch_dir)
    build_daily_window(spark, edge, warehouse, D(2024, 3, 1), D(2024, 3, 2), NOW)
    bad = raw_rows(spark, EDGE_ROWS + [("13", None, "a", "1", 1.0, T(2024, 3, 4, 12))])
    with pytest.raises(AuditFailed):
        backfill_missing_days(spark, bad, warehouse, *WINDOW, NOW)
    assert {r[2] for r in _daily(spark, warehouse)} == {D(2024, 3, 1), D(2024, 3, 2)}


def test_empty_raw_skips_the_build(spark, scratch_dir):
    warehouse = Warehouse(scratch_dir)
    empty = raw_rows(spark, [])
    row = run_transformations(spark, empty, warehouse, *WINDOW, NOW).first()
    assert (row.status, row.reason) == ("skipped", "empty raw table")
    assert read_daily(spark, warehouse).count() == 0
