"""Physical plans: pruning reaches the scan and no Python runs in the analytics."""

from __future__ import annotations

from recitalytics.jobs import analytics
from recitalytics.plans.builds import Warehouse, build_daily_window, read_daily
from recitalytics.plans.table_history import VERSIONS, daily_versions

from tests.rows import EDGE_ROWS, NOW, WINDOW, raw_rows

DAY_ROWS = (
    "user_id string, mantra_name string, event_date date, count bigint, duration_minutes bigint, "
    "recitation_timestamp timestamp_ntz, extracted_at timestamp_ntz"
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_read_prunes_day_folders(spark, scratch_dir):
    warehouse = Warehouse(scratch_dir)
    build_daily_window(spark, raw_rows(spark, EDGE_ROWS), warehouse, *WINDOW, NOW)
    plan = _plan(read_daily(spark, warehouse, "2024-03-02", "2024-03-03"))
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_cleanse_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(analytics.daily_active_users(spark, sf0001))
    assert "PushedFilters: [IsNotNull(id), IsNotNull(recitation_timestamp)]" in plan
    assert "notes" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_daily_history_never_gathers_a_whole_day_in_one_task(spark):
    rows = spark.createDataFrame([], DAY_ROWS)
    versions = spark.createDataFrame([], VERSIONS)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in _plan(daily_versions(rows, versions))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
