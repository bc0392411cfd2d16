"""The three models over the whole span, without blocking audits.

These are the cleansing, daily and lifetime transformations as plain
DataFrames, for inspection and for consumers that apply their own checks;
the audited, stored versions are in ``recitalytics.plans.builds``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recitalytics.jobs.common import ACTIVITY_SQL, FIRST_DAY_SQL, LAST_DAY_SQL, LAST_LANDING_SQL
from recitalytics.jobs.common import last_landing, shared_work_dir
from recitalytics.jobs.history import daily_cte
from recitalytics.operators.cleanse import cleanse
from recitalytics.operators.rollups import daily_rollup, lifetime_summary
from recitalytics.sources.tables import land_loads, load_ids, read_raw_log, read_table
from recitalytics.schemas import RAW_LOG


def cleanse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed sessions of every day from the first to the last event day."""
    raw = read_raw_log(spark, data_dir)
    return cleanse(raw)


CLEANSE_EVENTS_SQL = f"""
with {ACTIVITY_SQL}
select id, user_id, mantra_name, "count", duration_minutes, recitation_timestamp, notes,
       created_at, updated_at
from activity where event_date between {FIRST_DAY_SQL} and {LAST_DAY_SQL}
"""


def daily_rollup_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows per user, mantra and day over the whole span, stamped with the latest landing time."""
    raw = read_raw_log(spark, data_dir)
    return daily_rollup(cleanse(raw), last_landing(raw))


DAILY_ROLLUP_ALL_DAYS_SQL = (
    "with " + daily_cte("daily", "recitation_log", FIRST_DAY_SQL, LAST_DAY_SQL, LAST_LANDING_SQL)
    + "\nselect * from daily"
)


def lifetime_summary_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime summary per user and mantra over the whole span."""
    raw = read_raw_log(spark, data_dir)
    now = last_landing(raw)
    return lifetime_summary(daily_rollup(cleanse(raw), now), now)


LIFETIME_SUMMARY_ALL_DAYS_SQL = (
    "with " + daily_cte("daily", "recitation_log", FIRST_DAY_SQL, LAST_DAY_SQL, LAST_LANDING_SQL)
    + """
select user_id, mantra_name, count(distinct event_date) as days_active, count(*) as total_sessions,
       cast(sum(recitation_count) as bigint) as total_recitations,
       cast(sum(total_count) as bigint) as total_count,
       cast(sum(total_duration_minutes) as bigint) as total_duration_minutes,
       avg(total_duration_minutes) as avg_session_duration,
       min(event_date) as first_activity_date, max(event_date) as last_activity_date,
       cast(date_diff('day', min(event_date), max(event_date)) + 1 as bigint) as days_span,
       max(processed_at) as processed_at
from daily group by user_id, mantra_name
"""
)


def land_raw_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log landed into a load-partitioned table (one folder per daily load), read back."""
    raw = read_raw_log(spark, data_dir)
    path = f"{shared_work_dir(spark, 'raw-by-load')}/raw"
    loads = load_ids(raw)
    if loads:
        land_loads(raw, path, loads[0], loads[-1])
        return read_table(spark, path, RAW_LOG).select(*RAW_LOG.fieldNames())
    return spark.createDataFrame([], RAW_LOG)


LAND_RAW_BY_LOAD_SQL = "select * from recitation_log where load_id is not null"
