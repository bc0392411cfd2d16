"""Monitoring jobs: what late rows changed, which days the schedule never built, what the quarantine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recitalytics.jobs.common import (
    FIRST_DAY_SQL,
    LAST_DAY_SQL,
    LAST_LANDING_SQL,
    MIDPOINT_LANDING_SQL,
    last_landing,
    midpoint_landing,
)
from recitalytics.jobs.history import daily_cte
from recitalytics.jobs.quality import QUARANTINE_RAW_ROWS_SQL
from recitalytics.operators import alerts, history
from recitalytics.operators.cleanse import cleanse
from recitalytics.operators.rollups import daily_drift, daily_rollup
from recitalytics.sources.tables import read_raw_log, read_run_requests


def daily_rollup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows of the whole span that differ between mid-history and now: the work of late and edited rows."""
    raw = read_raw_log(spark, data_dir)
    then = daily_rollup(cleanse(history.raw_as_of_time(raw, midpoint_landing(raw))), now=midpoint_landing(raw))
    current = daily_rollup(cleanse(raw), now=last_landing(raw))
    return daily_drift(then, current)


DAILY_ROLLUP_DRIFT_SQL = (
    "with landed as (select * from recitation_log where extracted_at <= " + MIDPOINT_LANDING_SQL + "),"
    + daily_cte("before", "landed", FIRST_DAY_SQL, LAST_DAY_SQL, MIDPOINT_LANDING_SQL)
    + ","
    + daily_cte("after", "recitation_log", FIRST_DAY_SQL, LAST_DAY_SQL, LAST_LANDING_SQL)
    + """
select coalesce(b.user_id, a.user_id) as user_id, coalesce(b.mantra_name, a.mantra_name) as mantra_name,
       coalesce(b.event_date, a.event_date) as event_date,
       b.recitation_count as before_recitation_count, b.total_count as before_total_count,
       b.total_duration_minutes as before_total_duration_minutes,
       a.recitation_count as after_recitation_count, a.total_count as after_total_count,
       a.total_duration_minutes as after_total_duration_minutes,
       case when b.event_date is null then 'added' when a.event_date is null then 'removed'
            else 'changed' end as change
from before b full outer join after a
  on b.user_id is not distinct from a.user_id and b.mantra_name is not distinct from a.mantra_name
 and b.event_date = a.event_date
where b.event_date is null or a.event_date is null
   or b.recitation_count is distinct from a.recitation_count
   or b.total_count is distinct from a.total_count
   or b.total_duration_minutes is distinct from a.total_duration_minutes
"""
)


def unbuilt_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event days with sessions that no window build requested after the day ended."""
    return history.unbuilt_days(read_raw_log(spark, data_dir), read_run_requests(spark, data_dir))


UNBUILT_DAYS_SQL = """
with per_day as (
    select cast(recitation_timestamp as date) as event_date, count(*) as sessions,
           min(extracted_at) as first_landing, max(extracted_at) as last_landing
    from recitation_log where id is not null and recitation_timestamp is not null group by 1
),
built as (
    select distinct d.event_date
    from run_requests r,
         lateral (select unnest(generate_series(r.start_ds, r.end_ds, interval 1 day))::date as event_date) d
    where r.kind in ('range', 'backfill') and r.start_ds <= r.end_ds
      and r.requested_at >= d.event_date + interval 1 day
)
select * from per_day where event_date not in (select event_date from built)
"""


def quarantine_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily load and reason: rows the quarantine holds back."""
    return history.quarantine_by_load(read_raw_log(spark, data_dir))


QUARANTINE_BY_LOAD_SQL = (
    "with q as (" + QUARANTINE_RAW_ROWS_SQL + ")\nselect load_id, reason, count(*) as \"rows\" from q group by 1, 2"
)


def load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing values and re-sent rows of each daily load, with an alert where they are unusual."""
    return alerts.load_alerts(read_raw_log(spark, data_dir))


LOAD_ALERTS_SQL = """
with first_loads as (select id, min(load_id) as first_load from recitation_log where id is not null group by id),
per_load as (
    select load_id, count(*) as "rows", count(*) filter (where id is null) as no_id,
           count(*) filter (where recitation_timestamp is null) as no_timestamp,
           count(*) filter (where user_id is null) as no_user, count(*) filter (where mantra_name is null) as no_mantra,
           count(*) filter (where load_id > first_load) as resent
    from recitation_log left join first_loads using (id) group by load_id
),
measures as (unpivot per_load on "rows", no_id, no_timestamp, no_user, no_mantra, resent into name measure value value),
compared as (
    select *, count(*) over w = 14 as known, cast(sum(value) over w as double) as total,
           cast(14 * sum(value * value) over w - (sum(value) over w) * (sum(value) over w) as double) as spread
    from measures window w as (partition by measure order by load_id rows between 14 preceding and 1 preceding)
)
select load_id, measure, value, case when known then total / 14 end as usual,
       case when known then sqrt(spread) / 14 end as deviation,
       coalesce(known and (14 * value - total) * (14 * value - total) > 9 * spread, false) as alert
from compared
"""
