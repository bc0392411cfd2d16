"""Usage analytics over every cleansed session of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recitalytics.jobs.common import ACTIVITY_SQL, LAST_DAY_SQL, LATEST_SESSIONS_SQL, activity, last_day
from recitalytics.operators import lapses, ranking, rollups, sittings, streaks
from recitalytics.operators.history import latest_sessions
from recitalytics.plans.refresh import stage
from recitalytics.sources.tables import read_raw_log
from recitalytics.operators.cleanse import activity_rows


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: distinct active users, sessions, repetitions and minutes."""
    return rollups.daily_active_users(activity(spark, data_dir))


DAILY_ACTIVE_USERS_SQL = f"""
with {ACTIVITY_SQL}
select event_date, count(distinct user_id) as active_users, count(*) as sessions,
       cast(sum("count") as bigint) as total_count,
       cast(sum(duration_minutes) as bigint) as total_duration_minutes
from activity group by event_date
"""


def mantra_monthly_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and mantra name: users, sessions and repetitions."""
    return rollups.mantra_monthly_popularity(activity(spark, data_dir))


MANTRA_MONTHLY_POPULARITY_SQL = f"""
with {ACTIVITY_SQL}
select date_trunc('month', event_date)::date as month_start, mantra_name,
       count(distinct user_id) as users, count(*) as sessions,
       cast(sum("count") as bigint) as total_count
from activity group by 1, 2
"""


def top_mantras_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, the three mantra names with most sessions."""
    return ranking.top_mantras_per_day(activity(spark, data_dir), k=3)


TOP_MANTRAS_PER_DAY_SQL = f"""
with {ACTIVITY_SQL},
counts as (
    select event_date, mantra_name, count(*) as sessions
    from activity where mantra_name is not null group by 1, 2
),
ranked as (
    select *, row_number() over (
        partition by event_date order by sessions desc, mantra_name) as rnk
    from counts
)
select event_date, cast(rnk as integer) as rank, mantra_name, sessions
from ranked where rnk <= 3
"""


def user_mantra_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive active days per user and mantra."""
    return streaks.user_mantra_streaks(activity(spark, data_dir))


USER_MANTRA_STREAKS_SQL = f"""
with {ACTIVITY_SQL},
days as (
    select distinct user_id, mantra_name, event_date from activity
    where user_id is not null and mantra_name is not null
),
runs as (
    select user_id, mantra_name, min(event_date) as run_start, max(event_date) as run_end,
           count(*) as run_days
    from (select *, event_date - cast(row_number() over (
              partition by user_id, mantra_name order by event_date) as integer) as anchor
          from days)
    group by user_id, mantra_name, anchor
),
ranked as (
    select *, row_number() over (
        partition by user_id, mantra_name order by run_days desc, run_start) as rnk,
        sum(run_days) over (partition by user_id, mantra_name) as active_days
    from runs
)
select user_id, mantra_name, run_days as longest_streak_days, run_start as streak_start,
       run_end as streak_end, cast(active_days as bigint) as active_days
from ranked where rnk = 1
"""


def current_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's run of active days ending on the latest event day of the log."""
    raw = read_raw_log(spark, data_dir)
    return streaks.current_streaks(activity_rows(raw), as_of=last_day(raw))


CURRENT_STREAKS_SQL = f"""
with {ACTIVITY_SQL},
days as (
    select distinct user_id, event_date from activity
    where user_id is not null and event_date <= {LAST_DAY_SQL}
),
runs as (
    select user_id, min(event_date) as run_start, max(event_date) as run_end, count(*) as run_days
    from (select *, event_date - cast(row_number() over (
              partition by user_id order by event_date) as integer) as anchor from days)
    group by user_id, anchor
)
select user_id, run_days as streak_days, run_start as streak_start
from runs where run_end = {LAST_DAY_SQL}
"""


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, mantra and Monday-started week: active days, sessions and totals."""
    return rollups.weekly_rollup(activity(spark, data_dir))


WEEKLY_ROLLUP_SQL = f"""
with {ACTIVITY_SQL}
select user_id, mantra_name, date_trunc('week', event_date)::date as week_start,
       count(distinct event_date) as active_days, count(*) as sessions,
       cast(sum("count") as bigint) as total_count,
       cast(sum(duration_minutes) as bigint) as total_duration_minutes
from activity group by 1, 2, 3
"""


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by month of first session, counted in each later active month."""
    return rollups.monthly_cohort_retention(activity(spark, data_dir))


MONTHLY_COHORT_RETENTION_SQL = f"""
with {ACTIVITY_SQL},
user_months as (
    select distinct user_id, date_trunc('month', event_date)::date as activity_month
    from activity where user_id is not null
),
cohorts as (select user_id, min(activity_month) as cohort_month from user_months group by 1),
sizes as (select cohort_month, count(*) as cohort_size from cohorts group by 1)
select c.cohort_month, m.activity_month,
       cast(date_diff('month', c.cohort_month, m.activity_month) as integer) as months_since,
       s.cohort_size, count(*) as active_users
from user_months m join cohorts c using (user_id) join sizes s using (cohort_month)
group by c.cohort_month, m.activity_month, s.cohort_size
"""


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by Monday-started week of first session, counted in each later active week."""
    return rollups.cohort_retention(activity(spark, data_dir), "week")


WEEKLY_COHORT_RETENTION_SQL = f"""
with {ACTIVITY_SQL},
user_weeks as (
    select distinct user_id, date_trunc('week', event_date)::date as activity_week
    from activity where user_id is not null
),
cohorts as (select user_id, min(activity_week) as cohort_week from user_weeks group by 1),
sizes as (select cohort_week, count(*) as cohort_size from cohorts group by 1)
select c.cohort_week, w.activity_week,
       cast(date_diff('day', c.cohort_week, w.activity_week) // 7 as integer) as weeks_since,
       s.cohort_size, count(*) as active_users
from user_weeks w join cohorts c using (user_id) join sizes s using (cohort_week)
group by c.cohort_week, w.activity_week, s.cohort_size
"""


def hourly_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and users by weekday and hour over the whole log."""
    return rollups.hourly_weekday_profile(activity(spark, data_dir))


HOURLY_WEEKDAY_PROFILE_SQL = f"""
with {ACTIVITY_SQL}
select cast(isodow(recitation_timestamp) as integer) as weekday,
       cast(hour(recitation_timestamp) as integer) as hour,
       count(*) as sessions, count(distinct user_id) as users
from activity group by 1, 2
"""


def inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users idle for more than 14 days before the latest event day of the log."""
    raw = read_raw_log(spark, data_dir)
    return rollups.inactive_users(activity_rows(raw), as_of=last_day(raw), gap_days=14)


INACTIVE_USERS_SQL = f"""
with {ACTIVITY_SQL},
last as (
    select user_id, max(event_date) as last_activity_date from activity
    where user_id is not null and event_date <= {LAST_DAY_SQL} group by 1
)
select user_id, last_activity_date,
       cast(date_diff('day', last_activity_date, {LAST_DAY_SQL}) as bigint) as days_inactive
from last where last_activity_date < {LAST_DAY_SQL} - 14
"""


def user_lifetime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user over all mantras: mantras, active days, sessions, totals, first and last day."""
    return rollups.user_lifetime_totals(activity(spark, data_dir))


USER_LIFETIME_TOTALS_SQL = f"""
with {ACTIVITY_SQL}
select user_id, count(distinct mantra_name) as mantras, count(distinct event_date) as active_days,
       count(*) as sessions, cast(sum("count") as bigint) as total_count,
       cast(sum(duration_minutes) as bigint) as total_duration_minutes,
       min(event_date) as first_activity_date, max(event_date) as last_activity_date
from activity where user_id is not null group by 1
"""


def user_favourite_mantra(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, the mantra name with most sessions."""
    return ranking.user_favourite_mantra(activity(spark, data_dir))


USER_FAVOURITE_MANTRA_SQL = f"""
with {ACTIVITY_SQL},
counts as (
    select user_id, mantra_name, count(*) as sessions from activity
    where user_id is not null and mantra_name is not null group by 1, 2
),
ranked as (
    select *, row_number() over (
        partition by user_id order by sessions desc, mantra_name) as rnk,
        sum(sessions) over (partition by user_id) as named
    from counts
)
select user_id, mantra_name as favourite_mantra, sessions,
       cast(sessions as double) / cast(named as double) as share
from ranked where rnk = 1
"""


def top_users_by_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with most sessions and their share of all sessions."""
    return ranking.top_users_by_sessions(activity(spark, data_dir), k=10)


TOP_USERS_BY_SESSIONS_SQL = f"""
with {ACTIVITY_SQL},
counts as (select user_id, count(*) as sessions from activity where user_id is not null group by 1)
select cast(row_number() over (order by sessions desc, user_id) as integer) as rank,
       user_id, sessions,
       cast(sessions as double) / (select count(*) from activity) as share
from counts order by sessions desc, user_id limit 10
"""


def heavy_hitter_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding at least 1% of all sessions, with their share."""
    return ranking.heavy_hitter_users(activity(spark, data_dir), min_share=0.01)


HEAVY_HITTER_USERS_SQL = f"""
with {ACTIVITY_SQL},
counts as (select user_id, count(*) as sessions from activity group by 1)
select user_id, cast(sessions as double) / (select count(*) from activity) as share_estimate
from counts
where user_id is not null
  and cast(sessions as double) / (select count(*) from activity) >= 0.01
"""


def mantra_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, how often consecutive sessions change mantra."""
    return rollups.mantra_switches(activity(spark, data_dir))


MANTRA_SWITCHES_SQL = f"""
with {ACTIVITY_SQL},
ordered as (
    select user_id, mantra_name, lag(mantra_name) over (
        partition by user_id order by recitation_timestamp, id, mantra_name) as before
    from activity where user_id is not null and mantra_name is not null
)
select user_id, count(*) as sessions, count(*) filter (where mantra_name <> before) as switches,
       case when count(*) > 1 then count(*) filter (where mantra_name <> before) / (count(*) - 1) end as switch_share
from ordered group by user_id
"""


def practice_sittings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each user joined into sittings that lie more than half an hour apart."""
    return sittings.practice_sittings(activity_rows(latest_sessions(read_raw_log(spark, data_dir))), gap_minutes=30)


PRACTICE_SITTINGS_SQL = f"""
with {LATEST_SESSIONS_SQL},
timed as (
    select user_id, mantra_name, recitation_timestamp as s,
           recitation_timestamp + to_minutes(greatest(coalesce(cast(round(duration_minutes) as bigint), 0), 0)) as e
    from latest
),
followed as (
    select *, row_number() over w as place,
           max(e) over (w rows between unbounded preceding and 1 preceding) as before
    from timed window w as (partition by user_id order by s, e, mantra_name)
),
numbered as (
    select *, sum(case when before is null or s > before + interval 30 minute then 1 else 0 end)
                  over (partition by user_id order by place) as sitting
    from followed
)
select user_id, min(s) as sitting_start, max(e) as sitting_end, count(*) as sessions,
       count(distinct mantra_name) as mantras,
       sum(greatest(date_diff('microsecond', greatest(s, coalesce(before, s)), e), 0)) / 6e7 as practised_minutes
from numbered group by user_id, sitting
"""


def predict_lapsing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who was expected to stop for the log's last two weeks, by what was known before, and who did."""
    days = stage(lapses.active_days(read_raw_log(spark, data_dir)))
    as_of = F.date_sub(days.agg(F.max("event_date")).scalar(), 13)
    return lapses.predict_lapsing_users(days, as_of, horizon=14)
