"""Jobs over the landing history of the raw log and over the export feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recitalytics import schemas
from recitalytics.jobs.common import (
    FIRST_DAY_SQL,
    LAST_DAY_SQL,
    LAST_LANDING_SQL,
    LAST_LOAD_BY_MIDPOINT_SQL,
    MIDPOINT_LANDING_SQL,
    activity,
    first_day,
    last_day,
    last_landing,
    last_load_by,
    midpoint_landing,
)
from recitalytics.operators import approx, exports, history, names
from recitalytics.operators.cleanse import cleanse
from recitalytics.operators.rollups import daily_rollup, lifetime_summary
from recitalytics.sources.tables import (
    read_export,
    read_merged_schema,
    read_raw_log,
    read_run_requests,
    scan_filtered,
    table_path,
)

def daily_cte(name: str, source: str, first: str, last: str, now: str) -> str:
    """SQL common table expressions for the daily rows of ``[first, last]`` built from ``source``.

    ``source`` names a relation with the raw log's columns; ``now`` is the run time.
    """
    return f"""
{name}_clean as (
    select user_id, mantra_name, cast(recitation_timestamp as date) as event_date,
           cast(round(cast(trim("count") as decimal(38, 18))) as bigint) as "count",
           cast(round(duration_minutes) as bigint) as duration_minutes, recitation_timestamp
    from {source}
    where id is not null and recitation_timestamp is not null
      and cast(recitation_timestamp as date) between {first} and {last}
),
{name} as (
    select user_id, mantra_name, event_date, count(*) as recitation_count,
           cast(sum("count") as bigint) as total_count,
           cast(sum(duration_minutes) as bigint) as total_duration_minutes,
           avg(duration_minutes) as avg_duration_minutes,
           min(recitation_timestamp) as first_recitation_timestamp,
           max(recitation_timestamp) as last_recitation_timestamp,
           {now} as processed_at
    from {name}_clean group by user_id, mantra_name, event_date
)"""


def raw_as_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log as it stood halfway through its landing history."""
    raw = read_raw_log(spark, data_dir)
    return history.raw_as_of_time(raw, midpoint_landing(raw))


RAW_AS_OF_TIME_SQL = f"select * from recitation_log where extracted_at <= {MIDPOINT_LANDING_SQL}"


def raw_as_of_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log as it stood after the last load landed halfway through its history."""
    raw = read_raw_log(spark, data_dir)
    return history.raw_as_of_load(raw, last_load_by(raw, midpoint_landing(raw)))


RAW_AS_OF_LOAD_SQL = f"select * from recitation_log where load_id <= {LAST_LOAD_BY_MIDPOINT_SQL}"


def daily_rollup_as_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the daily table of the whole span would hold from rows landed by mid-history."""
    raw = read_raw_log(spark, data_dir)
    t = midpoint_landing(raw)
    landed = history.raw_as_of_time(raw, t)
    return daily_rollup(cleanse(landed), now=t)


DAILY_ROLLUP_AS_OF_TIME_SQL = (
    "with src as (select * from recitation_log where extracted_at <= "
    + MIDPOINT_LANDING_SQL
    + "),"
    + daily_cte("daily", "src", FIRST_DAY_SQL, LAST_DAY_SQL, MIDPOINT_LANDING_SQL)
    + "\nselect * from daily"
)


def lifetime_summary_as_of_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lifetime summary of the whole span recomputed from loads up to mid-history."""
    raw = read_raw_log(spark, data_dir)
    now = last_landing(raw)
    landed = history.raw_as_of_load(raw, last_load_by(raw, midpoint_landing(raw)))
    daily = daily_rollup(cleanse(landed), now=now)
    return lifetime_summary(daily, now)


LIFETIME_SUMMARY_AS_OF_LOAD_SQL = (
    "with src as (select * from recitation_log where load_id <= "
    + LAST_LOAD_BY_MIDPOINT_SQL
    + "),"
    + daily_cte("daily", "src", FIRST_DAY_SQL, LAST_DAY_SQL, LAST_LANDING_SQL)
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


def sample_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 1,000 raw rows in no set order, the size of a quick validation sample."""
    return scan_filtered(read_raw_log(spark, data_dir), limit=1000)


def cleanse_window_midnight_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed rows of the whole span under the literal reading that ends at midnight of the last day."""
    raw = read_raw_log(spark, data_dir)
    return cleanse(raw, first_day(raw), last_day(raw), end_bound="midnight")


CLEANSE_WINDOW_MIDNIGHT_BOUND_SQL = f"""
select id, user_id, mantra_name,
       cast(round(cast(trim("count") as decimal(38, 18))) as bigint) as "count",
       cast(round(duration_minutes) as bigint) as duration_minutes,
       recitation_timestamp, notes, created_at, updated_at
from recitation_log
where id is not null and recitation_timestamp is not null
  and recitation_timestamp >= cast({FIRST_DAY_SQL} as timestamp)
  and recitation_timestamp <= cast({LAST_DAY_SQL} as timestamp)
"""


def load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily load: landing times, rows, ids and the event times it covered."""
    return history.load_manifest(read_raw_log(spark, data_dir))


LOAD_MANIFEST_SQL = """
select load_id, min(extracted_at) as extracted_at_min, max(extracted_at) as extracted_at_max,
       count(*) as row_count, count(*) filter (where id is null) as null_id_rows,
       count(distinct id) as distinct_ids, min(recitation_timestamp) as min_recitation_timestamp,
       max(recitation_timestamp) as max_recitation_timestamp
from recitation_log group by load_id
"""


def ingestion_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: late and clock-skewed arrivals, largest and median lag."""
    return history.ingestion_lag_by_day(read_raw_log(spark, data_dir))


INGESTION_LAG_BY_DAY_SQL = """
with lags as (
    select cast(recitation_timestamp as date) as event_date,
           (epoch_us(created_at) - epoch_us(recitation_timestamp)) / 3600000000.0 as lag
    from recitation_log where recitation_timestamp is not null and created_at is not null
)
select event_date, count(*) as "rows", count(*) filter (where lag > 24) as late_rows,
       count(*) filter (where lag < 0) as skewed_rows, max(lag) as max_lag_hours,
       quantile_disc(lag, 0.5) as median_lag_hours
from lags group by event_date
"""


def late_rows_after_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: sessions that landed after the day's last scheduled build."""
    return history.late_rows_after_build(
        read_raw_log(spark, data_dir), read_run_requests(spark, data_dir)
    )


LATE_ROWS_AFTER_BUILD_SQL = """
with sessions as (
    select id, extracted_at, cast(recitation_timestamp as date) as event_date
    from recitation_log where id is not null and recitation_timestamp is not null
),
builds as (
    select d.event_date, max(r.requested_at) as last_build
    from run_requests r,
         lateral (select unnest(generate_series(r.start_ds, r.end_ds, interval 1 day))::date as event_date) d
    where r.kind in ('range', 'backfill') and r.start_ds <= r.end_ds
      and r.requested_at >= d.event_date + interval 1 day
    group by d.event_date
)
select a.event_date, b.last_build, count(*) as missed_rows, count(distinct a.id) as missed_ids
from sessions a join builds b using (event_date)
where a.extracted_at > b.last_build
group by a.event_date, b.last_build
"""


def resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ids sent more than once whose copies disagree on content."""
    return history.resend_conflicts(read_raw_log(spark, data_dir))


RESEND_CONFLICTS_SQL = """
with per_content as (
    select id, count(*) as c from recitation_log where id is not null
    group by id, user_id, mantra_name, "count", duration_minutes, recitation_timestamp, notes
)
select id, cast(sum(c) as bigint) as copies, count(*) as versions
from per_content group by id having sum(c) >= 2 and count(*) >= 2
"""


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows present more than once with every column equal."""
    return history.exact_duplicate_rows(read_raw_log(spark, data_dir))


EXACT_DUPLICATE_ROWS_SQL = """
select id, user_id, mantra_name, "count", duration_minutes, recitation_timestamp, notes,
       created_at, updated_at, extracted_at, load_id, count(*) as copies
from recitation_log
group by all having count(*) > 1
"""


def mantra_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mantra names that differ only in case, white space or Unicode form."""
    return names.mantra_name_variants(read_raw_log(spark, data_dir))


MANTRA_NAME_VARIANTS_SQL = r"""
with spellings as (
    select mantra_name, count(*) as n from recitation_log
    where mantra_name is not null and mantra_name <> '' group by 1
),
folded as (
    select *, regexp_replace(regexp_replace(lower(nfc_normalize(mantra_name)), '^\s+|\s+$', '', 'g'),
                             '\s+', ' ', 'g') as folded_name
    from spellings
)
select folded_name, count(*) as spellings, cast(sum(n) as bigint) as "rows",
       arg_min(mantra_name, (-n, mantra_name)) as top_spelling
from folded group by folded_name having count(*) >= 2
"""


def device_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, users and minutes per device family and app version in the newer exports."""
    return exports.device_version_usage(read_export(spark, data_dir, 2))


DEVICE_VERSION_USAGE_SQL = """
select lower(trim(device_type)) as device, app_version, count(*) as sessions,
       count(distinct user_id) as users, sum(duration_seconds) / 60.0 as total_minutes
from recitation_export_v2 group by 1, 2
"""


def read_exports_merged_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old and new export files read together under the newest schema."""
    return read_merged_schema(
        spark,
        [table_path(data_dir, "recitation_export_v1"), table_path(data_dir, "recitation_export_v2")],
        schemas.EXPORT_V2,
    )


READ_EXPORTS_MERGED_SCHEMA_SQL = """
select *, null::varchar as device_type, null::varchar as app_version from recitation_export_v1
union all
select * from recitation_export_v2
"""


def daily_rollup_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows of the whole span over the raw log and both export feeds together."""
    raw = read_raw_log(spark, data_dir)
    feeds = [exports.exports_as_raw(read_export(spark, data_dir, v)) for v in (1, 2)]
    combined = raw
    for feed in feeds:
        combined = combined.unionByName(feed.select(*schemas.RAW_LOG.fieldNames()))
    return daily_rollup(
        cleanse(combined), now=last_landing(raw)
    )


DAILY_ROLLUP_ALL_SOURCES_SQL = (
    """with src as (
    select id, user_id, mantra_name, "count", duration_minutes, recitation_timestamp
    from recitation_log
    union all
    select recitation_id, user_id, mantra_name, cast(repetitions as varchar),
           duration_seconds / 60.0, event_timestamp
    from recitation_export_v1
    union all
    select recitation_id, user_id, mantra_name, cast(repetitions as varchar),
           duration_seconds / 60.0, event_timestamp
    from recitation_export_v2
),
bounds as (
    select min(cast(recitation_timestamp as date)) as first, max(cast(recitation_timestamp as date)) as last
    from src where id is not null
),"""
    + daily_cte("daily", "src", "(select first from bounds)", "(select last from bounds)", LAST_LANDING_SQL)
    + "\nselect * from daily"
)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: estimated distinct users and exact sessions."""
    return approx.approx_daily_active_users(activity(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mantra name: estimated median, 90th and 99th percentile of session minutes."""
    return approx.approx_duration_quantiles(activity(spark, data_dir))


def approx_ingestion_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: estimated median and 95th percentile of arrival lag."""
    return approx.approx_ingestion_lag_quantiles(read_raw_log(spark, data_dir))
