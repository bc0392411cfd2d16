"""Jobs that write tables: full builds, repair of late days, replay of requested runs, upserts and landing.

Each job works in a fresh folder under the session's shared checkpoint
folder, reads the given source tables as they are, and returns what it
wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recitalytics.jobs.common import LAST_LANDING_SQL, LATEST_SESSIONS_SQL, data_span, shared_work_dir
from recitalytics.jobs.history import daily_cte
from recitalytics.operators.cleanse import cleanse
from recitalytics.operators import approx, names
from recitalytics.operators.exports import exports_as_raw
from recitalytics.operators.rollups import daily_rollup
from recitalytics.plans import active_users, marts, pipeline, replay, table_history, upsert
from recitalytics.plans.builds import Warehouse
from recitalytics.schemas import DAILY, RAW_LOG_LANDED
from recitalytics.sources.tables import (
    create_table,
    read_export,
    read_raw_log,
    read_run_requests,
    read_table,
    write_table,
)


def repair_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the days whose daily rows miss sessions landed after the day's last build."""
    raw = read_raw_log(spark, data_dir)
    _, _, now = data_span(raw)
    warehouse = Warehouse(shared_work_dir(spark, "repair-late-days"))
    return pipeline.repair_late_days(spark, raw, read_run_requests(spark, data_dir), warehouse, now)


def replay_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every requested refresh run in order against the log as landed at its request time."""
    warehouse = Warehouse(shared_work_dir(spark, "replay-run-requests"))
    return replay.replay_run_requests(
        spark, read_raw_log(spark, data_dir), read_run_requests(spark, data_dir), warehouse
    )


def daily_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every state in which the requested runs left the daily table, and return them all."""
    path = f"{shared_work_dir(spark, 'daily-history')}/daily_history"
    return table_history.write_daily_history(spark, read_raw_log(spark, data_dir), read_run_requests(spark, data_dir), path)


def latest_version_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole raw log into a stored table holding the latest version of each session id."""
    path = f"{shared_work_dir(spark, 'latest-versions')}/latest"
    return upsert.merge_latest_versions(spark, path, read_raw_log(spark, data_dir))


def land_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both export versions into a raw log as one new load; return the landed rows.

    The load is stamped with the log's latest landing time and the next load
    number after the log's last one.
    """
    raw = read_raw_log(spark, data_dir)
    stamp = raw.agg(F.max("extracted_at").alias("t"), F.max("load_id").alias("n")).first()
    load_no = int(stamp["n"] or 0) + 1
    path = f"{shared_work_dir(spark, 'land-exports')}/raw"
    create_table(spark, path, RAW_LOG_LANDED)
    feeds = [exports_as_raw(read_export(spark, data_dir, v), stamp["t"], load_no) for v in (1, 2)]
    landed = feeds[0].unionByName(feeds[1])
    write_table(landed, path, RAW_LOG_LANDED, "append", table_name="raw log", must_exist=True)
    return read_table(spark, path, RAW_LOG_LANDED).where(F.col("load_id") == load_no)


def validate_on_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quick validation on up to 1,000 cleansed and 100 daily rows of the whole span.

    The report is returned whatever it finds; failures are reported, not raised.
    """
    raw = read_raw_log(spark, data_dir)
    start, end, now = data_span(raw)
    cleansed = cleanse(raw, start, end)
    return pipeline.validate_sample(spark, cleansed, daily_rollup(cleansed, now))


def build_marts_latest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tables from the whole log, each session once in its latest usable version; return the daily one."""
    raw = read_raw_log(spark, data_dir)
    return marts.build_marts(spark, raw, Warehouse(shared_work_dir(spark, "latest-marts")), data_span(raw)[2])


BUILD_MARTS_LATEST_SESSIONS_SQL = (
    f"with {LATEST_SESSIONS_SQL},"
    + daily_cte("daily", "latest", "date '0001-01-01'", "date '9999-12-31'", LAST_LANDING_SQL)
    + "\nselect * from daily"
)


def conform_mantra_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of mantra names, and the daily table of all days with each mantra under one name."""
    raw = read_raw_log(spark, data_dir)
    folder = shared_work_dir(spark, "conformed-names")
    names.mantra_names(raw).write.parquet(f"{folder}/mantra_names")
    known = spark.read.parquet(f"{folder}/mantra_names")
    write_table(names.conformed_daily_rollup(cleanse(raw), known, data_span(raw)[2]), f"{folder}/daily", DAILY)
    return read_table(spark, f"{folder}/daily", DAILY)


CONFORM_MANTRA_NAMES_SQL = (
    r"""
with spellings as (
    select mantra_name, count(*) as n,
           regexp_replace(regexp_replace(lower(nfc_normalize(mantra_name)), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') as folded
    from recitation_log where mantra_name is not null group by mantra_name
),
tops as (select folded, arg_min(mantra_name, (-n, mantra_name)) as top from spellings group by folded),
named as (
    select log.* replace (top as mantra_name)
    from recitation_log log left join spellings using (mantra_name) left join tops using (folded)
),"""
    + daily_cte("daily", "named", "date '0001-01-01'", "date '9999-12-31'", LAST_LANDING_SQL)
    + "\nselect * from daily"
)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of each day's users and estimate from these the users active in the last 7 and 28 days."""
    folder = shared_work_dir(spark, "active-users")
    return approx.rolling_active_users(active_users.add_users(spark, folder, read_raw_log(spark, data_dir)))


ROLLING_ACTIVE_USERS_SQL = """
with active as (
    select distinct cast(recitation_timestamp as date) as event_date, user_id from recitation_log
    where id is not null and user_id is not null and recitation_timestamp is not null
),
days as (select distinct event_date from active)
select d.event_date,
       cast(count(distinct user_id) filter (where a.event_date > d.event_date - 7) as double) as users_7_days,
       cast(count(distinct user_id) as double) as users_28_days
from days d join active a on a.event_date between d.event_date - 27 and d.event_date
group by d.event_date
"""
