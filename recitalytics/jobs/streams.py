"""Streaming jobs: the raw log arrives in load order and each stream keeps up with it.

To show arrival over time, the jobs land the given log into a landing
folder in a few chunks of consecutive loads and run the stream after each
chunk.  Every run starts from the stream's checkpoint, so each chunk is
also a restart: the final tables must hold every row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recitalytics.jobs.common import ACTIVITY_SQL, shared_work_dir
from recitalytics.plans.builds import Warehouse
from recitalytics.plans.marts import read_lifetime
from recitalytics.sources.tables import land_loads, load_ids, read_raw_log, table_path
from recitalytics.streaming import export_stream, live_marts, raw_stream

ARRIVAL_CHUNKS = 3


def _arrive_in_chunks(spark: SparkSession, data_dir: str, work: str, run_stream) -> None:
    raw = read_raw_log(spark, data_dir)
    loads = load_ids(raw)
    landing = f"{work}/landing"
    size = max(1, -(-len(loads) // ARRIVAL_CHUNKS))
    for i in range(0, len(loads), size):
        chunk = loads[i:i + size]
        land_loads(raw, landing, chunk[0], chunk[-1], by_load=False)
        run_stream(raw_stream.read_raw_stream(spark, landing))


def stream_cleanse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed rows of every load, appended by a restartable stream."""
    work = shared_work_dir(spark, "stream-cleanse")
    sink, checkpoint = f"{work}/cleansed", f"{work}/checkpoint"
    _arrive_in_chunks(
        spark, data_dir, work, lambda s: raw_stream.cleanse_stream_to_table(s, sink, checkpoint)
    )
    return raw_stream.read_cleansed_sink(spark, sink)


STREAM_CLEANSE_APPEND_SQL = f"""
with {ACTIVITY_SQL}
select id, user_id, mantra_name, "count", duration_minutes, recitation_timestamp, notes,
       created_at, updated_at
from activity
"""


def stream_daily_rollup_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily rollup kept by a stream that drops rows behind a 48-hour watermark."""
    work = shared_work_dir(spark, "stream-rollup")
    state, checkpoint = f"{work}/state", f"{work}/checkpoint"
    _arrive_in_chunks(
        spark, data_dir, work,
        lambda s: raw_stream.rollup_stream_with_watermark(s, state, checkpoint, delay_hours=48),
    )
    return raw_stream.read_rollup(spark, state)


STREAM_DAILY_ROLLUP_WATERMARK_SQL = """
with rows as (
    select user_id, mantra_name, cast(recitation_timestamp as date) as event_date,
           cast(round(cast(trim("count") as decimal(38, 18))) as bigint) as "count",
           cast(round(duration_minutes) as bigint) as duration_minutes, recitation_timestamp, load_id
    from recitation_log where id is not null and recitation_timestamp is not null
),
loads as (select load_id, max(recitation_timestamp) as m from recitation_log group by load_id),
marks as (
    select load_id, max(m) over (order by load_id rows between unbounded preceding and 1 preceding)
           - interval 48 hour as wm
    from loads
)
select user_id, mantra_name, event_date, count(*) as recitation_count,
       cast(sum("count") as bigint) as total_count,
       cast(sum(duration_minutes) as bigint) as total_duration_minutes
from rows join marks using (load_id)
where wm is null or recitation_timestamp >= wm
group by user_id, mantra_name, event_date
"""


def stream_freshness_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness of the raw log judged after every load by a stream monitor."""
    work = shared_work_dir(spark, "stream-freshness")
    monitor, checkpoint = f"{work}/monitor", f"{work}/checkpoint"
    _arrive_in_chunks(
        spark, data_dir, work, lambda s: raw_stream.freshness_stream_by_load(s, monitor, checkpoint)
    )
    return raw_stream.read_freshness_monitor(spark, monitor)


STREAM_FRESHNESS_BY_LOAD_SQL = """
with loads as (
    select load_id, min(extracted_at) as extracted_at, max(created_at) as latest_here
    from recitation_log group by load_id
),
running as (
    select load_id, extracted_at,
           max(latest_here) over (order by load_id rows between unbounded preceding and current row)
             as latest_record_time
    from loads
)
select load_id, extracted_at, latest_record_time,
       (epoch_us(extracted_at) - epoch_us(latest_record_time)) / 3600000000.0 as hours_since_last,
       case when (epoch_us(extracted_at) - epoch_us(latest_record_time)) / 3600000000.0 < 24
            then 'fresh' else 'stale' end as status
from running
"""


def stream_land_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both export feeds landed into a raw log by a restartable stream."""
    work = shared_work_dir(spark, "stream-land-exports")
    raw_path, checkpoint = f"{work}/raw", f"{work}/checkpoint"
    first_load = (read_raw_log(spark, data_dir).agg(F.max("load_id")).first()[0] or 0) + 1
    sources = [
        table_path(data_dir, f"recitation_export_v{v}").replace(".parquet", "*.parquet") for v in (1, 2)
    ]
    stream = export_stream.read_export_streams(spark, *sources)
    export_stream.land_export_stream(stream, raw_path, checkpoint, first_load)
    return export_stream.read_landed_raw(spark, raw_path)


def stream_live_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lifetime table, kept current with the cleansed and daily tables while loads stream in."""
    work = shared_work_dir(spark, "stream-marts")
    warehouse = Warehouse(f"{work}/tables")
    _arrive_in_chunks(
        spark, data_dir, work, lambda s: live_marts.keep_marts_live(s, warehouse, f"{work}/checkpoint")
    )
    return read_lifetime(spark, warehouse)
