"""Every state in which the requested runs left the daily table.

The runs are decided as in the replay.  Each write of a day is a version of it,
valid until the next write.  Log rows are first summed up by the first version that
could see them, so a day that was written many times is not read many times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recitalytics.functions import timestamp_literal
from recitalytics.operators.cleanse import cleansed_with_landing
from recitalytics.plans.refresh import stage
from recitalytics.plans.replay import decide_requests
from recitalytics.schemas import DAILY_HISTORY, DAY_PARTITION, RUN_REQUESTS

VERSIONS = "event_date date, version int, run_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"


def _versions(writes: list[tuple]) -> list[tuple]:
    """Writes ``(day, run, time)``, in order, as numbered versions of each day with the time of the next one."""
    by_day: dict[dt.date, list[tuple]] = {}
    for day, run_id, at in writes:
        by_day.setdefault(day, []).append((run_id, at))
    return [
        (day, i, run_id, at, runs[i + 1][1] if i + 1 < len(runs) else None)
        for day, runs in by_day.items() for i, (run_id, at) in enumerate(runs)
    ]


def daily_versions(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Daily rows of every version of each day, from cleansed rows with their landing time.

    ``versions`` has a row for each day and request that wrote it, so its size
    follows the schedule and every task gets it whole.  The sums of a daily row are carried on from
    one arrival of sessions to the next; each state is then repeated for the versions that show it.
    """
    times = versions.groupBy(DAY_PARTITION).agg(F.collect_list("valid_from").alias("written_at"))
    unseen_by = F.size(F.filter("written_at", lambda at: at < F.col("extracted_at")))
    keys = ["user_id", "mantra_name", DAY_PARTITION]
    arrived = (
        rows.join(F.broadcast(times), DAY_PARTITION).groupBy(*keys, unseen_by.alias("first_version"))
        .agg(
            F.count(F.lit(1)).alias("sessions"), F.sum("count").alias("repetitions"),
            F.sum("duration_minutes").alias("minutes"), F.count("duration_minutes").alias("timed"),
            F.min("recitation_timestamp").alias("first"), F.max("recitation_timestamp").alias("last"),
        )
    )
    in_order = Window.partitionBy(*keys).orderBy("first_version")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = arrived.select(
        *keys, "first_version", F.lead("first_version").over(in_order).alias("next_state"),
        F.sum("sessions").over(so_far).alias("recitation_count"), F.sum("repetitions").over(so_far).alias("total_count"),
        F.sum("minutes").over(so_far).alias("total_duration_minutes"), F.sum("timed").over(so_far).alias("timed"),
        F.min("first").over(so_far).alias("first_recitation_timestamp"),
        F.max("last").over(so_far).alias("last_recitation_timestamp"),
    )
    shown = (F.col("version") >= F.col("first_version")) & (F.col("next_state").isNull() | (F.col("version") < F.col("next_state")))
    return (
        states.join(F.broadcast(versions), DAY_PARTITION).where(shown)
        .withColumn("avg_duration_minutes", F.try_divide("total_duration_minutes", "timed"))
        .select(*DAILY_HISTORY.fieldNames())
    )


def write_daily_history(spark: SparkSession, raw: DataFrame, requests: DataFrame, path: str) -> DataFrame:
    """Apply the requests in order from an empty table and store every state of the daily table at ``path``.

    One row for each request and daily row that it wrote, valid from the time of the
    request to that of the next one that wrote the day (NULL: still valid).  The table
    is replaced as a whole, so a run after a stop gives the same one.
    """
    cleansed = stage(cleansed_with_landing(raw.withColumn("notes", F.lit(None).cast("string"))))
    request_rows = [r.asDict() for r in requests.select(*RUN_REQUESTS.fieldNames()).collect()]
    *_, writes = decide_requests(cleansed, requests, request_rows)
    versions = spark.createDataFrame(_versions(writes), VERSIONS)
    history = daily_versions(cleansed, versions)
    history.hint("rebalance", DAY_PARTITION).write.mode("overwrite").partitionBy(DAY_PARTITION).parquet(path)
    return read_daily_history(spark, path)


def read_daily_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAILY_HISTORY).parquet(path).select(*DAILY_HISTORY.fieldNames())


def daily_table_at(history: DataFrame, instant: dt.datetime | str | Column) -> DataFrame:
    """The daily table as it stood at an instant; ``processed_at`` is when its run was requested."""
    at = timestamp_literal(instant)
    stood = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return stood.withColumn("processed_at", F.col("valid_from")).drop("run_id", "valid_from", "valid_to")
