"""Helpers shared by the jobs: source frames, derived defaults and work folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recitalytics.operators.cleanse import activity_rows
from recitalytics.sources.locations import fresh_folder
from recitalytics.sources.tables import read_raw_log

# Cleansed rows of every day, stated in SQL for the independent checks:
# ids and event times present, count text and minutes rounded half away
# from zero, and the calendar day of the event.
ACTIVITY_SQL = """
activity as (
    select id, user_id, mantra_name,
           cast(round(cast(trim("count") as decimal(38, 18))) as bigint) as "count",
           cast(round(duration_minutes) as bigint) as duration_minutes,
           recitation_timestamp, notes, created_at, updated_at,
           cast(recitation_timestamp as date) as event_date
    from recitation_log
    where id is not null and recitation_timestamp is not null
)"""

# Raw rows that can be built from, each session once in its latest usable version.
LATEST_SESSIONS_SQL = """
usable as (
    select *, row_number() over (
        partition by id order by updated_at desc nulls last, extracted_at desc, load_id desc,
            user_id desc, mantra_name desc, "count" desc nulls last, duration_minutes desc nulls last, recitation_timestamp desc
    ) as place
    from recitation_log
    where id is not null and recitation_timestamp is not null and user_id is not null and mantra_name is not null
      and ("count" is null or try_cast(trim("count") as decimal(38, 18)) is not null)
),
latest as (select * from usable where place = 1)"""

# The latest event day and the latest landing time, the defaults of
# reference days and run times.
LAST_DAY_SQL = "(select max(cast(recitation_timestamp as date)) from recitation_log where id is not null)"
FIRST_DAY_SQL = "(select min(cast(recitation_timestamp as date)) from recitation_log where id is not null)"
LAST_LANDING_SQL = "(select max(extracted_at) from recitation_log)"


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_rows(read_raw_log(spark, data_dir))


def last_day(raw: DataFrame) -> Column:
    """Latest event day of rows that have an id, as a scalar subquery."""
    return (
        raw.where(F.col("id").isNotNull())
        .agg(F.max(F.to_date("recitation_timestamp")))
        .scalar()
    )


def first_day(raw: DataFrame) -> Column:
    return (
        raw.where(F.col("id").isNotNull())
        .agg(F.min(F.to_date("recitation_timestamp")))
        .scalar()
    )


def last_landing(raw: DataFrame) -> Column:
    """Latest landing time of the log, as a scalar subquery; the default run time."""
    return raw.agg(F.max("extracted_at")).scalar()


def data_span(raw: DataFrame) -> tuple:
    """``(first event day, last event day, last landing time)`` as Python values.

    Jobs that write tables need concrete window bounds to lay out partitions,
    so this one-row aggregate (a single pass) is fetched to the driver.
    """
    usable = F.col("id").isNotNull() & F.col("recitation_timestamp").isNotNull()
    day = F.when(usable, F.to_date("recitation_timestamp"))
    row = raw.agg(
        F.min(day).alias("first"), F.max(day).alias("last"), F.max("extracted_at").alias("t")
    ).first()
    return row["first"], row["last"], row["t"]


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's tables under the cluster's shared checkpoint folder."""
    return fresh_folder(spark, purpose)


def midpoint_landing(raw: DataFrame) -> Column:
    """The instant halfway between the first and the last landing, as a scalar subquery.

    The default "past instant" of the as-of jobs: it splits the log's
    landing history in two.
    """
    return raw.agg(
        (F.min("extracted_at") + (F.max("extracted_at") - F.min("extracted_at")) / 2).alias("t")
    ).scalar()


def last_load_by(raw: DataFrame, t: Column) -> Column:
    """The greatest load number landed at or before ``t``, as a scalar subquery."""
    return raw.where(F.col("extracted_at") <= t).agg(F.max("load_id")).scalar()


MIDPOINT_LANDING_SQL = (
    "(select min(extracted_at) + (max(extracted_at) - min(extracted_at)) / 2 from recitation_log)"
)
LAST_LOAD_BY_MIDPOINT_SQL = (
    f"(select max(load_id) from recitation_log where extracted_at <= {MIDPOINT_LANDING_SQL})"
)
