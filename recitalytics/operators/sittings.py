"""Sittings: sessions that a user did in a row or at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def practice_sittings(cleansed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Join each user's sessions into sittings that lie more than ``gap_minutes`` apart.

    A session lasts from ``recitation_timestamp`` for ``duration_minutes`` (missing or
    negative: no time) and belongs to the sitting before it if it starts no later
    than the gap after the latest end there.  ``practised_minutes`` counts time
    covered by several sessions once.

    One account can hold a large part of all sessions, so these are ordered within
    each user's hours only.  What an hour needs to know of earlier ones, the latest
    end and the start of the open sitting, is carried over from one row per user and hour.
    """
    start, hour = F.col("recitation_timestamp"), F.date_trunc("hour", F.col("recitation_timestamp")).alias("hour")
    lasted = F.greatest(F.coalesce("duration_minutes", F.lit(0)), F.lit(0))
    sessions = (
        cleansed.groupBy("user_id", "mantra_name", start.alias("start"), hour)
        .agg(F.count(F.lit(1)).alias("sessions"), F.max(F.timestamp_add("MINUTE", lasted, start)).alias("end"))
    )
    keys = ["user_id", "hour"]
    earlier_hours = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    in_hour = Window.partitionBy(*keys).orderBy("start", "end", "mantra_name")
    before, so_far = (in_hour.rowsBetween(Window.unboundedPreceding, last) for last in (-1, 0))

    ends = sessions.groupBy(*keys).agg(F.max("end").alias("end"))
    ends = ends.select(*keys, F.max("end").over(earlier_hours).alias("carried_end"))
    placed = sessions.join(ends, keys).withColumn("last_end", F.greatest("carried_end", F.max("end").over(before)))
    opens = F.col("last_end").isNull() | (F.col("start") > F.timestamp_add("MINUTE", F.lit(gap_minutes), F.col("last_end")))
    placed = placed.withColumn("opened", F.max(F.when(opens, F.col("start"))).over(so_far))

    openings = placed.groupBy(*keys).agg(F.max("opened").alias("opened"))
    openings = openings.select(*keys, F.max("opened").over(earlier_hours).alias("carried_opening"))
    new_time = F.timestamp_diff("MICROSECOND", F.greatest("start", "last_end"), F.col("end"))
    return (
        placed.join(openings, keys)
        .groupBy("user_id", F.coalesce("opened", "carried_opening").alias("sitting_start"))
        .agg(
            F.max("end").alias("sitting_end"),
            F.sum("sessions").alias("sessions"),
            F.count_distinct("mantra_name").alias("mantras"),
            (F.sum(F.greatest(new_time, F.lit(0))) / 60_000_000).alias("practised_minutes"),
        )
    )
