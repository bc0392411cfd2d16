"""Runs of consecutive active days ("streaks").

Both operators first reduce sessions to distinct active days, so each key
holds at most one row per calendar day.  Consecutive days are then found
with the gaps-and-islands rule: within one key, ``day - row_number`` is
constant along a run of consecutive days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recitalytics.functions import to_date_value


def _islands(days: DataFrame, keys: list[str]) -> DataFrame:
    """Runs of consecutive days per key: ``run_start``, ``run_end``, ``run_days``."""
    order = Window.partitionBy(*keys).orderBy("event_date")
    anchored = days.withColumn(
        "anchor", F.date_sub(F.col("event_date"), F.row_number().over(order))
    )
    return anchored.groupBy(*keys, "anchor").agg(
        F.min("event_date").alias("run_start"),
        F.max("event_date").alias("run_end"),
        F.count(F.lit(1)).alias("run_days"),
    )


def user_mantra_streaks(activity: DataFrame) -> DataFrame:
    """Longest run of consecutive active days per user and mantra (earliest on ties)."""
    keys = ["user_id", "mantra_name"]
    days = (
        activity.where(F.col("user_id").isNotNull() & F.col("mantra_name").isNotNull())
        .select(*keys, "event_date")
        .distinct()
    )
    runs = _islands(days, keys)
    best = runs.groupBy(*keys).agg(
        F.min(
            F.struct((-F.col("run_days")).alias("neg_days"), F.col("run_start"), F.col("run_end"))
        ).alias("best"),
        F.sum("run_days").alias("active_days"),
    )
    return best.select(
        *keys,
        (-F.col("best.neg_days")).alias("longest_streak_days"),
        F.col("best.run_start").alias("streak_start"),
        F.col("best.run_end").alias("streak_end"),
        "active_days",
    )


def current_streaks(activity: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Each user's run of consecutive active days ending on ``as_of`` (users active that day)."""
    as_of_col = to_date_value(as_of)
    days = (
        activity.where(F.col("user_id").isNotNull() & (F.col("event_date") <= as_of_col))
        .select("user_id", "event_date")
        .distinct()
    )
    active_today = days.where(F.col("event_date") == as_of_col).select("user_id")
    runs = _islands(days.join(active_today, "user_id", "left_semi"), ["user_id"])
    return runs.where(F.col("run_end") == as_of_col).select(
        "user_id",
        F.col("run_days").alias("streak_days"),
        F.col("run_start").alias("streak_start"),
    )
