"""Estimates with bounded error: distinct users, quantiles of minutes and of arrival lag.

These use Spark's mergeable sketches (theta sketches and the
Greenwald-Khanna quantile summary) so each group's state stays small and
combines on the map side, however many rows a group holds.

A theta sketch of users is exact up to ``2 ** SKETCH_BITS`` users and has a
standard error of about 0.6 % beyond, also after sketches were merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recitalytics.functions import hours_between

# Relative rank error of the quantile summaries is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A day's sketch takes at most 8 bytes for each of 2 ** SKETCH_BITS users.
SKETCH_BITS = 15


def user_sketch() -> Column:
    """Sketch of the distinct non-null users of a group; a letter before the id lets empty ids count too."""
    return F.theta_sketch_agg(F.concat(F.lit("u"), "user_id"), SKETCH_BITS)


def approx_daily_active_users(activity: DataFrame) -> DataFrame:
    """Per day: an estimate of distinct users and exact sessions."""
    return activity.groupBy("event_date").agg(
        F.theta_sketch_estimate(user_sketch()).cast("double").alias("active_users_estimate"),
        F.count(F.lit(1)).alias("sessions"),
    )


def approx_duration_quantiles(activity: DataFrame) -> DataFrame:
    """Per mantra name: sessions and estimated 50th, 90th and 99th percentile of minutes."""
    rows = activity.where(F.col("mantra_name").isNotNull() & F.col("duration_minutes").isNotNull())
    stats = rows.groupBy("mantra_name").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx(F.col("duration_minutes").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return stats.select(
        "mantra_name", "sessions",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_ingestion_lag_quantiles(raw: DataFrame) -> DataFrame:
    """Per event day: rows and estimated median and 95th percentile of arrival lag in hours."""
    rows = raw.where(
        F.col("recitation_timestamp").isNotNull() & F.col("created_at").isNotNull()
    ).select(
        F.to_date("recitation_timestamp").alias("event_date"),
        hours_between(F.col("created_at"), F.col("recitation_timestamp")).alias("lag"),
    )
    stats = rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("lag", [0.5, 0.95], QUANTILE_ACCURACY).alias("q"),
    )
    return stats.select(
        "event_date", "rows", F.col("q")[0].alias("p50_lag_hours"), F.col("q")[1].alias("p95_lag_hours")
    )


def daily_user_sketches(raw: DataFrame) -> DataFrame:
    """One small summary of each day's active users: ``event_date, users``.

    Sketches of the same day from several loads can be merged, so a new load
    adds its own rows without reading older ones.
    """
    rows = raw.where(F.col("id").isNotNull() & F.col("recitation_timestamp").isNotNull() & F.col("user_id").isNotNull())
    return rows.groupBy(F.to_date("recitation_timestamp").alias("event_date")).agg(
        user_sketch().alias("users")
    )


def active_users_between(sketches: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row with ``users``, the estimated number of distinct users active on any day of ``[start, end]``."""
    merged = sketches.where(F.col("event_date").between(start, end)).agg(F.theta_union_agg("users", SKETCH_BITS).alias("users"))
    return merged.select(F.coalesce(F.theta_sketch_estimate("users"), F.lit(0)).cast("double").alias("users"))


def rolling_active_users(sketches: DataFrame, days: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Per day with activity: users active in the last ``days`` days, the day itself included.

    Each sketch is handed to the days whose ranges cover it and merged there, so
    the work follows the number of days, not of sessions.
    """
    active = sketches.select("event_date").distinct()
    result = active
    for n in days:
        covered = F.explode(F.sequence("event_date", F.date_add("event_date", n - 1)))
        users = (
            sketches.select(covered.alias("event_date"), "users")
            .join(active, "event_date", "left_semi")
            .groupBy("event_date")
            .agg(F.theta_sketch_estimate(F.theta_union_agg("users", SKETCH_BITS)).cast("double").alias(f"users_{n}_days"))
        )
        result = result.join(users, "event_date")
    return result
