"""Rollups of session rows: the daily and lifetime marts and the usage reports.

Every rollup is a single ``groupBy().agg()`` (partial aggregation on the map
side, so a hot user or mantra is combined before the shuffle) unless noted.
Sums keep SQL semantics: NULL inputs are ignored and an all-NULL group sums
to NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recitalytics.functions import day_of, month_start, timestamp_literal, to_date_value, week_start
from recitalytics.schemas import DAILY, LIFETIME


def daily_rollup(
    cleansed: DataFrame,
    now: dt.datetime | str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Sessions per user, mantra and day: counts, totals, mean minutes, first and last time.

    NULL user or mantra values form their own groups (the audit rejects
    them later).  ``processed_at`` is the run time ``now``, resolved once per
    run so that reruns are comparable.
    """
    rows = cleansed
    day = day_of(F.col("recitation_timestamp"))
    if start is not None and end is not None:
        rows = rows.where(day.between(to_date_value(start), to_date_value(end)))
    out = rows.groupBy(
        F.col("user_id"), F.col("mantra_name"), day.alias("event_date")
    ).agg(
        F.count(F.lit(1)).alias("recitation_count"),
        F.sum("count").alias("total_count"),
        F.sum("duration_minutes").alias("total_duration_minutes"),
        F.avg("duration_minutes").alias("avg_duration_minutes"),
        F.min("recitation_timestamp").alias("first_recitation_timestamp"),
        F.max("recitation_timestamp").alias("last_recitation_timestamp"),
    )
    return out.withColumn("processed_at", timestamp_literal(now)).select(DAILY.fieldNames())


def lifetime_summary(daily: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Re-aggregate daily rows per user and mantra for their whole history.

    The input has one row per day, so ``total_sessions`` (the number of daily
    rows) equals ``days_active`` and ``avg_session_duration`` is the mean of
    the daily minute totals, i.e. minutes per active day.  The names are kept
    for compatibility with existing consumers of the table.
    """
    out = daily.groupBy("user_id", "mantra_name").agg(
        F.count_distinct("event_date").alias("days_active"),
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum("recitation_count").alias("total_recitations"),
        F.sum("total_count").alias("total_count"),
        F.sum("total_duration_minutes").alias("total_duration_minutes"),
        F.avg("total_duration_minutes").alias("avg_session_duration"),
        F.min("event_date").alias("first_activity_date"),
        F.max("event_date").alias("last_activity_date"),
    )
    return (
        out.withColumn(
            "days_span",
            (F.datediff("last_activity_date", "first_activity_date") + 1).cast("bigint"),
        )
        .withColumn("processed_at", timestamp_literal(now))
        .select(LIFETIME.fieldNames())
    )


def daily_active_users(activity: DataFrame) -> DataFrame:
    """Per day: distinct users, sessions, repetitions and minutes over all mantras."""
    return activity.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("count").alias("total_count"),
        F.sum("duration_minutes").alias("total_duration_minutes"),
    )


def mantra_monthly_popularity(activity: DataFrame) -> DataFrame:
    """Per calendar month and mantra name: users, sessions and repetitions."""
    return activity.groupBy(
        month_start(F.col("event_date")).alias("month_start"), F.col("mantra_name")
    ).agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("count").alias("total_count"),
    )


def weekly_rollup(activity: DataFrame) -> DataFrame:
    """Per user, mantra and Monday-started week: active days, sessions, totals."""
    return activity.groupBy(
        "user_id", "mantra_name", week_start(F.col("event_date")).alias("week_start")
    ).agg(
        F.count_distinct("event_date").alias("active_days"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("count").alias("total_count"),
        F.sum("duration_minutes").alias("total_duration_minutes"),
    )


def hourly_weekday_profile(activity: DataFrame) -> DataFrame:
    """Sessions and users by ISO weekday (1 Monday .. 7 Sunday) and hour of day."""
    ts = F.col("recitation_timestamp")
    weekday = ((F.dayofweek(ts) + 5) % 7 + 1).cast("int")
    return activity.groupBy(
        weekday.alias("weekday"), F.hour(ts).cast("int").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
    )


def user_lifetime_totals(activity: DataFrame) -> DataFrame:
    """Per user over all mantras: mantras, active days, sessions, totals, first and last day.

    Sessions are first summed per user, mantra and day, so the distinct counts
    run over these fewer rows.
    """
    per_day = activity.where(F.col("user_id").isNotNull()).groupBy("user_id", "mantra_name", "event_date").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("count").alias("count"), F.sum("duration_minutes").alias("minutes")
    )
    return per_day.groupBy("user_id").agg(
        F.count_distinct("mantra_name").alias("mantras"),
        F.count_distinct("event_date").alias("active_days"),
        F.sum("sessions").alias("sessions"),
        F.sum("count").alias("total_count"),
        F.sum("minutes").alias("total_duration_minutes"),
        F.min("event_date").alias("first_activity_date"),
        F.max("event_date").alias("last_activity_date"),
    )


def mantra_switches(activity: DataFrame) -> DataFrame:
    """Per user: sessions, how many differ in mantra from the one before, and their share.

    Sessions are put in order within each day, then the days are joined end to
    end, so an account with very many sessions is not sorted in one task.
    """
    known = activity.where(F.col("user_id").isNotNull() & F.col("mantra_name").isNotNull())
    place = F.struct("recitation_timestamp", "id", "mantra_name")
    in_day = Window.partitionBy("user_id", "event_date").orderBy("recitation_timestamp", "id", "mantra_name")
    days = known.withColumn("before", F.lag("mantra_name").over(in_day)).groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("mantra_name") != F.col("before")).alias("switches"),
        F.min(place)["mantra_name"].alias("first"), F.max(place)["mantra_name"].alias("last"),
    )
    by_day = Window.partitionBy("user_id").orderBy("event_date")
    totals = days.withColumn("before", F.lag("last").over(by_day)).groupBy("user_id").agg(
        F.sum("sessions").alias("sessions"),
        (F.sum("switches") + F.count_if(F.col("first") != F.col("before"))).alias("switches"),
    )
    share = F.when(F.col("sessions") > 1, F.col("switches") / (F.col("sessions") - 1))
    return totals.withColumn("switch_share", share)


def cohort_retention(activity: DataFrame, period: str = "month") -> DataFrame:
    """Users grouped by the period (month or Monday-started week) of their first session,
    counted in each later period in which they are active.

    The log is first reduced to distinct (user, period) pairs, which bounds
    every later step by users x periods rather than by sessions.  The cohort
    of each user is the smallest of their periods; joining it back is an
    equi-join on ``user_id`` between two tables of that reduced size.
    """
    if period == "month":
        start_of, name = month_start, "month"
    elif period == "week":
        start_of, name = week_start, "week"
    else:
        raise ValueError(f"period must be 'month' or 'week', not {period!r}")
    cohort_col, active_col, since_col = f"cohort_{name}", f"activity_{name}", f"{name}s_since"
    user_periods = (
        activity.where(F.col("user_id").isNotNull())
        .select("user_id", start_of(F.col("event_date")).alias(active_col))
        .distinct()
    )
    cohorts = user_periods.groupBy("user_id").agg(F.min(active_col).alias(cohort_col))
    sizes = cohorts.groupBy(cohort_col).agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        user_periods.join(cohorts, "user_id")
        .groupBy(cohort_col, active_col)
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    if period == "month":
        since = F.months_between(active_col, cohort_col).cast("int")
    else:
        since = (F.datediff(active_col, cohort_col) / 7).cast("int")
    return active.join(sizes, cohort_col).select(
        cohort_col, active_col, since.alias(since_col), "cohort_size", "active_users"
    )


def monthly_cohort_retention(activity: DataFrame) -> DataFrame:
    """Users grouped by the month of their first session, counted per later active month."""
    return cohort_retention(activity, "month")


def inactive_users(activity: DataFrame, as_of: dt.date | str, gap_days: int = 14) -> DataFrame:
    """Users whose last active day on or before ``as_of`` lies more than ``gap_days`` before it."""
    as_of_col = to_date_value(as_of)
    last = (
        activity.where(F.col("user_id").isNotNull() & (F.col("event_date") <= as_of_col))
        .groupBy("user_id")
        .agg(F.max("event_date").alias("last_activity_date"))
    )
    return last.where(F.col("last_activity_date") < F.date_sub(as_of_col, gap_days)).select(
        "user_id",
        "last_activity_date",
        F.datediff(as_of_col, F.col("last_activity_date")).cast("bigint").alias("days_inactive"),
    )


DRIFT_MEASURES = ("recitation_count", "total_count", "total_duration_minutes")


def daily_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Daily rows that differ between two versions of the daily table.

    Rows are matched on user, mantra and day with NULL equal to NULL; a row
    only in ``after`` is ``added``, only in ``before`` is ``removed``, and in
    both with any measure different is ``changed``.
    """
    keys = ("user_id", "mantra_name", "event_date")
    left = before.select(*keys, *[F.col(m).alias(f"before_{m}") for m in DRIFT_MEASURES]).withColumn("_b", F.lit(True))
    right = after.select(*[F.col(k).alias(f"_{k}") for k in keys], *[F.col(m).alias(f"after_{m}") for m in DRIFT_MEASURES]).withColumn("_a", F.lit(True))
    cond = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    joined = left.join(right, cond, "full_outer")
    differs = F.lit(False)
    for m in DRIFT_MEASURES:
        differs = differs | ~F.col(f"before_{m}").eqNullSafe(F.col(f"after_{m}"))
    change = (
        F.when(F.col("_b").isNull(), F.lit("added"))
        .when(F.col("_a").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *[F.coalesce(F.col(k), F.col(f"_{k}")).alias(k) for k in keys],
        *[F.col(f"before_{m}") for m in DRIFT_MEASURES],
        *[F.col(f"after_{m}") for m in DRIFT_MEASURES],
        "change",
    )
