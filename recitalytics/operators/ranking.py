"""Rankings: top mantras per day, favourite mantra per user, top and heavy users.

Ties are always broken by name in binary (code point) order, which is how
Spark compares strings, so every ranking is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _share_of_all(counts: DataFrame, total: DataFrame) -> DataFrame:
    """Attach ``share = sessions / total`` where ``total`` is a one-row, one-column frame.

    The total enters the plan as a scalar subquery, so nothing passes
    through the Python driver and no join is needed.
    """
    return counts.withColumn("share", F.col("sessions") / total.scalar())


def top_mantras_per_day(activity: DataFrame, k: int = 3) -> DataFrame:
    """For each day, the ``k`` mantra names with most sessions.

    Counting first reduces each day to its distinct names, so the ranking
    window sorts at most (days x names) rows however many sessions there are.
    """
    counts = (
        activity.where(F.col("mantra_name").isNotNull())
        .groupBy("event_date", "mantra_name")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    order = Window.partitionBy("event_date").orderBy(F.desc("sessions"), F.asc("mantra_name"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("event_date", F.col("rank").cast("int"), "mantra_name", "sessions")
    )


def user_favourite_mantra(activity: DataFrame) -> DataFrame:
    """For each user, the mantra name with most sessions and its share of the user's sessions.

    The pick is a ``min`` over ``(-sessions, name)`` structs, an ordinary
    aggregate that combines partially on the map side, so a user with a huge
    history is never gathered into one task.
    """
    counts = (
        activity.where(F.col("user_id").isNotNull() & F.col("mantra_name").isNotNull())
        .groupBy("user_id", "mantra_name")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    best = counts.groupBy("user_id").agg(
        F.min(F.struct((-F.col("sessions")).alias("neg_sessions"), F.col("mantra_name"))).alias("best"),
        F.sum("sessions").alias("named_sessions"),
    )
    return best.select(
        "user_id",
        F.col("best.mantra_name").alias("favourite_mantra"),
        (-F.col("best.neg_sessions")).alias("sessions"),
        ((-F.col("best.neg_sessions")) / F.col("named_sessions")).alias("share"),
    )


def top_users_by_sessions(activity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most sessions and their share of all sessions.

    Sessions without a user count in the total but are never ranked.  The
    top-k is a ``limit`` over an ordered frame, which Spark runs as a
    per-partition top-k followed by a small merge.
    """
    per_user = activity.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    total = activity.agg(F.count(F.lit(1)).alias("total"))
    top = (
        per_user.where(F.col("user_id").isNotNull())
        .orderBy(F.desc("sessions"), F.asc("user_id"))
        .limit(k)
    )
    order = Window.orderBy(F.desc("sessions"), F.asc("user_id"))
    return _share_of_all(top, total).select(
        F.row_number().over(order).cast("int").alias("rank"), "user_id", "sessions", "share"
    )


def heavy_hitter_users(activity: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users holding at least ``min_share`` of all sessions, with their share.

    Per-user counts are an exact partial aggregate whose output has one row
    per user, so the share is exact rather than sketched; a count-min sketch
    would save little here because the grouped counts are already compact.
    """
    per_user = activity.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    total = activity.agg(F.count(F.lit(1)).alias("total"))
    return (
        _share_of_all(per_user.where(F.col("user_id").isNotNull()), total)
        .where(F.col("share") >= F.lit(min_share))
        .select("user_id", F.col("share").alias("share_estimate"))
    )
