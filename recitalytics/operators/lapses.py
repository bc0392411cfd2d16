"""Prediction of users who will stop practising for a while."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recitalytics.functions import to_date_value

#: Days of practice that describe a user, and how many examples the broader estimate is worth.
MEMORY_DAYS, BROADER_WEIGHT = 90, 20


def active_days(raw: DataFrame) -> DataFrame:
    """Each user's days with sessions, and when the first row of each day landed."""
    usable = F.col("id").isNotNull() & F.col("user_id").isNotNull() & F.col("recitation_timestamp").isNotNull()
    return (
        raw.where(usable).groupBy("user_id", F.to_date("recitation_timestamp").alias("event_date"))
        .agg(F.min("extracted_at").alias("landed_at"))
    )


def _habits(known: DataFrame, horizon: int) -> DataFrame:
    """One row per user and ``seen_on``: practice before that day, as it was known when the day began."""
    ago = F.date_diff("seen_on", "event_date")
    past = known.where((ago > 0) & (F.col("landed_at") < F.col("seen_on").cast("timestamp_ntz")))
    counts = past.groupBy("user_id", "seen_on").agg(
        F.count_if(ago <= MEMORY_DAYS).alias("days"),
        F.count_if(ago <= 2 * horizon).alias("late_days"),
        F.least(F.min(ago), F.lit(MEMORY_DAYS)).alias("quiet_days"),
    )

    def steps(count: Column) -> Column:  # finer where counts are small
        return F.floor(3 * F.log2(count + F.lit(1.0))).cast("int")

    evenly = F.exp(-horizon * (F.col("days") + 1) / MEMORY_DAYS)  # if days of practice fell independently
    return counts.select(
        "user_id", "seen_on", evenly.alias("evenly"), steps(F.col("days")).alias("habit"),
        steps(F.col("late_days")).alias("lately"), F.floor(F.log2("quiet_days")).cast("int").alias("quiet"),
    )


def _shrunk(lapsed: str, examples: str, broader: str) -> Column:
    """Share of lapsed examples, drawn to a broader estimate where there are few."""
    seen, known = F.coalesce(lapsed, F.lit(0)), F.coalesce(examples, F.lit(0))
    return (seen + BROADER_WEIGHT * F.col(broader)) / (known + BROADER_WEIGHT)


def predict_lapsing_users(days: DataFrame, as_of: dt.date | Column, horizon: int = 14, lookbacks: int = 6) -> DataFrame:
    """Probability that each user known by ``as_of`` does not practise in the ``horizon`` days from then on.

    ``days`` comes from ``active_days``.  The probability is learned from what had
    landed before ``as_of``: at ``lookbacks`` earlier days, a week apart, users are put
    into classes by how often they practised, how often of late and how long ago,
    and it is counted who then lapsed.  Small classes lean on those of the same habit,
    and these on evenly spread practice.  ``lapsed`` is what happened according to the whole log.
    """
    as_of = to_date_value(as_of)
    known = days.where((F.col("event_date") < as_of) & (F.col("landed_at") < as_of.cast("timestamp_ntz")))
    earlier = F.explode(F.array(*[F.date_sub(as_of, horizon + 7 * i) for i in range(lookbacks)])).alias("seen_on")
    looked_back = known.select("*", earlier)
    after = F.date_diff("event_date", "seen_on")
    stayed = looked_back.where(after.between(0, horizon - 1)).select("user_id", "seen_on").distinct()
    examples = _habits(looked_back, horizon).join(stayed.withColumn("stayed", F.lit(True)), ["user_id", "seen_on"], "left")

    classes = ["habit", "lately", "quiet"]
    fine = examples.groupBy(*classes).agg(F.count_if(F.col("stayed").isNull()).alias("lapsed_alike"), F.count(F.lit(1)).alias("alike"))
    coarse = fine.groupBy("habit").agg(F.sum("lapsed_alike").alias("lapsed_habit"), F.sum("alike").alias("same_habit"))
    now = _habits(known.withColumn("seen_on", as_of), horizon)
    active = days.where(F.date_diff("event_date", as_of).between(0, horizon - 1)).select("user_id").distinct()
    return (
        now.join(coarse, "habit", "left").withColumn("by_habit", _shrunk("lapsed_habit", "same_habit", "evenly"))
        .join(fine, classes, "left").withColumn("lapse_probability", _shrunk("lapsed_alike", "alike", "by_habit"))
        .join(active.withColumn("active", F.lit(True)), "user_id", "left")
        .select("user_id", "lapse_probability", F.col("active").isNull().alias("lapsed"))
    )
