"""Spelling variants of mantra names, and marts in which each mantra has one name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recitalytics.functions import day_of, timestamp_literal
from recitalytics.functions.names import folded_name
from recitalytics.schemas import DAILY


def mantra_name_variants(raw: DataFrame) -> DataFrame:
    """Names that differ only in case, white space or Unicode form, with the spellings in use.

    Rows are first counted per exact spelling, so the Python folding runs
    once per distinct spelling; the folded groups are then re-aggregated.
    The most used spelling is a ``min`` over ``(-rows, spelling)``.
    """
    per_spelling = (
        raw.where(F.col("mantra_name").isNotNull() & (F.col("mantra_name") != ""))
        .groupBy("mantra_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    folded = per_spelling.withColumn("folded_name", folded_name(F.col("mantra_name")))
    groups = folded.groupBy("folded_name").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("mantra_name"))).alias("top"),
    )
    return groups.where(F.col("spellings") >= 2).select(
        "folded_name", "spellings", "rows", F.col("top.mantra_name").alias("top_spelling")
    )


def mantra_names(raw: DataFrame) -> DataFrame:
    """Every spelling in use with the name of its mantra: ``spelling, mantra_name``.

    Spellings that differ only in case, white space or Unicode form are one
    mantra, named by the spelling with the most log rows (ties: the first in binary order).
    """
    spellings = (
        raw.where(F.col("mantra_name").isNotNull())
        .groupBy(F.col("mantra_name").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("folded", folded_name(F.col("spelling")))
    )
    named = spellings.groupBy("folded").agg(F.min(F.struct(-F.col("rows"), "spelling")).alias("top"))
    return spellings.join(named, "folded").select("spelling", F.col("top.spelling").alias("mantra_name"))


def conformed_daily_rollup(cleansed: DataFrame, names: DataFrame, now) -> DataFrame:
    """The daily rollup with every spelling replaced by its mantra's name; NULL stays NULL.

    Sessions are summed by spelling before the names are joined, so a popular
    name joins as few rows as any other, and summed again by name.
    """
    by_spelling = cleansed.groupBy(
        "user_id", F.col("mantra_name").alias("spelling"), day_of(F.col("recitation_timestamp")).alias("event_date")
    ).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("count").alias("repetitions"),
        F.sum("duration_minutes").alias("minutes"), F.count("duration_minutes").alias("timed"),
        F.min("recitation_timestamp").alias("first"), F.max("recitation_timestamp").alias("last"),
    )
    minutes, timed = F.sum("minutes"), F.sum("timed")
    return (
        by_spelling.join(names, "spelling", "left")
        .groupBy("user_id", "mantra_name", "event_date")
        .agg(
            F.sum("sessions").alias("recitation_count"), F.sum("repetitions").alias("total_count"),
            minutes.alias("total_duration_minutes"),
            F.when(timed > 0, minutes.cast("double") / timed).alias("avg_duration_minutes"),
            F.min("first").alias("first_recitation_timestamp"), F.max("last").alias("last_recitation_timestamp"),
        )
        .withColumn("processed_at", timestamp_literal(now))
        .select(DAILY.fieldNames())
    )
