"""Watching the daily loads: measures of each load against those of the loads before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Measures of missing values, with the column that each counts.
MISSING = {"no_id": "id", "no_timestamp": "recitation_timestamp", "no_user": "user_id", "no_mantra": "mantra_name"}


def load_measures(raw: DataFrame) -> DataFrame:
    """``load_id, measure, value``: rows of each load, rows with missing values, and re-sent rows.

    A row is re-sent if its id also stands in an earlier load.  Ids are
    counted by load, and the smallest load with its count is each id's first
    appearance; all other rows with an id are re-sent.  So the log is never sorted
    and an id with many copies is counted before the shuffle.
    """
    per_load = raw.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(m) for m, c in MISSING.items()],
    )
    per_id = raw.where(F.col("id").isNotNull()).groupBy("id", "load_id").agg(F.count(F.lit(1)).alias("n"))
    first = per_id.groupBy("id").agg(F.min(F.struct("load_id", "n")).alias("first")).select("first.*")
    fresh = first.groupBy("load_id").agg(F.sum("n").alias("fresh"))
    resent = (F.col("rows") - F.col("no_id") - F.coalesce("fresh", F.lit(0))).alias("resent")
    wide = per_load.join(fresh, "load_id", "left").select("load_id", "rows", *MISSING, resent)
    return wide.unpivot("load_id", ["rows", *MISSING, "resent"], "measure", "value")


def load_alerts(raw: DataFrame, history: int = 14, limit: float = 3) -> DataFrame:
    """Each measure of each load beside its mean and deviation over the ``history`` loads before.

    ``alert`` marks values more than ``limit`` standard deviations away.  The
    first loads have no ``usual`` value and raise no alert.  Windows run over one row per load.
    """
    before = Window.partitionBy("measure").orderBy("load_id").rowsBetween(-history, -1)
    value = F.col("value").cast("decimal(38,0)")
    total, squares = F.sum(value).over(before), F.sum(value * value).over(before)
    # history ** 2 times the variance, and history times the distance from the mean: whole numbers, so exact.
    spread = (history * squares - total * total).cast("decimal(38,0)")
    distance = (history * value - total).cast("decimal(38,0)")
    known = F.count(F.lit(1)).over(before) == history
    return load_measures(raw).withColumns({
        "usual": F.when(known, total.cast("double") / history),
        "deviation": F.when(known, F.sqrt(spread.cast("double")) / history),
        "alert": F.coalesce(known & ((distance * distance).cast("double") > limit * limit * spread.cast("double")), F.lit(False)),
    })
