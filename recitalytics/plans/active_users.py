"""A stored summary of each day's active users, which answers any range of days without the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recitalytics.operators.approx import SKETCH_BITS, daily_user_sketches
from recitalytics.plans.journal import Change, carry_out
from recitalytics.plans.refresh import read_days, stage
from recitalytics.schemas import DAY_PARTITION, USER_SKETCHES


def add_users(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """Add the users of new log rows to the summaries of their days; returns all summaries.

    Only the days of the new rows are written.  Rows that were added before change nothing.
    """
    path = f"{folder}/users_by_day"

    def plan() -> tuple[list[Change], DataFrame]:
        new = stage(daily_user_sketches(rows).select(*USER_SKETCHES.fieldNames()))
        days = tuple(sorted(r[0] for r in new.select(DAY_PARTITION).collect()))
        stored = read_days(spark, path, USER_SKETCHES).where(F.col(DAY_PARTITION).isin(list(days)))
        merged = stored.unionByName(new).groupBy(DAY_PARTITION).agg(F.theta_union_agg("users", SKETCH_BITS).alias("users"))
        report = spark.createDataFrame([(d,) for d in days], f"{DAY_PARTITION} date")
        return [Change(path, merged, DAY_PARTITION, days)] if days else [], report

    carry_out(spark, f"{folder}/journal", "users by day", plan)
    return read_days(spark, path, USER_SKETCHES)
