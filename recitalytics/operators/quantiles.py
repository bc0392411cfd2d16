"""Exact order statistics per group without gathering a group into one task.

A group's exact k-th smallest value is found by refinement: values are
first counted per coarse bucket (a bit shift of the value), the bucket that
holds position k is located from running counts, and only the values of
that bucket are then counted exactly.  Every step is an aggregate with
map-side combining, and each window sorts distinct buckets or distinct
values, never raw rows, so a group of any size is handled in bounded memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COARSE_SHIFT = 20  # about one second when values are microseconds


def lower_quantile(df: DataFrame, keys: list[str], value: str, q: float, out: str) -> DataFrame:
    """Per group of ``keys``: the value at position ``ceil(q * n)`` in ascending order.

    ``value`` must be a whole-number column (for example microseconds);
    NULL values are ignored.  Returns ``keys`` and ``out``.  The input is
    read twice: once for the bucket counts (from which the group sizes
    follow) and once for the values of the chosen buckets.
    """
    vals = df.where(F.col(value).isNotNull()).select(
        *keys, F.col(value).cast("bigint").alias("v")
    ).withColumn("bucket", F.shiftright(F.col("v"), COARSE_SHIFT))

    def locate(counts: DataFrame, order_col: str) -> DataFrame:
        running = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return counts.withColumn("upto", F.sum("c").over(running)).where(
            (F.col("upto") - F.col("c") < F.col("k")) & (F.col("k") <= F.col("upto"))
        )

    per_bucket = vals.groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("c"))
    group = Window.partitionBy(*keys)
    buckets = per_bucket.withColumn(
        "k", F.greatest(F.ceil(F.sum("c").over(group) * F.lit(q)), F.lit(1))
    )
    chosen = locate(buckets, "bucket").select(
        *keys, "bucket", (F.col("k") - (F.col("upto") - F.col("c"))).alias("k")
    )
    exact = (
        vals.join(chosen.select(*keys, "bucket"), [*keys, "bucket"], "left_semi")
        .groupBy(*keys, "bucket", "v")
        .agg(F.count(F.lit(1)).alias("c"))
        .join(chosen, [*keys, "bucket"])
    )
    return locate(exact, "v").select(*keys, F.col("v").alias(out))
