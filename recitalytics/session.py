"""A Spark session configured the way the jobs expect to run."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "recitalytics",
    master: str | None = None,
    shuffle_partitions: int = 200,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or get) a session with the settings the jobs are designed for.

    * Adaptive execution with partition coalescing, skew-join splitting and
      runtime broadcast decisions: shuffle partitions can be sized for the
      largest stage and small stages shrink on their own.
    * UTC session time zone; all event times are zoneless anyway.
    * ``checkpoint_dir`` must be storage every executor reaches; staging and
      job tables go there.  When omitted the cluster's setting is kept.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
