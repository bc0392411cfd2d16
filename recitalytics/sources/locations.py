"""Where jobs may put data of their own: the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, which a cluster points at storage every executor reaches.

    Staged data and job tables go there, never to a machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at storage every executor can reach")
    return base.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the shared folder."""
    return f"{shared_dir(spark)}/recitalytics/{purpose}-{uuid.uuid4().hex[:12]}"
