"""Continuous landing of export files into the raw log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recitalytics.operators.exports import exports_as_raw
from recitalytics.schemas import EXPORT_V1, EXPORT_V2, RAW_LOG_LANDED

log = logging.getLogger(__name__)


def read_export_streams(spark: SparkSession, v1_source: str, v2_source: str) -> DataFrame:
    """Both export versions as one stream in the raw log's shape (v1 rows get NULL device and version)."""
    v1 = spark.readStream.schema(EXPORT_V1).parquet(v1_source)
    v2 = spark.readStream.schema(EXPORT_V2).parquet(v2_source)
    return exports_as_raw(v1).unionByName(exports_as_raw(v2))


def land_export_stream(stream: DataFrame, raw_path: str, checkpoint: str, first_load_id: int) -> None:
    """Append arriving export rows to the raw log exactly once, one load per micro-batch.

    Each micro-batch becomes load ``first_load_id + batch_id``, stamped with
    the time it lands, and replaces that load's folder; a batch replayed
    after a restart therefore rewrites its own load instead of appending twice.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        load_id = first_load_id + batch_id
        stamped = batch.withColumns(
            {"extracted_at": F.localtimestamp(), "load_id": F.lit(load_id).cast("bigint")}
        )
        (
            stamped.select(*RAW_LOG_LANDED.fieldNames())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_id")
            .parquet(raw_path)
        )
        log.info("landed export batch %d as load %d", batch_id, load_id)

    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_landed_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    return spark.read.schema(RAW_LOG_LANDED).parquet(raw_path).select(*RAW_LOG_LANDED.fieldNames())
