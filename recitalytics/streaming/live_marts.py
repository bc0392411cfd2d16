"""The cleansed, daily and lifetime tables kept current while loads arrive.

Every batch lands its loads in a stored log and brings the tables up to date
with them, so edited, re-sent and late sessions correct what was built before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recitalytics.plans.builds import Warehouse
from recitalytics.plans.marts import build_marts, update_marts
from recitalytics.plans.refresh import temporary_stages
from recitalytics.schemas import LIFETIME_SPEC, RAW_LOG
from recitalytics.sources.tables import COMPRESSION, path_exists, read_table


def follow_batch(batch: DataFrame, warehouse: Warehouse) -> None:
    """Land a batch of whole loads and bring the tables up to date with them.

    A load replaces its own folder of the log, so a batch delivered again
    changes nothing.  Run times are the latest landing time of the batch.  Apart
    from one folder for each load, the number of files does not grow with the batches.
    """
    spark = batch.sparkSession
    log_path = f"{warehouse.root}/raw"
    with temporary_stages(spark):
        rows = batch.select(*RAW_LOG.fieldNames())
        first, now = rows.agg(F.min("load_id"), F.max("extracted_at")).first()
        if first is None:
            return
        landing = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
        landing.partitionBy("load_id").parquet(log_path)
        log = read_table(spark, log_path, RAW_LOG)
        if path_exists(spark, f"{warehouse.path(LIFETIME_SPEC)}/_SUCCESS"):
            update_marts(spark, log, warehouse, first - 1, now)
        else:  # the lifetime table is the last that a first build writes
            build_marts(spark, log, warehouse, now)


def keep_marts_live(stream: DataFrame, warehouse: Warehouse, checkpoint: str) -> None:
    """Process the loads that have arrived since ``checkpoint``, then stop; each load must arrive whole."""
    query = (
        stream.writeStream.foreachBatch(lambda batch, _: follow_batch(batch, warehouse))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
