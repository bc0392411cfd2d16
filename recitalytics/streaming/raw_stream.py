"""Streams over the raw session log, which arrives one daily load at a time."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recitalytics.functions import hours_between
from recitalytics.operators.cleanse import cleansed_columns, has_id_and_time
from recitalytics.schemas import CLEANSED, RAW_LOG, columns_schema
from recitalytics.streaming.batch_state import BatchState

log = logging.getLogger(__name__)

ROLLUP_DELTA = columns_schema(
    "user_id string, mantra_name string, event_date date, recitation_count bigint, "
    "total_count bigint, total_duration_minutes bigint, batch_id bigint"
)
LOAD_MARKS = columns_schema("load_id bigint, max_ts timestamp_ntz, batch_id bigint")
LOAD_TIMES = columns_schema("load_id bigint, extracted_at timestamp_ntz, latest_here timestamp_ntz, batch_id bigint")


def read_raw_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw log as a stream of files under ``source`` (a folder or a glob), with the declared schema."""
    reader = spark.readStream.schema(RAW_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def cleanse_stream_to_table(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append cleansed rows of every arriving load to ``sink``; processes what is available, then stops.

    The file sink records each committed batch in its metadata log, so after
    a restart from ``checkpoint`` no row is lost or written twice.
    """
    cleansed = stream.where(has_id_and_time()).select(*cleansed_columns(stream))
    query = (
        cleansed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    _run(query)


def read_cleansed_sink(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(CLEANSED).parquet(sink)


def _summed(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("user_id", "mantra_name", "event_date").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("recitation_count", "total_count", "total_duration_minutes")]
    )


def _latest_marks(marks: DataFrame) -> DataFrame:
    return marks.groupBy("load_id").agg(F.max("max_ts").alias("max_ts"))


def _load_times(parts: DataFrame) -> DataFrame:
    return parts.groupBy("load_id").agg(
        F.min("extracted_at").alias("extracted_at"), F.max("latest_here").alias("latest_here")
    )


def _rollup_deltas(state: str) -> BatchState:
    return BatchState(f"{state}/deltas", ROLLUP_DELTA, _summed)


def _thresholds(marks: DataFrame, delay_hours: int) -> DataFrame:
    """Per load: the greatest event time of all loads with a smaller number, less the delay.

    A load may have several marks, one for each batch that brought rows of it.
    The window runs over one row per load.
    """
    earlier = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
    limit = F.max("max_ts").over(earlier) - F.make_dt_interval(hours=F.lit(delay_hours))
    return _latest_marks(marks).select("load_id", limit.alias("watermark"))


def rollup_stream_with_watermark(
    stream: DataFrame, state: str, checkpoint: str, delay_hours: int = 48
) -> None:
    """Maintain the daily rollup from the raw stream, dropping rows behind an event-time watermark.

    Before load k the watermark is the greatest event time of the earlier
    loads minus ``delay_hours``; a row of load k older than that is dropped.
    Loads are taken in ascending ``load_id``, also within one micro-batch, and a
    load that arrives in parts is judged like one that arrives whole.
    The state is a set of per-batch partial aggregates plus each load's
    greatest event time, both merged from time to time; the current rollup is
    the sum of the partials (see ``read_rollup``).
    """
    deltas, marks = _rollup_deltas(state), BatchState(f"{state}/loads", LOAD_MARKS, _latest_marks)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(has_id_and_time()).select(*cleansed_columns(batch), "load_id")
        here = batch.groupBy("load_id").agg(F.max("recitation_timestamp").alias("max_ts"))
        known = marks.read(spark, batch_id).select("load_id", "max_ts").unionByName(here)
        kept = rows.join(F.broadcast(_thresholds(known, delay_hours)), "load_id").where(
            F.col("watermark").isNull() | (F.col("recitation_timestamp") >= F.col("watermark"))
        )
        partial = kept.groupBy(
            "user_id", "mantra_name", F.to_date("recitation_timestamp").alias("event_date")
        ).agg(
            F.count(F.lit(1)).alias("recitation_count"),
            F.sum("count").alias("total_count"),
            F.sum("duration_minutes").alias("total_duration_minutes"),
        )
        deltas.write(partial, batch_id)
        marks.write(here, batch_id)
        log.info("rollup batch %d applied", batch_id)

    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_rollup(spark: SparkSession, state: str) -> DataFrame:
    """The current daily rollup: the per-batch partial aggregates summed per key."""
    return _summed(_rollup_deltas(state).read(spark))


def freshness_stream_by_load(stream: DataFrame, monitor: str, checkpoint: str) -> None:
    """Note the landing time and newest ``created_at`` of every arriving load, or part of a load."""

    times_so_far = BatchState(monitor, LOAD_TIMES, _load_times)

    def process(batch: DataFrame, batch_id: int) -> None:
        times = batch.groupBy("load_id").agg(
            F.min("extracted_at").alias("extracted_at"), F.max("created_at").alias("latest_here")
        )
        times_so_far.write(times, batch_id)

    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_freshness_monitor(spark: SparkSession, monitor: str, limit_hours: int = 24) -> DataFrame:
    """Freshness at the landing of every load, from the newest ``created_at`` of it and the loads before."""
    loads = _load_times(BatchState(monitor, LOAD_TIMES, _load_times).read(spark))
    so_far = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timed = loads.select("load_id", "extracted_at", F.max("latest_here").over(so_far).alias("latest_record_time"))
    hours = hours_between(F.col("extracted_at"), F.col("latest_record_time"))
    return timed.withColumn("hours_since_last", hours).withColumn(
        "status", F.when(F.col("hours_since_last") < limit_hours, "fresh").otherwise("stale")
    )
