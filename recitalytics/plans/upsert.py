"""Keeping a stored table of the latest version of every session id.

The table is partitioned by the session's day (``event_date``, the calendar
day of ``recitation_timestamp``; sessions without a time go to the NULL
partition).  Re-sent and edited sessions arrive close to their session day,
so a merge rewrites only the days its rows touch instead of the whole table:

1. the ids of the incoming rows are looked up in the stored table, reading
   only the ``id`` column and the partition value, to find the days where
   those ids live now (an edit may have moved a session to another day);
2. the stored rows of those days and the incoming rows compete per id;
3. the affected days are replaced, and a day left without rows is emptied.

Each id keeps how many rows it had in each load.  A load that is merged again
replaces its own numbers, so repeating a merge, or retrying one that stopped
halfway, changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, MapType, StructField, StructType

from recitalytics.operators.history import RAW_COLUMNS, latest_version_per_id
from recitalytics.plans.refresh import replace_days, stage
from recitalytics.schemas import DAY_PARTITION, RAW_LOG
from recitalytics.sources.tables import path_exists

log = logging.getLogger(__name__)

LATEST_SCHEMA = StructType([*RAW_LOG.fields, StructField("versions", LongType())])
_MERGED_SCHEMA = StructType([*RAW_LOG.fields, StructField("rows_by_load", MapType(LongType(), LongType()))])
_STORED_SCHEMA = StructType(list(_MERGED_SCHEMA.fields) + [StructField(DAY_PARTITION, DateType(), True)])
_NULL_DAY_FOLDER = f"{DAY_PARTITION}=__HIVE_DEFAULT_PARTITION__"


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.schema(_STORED_SCHEMA).parquet(path) if path_exists(spark, path) else None


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The stored latest versions with the raw columns and ``versions``."""
    stored = _stored(spark, path)
    if stored is None:
        return spark.createDataFrame([], LATEST_SCHEMA)
    versions = F.aggregate(F.map_values("rows_by_load"), F.lit(0).cast("bigint"), lambda total, n: total + n)
    return stored.select(*RAW_COLUMNS, versions.alias("versions"))


def _latest_with_loads(rows: DataFrame) -> DataFrame:
    """Latest version of each id, with the number of its rows by load."""
    latest = latest_version_per_id(rows)
    again = latest.where("versions > 1").select("id")
    load = F.coalesce("load_id", F.lit(-1).cast("bigint"))
    per_load = rows.join(again, "id", "left_semi").groupBy("id", load.alias("n")).agg(F.count(F.lit(1)).alias("rows"))
    by_load = per_load.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("n", "rows"))).alias("rows_by_load"))
    return latest.join(by_load, "id", "left").select(
        *RAW_COLUMNS, F.coalesce("rows_by_load", F.create_map(load, F.lit(1).cast("bigint"))).alias("rows_by_load")
    )


def _merged(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The latest of the stored and incoming versions of each id, and the row counts of all.

    After a merge that stopped halfway an id may be stored on its new and its
    old day; both take part, so one row is left.
    """
    order = [F.col(c).alias(f"by_{c}") for c in ("updated_at", "extracted_at", "load_id")]
    loads = F.flatten(F.collect_list(F.transform(F.map_entries("rows_by_load"), lambda e: F.struct(e["key"], "new", e["value"]))))
    columns = _MERGED_SCHEMA.fieldNames()
    all_rows = stored.select(*columns, F.lit(0).alias("new")).unionByName(incoming.select(*columns, F.lit(1).alias("new")))
    repeated = all_rows.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    once = all_rows.join(repeated, "id", "left_anti").select(*columns)
    best = (
        all_rows.join(repeated, "id", "left_semi")
        .groupBy("id")
        .agg(F.max(F.struct(*order, *RAW_COLUMNS)).alias("best"), F.array_sort(loads).alias("loads"))
    )
    # Of a load's counts the last in order wins: the incoming one, else the greater.
    counts = F.aggregate(
        "loads", F.create_map().cast("map<bigint,bigint>"),
        lambda done, e: F.map_concat(F.map_filter(done, lambda k, _: k != e["key"]), F.create_map(e["key"], e["value"])),
    )
    return once.unionByName(best.select(*[F.col(f"best.{c}").alias(c) for c in RAW_COLUMNS], counts.alias("rows_by_load")))


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY_PARTITION, F.to_date("recitation_timestamp"))


def merge_latest_versions(spark: SparkSession, path: str, updates: DataFrame) -> DataFrame:
    """Upsert raw rows into the table of latest versions keyed on ``id``.

    Stored rows and new rows compete under the same ordering (latest
    ``updated_at``, then landing time, then load); ``versions`` is the number of
    rows each id has had.  ``updates`` must hold whole loads.  Only the days touched by the incoming ids are
    read and rewritten; the merged rows are staged first because the merge
    reads the folders it replaces.  Returns the whole stored table.
    """
    incoming = _latest_with_loads(updates.where(F.col("id").isNotNull()).select(*RAW_COLUMNS))
    stored = _stored(spark, path)
    if stored is None:
        first = _with_day(incoming)
        first.hint("rebalance", DAY_PARTITION).write.partitionBy(DAY_PARTITION).parquet(path)
        return read_latest(spark, path)

    incoming = stage(_with_day(incoming))
    current_days = stored.select("id", DAY_PARTITION).join(
        incoming.select("id").distinct(), "id", "left_semi"
    )
    affected = {
        r[0] for r in current_days.select(DAY_PARTITION).union(incoming.select(DAY_PARTITION)).distinct().collect()
    }
    dated = sorted(d for d in affected if d is not None)
    in_scope = F.col(DAY_PARTITION).isin(dated) if dated else F.lit(False)
    if None in affected:
        in_scope = in_scope | F.col(DAY_PARTITION).isNull()
    touched = stored.where(in_scope).select(*_MERGED_SCHEMA.fieldNames())
    merged = stage(_with_day(_merged(touched, incoming)))
    replace_days(spark, merged, path, _STORED_SCHEMA, dated)
    if None in affected and merged.where(F.col(DAY_PARTITION).isNull()).isEmpty():
        spark.createDataFrame([], _MERGED_SCHEMA).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{_NULL_DAY_FOLDER}")
    log.info("merged latest versions into %s (%d days rewritten)", path, len(affected))
    return read_latest(spark, path)
