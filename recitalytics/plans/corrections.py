"""Taking data back out: a bad load, or everything about given users."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recitalytics.operators.cleanse import cleanse, has_id_and_time
from recitalytics.operators.rollups import daily_rollup, lifetime_summary
from recitalytics.plans.builds import Warehouse, read_daily
from recitalytics.plans.journal import Change, carry_out
from recitalytics.plans.refresh import on_days, stage
from recitalytics.schemas import CLEANSED_SPEC, DAILY_SPEC, DAY_PARTITION, LIFETIME_SPEC, RAW_LOG, columns_schema
from recitalytics.sources.tables import read_table

UNDO_REPORT = columns_schema(
    "event_date date, removed_sessions bigint, sessions_left bigint, daily_rows_before bigint, daily_rows_after bigint"
)


def undo_load(spark: SparkSession, log_path: str, warehouse: Warehouse, load_no: int, now) -> DataFrame:
    """Take one load out of the stored log and repair the tables built from the whole log.

    ``log_path`` is the log partitioned by load.  Only days on which the load had
    sessions are built again, without audits, and the lifetime table from
    the daily one.  Copies of a removed session in other loads stay.  Returns one
    row for each such day: sessions removed and left, and daily rows before and
    after.  A load that isn't there changes nothing.  A run after a stop finishes the change.
    """

    def per_day(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(DAY_PARTITION).agg(F.count(F.lit(1)).alias(name))

    def plan() -> tuple[list[Change], DataFrame]:
        stored_log = read_table(spark, log_path, RAW_LOG)
        bad = stored_log.where(F.col("load_id") == load_no)
        nothing = spark.createDataFrame([], UNDO_REPORT)
        if bad.isEmpty():
            return [], nothing
        empty_load = Change(log_path, spark.createDataFrame([], RAW_LOG), "load_id", (load_no,))
        removed = per_day(
            bad.where(has_id_and_time()).select(F.to_date("recitation_timestamp").alias(DAY_PARTITION)), "removed_sessions"
        )
        days = tuple(sorted(r[0] for r in removed.select(DAY_PARTITION).collect()))
        if not days:
            return [empty_load], nothing
        others = stored_log.where((F.col("load_id") != load_no) & on_days(set(days)))
        cleansed = stage(cleanse(others, with_day=True))
        daily = stage(daily_rollup(cleansed, now))
        before = read_daily(spark, warehouse)
        touched = F.col(DAY_PARTITION).isin(list(days))
        report = (
            removed.join(per_day(cleansed, "sessions_left"), DAY_PARTITION, "left")
            .join(per_day(before.where(touched), "daily_rows_before"), DAY_PARTITION, "left")
            .join(per_day(daily, "daily_rows_after"), DAY_PARTITION, "left")
            .fillna(0)
        )
        return [
            empty_load,
            Change(warehouse.path(CLEANSED_SPEC), cleansed, DAY_PARTITION, days),
            Change(warehouse.path(DAILY_SPEC), daily, DAY_PARTITION, days),
            Change(warehouse.path(LIFETIME_SPEC), lifetime_summary(before.where(~touched).unionByName(daily), now)),
        ], report.select(*UNDO_REPORT.fieldNames())

    return carry_out(spark, warehouse.journal, f"undo load {load_no}", plan)


@dataclass(frozen=True)
class StoredTable:
    """A stored table with a ``user_id`` column: its folder, columns and partition column, if any."""

    path: str
    schema: StructType
    partition: str | None = None


ERASURE_REPORT = "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint"


def erase_users(spark: SparkSession, tables: dict[str, StoredTable], user_ids: set[str], journal: str) -> DataFrame:
    """Erase the rows of given users from stored tables; returns the row counts of each table.

    A row is theirs if its ``user_id`` equals one of the ids, ignoring case.  Only
    partitions that hold such rows are written again, so the files
    with them are gone afterwards.  A run with the same ids after a stop finishes
    the erasure.  The journal keeps counts and a digest of the ids, not the ids.
    """
    wanted = sorted({u.lower() for u in user_ids})
    theirs = F.coalesce(F.lower("user_id").isin(wanted), F.lit(False))

    def in_partitions(column: str, values: tuple) -> Column:
        known = F.col(column).isin([v for v in values if v is not None])
        return F.when(F.col(column).isNull(), F.lit(None in values)).otherwise(known)

    def plan() -> tuple[list[Change], DataFrame]:
        changes, counts = [], []
        for name, table in tables.items():
            rows = read_table(spark, table.path, table.schema)
            partition = F.col(table.partition) if table.partition else F.lit(None)
            found = rows.groupBy(partition.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.count_if(theirs).alias("gone")).collect()
            before, gone = sum(r.n for r in found), sum(r.gone for r in found)
            counts.append((name, before, gone, before - gone))
            if gone and table.partition:
                held = tuple(r.part for r in found if r.gone)
                changes.append(Change(table.path, rows.where(in_partitions(table.partition, held) & ~theirs), table.partition, held, gathered=True))
            elif gone:
                changes.append(Change(table.path, rows.where(~theirs)))
        return changes, spark.createDataFrame(counts, ERASURE_REPORT)

    request = hashlib.sha256("\n".join(wanted).encode()).hexdigest()[:16]
    return carry_out(spark, journal, f"erase users {request}", plan)
