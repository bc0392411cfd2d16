"""The three tables from a log with re-sent, edited and unusable rows.

Every session counts once, in its latest usable version, and unusable rows go to
the quarantine.  ``build_marts`` builds everything; ``update_marts`` brings stored
tables up to date after new loads and touches only what these changed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recitalytics.functions import timestamp_literal
from recitalytics.operators.cleanse import cleanse
from recitalytics.operators.history import repeated_ids, with_id_among
from recitalytics.operators.rollups import daily_rollup, lifetime_summary
from recitalytics.plans.builds import Warehouse, read_cleansed, read_daily, stage_and_audit
from recitalytics.plans.journal import Change, carry_out
from recitalytics.plans.quarantine import quarantine_and_pass
from recitalytics.plans.refresh import lie_together, stage
from recitalytics.schemas import CLEANSED_SPEC, DAILY_SPEC, DAY_PARTITION, LIFETIME_SPEC
from recitalytics.sources.tables import COMPRESSION, read_table

log = logging.getLogger(__name__)

_DAILY_FACTS = [c for c in DAILY_SPEC.columns if c != "processed_at"]


def replace_all_tables(spark: SparkSession, rows: DataFrame, warehouse: Warehouse, now, audited: bool = True) -> None:
    """Build the cleansed, daily and lifetime tables from raw rows, replacing all stored rows.

    All three pass their audits before any is written.  ``audited=False`` leaves the audits
    out, and each table is built from the one stored before it.
    """

    def store(table: DataFrame, spec, gathered: bool = False) -> None:
        (
            (table if gathered else table.hint("rebalance", DAY_PARTITION))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("compression", COMPRESSION)
            .partitionBy(DAY_PARTITION)
            .parquet(warehouse.path(spec))
        )

    cleansed = cleanse(rows, with_day=True)
    if audited:
        cleansed, _ = stage_and_audit(cleansed, CLEANSED_SPEC)
        daily, _ = stage_and_audit(daily_rollup(cleansed, now), DAILY_SPEC)
        lifetime, _ = stage_and_audit(lifetime_summary(daily, now), LIFETIME_SPEC)
        store(cleansed, CLEANSED_SPEC, lie_together(cleansed, DAY_PARTITION))
        store(daily, DAILY_SPEC)
    else:
        store(cleansed, CLEANSED_SPEC, lie_together(cleansed, DAY_PARTITION))
        store(daily_rollup(read_cleansed(spark, warehouse), now), DAILY_SPEC)
        lifetime = lifetime_summary(read_daily(spark, warehouse), now)
    lifetime.write.mode("overwrite").option("compression", COMPRESSION).parquet(warehouse.path(LIFETIME_SPEC))


def build_marts(spark: SparkSession, raw: DataFrame, warehouse: Warehouse, now) -> DataFrame:
    """Quarantine unusable rows of the whole log, build all three tables from the rest and return the daily one.

    The result depends neither on the order of the log's rows nor on how often a version was sent.
    """
    replace_all_tables(spark, quarantine_and_pass(spark, raw, warehouse.quarantine), warehouse, now)
    return read_daily(spark, warehouse)


def read_lifetime(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return read_table(spark, warehouse.path(LIFETIME_SPEC), LIFETIME_SPEC.schema)


def _days_of_new_rows(raw: DataFrame, after_load: int, repeated: DataFrame) -> set:
    """Days of every version of the sessions in new loads, and of new rows without an id.

    An edit may take a session from one day to another, and a second copy of an
    id sends the first one to the quarantine, so old versions count too: those of the
    ``repeated`` ids that the new loads sent.  At most one value for each day.
    """
    new = F.col("load_id") > after_load
    day = F.to_date("recitation_timestamp")
    older = raw.where(~new).select("id", "recitation_timestamp")
    versions = with_id_among(older, repeated.where(F.col("last_load") > after_load))
    return {r[0] for r in raw.where(new).select(day).union(versions.select(day)).distinct().collect()}


def update_marts(spark: SparkSession, raw: DataFrame, warehouse: Warehouse, after_load: int, now) -> DataFrame:
    """Bring the stored tables up to date with the loads after ``after_load``; returns the lifetime table.

    Only days on which a session of the new loads has a version are built
    again.  Of the lifetime table, only the users and mantras are renewed whose daily
    rows were added, removed or changed; all other rows, also unchanged daily
    ones, keep their ``processed_at``.  The result equals a full build from the whole log.
    All tables pass their audits before any is changed, and a run after a stop
    ends in the same tables.
    """

    def plan() -> tuple[list[Change], DataFrame]:
        repeated = stage(repeated_ids(raw))
        days = _days_of_new_rows(raw, after_load, repeated)
        changed_days = spark.createDataFrame([(d,) for d in days if d is not None], "event_date date")
        if not days:
            return [], changed_days
        usable = quarantine_and_pass(spark, raw, warehouse.quarantine, days, repeated)
        cleansed, _ = stage_and_audit(cleanse(usable, with_day=True), CLEANSED_SPEC)
        built, _ = stage_and_audit(daily_rollup(cleansed, now), DAILY_SPEC)

        dated = tuple(sorted(d for d in days if d is not None))
        stored = read_daily(spark, warehouse)
        before = stored.where(F.col("event_date").isin(list(dated)))
        both = before.withColumn("change", F.lit(-1)).unionByName(built.withColumn("change", F.lit(1)))
        compared = stage(
            both.groupBy(*_DAILY_FACTS).agg(
                F.sum("change").alias("change"), F.min(F.when(F.col("change") < 0, F.col("processed_at"))).alias("since")
            )
        )
        daily = compared.where("change >= 0").select(
            *_DAILY_FACTS, F.coalesce("since", timestamp_literal(now)).alias("processed_at")
        )
        renewed = compared.where("change != 0").select("user_id", "mantra_name").distinct()
        history = stored.where(~F.col("event_date").isin(list(dated))).unionByName(daily)
        keys = ["user_id", "mantra_name"]
        lifetime, _ = stage_and_audit(
            read_lifetime(spark, warehouse).join(renewed, keys, "left_anti").select(*LIFETIME_SPEC.columns)
            .unionByName(lifetime_summary(history.join(renewed, keys, "left_semi"), now)),
            LIFETIME_SPEC,
        )
        log.info("loads after %s touch %d days", after_load, len(days))
        return [
            Change(warehouse.path(CLEANSED_SPEC), cleansed, DAY_PARTITION, dated),
            Change(warehouse.path(DAILY_SPEC), daily, DAY_PARTITION, dated),
            Change(warehouse.path(LIFETIME_SPEC), lifetime),
        ], changed_days

    carry_out(spark, warehouse.journal, f"loads after {after_load} at {now}", plan)
    return read_lifetime(spark, warehouse)
