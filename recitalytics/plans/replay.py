"""Replay of the requested refresh runs against the log as it was landed at each request.

Running every request as its own build would scan the log once per
request.  Instead the replay works in three steps:

1. The log is reduced to what decides a request: for every day, when its
   first row landed and from when on its audit fails, and the requests whose
   window holds an id on two days.  Requests only see rows landed by their
   request time.  These facts follow the number of days and requests, not the log.
2. The requests are then applied one at a time, in order, to that small
   table of facts: a range rebuild replaces its days (or fails as a whole),
   a backfill builds the days that are missing at that moment, a full run
   rebuilds the lifetime summary.  This yields, for every day, the request
   that last wrote it.
3. One more distributed pass builds each day's rows from the log as the
   winning request saw it, and writes the tables once.

The decisions are stored before the tables are written, under a digest of the
requests, so a restart reuses them and rewrites the same tables, while other
requests are decided anew.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recitalytics.operators import quality
from recitalytics.operators.cleanse import cleansed_with_landing
from recitalytics.operators.rollups import lifetime_summary
from recitalytics.plans.builds import Warehouse, read_daily
from recitalytics.plans.refresh import days_between, stage
from recitalytics.schemas import CLEANSED_SPEC, DAILY_SPEC, DAY_PARTITION, LIFETIME_SPEC, RUN_REQUESTS
from recitalytics.sources.tables import path_exists

log = logging.getLogger(__name__)

REPLAY_LOG = "run_id bigint, requested_at timestamp_ntz, kind string, status string, days_written int"
WINNERS = "event_date date, run_id bigint, requested_at timestamp_ntz"


def _request_days(requests: DataFrame) -> DataFrame:
    """Every (request, day) of a valid range or backfill window."""
    valid = requests.where(
        F.col("kind").isin("range", "backfill")
        & F.col("start_ds").isNotNull()
        & F.col("end_ds").isNotNull()
        & (F.col("start_ds") <= F.col("end_ds"))
    )
    return valid.select(
        "run_id", "requested_at", F.explode(F.sequence("start_ds", "end_ds")).alias(DAY_PARTITION)
    )


def day_facts(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """When each day first had rows and first failed its audit, and the ids that span several days.

    ``rows`` holds cleansed rows with ``event_date`` and ``extracted_at``.  The log
    is reduced before any request is looked at: to one row per day, and to the
    landings of ids that occur more than once.
    """
    bad_row = quality.any_null(CLEANSED_SPEC.not_null)
    landings = rows.groupBy(DAY_PARTITION).agg(
        F.min("extracted_at").alias("first_at"), F.min(F.when(bad_row, F.col("extracted_at"))).alias("null_at")
    )
    ids = rows.select("id", DAY_PARTITION, "extracted_at")
    repeated = ids.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    copies = stage(ids.join(repeated, "id", "left_semi"))
    order = Window.partitionBy("id", DAY_PARTITION).orderBy("extracted_at")
    again = copies.withColumn("n", F.row_number().over(order)).where("n = 2")
    again = again.groupBy(DAY_PARTITION).agg(F.min("extracted_at").alias("again_at"))
    per_day = landings.join(again, DAY_PARTITION, "left").select(
        DAY_PARTITION, "first_at", F.least("null_at", "again_at").alias("fails_from")
    )
    per_id_day = copies.groupBy("id", DAY_PARTITION).agg(F.min("extracted_at").alias("first_at"))
    several = per_id_day.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    return per_day, per_id_day.join(several, "id", "left_semi")


def requests_with_ids_on_two_days(spanning: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests whose window, as landed then, holds an id on more than one day."""
    seen = spanning.join(_request_days(requests), DAY_PARTITION).where(F.col("first_at") <= F.col("requested_at"))
    return seen.groupBy("run_id", "id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("run_id").distinct()


def decide(requests: list, per_day: dict, on_two_days: set) -> tuple[list, dict, dict | None, list]:
    """Apply the requests in order to the measured facts.

    Returns the replay log, the winning request per day, the winners as
    they stood at the last full run (for the lifetime summary), if any, and every
    day written with its request, in order.
    """
    stored: dict[dt.date, tuple] = {}
    writes: list[tuple] = []
    at_last_full = None
    log_rows = []
    for r in sorted(requests, key=lambda r: (r["requested_at"], r["run_id"])):
        kind, start, end = r["kind"], r["start_ds"], r["end_ds"]
        key = (r["run_id"], r["requested_at"], kind)
        if kind == "full":
            at_last_full = (dict(stored), r["requested_at"])
            log_rows.append((*key, "applied", 0))
            continue
        if kind not in ("range", "backfill") or start is None or end is None or start > end:
            log_rows.append((*key, "invalid", 0))
            continue
        days = days_between(start, end)
        landed, failing = set(), set()
        for d in days:
            first_at, fails_from = per_day.get(d, (None, None))
            if first_at is not None and first_at <= r["requested_at"]:
                landed.add(d)
            if fails_from is not None and fails_from <= r["requested_at"]:
                failing.add(d)
        if kind == "range":
            if failing or r["run_id"] in on_two_days:
                log_rows.append((*key, "audit_failed", 0))
                continue
            for d in days:
                if d in landed:
                    stored[d] = (r["run_id"], r["requested_at"])
                    writes.append((d, *stored[d]))
                else:
                    stored.pop(d, None)
            log_rows.append((*key, "applied", len(days)))
        else:
            missing = [d for d in days if d in landed and d not in stored]
            if failing.intersection(missing):
                log_rows.append((*key, "audit_failed", 0))
                continue
            for d in missing:
                stored[d] = (r["run_id"], r["requested_at"])
                writes.append((d, *stored[d]))
            log_rows.append((*key, "applied", len(missing)))
    return log_rows, stored, at_last_full, writes


def decide_requests(cleansed: DataFrame, requests: DataFrame, request_rows: list[dict]) -> tuple[list, dict, dict | None, list]:
    """Measure the log and apply the requests to it; returns what ``decide`` does."""
    facts, spanning = day_facts(cleansed)
    per_day = {r[DAY_PARTITION]: (r["first_at"], r["fails_from"]) for r in facts.collect()}
    on_two_days = {r["run_id"] for r in requests_with_ids_on_two_days(spanning, requests).collect()}
    return decide(request_rows, per_day, on_two_days)


def _materialise(spark: SparkSession, rows: DataFrame, winners: dict) -> tuple[DataFrame, DataFrame]:
    """Cleansed and daily rows of every day as its winning request saw them."""
    table = spark.createDataFrame(
        [(d, run_id, at) for d, (run_id, at) in sorted(winners.items())], WINNERS
    )
    seen = rows.join(table, DAY_PARTITION).where(
        F.col("extracted_at") <= F.col("requested_at")
    )
    cleansed = seen.select(*CLEANSED_SPEC.columns, DAY_PARTITION)
    daily = (
        seen.groupBy("user_id", "mantra_name", F.col(DAY_PARTITION).alias("event_date"), "requested_at")
        .agg(
            F.count(F.lit(1)).alias("recitation_count"),
            F.sum("count").alias("total_count"),
            F.sum("duration_minutes").alias("total_duration_minutes"),
            F.avg("duration_minutes").alias("avg_duration_minutes"),
            F.min("recitation_timestamp").alias("first_recitation_timestamp"),
            F.max("recitation_timestamp").alias("last_recitation_timestamp"),
        )
        .withColumn("processed_at", F.col("requested_at"))
        .select(*DAILY_SPEC.columns)
    )
    return cleansed, daily


DECISIONS = "scope string, event_date date, run_id bigint, requested_at timestamp_ntz"


def _store_decisions(spark: SparkSession, path: str, winners: dict, at_last_full) -> None:
    rows = [("decided", None, None, None)]
    rows += [("final", d, run_id, at) for d, (run_id, at) in sorted(winners.items())]
    if at_last_full is not None:
        full_winners, full_at = at_last_full
        rows += [("at_full", d, run_id, at) for d, (run_id, at) in sorted(full_winners.items())]
        rows.append(("full_run", None, None, full_at))
    spark.createDataFrame(rows, DECISIONS).coalesce(1).write.mode("overwrite").parquet(path)  # one file: all or nothing


def _load_decisions(spark: SparkSession, path: str):
    """Decisions stored by an earlier, interrupted replay, or ``None``."""
    if not path_exists(spark, path):
        return None
    rows = spark.read.schema(DECISIONS).parquet(path).collect()
    if not rows:  # stopped while they were written
        return None
    winners = {r.event_date: (r.run_id, r.requested_at) for r in rows if r.scope == "final"}
    full_at = [r.requested_at for r in rows if r.scope == "full_run"]
    at_last_full = None
    if full_at:
        full_winners = {r.event_date: (r.run_id, r.requested_at) for r in rows if r.scope == "at_full"}
        at_last_full = (full_winners, full_at[0])
    return winners, at_last_full


def replay_run_requests(
    spark: SparkSession, raw: DataFrame, requests: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Replay every requested run in order from empty tables; return the final daily table.

    The outcome of every request and the resulting winner of every day are
    stored before any table is written; a replay restarted after a stop
    finds them and goes straight to writing the tables.
    """
    base = f"{warehouse.root.rstrip('/')}/replay"
    cleansed = stage(cleansed_with_landing(raw))
    request_rows = [r.asDict() for r in requests.select(*RUN_REQUESTS.fieldNames()).collect()]
    loads = [tuple(r) for r in raw.groupBy("load_id").count().collect()]
    digest = hashlib.sha256("\n".join(sorted(map(str, [*request_rows, *loads]))).encode()).hexdigest()[:16]
    decisions = f"{base}/decisions-{digest}"
    stored = _load_decisions(spark, decisions)
    if stored is None:
        log_rows, winners, at_last_full, _ = decide_requests(cleansed, requests, request_rows)
        spark.createDataFrame(log_rows, REPLAY_LOG).write.mode("overwrite").parquet(f"{base}/log")
        for row in log_rows:
            log.info("request %s (%s, %s): %s", row[0], row[2], row[1], row[3])
        _store_decisions(spark, decisions, winners, at_last_full)
    else:
        winners, at_last_full = stored
        log.info("resuming replay from stored decisions")

    final_cleansed, final_daily = _materialise(spark, cleansed, winners)
    for rows, spec in ((final_cleansed, CLEANSED_SPEC), (final_daily, DAILY_SPEC)):
        (
            rows.hint("rebalance", DAY_PARTITION)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(DAY_PARTITION)
            .parquet(warehouse.path(spec))
        )
    if at_last_full is not None:
        full_winners, full_at = at_last_full
        _, daily_then = _materialise(spark, cleansed, full_winners)
        lifetime_summary(daily_then, full_at).write.mode("overwrite").parquet(warehouse.path(LIFETIME_SPEC))
    return read_daily(spark, warehouse)
