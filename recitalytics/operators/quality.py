"""Data-quality checks: freshness, audits, profiles and table validation.

Checks read whole tables.  Each check is an aggregate that Spark runs on
the executors; only the report, a handful of rows, reaches the driver.
Several counts over one table are fused into a single aggregate so the
table is scanned once.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recitalytics.functions import hours_between, iso_timestamp_text, timestamp_literal
from recitalytics.schemas import CHECK_REPORT

log = logging.getLogger(__name__)

FRESHNESS_LIMIT_HOURS = 24


class QualityCheckFailed(Exception):
    """Raised after a check report has been produced and at least one check failed.

    ``report`` holds every result row, in check order, as plain tuples.
    """

    def __init__(self, message: str, report: list[tuple] | None = None):
        super().__init__(message)
        self.report = report or []


# ---------------------------------------------------------------- freshness


def freshness(raw: DataFrame, now: dt.datetime | str | Column, column: str = "created_at") -> DataFrame:
    """One row: ``empty``, ``fresh`` or ``stale`` from the age of the newest ``column`` value.

    Exactly ``FRESHNESS_LIMIT_HOURS`` hours is stale and a newest value after
    ``now`` (negative age) is fresh.  When every value is NULL the age is
    unknown and the table is reported stale.
    """
    stats = raw.agg(
        F.count(F.lit(1)).alias("record_count"), F.max(column).alias("latest")
    )
    hours = hours_between(timestamp_literal(now), F.col("latest"))
    empty = F.col("record_count") == 0
    return stats.select(
        F.when(empty, F.lit("empty"))
        .when(F.col("latest").isNull(), F.lit("stale"))
        .when(hours < FRESHNESS_LIMIT_HOURS, F.lit("fresh"))
        .otherwise(F.lit("stale"))
        .alias("status"),
        F.when(empty, F.lit(None)).otherwise(iso_timestamp_text(F.col("latest"))).alias(
            "latest_record_time"
        ),
        F.when(empty, F.lit(None).cast("double")).otherwise(hours).alias("hours_since_last"),
        F.col("record_count").cast("bigint").alias("record_count"),
    )


# ------------------------------------------------------------------- audits


def any_null(columns: tuple[str, ...] | list[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def audit_not_null_rows(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Rows with NULL in any of ``columns``; no rows means the audit passes."""
    return df.where(any_null(columns))


def audit_repeated_values(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Values of ``column`` held by more than one row, with how often (NULL ignored)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def audit_grain(df: DataFrame, grain: tuple[str, ...] | list[str], count_name: str = "occurrences") -> DataFrame:
    """Repeats of a composite key; NULL compares equal to NULL, as in grouping."""
    return (
        df.groupBy(*grain)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def audit_counts(
    df: DataFrame, not_null: tuple[str, ...], unique: tuple[str, ...] = ()
) -> DataFrame:
    """One row: rows, NULL count per ``not_null`` column and repeated keys per ``unique`` column.

    With a unique column the table is grouped by it once (partial
    aggregation, then one shuffle of the key) and every other count rides
    along in the same aggregate, so the table is read once.
    """
    null_flags = {f"null_{c}": F.count_if(F.col(c).isNull()) for c in not_null}
    if not unique:
        return df.agg(F.count(F.lit(1)).alias("rows"), *[v.alias(k) for k, v in null_flags.items()])
    key = unique[0]
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), *[v.alias(k) for k, v in null_flags.items()]
    )
    out = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in null_flags],
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias(f"repeated_{key}"),
    )
    for extra in unique[1:]:
        repeated = audit_repeated_values(df, extra).agg(F.count(F.lit(1)).alias("r")).scalar()
        out = out.withColumn(f"repeated_{extra}", repeated)
    return out


def audit_failures(counts: dict, not_null: tuple[str, ...], unique: tuple[str, ...] = ()) -> list[str]:
    """Messages for every failed audit in a row produced by ``audit_counts``."""
    failures = [f"{counts[f'null_{c}']} NULL values in {c}" for c in not_null if counts[f"null_{c}"]]
    failures += [
        f"{counts[f'repeated_{c}']} repeated values of {c}" for c in unique if counts[f"repeated_{c}"]
    ]
    return failures


# ----------------------------------------------------------------- profiles


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count of every column in one pass: ``column_name, null_count, row_count``."""
    stats = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(df.columns)],
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"__null_{i}").cast("bigint").alias("null_count"))
        for i, c in enumerate(df.columns)
    ]
    return stats.select(F.inline(F.array(*entries)), F.col("__rows").cast("bigint").alias("row_count"))


def duplicate_key_count(df: DataFrame, key: str = "id") -> DataFrame:
    """One row: keys held by several rows, surplus rows over them, and distinct keys (NULL ignored)."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("surplus_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
    )


def value_range_counts(df: DataFrame, columns: tuple[str, ...], over: int = 1440) -> DataFrame:
    """Per column: values below zero, zeros, NULLs and values above ``over``, in one pass."""
    aggs = []
    for c in columns:
        aggs += [
            F.count_if(F.col(c) < 0).alias(f"{c}__neg"),
            F.count_if(F.col(c) == 0).alias(f"{c}__zero"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.col(c) > over).alias(f"{c}__over"),
        ]
    stats = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__neg").cast("bigint").alias("negatives"),
            F.col(f"{c}__zero").cast("bigint").alias("zeros"),
            F.col(f"{c}__null").cast("bigint").alias("nulls"),
            F.col(f"{c}__over").cast("bigint").alias("over_day"),
        )
        for c in columns
    ]
    return stats.select(F.inline(F.array(*entries)))


def required_columns_report(
    spark: SparkSession, present_by_table: dict[str, list[str]], required: tuple[str, ...]
) -> DataFrame:
    """One row per table and required column: whether the stored schema has it."""
    rows = []
    for table, present in present_by_table.items():
        for column in required:
            ok = column in present
            rows.append((table, column, ok, "pass" if ok else "fail"))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, present boolean, status string"
    )


def cleanse_drop_summary(raw: DataFrame) -> DataFrame:
    """Per event day (NULL for rows without a time): raw rows, kept rows and rows dropped by cause."""
    day = F.to_date("recitation_timestamp")
    ts_null = F.col("recitation_timestamp").isNull()
    return raw.groupBy(day.alias("event_date")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("id").isNotNull() & ~ts_null).alias("kept_rows"),
        F.count_if(F.col("id").isNull() & ~ts_null).alias("dropped_no_id"),
        F.count_if(ts_null).alias("dropped_no_timestamp"),
    )


# ------------------------------------------------------------ invariants


def lifetime_invariants(cleansed: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Law checks of a lifetime summary against the cleansed rows it came from."""
    per_row = lifetime.agg(
        F.count_if(F.col("total_sessions") != F.col("days_active")).alias("sessions_equal_days"),
        F.count_if(F.col("days_active") > F.col("days_span")).alias("days_within_span"),
        F.coalesce(F.sum("total_recitations"), F.lit(0)).alias("recitations"),
    )
    cleansed_rows = cleansed.agg(F.count(F.lit(1))).scalar()
    repeated_keys = audit_grain(lifetime, ("user_id", "mantra_name")).agg(F.count(F.lit(1))).scalar()
    checks = per_row.select(
        F.col("sessions_equal_days"),
        F.col("days_within_span"),
        F.when(F.col("recitations") != cleansed_rows, 1).otherwise(0).alias("recitations_match"),
        repeated_keys.alias("keys_unique"),
    )
    names = ["sessions_equal_days", "days_within_span", "recitations_match", "keys_unique"]
    return checks.select(
        F.inline(F.array(*[
            F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("violations"))
            for n in names
        ]))
    ).withColumn("status", F.when(F.col("violations") > 0, "fail").otherwise("pass"))


# -------------------------------------------------------------- validation


def _status(violations: Column) -> Column:
    return F.when(violations > 0, F.lit("fail")).otherwise(F.lit("pass"))


def _report_rows(stats: DataFrame, entries: list[tuple[str, str, str | None, Column]]) -> DataFrame:
    structs = [
        F.struct(
            F.lit(seq).alias("seq"),
            F.lit(table).alias("table_name"),
            F.lit(check).alias("check_name"),
            F.lit(column).cast("string").alias("column_name"),
            violations.cast("bigint").alias("violations"),
        )
        for seq, (table, check, column, violations) in enumerate(entries)
    ]
    return stats.select(F.inline(F.array(*structs)))


CLEANSED_REQUIRED = ("id",)
CLEANSED_NOT_NULL = ("id", "user_id", "mantra_name", "recitation_timestamp")
DAILY_REQUIRED = ("user_id", "mantra_name", "event_date", "recitation_count")


def cleansed_checks(df: DataFrame, table_name: str = "recitations") -> DataFrame:
    """Checks of the cleansed table in order: non-empty, id present, NULL counts, repeated ids."""
    has_id = "id" in df.columns
    not_null = tuple(c for c in CLEANSED_NOT_NULL if c in df.columns)
    stats = audit_counts(df, not_null, ("id",) if has_id else ())
    entries = [
        (table_name, "non_empty", None, F.when(F.col("rows") == 0, 1).otherwise(0)),
        (table_name, "required_column", "id", F.lit(0 if has_id else 1)),
    ]
    entries += [(table_name, "null_count", c, F.col(f"null_{c}")) for c in not_null]
    if has_id:
        entries.append((table_name, "duplicate_keys", "id", F.col("repeated_id")))
    return _report_rows(stats, entries)


def daily_checks(df: DataFrame, table_name: str = "daily_recitations") -> DataFrame:
    """Checks of the daily table: an ``empty`` row when it has no rows, else columns and signs."""
    has_count = "recitation_count" in df.columns
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_if(F.col("recitation_count") < 0) if has_count else F.lit(0)).alias("negatives"),
    )
    entries = [
        (table_name, "required_column", c, F.lit(0 if c in df.columns else 1))
        for c in DAILY_REQUIRED
    ]
    if has_count:
        entries.append((table_name, "non_negative", "recitation_count", F.col("negatives")))
    full = _report_rows(stats, entries).withColumn("status", _status(F.col("violations")))
    empty = stats.select(
        F.lit(-1).alias("seq"),
        F.lit(table_name).alias("table_name"),
        F.lit("non_empty").alias("check_name"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit(0).cast("bigint").alias("violations"),
        F.lit("empty").alias("status"),
    )
    is_empty = stats.select((F.col("rows") == 0).alias("e")).scalar()
    return full.where(~is_empty).unionByName(empty.where(is_empty))


def validation_report(cleansed: DataFrame, daily: DataFrame) -> DataFrame:
    """Every check of the cleansed table, then of the daily table, as report rows in order."""
    first = cleansed_checks(cleansed).withColumn("status", _status(F.col("violations")))
    second = daily_checks(daily).withColumn("seq", F.col("seq") + 1000)
    return (
        first.unionByName(second)
        .orderBy("seq")
        .select(*CHECK_REPORT.fieldNames())
    )


def enforce(spark: SparkSession, report: DataFrame, raise_on_failure: bool = True) -> DataFrame:
    """Materialise a report, log every row, and raise if any check failed.

    The report is a few rows, so it is collected; the returned frame holds
    those rows so later steps do not recompute the checks.
    """
    rows = [tuple(r) for r in report.collect()]
    for r in rows:
        log.info("check %s.%s(%s): %s violations, %s", r[0], r[1], r[2], r[3], r[4])
    failed = [r for r in rows if r[4] == "fail"]
    if failed and raise_on_failure:
        first = failed[0]
        raise QualityCheckFailed(
            f"check {first[1]} on {first[0]}.{first[2]} failed with {first[3]} violations", rows
        )
    return spark.createDataFrame(rows, CHECK_REPORT)
