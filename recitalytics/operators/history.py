"""The raw log's landing history: as-of reads, loads, lateness, versions and repeats.

The raw log is append-only and every row carries the time it landed
(``extracted_at``) and its daily load number (``load_id``); those two
columns let the log be read as it stood at any past instant or load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recitalytics.functions import hours_between, timestamp_literal
from recitalytics.operators.quantiles import lower_quantile
from recitalytics.schemas import RAW_LOG

RAW_COLUMNS = RAW_LOG.fieldNames()
CONTENT_COLUMNS = ("user_id", "mantra_name", "count", "duration_minutes", "recitation_timestamp", "notes")


def raw_as_of_time(raw: DataFrame, t: dt.datetime | str | Column) -> DataFrame:
    """The raw log as it stood at instant ``t``: rows landed at or before it, unchanged."""
    return raw.where(F.col("extracted_at") <= timestamp_literal(t))


def raw_as_of_load(raw: DataFrame, n: int | Column) -> DataFrame:
    """The raw log as it stood after load ``n``.

    On a raw log partitioned by ``load_id`` this prunes whole load folders.
    """
    bound = n if isinstance(n, Column) else F.lit(int(n))
    return raw.where(F.col("load_id") <= bound.cast("bigint"))


def load_manifest(raw: DataFrame) -> DataFrame:
    """Per load: landing times, rows, rows without id, distinct ids and event-time range."""
    return raw.groupBy("load_id").agg(
        F.min("extracted_at").alias("extracted_at_min"),
        F.max("extracted_at").alias("extracted_at_max"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("id").isNull()).alias("null_id_rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("recitation_timestamp").alias("min_recitation_timestamp"),
        F.max("recitation_timestamp").alias("max_recitation_timestamp"),
    )


def lag_micros() -> Column:
    """Arrival lag ``created_at - recitation_timestamp`` in whole microseconds."""
    seconds = (F.col("created_at") - F.col("recitation_timestamp")).cast("decimal(38,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def micros_to_hours(micros: Column) -> Column:
    return (micros.cast("decimal(38,0)") / F.lit(1_000_000)).cast("decimal(38,6)").cast("double") / F.lit(3600.0)


def ingestion_lag_by_day(raw: DataFrame) -> DataFrame:
    """Per event day: rows, late rows (over 24 h), clock-skewed rows, largest and median lag.

    The median is exact (the lower median, position ``ceil(rows / 2)``),
    computed by bucket refinement so that a busy day is never sorted in a
    single task.
    """
    rows = raw.where(
        F.col("recitation_timestamp").isNotNull() & F.col("created_at").isNotNull()
    ).select(
        F.to_date("recitation_timestamp").alias("event_date"),
        lag_micros().alias("lag_us"),
        hours_between(F.col("created_at"), F.col("recitation_timestamp")).alias("lag_h"),
    )
    summary = rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_h") > 24).alias("late_rows"),
        F.count_if(F.col("lag_h") < 0).alias("skewed_rows"),
        F.max("lag_h").alias("max_lag_hours"),
    )
    median = lower_quantile(rows, ["event_date"], "lag_us", 0.5, "median_us")
    return summary.join(median, "event_date").select(
        "event_date", "rows", "late_rows", "skewed_rows", "max_lag_hours",
        micros_to_hours(F.col("median_us")).alias("median_lag_hours"),
    )


def last_builds_per_day(requests: DataFrame) -> DataFrame:
    """Per day: the latest window build requested at or after the end of that day.

    Builds are ``range`` and ``backfill`` requests with a valid window; each
    is expanded to the days of its window, so the result is bounded by the
    size of the schedule, not of the log.
    """
    valid = requests.where(
        F.col("kind").isin("range", "backfill")
        & F.col("start_ds").isNotNull()
        & F.col("end_ds").isNotNull()
        & (F.col("start_ds") <= F.col("end_ds"))
    )
    days = valid.select(
        F.explode(F.sequence("start_ds", "end_ds")).alias("event_date"), "requested_at"
    )
    after_day = F.col("requested_at") >= F.date_add("event_date", 1).cast("timestamp_ntz")
    return days.where(after_day).groupBy("event_date").agg(F.max("requested_at").alias("last_build"))


def late_rows_after_build(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Per day: sessions that landed after the day's last scheduled build, so the daily table misses them.

    The per-day build times are bounded by the schedule, so the join to the
    sessions is a broadcast once adaptive execution has measured them.
    """
    builds = last_builds_per_day(requests)
    sessions = raw.where(
        F.col("id").isNotNull() & F.col("recitation_timestamp").isNotNull()
    ).withColumn("event_date", F.to_date("recitation_timestamp"))
    missed = sessions.join(builds, "event_date").where(F.col("extracted_at") > F.col("last_build"))
    return missed.groupBy("event_date", "last_build").agg(
        F.count(F.lit(1)).alias("missed_rows"), F.count_distinct("id").alias("missed_ids")
    )


def latest_version_per_id(raw: DataFrame) -> DataFrame:
    """One row per id: the latest edit (greatest ``updated_at``, NULL lowest; then landing time, load).

    ``versions`` counts the rows the id had.  Rows are counted on the ``id``
    column alone.  Most ids have one row, which passes straight through; only
    repeated ids compete, by a ``max`` over a struct that leads with the ordering
    columns.  It combines on the map side, so an id with many copies costs no more than others.
    """
    rows = raw.where(F.col("id").isNotNull())
    repeated = rows.groupBy("id").agg(F.count(F.lit(1)).alias("versions")).where("versions > 1")
    once = rows.join(repeated, "id", "left_anti").select(*RAW_COLUMNS, F.lit(1).cast("bigint").alias("versions"))
    order = [F.col(c).alias(f"by_{c}") for c in ("updated_at", "extracted_at", "load_id")]
    best = (
        rows.join(repeated, "id")
        .groupBy("id")
        .agg(F.max(F.struct(*order, *RAW_COLUMNS)).alias("best"), F.first("versions").alias("versions"))
    )
    return once.unionByName(best.select(*[F.col(f"best.{c}").alias(c) for c in RAW_COLUMNS], "versions"))


def latest_sessions(raw: DataFrame) -> DataFrame:
    """Each session once, in the latest of its versions that break no rule; ``notes`` are left out unread.

    Notes only decide between versions that are equal in all else.
    """
    return latest_version_per_id(raw.where(broken_rule().isNull()).withColumn("notes", F.lit(None).cast("string")))


def resend_conflicts(raw: DataFrame) -> DataFrame:
    """Ids sent more than once whose copies disagree on session content.

    Ids sent again are found from the ids alone; only their rows are compared.
    Content is compared exactly with NULL equal to NULL, which is how
    grouping treats NULL: rows are grouped by id and content, then by id.
    """
    sent_again = (
        raw.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    )
    per_content = (
        raw.join(sent_again, "id", "left_semi")
        .groupBy("id", *CONTENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return (
        per_content.groupBy("id")
        .agg(F.sum("c").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where((F.col("copies") >= 2) & (F.col("versions") >= 2))
    )


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that occur more than once, with how many copies.

    A hash of each row, counted first, leaves few rows to compare in full.
    """
    hashed = raw.select("*", F.xxhash64(*RAW_COLUMNS).alias("row_hash"))
    seen_again = hashed.groupBy("row_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("row_hash")
    return (
        hashed.join(seen_again, "row_hash", "left_semi")
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


QUARANTINE_REASONS = ("no_id", "no_timestamp", "no_user", "no_mantra", "bad_count", "repeated_id")


_MARK_WORDS = 1 << 18


def may_be_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows with ``candidate``: false only where the id surely isn't one of ``ids``.

    Every id sets one bit, chosen by its hash, in a table of at most 2**18 numbers
    that every task gets.  So most rows need not be shuffled to be
    compared with few ids, and with very many ids all rows are candidates.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(_MARK_WORDS * 64))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    own_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    marks = ids.where(F.col("id").isNotNull()).groupBy(word.alias("word")).agg(F.bit_or(own_bit).alias("marks"))
    marked = rows.withColumn("word", word).join(F.broadcast(marks), "word", "left")
    candidate = F.col("id").isNotNull() & F.coalesce(F.getbit("marks", bit) == 1, F.lit(False))
    return marked.select(*rows.columns, candidate.alias("candidate"))


def with_id_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id is one of ``ids``; only candidates are shuffled."""
    return may_be_among(rows, ids).where("candidate").drop("candidate").join(ids.select("id"), "id", "left_semi").select(*rows.columns)


def repeated_ids(raw: DataFrame, subset: DataFrame | None = None) -> DataFrame:
    """Ids held by more than one row of the log, with the last load that sent them.

    With ``subset`` other ids than those of the subset may be missing, and
    most of them are not counted.
    """
    rows = raw.select("id", "load_id").where(F.col("id").isNotNull())
    if subset is not None:
        rows = may_be_among(rows, subset.select("id")).where("candidate")
    counted = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.max("load_id").alias("last_load"))
    return counted.where("n > 1").select("id", "last_load")


def label_quarantine(raw: DataFrame, subset: DataFrame | None = None, repeated: DataFrame | None = None) -> DataFrame:
    """Every raw row (or every row of ``subset``) with ``reason``: the first rule it breaks, or NULL.

    The rules are those of ``broken_rule``, then an id held by more than one
    row of the whole log ``raw``.  Only rows that may have such an id are joined with
    the repeated ids; all others, also those without an id, stay where they are.
    ``repeated`` may be passed when the caller has the ``repeated_ids``.
    """
    if repeated is None:
        repeated = repeated_ids(raw, subset)
    rows = may_be_among((raw if subset is None else subset).select(*RAW_COLUMNS), repeated)
    known = repeated.select("id", F.lit("repeated_id").alias("again"))
    single = rows.where(~F.col("candidate")).select(*RAW_COLUMNS, broken_rule().alias("reason"))
    compared = rows.where("candidate").join(known, "id", "left")
    return single.unionByName(compared.select(*RAW_COLUMNS, F.coalesce(broken_rule(), "again").alias("reason")))


def broken_rule() -> Column:
    """The first rule that a raw row breaks by itself, or NULL.

    In order: no id, no event time, no user, no mantra, count text that is not a number.
    """
    count_text = F.regexp_replace(F.col("count"), r"^\s+|\s+$", "")
    return (
        F.when(F.col("id").isNull(), F.lit("no_id"))
        .when(F.col("recitation_timestamp").isNull(), F.lit("no_timestamp"))
        .when(F.col("user_id").isNull(), F.lit("no_user"))
        .when(F.col("mantra_name").isNull(), F.lit("no_mantra"))
        .when(F.col("count").isNotNull() & count_text.try_cast("decimal(38,18)").isNull(), F.lit("bad_count"))
    )


def quarantine_split(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(quarantined rows with reason, passing rows)``; together they are the whole log."""
    labelled = label_quarantine(raw)
    quarantined = labelled.where(F.col("reason").isNotNull())
    passing = labelled.where(F.col("reason").isNull()).select(*RAW_COLUMNS)
    return quarantined, passing


def unbuilt_days(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Event days with sessions that no valid window build requested after the day ended.

    Such days were never built by the schedule; only a backfill or a manual
    range can fill them.  The per-day build table is bounded by the
    schedule; the anti join keeps the days it lacks.
    """
    sessions = raw.where(F.col("id").isNotNull() & F.col("recitation_timestamp").isNotNull())
    per_day = sessions.groupBy(F.to_date("recitation_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min("extracted_at").alias("first_landing"),
        F.max("extracted_at").alias("last_landing"),
    )
    return per_day.join(last_builds_per_day(requests), "event_date", "left_anti")


def quarantine_by_load(raw: DataFrame) -> DataFrame:
    """Per load and quarantine reason: how many rows the quarantine holds back."""
    labelled = label_quarantine(raw).where(F.col("reason").isNotNull())
    return labelled.groupBy("load_id", "reason").agg(F.count(F.lit(1)).alias("rows"))
