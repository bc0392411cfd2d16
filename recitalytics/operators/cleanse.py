"""Cleansing: raw app sessions to typed session rows.

A cleansed row is a raw row that has an id and an event time, with its
repetition count and minutes turned into whole numbers (halves away from
zero).  Nothing else changes: no trimming, case folding or deduplication.
Rows with a missing user or mantra, or repeated ids, survive cleansing and
are caught by the audits instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recitalytics.functions import day_of, to_date_value, whole_number, whole_number_from_text
from recitalytics.schemas import CLEANSED, DAY_PARTITION

CLEANSED_COLUMNS = [f.name for f in CLEANSED.fields]


def cleansed_columns(raw: DataFrame) -> list[Column]:
    """The nine cleansed columns as expressions over raw columns."""
    return [
        F.col("id").cast("string").alias("id"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("mantra_name").cast("string").alias("mantra_name"),
        whole_number_from_text(F.col("count").cast("string")).alias("count"),
        whole_number(F.col("duration_minutes")).alias("duration_minutes"),
        F.col("recitation_timestamp").cast("timestamp_ntz").alias("recitation_timestamp"),
        F.col("notes").cast("string").alias("notes"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
    ]


def has_id_and_time() -> Column:
    """Rows without an id or an event time never reach the cleansed table."""
    return F.col("id").isNotNull() & F.col("recitation_timestamp").isNotNull()


def every_count_is_a_number() -> Column:
    """True for every row; fails the job on count text that is not a number.

    The row number makes the filter one that Spark neither drops nor moves
    later filters across, so rows that those would remove are checked too.
    """
    number = F.coalesce(whole_number_from_text(F.col("count").cast("string")), F.lit(0))
    return F.greatest(number, F.monotonically_increasing_id()) >= 0


def window_predicate(
    start: dt.date | str, end: dt.date | str, end_bound: str = "day"
) -> Column:
    """Rows of the inclusive date window ``[start, end]`` by event time.

    ``end_bound="day"`` keeps every row on a day of the window (the daily
    table's reading).  ``end_bound="midnight"`` compares the timestamp with
    midnight of both dates, both included, so the window ends at 00:00 of
    ``end`` and a one-day window keeps only rows exactly at midnight.  Both
    forms are plain range comparisons on the timestamp, so they reach the
    Parquet scan as pushed filters.
    """
    ts = F.col("recitation_timestamp")
    lower = to_date_value(start).cast("timestamp_ntz")
    if end_bound == "day":
        upper = F.date_add(to_date_value(end), 1).cast("timestamp_ntz")
        return (ts >= lower) & (ts < upper)
    if end_bound == "midnight":
        return (ts >= lower) & (ts <= to_date_value(end).cast("timestamp_ntz"))
    raise ValueError(f"end_bound must be 'day' or 'midnight', not {end_bound!r}")


def cleanse(
    raw: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    end_bound: str = "day",
    with_day: bool = False,
    check_counts: bool = False,
) -> DataFrame:
    """Cast and filter raw sessions, optionally to a date window.

    With ``with_day=True`` the result carries ``event_date`` as a tenth
    column, the physical partition column of the stored table.

    Count text that is not a number fails the job where the counts are used.
    With ``check_counts=True`` it also fails a job that goes on without them,
    such as an audit of the keys.
    """
    keep = has_id_and_time()
    if start is not None or end is not None:
        if start is None or end is None:
            raise ValueError("give both ends of the window or neither")
        keep = keep & window_predicate(start, end, end_bound)
    rows = raw.where(keep)
    if check_counts:
        rows = rows.where(every_count_is_a_number())
    out = rows.select(*cleansed_columns(raw))
    if with_day:
        out = out.withColumn(DAY_PARTITION, day_of(F.col("recitation_timestamp")))
    return out


def activity_rows(raw: DataFrame) -> DataFrame:
    """Cleansed rows of every day, with ``event_date``; the input of the analytics.

    Repeated rows stay repeated and names compare exactly.
    """
    return cleanse(raw, with_day=True)


def cleansed_with_landing(raw: DataFrame) -> DataFrame:
    """Cleansed rows of every day with ``event_date`` and the row's landing time ``extracted_at``.

    Used where the log must be read as it stood at several past instants at once.
    """
    return raw.where(has_id_and_time()).select(
        *cleansed_columns(raw),
        day_of(F.col("recitation_timestamp")).alias(DAY_PARTITION),
        F.col("extracted_at").cast("timestamp_ntz").alias("extracted_at"),
    )
