"""Session exports of older and newer app builds, mapped to the raw log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recitalytics.functions import timestamp_literal
from recitalytics.schemas import RAW_LOG_LANDED


def exports_as_raw(
    export: DataFrame,
    extracted_at: dt.datetime | str | Column | None = None,
    load_id: int | Column | None = None,
) -> DataFrame:
    """Export rows in the raw log's shape, plus ``device_type`` and ``app_version``.

    The id is the export's ``recitation_id``; repetitions become plain
    decimal text as the app would push them; seconds become fractional
    minutes; there are no notes.  Columns absent from an export version
    are NULL.  Without ``extracted_at``/``load_id`` those columns are NULL
    for the caller to stamp.
    """
    def optional(name: str, type_name: str) -> Column:
        return F.col(name) if name in export.columns else F.lit(None).cast(type_name)

    stamp = timestamp_literal(extracted_at) if extracted_at is not None else F.lit(None).cast("timestamp_ntz")
    if load_id is None:
        load = F.lit(None).cast("bigint")
    else:
        load = (load_id if isinstance(load_id, Column) else F.lit(int(load_id))).cast("bigint")
    return export.select(
        F.col("recitation_id").alias("id"),
        F.col("user_id"),
        F.col("mantra_name"),
        F.col("repetitions").cast("string").alias("count"),
        (F.col("duration_seconds") / F.lit(60)).cast("double").alias("duration_minutes"),
        F.col("event_timestamp").alias("recitation_timestamp"),
        F.lit(None).cast("string").alias("notes"),
        F.col("created_at"),
        F.col("updated_at"),
        stamp.alias("extracted_at"),
        load.alias("load_id"),
        optional("device_type", "string").alias("device_type"),
        optional("app_version", "string").alias("app_version"),
    ).select(*RAW_LOG_LANDED.fieldNames())


def device_family(device_type: Column) -> Column:
    """Device family: lower case with surrounding white space removed; NULL stays NULL."""
    return F.lower(F.regexp_replace(device_type, r"^\s+|\s+$", ""))


def device_version_usage(export_v2: DataFrame) -> DataFrame:
    """Sessions, users and minutes per device family and app version."""
    return export_v2.groupBy(
        device_family(F.col("device_type")).alias("device"), F.col("app_version")
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        (F.sum("duration_seconds") / F.lit(60.0)).alias("total_minutes"),
    )
