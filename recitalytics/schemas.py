"""Declared schemas of every table the package reads or writes.

Reading with a declared schema keeps types stable whatever the files hold
and lets the Parquet reader skip schema inference.  Timestamps are zoneless
(``timestamp_ntz``) everywhere: the app records wall-clock times and no
computation here should depend on the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "date": DateType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
}


def columns_schema(columns: str) -> StructType:
    """Build a nullable schema from ``"name type, name type, ..."``."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

RAW_LOG = columns_schema(
    "id string, user_id string, mantra_name string, count string, "
    "duration_minutes double, recitation_timestamp timestamp_ntz, notes string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, "
    "extracted_at timestamp_ntz, load_id bigint"
)

# Landed export rows carry two more columns than the app's own pushes.
RAW_LOG_LANDED = columns_schema(
    "id string, user_id string, mantra_name string, count string, "
    "duration_minutes double, recitation_timestamp timestamp_ntz, notes string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, "
    "extracted_at timestamp_ntz, load_id bigint, device_type string, app_version string"
)

EXPORT_V1 = columns_schema(
    "recitation_id string, user_id string, mantra_name string, repetitions bigint, "
    "duration_seconds bigint, event_timestamp timestamp_ntz, "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)

EXPORT_V2 = columns_schema(
    "recitation_id string, user_id string, mantra_name string, repetitions bigint, "
    "duration_seconds bigint, event_timestamp timestamp_ntz, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, "
    "device_type string, app_version string"
)

# The documented export schema: every column an export file must carry.
EXPORT_REQUIRED_COLUMNS = (
    "recitation_id", "user_id", "mantra_name", "repetitions", "duration_seconds",
    "event_timestamp", "created_at", "updated_at", "device_type", "app_version",
)

RUN_REQUESTS = columns_schema(
    "run_id bigint, requested_at timestamp_ntz, kind string, start_ds date, end_ds date"
)

CLEANSED = columns_schema(
    "id string, user_id string, mantra_name string, count bigint, "
    "duration_minutes bigint, recitation_timestamp timestamp_ntz, notes string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)

DAILY = columns_schema(
    "user_id string, mantra_name string, event_date date, recitation_count bigint, "
    "total_count bigint, total_duration_minutes bigint, avg_duration_minutes double, "
    "first_recitation_timestamp timestamp_ntz, last_recitation_timestamp timestamp_ntz, "
    "processed_at timestamp_ntz"
)

# Daily rows as one run left them, and how long they stood.
DAILY_HISTORY = columns_schema(
    "run_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "user_id string, mantra_name string, event_date date, recitation_count bigint, "
    "total_count bigint, total_duration_minutes bigint, avg_duration_minutes double, "
    "first_recitation_timestamp timestamp_ntz, last_recitation_timestamp timestamp_ntz"
)

LIFETIME = columns_schema(
    "user_id string, mantra_name string, days_active bigint, total_sessions bigint, "
    "total_recitations bigint, total_count bigint, total_duration_minutes bigint, "
    "avg_session_duration double, first_activity_date date, last_activity_date date, "
    "days_span bigint, processed_at timestamp_ntz"
)

CHECK_REPORT = columns_schema(
    "table_name string, check_name string, column_name string, violations bigint, status string"
)

# One small summary of the active users for each day with activity.
USER_SKETCHES = StructType([StructField("users", BinaryType()), StructField("event_date", DateType())])

# Physical partition column of the day-partitioned stored tables.
DAY_PARTITION = "event_date"


@dataclass(frozen=True)
class TableSpec:
    """A stored table: where it lives, its columns, those that identify a row (``grain``) and its audits."""

    layer: str
    name: str
    schema: StructType
    grain: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def path(self, root: str) -> str:
        return f"{root.rstrip('/')}/{self.layer}/{self.name}"


CLEANSED_SPEC = TableSpec(
    layer="cleansed",
    name="recitations",
    schema=CLEANSED,
    grain=("id", "recitation_timestamp"),
    not_null=("id", "user_id", "mantra_name", "recitation_timestamp"),
    unique=("id",),
)

DAILY_SPEC = TableSpec(
    layer="marts",
    name="daily_recitations",
    schema=DAILY,
    grain=("user_id", "mantra_name", "event_date"),
    not_null=("user_id", "mantra_name", "event_date"),
)

LIFETIME_SPEC = TableSpec(
    layer="marts",
    name="lifetime_recitations",
    schema=LIFETIME,
    grain=("user_id", "mantra_name"),
    not_null=("user_id", "mantra_name"),
)
