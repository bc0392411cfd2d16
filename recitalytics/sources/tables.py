"""Table reads and writes on Parquet directories.

Reads use the declared schema, so the Parquet reader neither infers types
nor reads footers of every file to merge schemas, and a missing column reads
as NULL.  Writes check the frame against the table's declared columns before
touching storage, because Parquet itself would accept anything.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recitalytics import schemas
from recitalytics.functions import timestamp_literal

log = logging.getLogger(__name__)

WRITE_MODES = ("append", "overwrite")

#: Of ids and times, most of a session's bytes, this leaves far less than Parquet's default.
COMPRESSION = "zstd"


def table_path(data_dir: str, name: str) -> str:
    """Path of a source table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw session log with its declared schema."""
    return read_table(spark, table_path(data_dir, "recitation_log"), schemas.RAW_LOG)


def read_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "run_requests"), schemas.RUN_REQUESTS)


def read_export(spark: SparkSession, data_dir: str, version: int) -> DataFrame:
    schema = schemas.EXPORT_V1 if version == 1 else schemas.EXPORT_V2
    return read_table(spark, table_path(data_dir, f"recitation_export_v{version}"), schema)


def scan_filtered(
    df: DataFrame, predicate: Column | str | None = None, limit: int | None = None
) -> DataFrame:
    """Rows matching an optional predicate, then at most ``limit`` of them in no set order.

    The predicate applies before the limit and both are pushed to the scan
    where the source allows.  Only ``None`` means no limit; ``limit=0``
    returns no rows.
    """
    out = df if predicate is None else df.where(predicate)
    if limit is None:
        return out
    if limit < 0:
        raise ValueError("limit must be at least 0")
    return out.limit(int(limit))


def stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names as stored in the files, not as a declared schema would show them.

    Parquet footers are merged, so a column present in any file counts.
    Returns an empty list for a folder with no data files.
    """
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).columns
    except Exception as exc:  # an empty or missing folder has no schema to infer
        if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "PATH_NOT_FOUND" in str(exc):
            return []
        raise


def read_merged_schema(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Read files written under older and newer schemas together, without rewriting them.

    Columns are matched by name; a column missing from older files reads as
    NULL.  The newest schema is passed explicitly, which is cheaper than
    merging every footer and keeps the column order stable.
    """
    return spark.read.schema(schema).parquet(*paths)


def _check_frame(df: DataFrame, schema: StructType, extra: tuple[str, ...] = ()) -> DataFrame:
    """Select and cast ``df`` to the declared columns, failing on a missing one."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"frame lacks declared columns: {', '.join(missing)}")
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *extra
    )


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, in any storage that Spark reads."""
    files, place = _file_system(spark, path)
    return files.exists(place)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a short ASCII text to a file of its own, replacing it, in any storage that Spark reads."""
    files, place = _file_system(spark, path)
    out = files.create(place, True)
    out.writeBytes(text)
    out.close()


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text of a file written by ``write_note``; ``None`` if there is no such file."""
    if not path_exists(spark, path):
        return None
    files, place = _file_system(spark, path)
    source = files.open(place)
    try:
        return bytes(source.readAllBytes()).decode("ascii")
    finally:
        source.close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself created during this run."""
    files, place = _file_system(spark, path)
    files.delete(place, True)


def write_table(
    df: DataFrame,
    path: str,
    schema: StructType,
    mode: str = "append",
    partition_by: tuple[str, ...] = (),
    table_name: str | None = None,
    must_exist: bool = False,
) -> int:
    """Append rows to, or replace all rows of, a table; returns and logs the rows written.

    The frame must carry every declared column (extra columns are dropped
    and types are cast to the declared ones), because Parquet itself would
    accept any schema.  With ``must_exist`` the table must already have been
    created, so a mistyped path fails instead of starting a new table.  The
    count is taken with an observation during the write itself, so it costs
    no second pass over the data.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    if must_exist and not path_exists(df.sparkSession, path):
        raise ValueError(f"table {table_name or path} does not exist; create it first")
    checked = _check_frame(df, schema, partition_by)
    obs = Observation("rows_written")
    writer = checked.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = int(obs.get.get("rows", 0)) if obs.get else 0
    log.info("wrote %d rows to %s (%s)", rows, table_name or path, mode)
    return rows


def create_table(
    spark: SparkSession, path: str, schema: StructType, partition_by: tuple[str, ...] = ()
) -> None:
    """Create an empty table with a schema, leaving existing data untouched."""
    empty = spark.createDataFrame([], schema)
    if partition_by:
        empty = empty.select(*schema.fieldNames())
    empty.write.mode("append").parquet(path)


def land_raw(
    rows: DataFrame,
    path: str,
    extracted_at: dt.datetime | str,
    load_id: int,
    schema: StructType = schemas.RAW_LOG,
) -> int:
    """Append a batch of source rows to the raw log, stamped with landing time and load number.

    The raw log is partitioned by ``load_id``: each daily load is one folder,
    reads as of a load prune whole folders, and re-landing a load can replace
    exactly its folder.
    """
    stamped = rows.withColumns(
        {"extracted_at": timestamp_literal(extracted_at), "load_id": F.lit(load_id).cast("bigint")}
    )
    data_schema = StructType([f for f in schema.fields if f.name != "load_id"])
    return write_table(
        stamped, path, data_schema, "append", partition_by=("load_id",), table_name="raw log"
    )


def land_loads(
    raw: DataFrame, path: str, first_load: int, last_load: int, by_load: bool = True
) -> None:
    """Append the raw rows of loads ``first_load .. last_load`` to a landing folder.

    Rows keep every column, including their own landing time and load
    number.  With ``by_load`` each load becomes one ``load_id=<n>`` folder
    (the layout as-of reads prune); without it the rows arrive as new files
    of one batch, as a stream source sees them.
    """
    rows = raw.where(F.col("load_id").between(first_load, last_load))
    if by_load:
        rows.write.mode("append").option("compression", COMPRESSION).partitionBy("load_id").parquet(path)
    else:
        rows.write.mode("append").option("compression", COMPRESSION).parquet(path)


def load_ids(raw: DataFrame) -> list[int]:
    """Load numbers present in the log, ascending (one per daily load, so a short list)."""
    return sorted(r[0] for r in raw.select("load_id").distinct().collect() if r[0] is not None)
