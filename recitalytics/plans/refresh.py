"""Replacing date windows of day-partitioned Parquet tables.

Dynamic partition overwrite replaces exactly the days present in the new
rows and keeps every other day.  A day of the window that now has no rows
would survive that write, so it is emptied afterwards by overwriting its
partition folder with an empty frame.  Writes are repeatable (a rerun gives
the same table) but not atomic across days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from recitalytics.schemas import DAY_PARTITION
from recitalytics.sources.locations import fresh_folder
from recitalytics.sources.tables import COMPRESSION, path_exists, remove_own_folder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_staged_here: ContextVar[list[str] | None] = ContextVar("staged_here", default=None)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Remove at the end what was staged inside.

    For runs whose results are read from the stored tables: no frame made
    inside may be used afterwards.
    """
    folders: list[str] = []
    token = _staged_here.set(folders)
    try:
        yield
    finally:
        _staged_here.reset(token)
        for folder in folders:
            remove_own_folder(spark, folder)


def _stage_folder(spark: SparkSession) -> str:
    path = fresh_folder(spark, "stage")
    folders = _staged_here.get()
    if folders is not None:
        folders.append(path)
    return path


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared checkpoint folder and cut its lineage.

    Audits and writes then read the staged files instead of recomputing the
    plan; a task lost after this point restarts from the staged files; and
    because the stage is columnar, an audit that needs four columns reads
    only those four.
    """
    spark = df.sparkSession
    path = _stage_folder(spark)
    df.write.option("compression", COMPRESSION).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_with_metrics(df: DataFrame, metrics: dict[str, Column]) -> tuple[DataFrame, dict]:
    """Stage ``df`` like ``stage`` and compute aggregate ``metrics`` during that same write.

    The metrics ride on the write as an observation, so counts such as
    NULLs per column or the set of days cost no extra pass.  Metric values
    reach the driver, so each must be bounded (counts, or a set of days).
    """
    spark = df.sparkSession
    path = _stage_folder(spark)
    observation = Observation(f"stage-{path.rsplit('-', 1)[-1]}")
    df.observe(observation, *[c.alias(k) for k, c in metrics.items()]).write.option("compression", COMPRESSION).parquet(path)
    return spark.read.schema(df.schema).parquet(path), dict(observation.get)


def days_with_rows(
    spark: SparkSession, path: str, schema: StructType,
    start: dt.date | None = None, end: dt.date | None = None,
    excluding: set[dt.date] | None = None,
) -> set[dt.date]:
    """Days of ``[start, end]`` (or of the whole table) that hold at least one row.

    Only the partition column is selected, so the scan is pruned to the
    window's folders and reads file footers, not row data; an emptied day
    has no rows and is not returned.  The result is bounded by the number
    of days.
    """
    table = read_days(spark, path, schema, start=start, end=end)
    known = sorted(d for d in (excluding or ()) if d is not None)
    if known:
        table = table.where(~F.col(DAY_PARTITION).isin(known))
    return {r[0] for r in table.select(DAY_PARTITION).distinct().collect()}


def read_days(
    spark: SparkSession, path: str, schema: StructType,
    start: dt.date | None = None, end: dt.date | None = None,
) -> DataFrame:
    """Rows of a day-partitioned table, optionally only ``[start, end]``.

    The filter is on the partition column, so only the window's folders are
    listed and read.
    """
    with_day = schema
    if DAY_PARTITION not in schema.fieldNames():
        with_day = StructType(list(schema.fields) + [StructField(DAY_PARTITION, DateType(), True)])
    if not path_exists(spark, path):
        return spark.createDataFrame([], with_day)
    table = spark.read.schema(with_day).parquet(path)
    if start is not None and end is not None:
        table = table.where(F.col(DAY_PARTITION).between(F.lit(start), F.lit(end)))
    return table


def replace_days(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    schema: StructType,
    window_days: list[dt.date] | set[dt.date],
    new_days: set[dt.date] | None = None,
) -> None:
    """Replace the days ``window_days`` of the table at ``path`` with ``rows``.

    ``rows`` must carry the ``event_date`` partition column and hold only
    days of the window.  A rebalance by day before the write lets adaptive
    execution gather each day into few files and split a day that is too
    large for one task.  Stored days of the window without new rows are
    emptied; days outside the window are never touched.  ``new_days`` (the
    days present in ``rows``) may be passed when the caller knows them.
    """
    columns = [c for c in schema.fieldNames() if c != DAY_PARTITION]
    if new_days is None:
        new_days = {r[0] for r in rows.select(DAY_PARTITION).distinct().collect()}
    (
        rows.select(*columns, DAY_PARTITION)
        .hint("rebalance", DAY_PARTITION)
        .write.mode("overwrite")
        .option("compression", COMPRESSION)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY_PARTITION)
        .parquet(path)
    )
    empty_schema = StructType([f for f in schema.fields if f.name != DAY_PARTITION])
    window = set(window_days)
    # Only the window's folders without new rows are read: they are the candidates to empty.
    still_stored = (
        days_with_rows(spark, path, schema, min(window), max(window), excluding=set(new_days))
        if window else set()
    )
    vanished = (still_stored & window) - set(new_days)
    for day in sorted(vanished):
        spark.createDataFrame([], empty_schema).write.mode("overwrite").parquet(
            f"{path.rstrip('/')}/{DAY_PARTITION}={day.isoformat()}"
        )


def lie_together(rows: DataFrame, column: str, most_files: int = 8) -> bool:
    """Whether ``rows``, written as they lie, make at most ``most_files`` files for a value of ``column`` on average.

    A log that landed in order of time holds each day in few places, so its days need no shuffle.
    """
    places = rows.select(column, F.spark_partition_id().alias("place")).distinct()
    files, values = places.agg(F.count(F.lit(1)), F.count_distinct(F.coalesce(F.col(column).cast("string"), F.lit("")))).first()
    return files <= most_files * values


def partition_folder(column: str, value) -> str:
    return f"{column}={NULL_PARTITION if value is None else value}"


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, column: str, folders: set[str], gathered: bool = False) -> None:
    """Replace the partitions ``folders`` (``column=value``) of the table at ``path`` with ``rows``.

    ``rows`` hold only rows of these partitions and must not be read from them.
    A partition without new rows is emptied.  ``gathered`` rows already lie together by
    partition and are written without a shuffle; others are first looked at, so ``rows`` should be stored.
    """
    folder = F.concat(F.lit(f"{column}="), F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION)))
    filled = {r[0] for r in rows.select(folder).distinct().collect()}
    if filled:
        (
            (rows if gathered or lie_together(rows, column) else rows.hint("rebalance", column))
            .write.mode("overwrite")
            .option("compression", COMPRESSION)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(path)
        )
    empty = spark.createDataFrame([], rows.drop(column).schema)
    for name in sorted(folders - filled):
        if path_exists(spark, f"{path}/{name}"):
            empty.write.mode("overwrite").parquet(f"{path}/{name}")


def on_days(days: set[dt.date | None]) -> Column:
    """Raw rows of the given days; ``None`` stands for rows without a time.

    The range around the days reaches the scan as a pushed filter.
    """
    time = F.col("recitation_timestamp")
    dated = sorted(d for d in days if d is not None)
    found = F.lit(False)
    if dated:
        inside = (time >= F.lit(dated[0]).cast("timestamp_ntz")) & (
            time < F.lit(dated[-1] + dt.timedelta(days=1)).cast("timestamp_ntz")
        )
        found = inside & F.to_date(time).isin(dated)
    return found | time.isNull() if None in days else found


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    if start > end:
        return []
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
