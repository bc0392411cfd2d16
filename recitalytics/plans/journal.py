"""Changes to several stored tables that a stop cannot leave half done.

Parquet folders have no transactions.  A change is therefore first written in
full to a journal: the new rows of every partition concerned, and what the
change has to report.  Only then are the tables touched.  The next change that
finds an unfinished one takes it up again from the journal first, whatever the
stop left of the tables; writing the same partitions twice does no harm.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from recitalytics.plans.refresh import partition_folder, replace_partitions
from recitalytics.sources.tables import COMPRESSION, read_note, write_note

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Change:
    """New rows for the partitions ``column in values`` of a stored table, or for the whole table without a column.

    ``gathered`` rows lie together by partition, as rows read from the table itself do.
    """

    path: str
    rows: DataFrame
    column: str | None = None
    values: tuple = ()
    gathered: bool = False


_CHANGES = "name string, place int, path string, column string, folders array<string>, gathered boolean"


_PLANNED, _DONE = "planned", "done"


def _write_plan(spark: SparkSession, journal: str, name: str, changes: list[Change], report: DataFrame) -> None:
    listed = []
    for place, change in enumerate(changes):
        change.rows.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{journal}/rows-{place}")
        folders = [partition_folder(change.column, v) for v in change.values]
        listed.append((name, place, change.path, change.column, folders, change.gathered))
    report.write.mode("overwrite").parquet(f"{journal}/report")
    spark.createDataFrame(listed, _CHANGES).coalesce(1).write.mode("overwrite").parquet(f"{journal}/changes")
    write_note(spark, f"{journal}/state", _PLANNED)


def _apply(spark: SparkSession, rows: DataFrame, path: str, column: str | None, folders: list[str], gathered: bool) -> None:
    if column is None:
        rows.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    else:
        replace_partitions(spark, rows, path, column, set(folders), gathered)


def _finish(spark: SparkSession, journal: str) -> tuple[str, DataFrame]:
    """Replace the rows of every table of the planned change; returns its name and report."""
    listed = spark.read.schema(_CHANGES).parquet(f"{journal}/changes").orderBy("place").collect()
    for _, place, path, column, folders, gathered in listed:
        _apply(spark, spark.read.parquet(f"{journal}/rows-{place}"), path, column, folders, bool(gathered))
        log.info("replaced %s of %s", ", ".join(folders) or "all rows", path)
    for change in listed:
        copied = f"{journal}/rows-{change.place}"
        empty = spark.createDataFrame([], spark.read.parquet(copied).schema)
        empty.write.mode("overwrite").parquet(copied)
    report = spark.read.parquet(f"{journal}/report")
    report = spark.createDataFrame(report.collect(), report.schema)  # the next change replaces the file
    write_note(spark, f"{journal}/state", _DONE)
    return listed[0].name, report


def carry_out(
    spark: SparkSession, journal: str, name: str, plan: Callable[[], tuple[list[Change], DataFrame]]
) -> DataFrame:
    """Carry out a planned change of stored tables and return its report.

    ``plan`` returns the changes and the report, which must be small.  An earlier
    change that stopped after its plan was written is finished first; if it has
    the same ``name``, that was this change, and its report is returned.  Without
    changes nothing is written.  All changes of one set of tables share a ``journal``
    folder, which holds the last one only: its report, and no rows once it is done.
    """
    if read_note(spark, f"{journal}/state") == _PLANNED:
        log.info("taking up the unfinished change in %s", journal)
        unfinished, report = _finish(spark, journal)
        if unfinished == name:
            return report
    changes, report = plan()
    if not changes:
        return report
    _write_plan(spark, journal, name, changes, report)
    return _finish(spark, journal)[1]
