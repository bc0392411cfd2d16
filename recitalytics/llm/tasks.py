"""Running this package's Python code inside Spark tasks."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so that tasks can import it."""
    context = spark.sparkContext
    if context.applicationId not in _shipped and _PACKAGE.is_dir():
        folder = tempfile.mkdtemp(prefix=f"{_PACKAGE.name}-")
        context.addPyFile(
            shutil.make_archive(f"{folder}/{_PACKAGE.name}", "zip", _PACKAGE.parent, _PACKAGE.name)
        )
        _shipped.add(context.applicationId)


def opened(values: tuple) -> list:
    """Arguments of a task, with broadcast ones replaced by their values."""
    return [v.value if isinstance(v, Broadcast) else v for v in values]


def text_column(
    spark: SparkSession, text: Column, returns: DataType | str, start: Callable, *shared
) -> Column:
    """A column computed from a text column, in Arrow batches.

    ``start(*shared)`` runs once per task and returns the function that turns
    an Arrow array of texts into an Arrow array of results.
    """
    ship_package(spark)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start(*opened(shared))
        for texts in batches:
            yield work(texts)

    # Not deterministic for the optimizer only: it then computes the column once, not once per use.
    return F.arrow_udf(run, returns).asNondeterministic()(text)


def map_tables(df: DataFrame, schema: str, start: Callable, *shared) -> DataFrame:
    """Apply a generator of ``pyarrow.Table`` to the record batches of each partition.

    ``start(*shared)`` runs once per task and returns that generator function.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in start(*opened(shared))(batches):
            yield from table.to_batches(max_chunksize=10_000)

    return df.mapInArrow(run, schema)


def match_groups(df: DataFrame, group: str, schema: str, start: Callable, *shared) -> DataFrame:
    """Let the probing rows of each group meet the group's home rows.

    ``df`` has a ``group`` column (long) and a boolean ``probe``.  A group's
    home rows must fit into a task; its probing rows stream past them, so
    there may be any number.  ``start(*shared)`` returns a generator function
    that gets ``(table, fresh)``: rows of one or more groups, sorted by group,
    home rows first, where ``fresh`` marks the rows not seen in an earlier call.
    """
    together = df.repartition(group).sortWithinPartitions(group, "probe")

    def begin(*values):
        work = start(*values)

        def run(batches):
            for table, fresh in _with_home_rows(batches, group):
                yield from work(table, fresh)

        return run

    return map_tables(together, schema, begin, *shared)


def _with_home_rows(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    kept: pa.Table | None = None
    seen = 0  # of the kept rows, how many were already handed out
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if kept is not None:
            table = pa.concat_tables([kept, table])
        fresh = np.arange(len(table)) >= seen
        keys = table[group].to_numpy()
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        probes = table["probe"].to_numpy()
        if len(keys) and probes[-1]:  # the last group's home rows are complete
            yield table, fresh
            home = int((~probes[last:]).sum())
            kept, seen = table.slice(last, home), home
        else:
            if last:
                yield table.slice(0, last), fresh[:last]
                seen = 0
            kept = table.slice(last)
    if kept is not None and len(kept) > seen:
        yield kept, np.arange(len(kept)) >= seen
