"""A uniform random shuffle of a table into shards of exactly equal size.

How many rows each stored partition sends to each shard is drawn first, as a
matrix with the hypergeometric law that a shuffle of all rows would give.
Each partition then permutes its rows and deals them out by its line of the
matrix, one exchange moves the rows, and each shard permutes what it got.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recitalytics.llm.tasks import ship_package
from recitalytics.plans.refresh import stage


def communication_matrix(partition_rows: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard (partitions x shards).

    Lines sum to the partitions' rows; columns sum to shard sizes that are at
    most one apart.
    """
    rng = np.random.default_rng(seed)
    total = int(partition_rows.sum())
    room = total // shards + (np.arange(shards) < total % shards)
    matrix = np.zeros((len(partition_rows), shards), np.int64)
    for line, rows in enumerate(partition_rows):
        matrix[line] = _draw(rng, room, int(rows))
        room = room - matrix[line]
    return matrix


def _draw(rng: np.random.Generator, room: np.ndarray, rows: int) -> np.ndarray:
    """Split ``rows`` draws without replacement over shards with this much room, shard by shard."""
    drawn = np.zeros(len(room), np.int64)
    rest = int(room.sum())
    for shard, here in enumerate(room.tolist()):
        rest -= here
        drawn[shard] = _hypergeometric(rng, here, rest, rows)
        rows -= int(drawn[shard])
    return drawn


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    if good + bad < 1_000_000_000:  # numpy's limit
        return int(rng.hypergeometric(good, bad, draws)) if draws else 0
    # Beyond it the law is normal to within rounding, cut to what is possible.
    share = good / (good + bad)
    spread = np.sqrt(draws * share * (1 - share) * (good + bad - draws) / (good + bad - 1))
    return int(np.clip(round(rng.normal(draws * share, spread)), max(0, draws - bad), min(good, draws)))


def shuffle_into_shards(
    df: DataFrame, shards: int = 8, seed: int = 17, block_rows: int = 20_000
) -> DataFrame:
    """All rows and columns of ``df``, with ``shard`` and ``slot`` (from 0, without gaps in a shard).

    Shard sizes are at most one apart and every order of the rows is equally
    likely.  Repeated rows and nulls are rows like any other; columns of ``df``
    named ``shard`` or ``slot`` are replaced; an empty table gives none.

    Only row counts reach the driver: one for each stored partition, and one
    for each block of about ``block_rows`` rows, the unit in which a shard is
    permuted.
    """
    spark = df.sparkSession
    ship_package(spark)
    payload = df.drop("shard", "slot")
    names = payload.columns
    row = F.struct(*[F.col(f"`{c}`") for c in names])
    stored = stage(payload.select(row.alias("row"), F.monotonically_increasing_id().alias("at")))
    partition = F.shiftright("at", 33)
    counts = {r[0]: r[1] for r in stored.groupBy(partition).count().collect()}
    order = sorted(counts)
    matrix = communication_matrix(np.array([counts[p] for p in order], np.int64), shards, seed)
    lines = spark.sparkContext.broadcast({p: line for p, line in zip(order, matrix)})
    blocks = max(1, -(-sum(counts.values()) // (shards * block_rows)))

    def deal(positions: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dealt: dict[int, np.ndarray] = {}  # the shard of each row of the partitions at hand
        for batch in positions:
            at = batch.to_numpy(zero_copy_only=False)
            source, row = at >> 33, at & ((1 << 33) - 1)
            shard = np.empty(len(at), np.int32)
            for p in np.unique(source).tolist():
                if p not in dealt:
                    dealt = {p: _permuted(lines.value[p], seed, p)}
                shard[source == p] = dealt[p][row[source == p]]
            yield pa.array(shard)

    key = F.xxhash64(F.lit(seed), "at")
    sent = stored.withColumn("shard", F.arrow_udf(deal, "int")("at")).withColumn("block", F.pmod(key, F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sent.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("shard", "block").orderBy(F.xxhash64(F.lit(seed + 1), "at"), "at")
    return sent.join(starts, ["shard", "block"]).select(
        "row.*", "shard", (F.col("start") + F.row_number().over(inside) - 1).alias("slot")
    )


def _permuted(line: np.ndarray, seed: int, partition: int) -> np.ndarray:
    """Shards of a partition's rows: its line of the matrix dealt out in random order."""
    return np.random.default_rng([seed, partition]).permutation(np.repeat(np.arange(len(line)), line))
