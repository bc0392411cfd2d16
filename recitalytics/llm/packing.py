"""Packing documents into training sequences of a fixed length.

Documents are tokenized, cut where they are longer than a sequence, and dealt
into groups that one task each packs by best-fit decreasing.  Lower bounds on
the number of sequences, from dual feasible functions, certify a group's
packing as optimal.  Groups that need more sequences than their bound exchange
their pieces and are packed again.
"""

from __future__ import annotations

import functools
import zlib
from array import array

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recitalytics.llm.bpe import SPLIT, codec, read_tokenizer, vocabulary
from recitalytics.llm.tasks import map_tables, text_column
from recitalytics.plans.refresh import stage

PIECE = "piece: int, start: bigint, length: bigint, ids_crc32: bigint"


@functools.lru_cache(maxsize=2)
def _encoding(tokenizer_json: str) -> tiktoken.Encoding:
    ids, added = vocabulary(tokenizer_json)
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ids, special_tokens=added)


def token_ids(tokenizer_json: str, text: str) -> array:
    """Ids of a whole text, as unsigned 32-bit integers."""
    try:
        return array("I", _encoding(tokenizer_json).encode(text, allowed_special="all"))
    except ValueError:  # its splitting gives up on about a million white-space characters in a row
        return array("I", codec(tokenizer_json).encode(text))


def _cut(tokenizer_json: str, capacity: int, end_id: int, with_ids: bool):
    def work(texts: pa.Array) -> pa.Array:
        offsets, rows = [0], []
        for text in texts:
            ids = token_ids(tokenizer_json, text.as_py() or "")
            ids.append(end_id)
            start, stop = 0, (len(ids) - 1) % capacity + 1
            while start < len(ids):
                piece = ids[start:stop].tobytes()
                rows.append((start, stop - start, zlib.crc32(piece), piece if with_ids else None))
                start, stop = stop, stop + capacity
            offsets.append(len(rows))
        columns = list(zip(*rows)) or [()] * 4
        first = np.repeat(offsets[:-1], np.diff(offsets))
        fields = {
            "piece": pa.array(np.arange(len(rows)) - first, pa.int32()),
            "start": pa.array(columns[0], pa.int64()),
            "length": pa.array(columns[1], pa.int64()),
            "ids_crc32": pa.array(columns[2], pa.int64()),
        }
        if with_ids:
            fields["ids"] = pa.array(columns[3], pa.binary())
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(list(fields.values()), list(fields))
        )

    return work


def cut_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
    with_ids: bool = True, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Token pieces of every whole text, none longer than ``capacity``.

    A document is its ids followed by ``end_id``, so an empty or null text is
    one token long.  Only longer documents are cut; their first piece takes the
    remainder and the others are full.  Returns the document's id, ``piece``,
    ``start`` (ids before it), ``length``, ``ids_crc32`` and, if asked for,
    ``ids`` (binary, little-endian unsigned 32-bit).  Other columns are left out.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    returns = f"array<struct<{PIECE}{', ids: binary' if with_ids else ''}>>"
    pieces = text_column(spark, F.col(text), returns, _cut, shared, capacity, end_id, with_ids)
    return docs.select(F.col(doc_id).alias("doc_id"), pieces.alias("pieces")).select("doc_id", F.inline("pieces"))


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that pieces of these lengths need.

    A dual feasible function maps lengths to sizes of which no full sequence
    can hold more than 1 in sum, so the sum over all pieces is a bound.  The
    largest is taken over two families: one rounds pieces that leave less than
    a threshold beside them up to a whole sequence and drops pieces below it,
    the other rounds to multiples of 1/k.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    pieces, tokens = np.append(0, np.cumsum(count)), np.append(0, np.cumsum(count * size))
    least = np.arange(capacity // 2 + 1)
    most = capacity - least
    sums = capacity * (pieces[-1] - pieces[most + 1]) + tokens[most + 1] - tokens[least]
    best = int(-(-sums // capacity).max())
    for k in range(1, 33):
        parts, rest = np.divmod((k + 1) * size, capacity)
        rounded = np.where(rest == 0, k * size, parts * capacity)
        best = max(best, int(-(-(count * rounded).sum() // (k * capacity))))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` must not increase."""
    number, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    having: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by the room left in them
    rooms = 0  # bit r is set if some sequence has room r
    opened = 0
    for i, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = having[room].pop()
            if not having[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        number[i], offset[i] = chosen, capacity - room
        if room > length:
            having[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return number, offset


def _pack_partition(capacity: int, turn: int):
    def work(batches):
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        lengths = table["length"].to_numpy()
        number, offset = best_fit_decreasing(lengths, capacity)
        gap = int(number.max()) + 1 - fewest_sequences(lengths, capacity)
        first = (turn << 56) + (TaskContext.get().partitionId() << 32)
        yield (
            table.append_column("sequence_id", pa.array(first + number))
            .append_column("offset", pa.array(offset))
            .append_column("gap", pa.array(np.full(len(table), gap, np.int64)))
        )

    return work


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group_rows: int = 50_000, exchanges: int = 2) -> DataFrame:
    """Place pieces (``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``) into few sequences.

    Adds ``sequence_id`` and ``offset``; a sequence has no gaps from offset 0
    on.  A group holds about ``group_rows`` pieces, which bounds a task's
    memory whatever the corpus.  After ``exchanges`` exchanges the groups that
    still miss their bound stay as they are.  An empty table gives no rows.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = f"doc_id {dict(pieces.dtypes)['doc_id']}, {PIECE}, sequence_id bigint, offset bigint, gap bigint"
    waiting, placed, before = pieces.select(columns), [], None
    for turn in range(exchanges + 1):
        rows = waiting.count()
        groups = max(1, -(-rows // group_rows))
        dealt = waiting.select(columns).repartition(groups)  # evenly, whatever ids repeat
        packed = stage(
            map_tables(
                dealt.sortWithinPartitions(F.desc("length"), "doc_id", "piece"), schema, _pack_partition, capacity, turn
            )
        )
        missed = packed.where("gap > 0")
        now, next_before = packed.agg(
            F.count_if(F.col("offset") == 0), F.count_if((F.col("offset") == 0) & (F.col("gap") > 0))
        ).first()
        if before is not None and now >= before:  # the exchange did not help
            placed.append(waiting)
            break
        placed.append(packed.where("gap = 0"))
        waiting, before = missed, next_before
        if not before or groups == 1 or turn == exchanges:
            placed.append(missed)
            break
    return functools.reduce(DataFrame.unionByName, placed).drop("gap")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Where each piece of each document goes in the training sequences.

    See ``cut_documents`` for the pieces and ``pack_pieces`` for the placement.
    """
    pieces = cut_documents(docs, tokenizer_path, capacity, end_id, False, doc_id, text)
    return pack_pieces(stage(pieces), capacity)


def token_sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and ``ids`` (binary), from pieces with ids and their placement."""
    parts = placed.select("doc_id", "piece", "sequence_id", "offset").join(
        pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"]
    )
    in_order = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(
        F.aggregate(in_order, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids")
    )
