"""How quality filters interact: what each removes, depending on which filters ran before it.

Every document is reduced to a mask of the filters it fails, and documents are
counted by mask.  From these few counts the survivors of every subset of
filters follow, and from the subsets every step of every order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recitalytics.llm.tasks import map_tables, text_column
from recitalytics.plans.refresh import stage

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SIGNS = b"#$%&*|"

#: The filters of ``document_failures``; each letter's place is its bit in a mask.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")


def failed_by_text(text: bytes, length: int) -> int:
    """Mask of the filters A to D that a text of ``length`` characters fails.

    A: under 200 words.  B: under half of the words are distinct.  C: over 2 %
    of the characters are A to Z.  D: it holds one of ``SIGNS``.
    """
    words = text.split()
    return (
        (len(words) < 200)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * (len(text) - len(text.translate(None, CAPITALS))) > 2 * length) << 2
        | (len(text) != len(text.translate(None, SIGNS))) << 3
    )


def _judging():
    def work(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary())
        masks = []
        for value in encoded:
            text = value.as_py() or b""
            continuation = len(text) - len(text.translate(None, bytes(range(0x80, 0xC0))))
            masks.append(failed_by_text(text, len(text) - continuation))
        return pa.array(masks, pa.int32())

    return work


def document_failures(
    docs: DataFrame, labels: DataFrame, part: str = "source", doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Documents counted by part and mask of failed filters, with those labelled good or toxic.

    Filter E fails a document whose text is that of a document with a smaller
    id, anywhere in the table.  Null texts count as empty, a null part as the
    empty string.  A null id is compared with no other; of rows that repeat an
    id and its text, one counts as the first.  Labels that repeat an id are
    joined by "any".  Returns ``part, mask, documents, good, toxic``.

    Copies are found by aggregates alone: all documents are counted as copies,
    then the first of each text is moved over.  So a text that a third of all
    documents share costs no task more than another.
    """
    value = F.coalesce(text, F.lit(""))
    facts = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        text_column(docs.sparkSession, F.col(text), "int", _judging).alias("mask"),
        F.xxhash64(value).alias("text_1"), F.xxhash64(F.lit(1), value).alias("text_2"),
    )
    known = labels.groupBy(F.col(doc_id).alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    facts = stage(facts.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]))

    def counted(rows: DataFrame, extra: int, sign: int) -> DataFrame:
        return rows.groupBy("part", (F.col("mask") + extra).alias("mask")).agg(
            (F.count(F.lit(1)) * sign).alias("documents"), (F.sum("good") * sign).alias("good"), (F.sum("toxic") * sign).alias("toxic")
        )

    with_id = facts.where(F.col("doc_id").isNotNull())
    firsts = with_id.groupBy("text_1", "text_2").agg(F.min(F.struct("doc_id", "part", "mask", "good", "toxic")).alias("first"))
    firsts = firsts.select("first.*")
    moves = [
        counted(with_id, COPY, 1), counted(firsts, COPY, -1), counted(firsts, 0, 1),
        counted(facts.where(F.col("doc_id").isNull()), 0, 1),
    ]
    all_moves = moves[0].unionByName(moves[1]).unionByName(moves[2]).unionByName(moves[3])
    return all_moves.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("documents", "good", "toxic")])


def survivors(cells: np.ndarray) -> np.ndarray:
    """Survivors of every subset of filters, from counts by mask of failed filters.

    ``cells[m]`` counts the documents that fail exactly the filters in ``m``.
    The subsets are walked in Gray-code order, where one filter is switched on
    or off at a time: each cell keeps how many active filters it fails, and only
    cells that begin or cease to fail one change the running survivors.
    """
    masks = np.arange(len(cells))
    failing = np.zeros(len(cells), int)
    left = cells.sum(0)
    states = np.empty_like(cells)
    states[0] = left
    active = 0
    for step in range(1, len(cells)):
        switched = step & -step
        active ^= switched
        hit = (masks & switched) > 0
        if active & switched:
            left = left - cells[hit & (failing == 0)].sum(0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            left = left + cells[hit & (failing == 0)].sum(0)
        states[active] = left
    return states


def _stepping(filters: str):
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    size = 1 << len(filters)
    orders = list(permutations(range(len(filters))))

    def steps(cells: np.ndarray) -> np.ndarray:
        """One row of counts for each order and step."""
        states = survivors(cells)
        counts = states[:, 0]
        fails = [counts[0] - counts[1 << f] for f in range(len(filters))]
        alone = [counts[size - 1 - (1 << f)] - counts[size - 1] for f in range(len(filters))]
        rows, shares = [], np.zeros(len(filters), np.int64)
        for order in orders:
            before = 0
            for f in order:
                after = before | 1 << f
                removed, good, toxic = states[before] - states[after]
                rows.append((counts[after], removed, fails[f] - removed, alone[f], good, toxic, f))
                shares[f] += removed
                before = after
        table = np.array(rows)
        table[:, -1] = shares[table[:, -1]]
        return table

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        labels = ["".join(filters[f] for f in order) for order in orders for _ in order]
        numbers = list(range(1, len(filters) + 1)) * len(orders)
        for batch in batches:
            for row in batch.to_pylist():
                cells = np.zeros((size, 3), np.int64)
                for cell in row["cells"]:
                    cells[cell["mask"]] = cell["documents"], cell["good"], cell["toxic"]
                columns = dict(zip(names, steps(cells).T))
                yield pa.table({
                    "part": [row["part"]] * len(labels), "filter_order": labels, "step": pa.array(numbers, pa.int32()), **columns,
                })

    return work


def filter_interactions(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every step of every order of the filters, for each part, from counts by mask of failed filters.

    ``failures`` has ``part, mask, documents, good, toxic``, one row for each
    part and mask, bit ``i`` of the mask standing for ``filters[i]``.  For the filter
    of a step: documents ``kept`` after it and ``removed`` by it, ``redundant`` (they fail it but
    were gone before), ``unique_fails`` (they fail nothing else), ``good_lost``
    and ``toxic_lost`` among those removed, and ``shapley``, what it removes
    summed over all orders.  Parts without documents have no rows.
    """
    cells = failures.groupBy("part").agg(F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias("cells"))
    schema = (
        "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long"
    )
    return map_tables(cells, schema, _stepping, filters)
