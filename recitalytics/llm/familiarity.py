"""How much the words, word pairs and letter runs of a text are those of trusted texts.

Each of these terms falls into one of ``TERMS`` buckets by a hash.  A bucket's
weight compares the share of trusted texts that hold it with that of unlabelled
ones.  Shuffled words, random letters and stock phrases differ from trusted
texts in their terms even where they look the same by counts of signs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recitalytics.llm.bpe import Memo
from recitalytics.llm.tasks import map_tables

BITS = 20
TERMS = 1 << BITS

_codes = Memo(lambda word: zlib.crc32(word.encode()), 200_000)


def _buckets(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint32(2654435761)) >> np.uint32(32 - BITS)


def terms(text: str) -> list[np.ndarray]:
    """Buckets of all words of a text in lower case, of its word pairs, and of its runs of three bytes."""
    text = text.lower()
    words = np.array([*map(_codes.__getitem__, text.split())], np.uint32)
    letters = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    runs = letters[:-2] | letters[1:-1] << np.uint32(8) | letters[2:] << np.uint32(16)
    return [_buckets(words), _buckets(words[:-1] * np.uint32(31) + words[1:]), _buckets(runs)]


def half(text: str) -> int:
    """Which half of the examples a text belongs to; copies of a text are in the same one."""
    return zlib.crc32(text.encode()) & 1


def familiarity(text: str, weights: list[np.ndarray]) -> tuple[float, ...]:
    """Mean weight of a text's words, word pairs and letter runs; 0 where it has none.

    Of two tables of weights, a text is judged by that of its own half.
    """
    table = weights[half(text) % len(weights)]
    return tuple(float(table[found].mean()) if len(found) else 0.0 for found in terms(text))


def _counting():
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        counts = np.zeros((4, TERMS), np.int32)  # trusted and unlabelled texts of the first half, then of the second
        for batch in batches:
            for positive, text in zip(batch["positive"].to_pylist(), batch["text"].to_pylist()):
                counts[2 * half(text or "") + (not positive), np.unique(np.concatenate(terms(text or "")))] += 1
        (used,) = counts.any(0).nonzero()
        yield pa.table({"term": used, **{f"n{i}": row[used] for i, row in enumerate(counts)}})

    return work


def term_weights(examples: DataFrame) -> list[np.ndarray]:
    """Weights of all terms for texts of each half, from a bounded table with ``positive`` and ``text``.

    A half's weights come from the examples of the other one, so that a text never vouches for its own terms.
    """
    columns = [f"n{i}" for i in range(4)]
    counted = map_tables(examples.select("positive", "text"), "term long, n0 int, n1 int, n2 int, n3 int", _counting)
    found = counted.groupBy("term").agg(*[F.sum(c).cast("int").alias(c) for c in columns]).where("n0 + n1 + n2 + n3 > 1").toArrow()
    texts = {(r["half"], r["positive"]): r["count"] for r in examples.groupBy(
        (F.crc32(F.coalesce("text", F.lit(""))) % 2).alias("half"), "positive").count().collect()}
    weights = []
    for other in (1, 0):
        trusted, unlabelled = texts.get((other, True), 0), texts.get((other, False), 0)
        few = min(trusted, unlabelled)
        table = np.zeros(TERMS, np.float32)
        a, b = (found[f"n{2 * other + i}"].to_numpy() for i in (0, 1))
        table[found["term"].to_numpy()] = np.log((a * few / max(trusted, 1) + 1) / (b * few / max(unlabelled, 1) + 1))
        weights.append(table)
    return weights
