"""Importance resampling: draw the documents whose words look most like a target collection.

Words and word pairs are hashed into buckets.  A bucket's gain is how much more
often the target has its features than the documents have; a document's weight
is the mean gain of its features.  Adding Gumbel noise to the weights and
taking the highest sums draws documents without replacement, each with a
chance in proportion to the exponential of its weight.

Null and empty texts have no features and weight 0.  Without any target text
all buckets count as equally rare there.  Documents that repeat an id get the
same noise; rows that tie in score and id are ranked in any order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recitalytics.llm.tasks import map_tables, text_column
from recitalytics.plans.refresh import stage

#: Words of lower-cased UTF-8 text: ASCII letters and digits, and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
IN_WORD = np.array([bool(WORD.match(bytes([b]))) for b in range(256)])

#: Texts are joined up to about this many bytes.
JOINED_BYTES = 4_000_000


def joined(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Consecutive texts in groups of about ``JOINED_BYTES``, so that memory does not follow the batch size."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > JOINED_BYTES:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def features(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, the text that each belongs to, and the number of words by text.

    The texts are joined with line feeds, which no word holds, and searched
    once.  Pairs whose words lie in different texts are masked out.
    """
    text = b"\n".join(texts).lower()
    words = WORD.findall(text)
    inside = np.concatenate([[False], IN_WORD[np.frombuffer(text, np.uint8)]])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    owner = np.searchsorted(offsets, starts, side="right") - 1
    single = list(map(crc32, words))
    double = map(crc32, [b" " + w for w in words[1:]], single)  # continues the sum of the word before
    pairs = np.fromiter(double, np.int64, max(len(words) - 1, 0))
    same = owner[1:] == owner[:-1]
    found = np.concatenate([np.array(single, np.int64), pairs[same]]) % buckets
    return found, np.concatenate([owner, owner[1:][same]]), np.bincount(owner, minlength=len(texts))


def _encoded(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def _counting(buckets: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in joined(_encoded(batch.column(0))):
                total += np.bincount(features(texts, buckets)[0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.table({"bucket": pa.array(seen, pa.int32()), "n": total[seen]})

    return work


def bucket_counts(docs: DataFrame, buckets: int, text: str = "text") -> np.ndarray:
    """How often the features of all texts fall into each bucket; ``buckets`` numbers reach the driver."""
    counts = map_tables(docs.select(text), "bucket int, n long", _counting, buckets)
    total = np.zeros(buckets, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares in target and source, rounded down."""
    size = len(source)
    ratio = ((target + 1) * float(source.sum() + size)) / ((source + 1) * float(target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weighing(gains: np.ndarray):
    def weigh(texts: list[bytes]) -> np.ndarray:
        found, owner, words = features(texts, len(gains))
        count = np.bincount(owner, minlength=len(texts))
        total = np.bincount(owner, gains[found], minlength=len(texts)).astype(np.int64)
        return np.stack([words, count, total // np.maximum(count, 1)])

    def work(texts: pa.Array) -> pa.Array:
        parts = [weigh(group) for group in joined(_encoded(texts))]
        columns = np.concatenate(parts, axis=1) if parts else np.zeros((3, 0), np.int64)
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["words", "n_features", "weight"])

    return work


def importance_ranks(
    docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20, buckets: int = 10_000, seed: int = 7,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Weight, noisy score and rank of every document; the rank is null for those not drawn.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn (rounded down), ranked from 1 by falling score, ties by
    id.  ``target`` needs a column of the same name as ``text``.  Returns
    ``doc_id, n_features, weight, score, rank``.

    Scores are whole numbers in a range that hardly grows with the data, and
    the noise spreads documents over them.  So ranks come from the number of
    documents at each score and an order within it, without one global sort.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, buckets, text), bucket_counts(target, buckets, text))
    weighed = text_column(spark, F.col(text), "struct<words: long, n_features: long, weight: long>", _weighing, gains)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2**32
    scored = stage(
        docs.select(F.col(doc_id).alias("doc_id"), weighed.alias("found"), F.floor(-1000 * F.log(-F.log(uniform))).alias("noise"))
        .select("doc_id", "found.*", (F.col("found.weight") + F.col("noise")).alias("score"))
        .withColumn("eligible", F.col("words") >= least_words)
    )
    at_score = scored.where("eligible").groupBy("eligible", "score").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.partitionBy("eligible").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    above = at_score.select("eligible", "score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"))
    drawn = scored.where("eligible").count() * percent // 100
    within = F.row_number().over(Window.partitionBy("eligible", "score").orderBy("doc_id"))
    place = F.col("above") + within
    return scored.join(above, ["eligible", "score"], "left").select(
        "doc_id", "n_features", "weight", "score", F.when(place <= drawn, place).cast("long").alias("rank")
    )


def drawn_documents(docs: DataFrame, ranks: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that ``importance_ranks`` drew, with all their columns."""
    drawn = ranks.where(F.col("rank").isNotNull()).select(F.col("doc_id").alias(doc_id))
    return docs.join(drawn, doc_id, "left_semi")
