"""Toxicity of texts, learned from confirmed toxic texts and unlabelled text.

The model knows the words and word beginnings that stand out in toxic texts and
asks which of them a text contains, so one insult in a long text counts.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recitalytics.llm.bpe import Memo
from recitalytics.llm.pu_learning import LinearModel, examples, fit, probability_column
from recitalytics.llm.tasks import text_column
from recitalytics.plans.refresh import stage

WORD = re.compile(r"[^\W\d_]+")

#: Lengths of the word beginnings that count as terms beside the words themselves.
BEGINNINGS = (4, 5, 6)


def terms(word: str) -> list[str]:
    """The terms of a lower-case word: itself, and its beginnings marked with a star."""
    return [word, *[word[:n] + "*" for n in BEGINNINGS if len(word) >= n]]


def _all_terms():
    def work(texts: pa.Array) -> pa.Array:
        found = [{t for w in set(WORD.findall((x or "").lower())) for t in terms(w)} for x in texts.to_pylist()]
        return pa.array([list(f) for f in found], pa.list_(pa.string()))

    return work


def _presence(vocabulary: list[str]):
    """Features: whether a text contains each term of the vocabulary."""
    place = {term: i for i, term in enumerate(vocabulary)}
    known = Memo(lambda word: [place[t] for t in terms(word) if t in place], 200_000)

    def features(texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), len(place)), np.float32)
        for row, text in zip(out, texts):
            for found in filter(None, map(known.__getitem__, set(WORD.findall(text.lower())))):
                row[found] = 1
        return out

    return features


def train_toxicity(
    docs: DataFrame, labels: DataFrame, may_learn: Column, most: int = 4_000, vocabulary_size: int = 300,
    doc_id: str = "doc_id", text: str = "text",
) -> tuple[LinearModel, list[str]]:
    """A toxicity model from ``labels`` (``toxic`` 0 or 1) and unlabelled ``docs``, where ``may_learn`` holds.

    It learns from at most ``most`` toxic texts and twice as many unlabelled
    ones.  Its vocabulary is the terms that are most surely more frequent in
    toxic texts than in unlabelled text, among those of whose texts half or
    more are toxic, by the estimated share of toxic texts.
    """
    spark = docs.sparkSession
    texts, prior = examples(docs, labels, "toxic", may_learn, most, doc_id, text)
    texts = stage(texts)
    sizes = {r["positive"]: r["count"] for r in texts.groupBy("positive").count().collect()}
    toxic, others = sizes.get(True, 0), sizes.get(False, 0)
    counts = (
        texts.select("positive", F.explode(text_column(spark, F.col("text"), "array<string>", _all_terms)).alias("term"))
        .groupBy("term").agg(F.count_if("positive").alias("toxic"), F.count_if(~F.col("positive")).alias("others"))
    )
    expected = (F.col("others") + 1) * (toxic / max(others, 1))
    surprise = (F.col("toxic") - expected) / F.sqrt(expected + 1)
    leading = (
        counts.where((F.col("toxic") >= 3) & (prior * F.col("toxic") >= expected / 2))
        .select("term", surprise.alias("surprise")).where("surprise > 4")
    )
    vocabulary = [r["term"] for r in leading.orderBy(F.desc("surprise"), "term").limit(vocabulary_size).collect()]

    def presence(chosen: list[str]):
        features = _presence(chosen)
        return lambda column: pa.array(
            [row.tobytes() for row in features([t or "" for t in column.to_pylist()]).astype(np.uint8)], pa.binary()
        )

    rows = texts.select("positive", text_column(spark, F.col("text"), "binary", presence, vocabulary).alias("seen")).collect()
    seen = np.frombuffer(b"".join(r["seen"] for r in rows), np.uint8).reshape(len(rows), len(vocabulary)).astype(float)
    positive = np.array([r["positive"] for r in rows], bool)
    return fit(seen[positive], seen[~positive], prior, steps=1_000, rate=0.15, decay=1e-6), vocabulary


def toxicity_score(docs: DataFrame, model: tuple[LinearModel, list[str]], text: str = "text") -> Column:
    """Probability that a text is toxic, from 0 to 1; null and empty texts are scored as empty ones."""
    return probability_column(docs, text, model[0], _presence, model[1])
