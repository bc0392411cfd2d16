"""Quality of texts, learned from trusted good texts and unlabelled web text.

The model sees how a text is written: repeated words and lines, capitals, stray
signs and table remains, in any language.  It also sees how much the text's
words, their order and their letters are like those of trusted texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recitalytics.llm.familiarity import familiarity, term_weights
from recitalytics.llm.pu_learning import LinearModel, examples, fit, probability_column
from recitalytics.llm.tasks import text_column
from recitalytics.plans.refresh import stage

SIGN_RUN = re.compile(r"[^\w\s]{2,}")
CLASSES = np.zeros(128, np.uint8)  # of ASCII characters: 1 capital, 2 digit, 3 sign, 0 others
for _code in range(33, 127):
    CLASSES[_code] = 1 if chr(_code).isupper() else 2 if chr(_code).isdigit() else 0 if chr(_code).isalpha() else 3


def style(text: str) -> tuple[float, ...]:
    """Shares that describe how a whole text is written; all 0 for an empty one."""
    words = text.split()
    if not words:
        return (0.0,) * 9
    lines = text.split("\n")
    ascii_text = np.frombuffer(text.encode("ascii", "replace"), np.uint8)
    capitals, digits, signs = np.bincount(CLASSES[ascii_text], minlength=4)[1:]
    foreign = len(text) - len(text.encode("ascii", "ignore"))  # replaced by a sign above
    n, size = len(words), len(text)
    return (
        sum(map(eq, words, words[1:])) / n,
        capitals / size,
        digits / size,
        (signs - foreign) / size,
        len(SIGN_RUN.findall(text)) / n,
        words.count("|") / n,
        1 - len(set(lines)) / len(lines),
        min(size / n / 20, 1.0),
        1 / n,
    )


def _steps(edges: list[np.ndarray], weights: list[np.ndarray]):
    """Features: each share and familiarity, and whether it exceeds each of its edges."""

    def features(texts: list[str]) -> np.ndarray:
        seen = np.array([style(t) + familiarity(t, weights) for t in texts]).reshape(len(texts), len(edges))
        return np.column_stack([seen, *[seen[:, [i]] > e for i, e in enumerate(edges)]])

    return features


def _measures(weights: list[np.ndarray]):
    def work(texts: pa.Array) -> pa.Array:
        return pa.array([style(t or "") + familiarity(t or "", weights) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return work


@dataclass(frozen=True)
class QualityModel:
    """A linear model over shares and familiarities, their edges, and the weights of terms."""

    linear: LinearModel
    edges: list[np.ndarray]
    weights: Broadcast


def train_quality(
    docs: DataFrame, labels: DataFrame, may_learn: Column, most: int = 4_000, doc_id: str = "doc_id", text: str = "text"
) -> QualityModel:
    """A quality model from ``labels`` (``quality`` 0 or 1) and unlabelled ``docs``, where ``may_learn`` holds.

    It learns from at most ``most`` good texts and twice as many unlabelled ones.
    """
    spark = docs.sparkSession
    texts, prior = examples(docs, labels, "quality", may_learn, most, doc_id, text)
    texts = stage(texts)
    weights = term_weights(texts)
    measures = text_column(spark, F.col("text"), "array<double>", _measures, spark.sparkContext.broadcast(weights))
    rows = texts.select("positive", measures.alias("measures")).collect()
    shares = np.array([r["measures"] for r in rows]).reshape(len(rows), 12)
    positive = np.array([r["positive"] for r in rows], bool)
    ranks = [0.02, 0.05, 0.1, 0.25, 0.5, 0.75, 0.85, 0.9, 0.95, 0.98]
    edges = [np.unique(np.quantile(column, ranks)) if len(rows) else np.zeros(0) for column in shares.T]
    seen = np.column_stack([shares, *[shares[:, [i]] > e for i, e in enumerate(edges)]])
    linear = fit(seen[positive], seen[~positive], prior)
    return QualityModel(linear, edges, spark.sparkContext.broadcast([np.mean(weights, axis=0)]))


def quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """Probability that a text is good, from 0 to 1; null and empty texts are scored as empty ones."""
    return probability_column(docs, text, model.linear, _steps, model.edges, model.weights)
