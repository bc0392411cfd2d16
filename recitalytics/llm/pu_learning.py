"""Training of text classifiers from positive examples and unlabelled text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recitalytics.llm.tasks import text_column


@dataclass(frozen=True)
class LinearModel:
    """Probability of the positive class from a row of features."""

    weights: np.ndarray
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -500, 500)))


def fit(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float,
    steps: int = 600, rate: float = 0.05, decay: float = 3e-4,
) -> LinearModel:
    """Minimise the non-negative unbiased risk of positive-unlabelled learning with the sigmoid loss.

    The risk on negatives is estimated as that of the unlabelled rows taken as
    negatives, less the share ``prior`` that positives contribute.  It cannot be
    negative; where the estimate falls below zero the model has begun to fit
    single rows, and a step is taken back along that term alone.  Without
    examples of both kinds the model answers ``prior`` for every row.
    """
    width = positives.shape[1]
    if not len(positives) or not len(unlabelled):
        odds = np.clip(prior, 1e-3, 1 - 1e-3)
        return LinearModel(np.zeros(width), float(np.log(odds / (1 - odds))))
    p = np.column_stack([positives, np.ones(len(positives))])
    u = np.column_stack([unlabelled, np.ones(len(unlabelled))])
    w, mean, square = np.zeros((3, width + 1))
    shrink = np.append(np.full(width, decay), 0.0)
    for step in range(1, steps + 1):
        # The loss of a row taken as negative is its probability; taken as positive, the rest to 1.
        loss_p, loss_u = 1 / (1 + np.exp(-p @ w)), 1 / (1 + np.exp(-u @ w))
        positive = -prior * (loss_p * (1 - loss_p)) @ p / len(p)
        negative = (loss_u * (1 - loss_u)) @ u / len(u) + positive
        overfits = loss_u.mean() - prior * loss_p.mean() < 0
        gradient = (-negative if overfits else positive + negative) + shrink * w
        mean = 0.9 * mean + 0.1 * gradient  # Adam
        square = 0.999 * square + 0.001 * gradient**2
        w = w - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return LinearModel(w[:-1], float(w[-1]))


def examples(
    docs: DataFrame, labels: DataFrame, label: str, may_learn: Column, most: int, doc_id: str = "doc_id", text: str = "text"
) -> tuple[DataFrame, float]:
    """Texts to learn from, with ``positive`` (true, or false for unlabelled), and the estimated class prior.

    Positives are at most ``most`` documents labelled 1; unlabelled text is as
    many of all documents as twice that, whatever their labels.  Both are picked
    by a hash of the id, among rows where ``may_learn`` holds.  The prior is the
    share of 1 among the labels there.
    """
    known = labels.where(may_learn & F.col(label).isNotNull())
    prior = known.agg(F.avg((F.col(label) == 1).cast("double"))).first()[0]
    order = F.xxhash64(doc_id)
    positive = known.where(F.col(label) == 1).select(doc_id).orderBy(order, doc_id).limit(most)
    unlabelled = docs.where(may_learn).select(doc_id).orderBy(order, doc_id).limit(2 * most)
    picked = positive.withColumn("positive", F.lit(True)).unionByName(unlabelled.withColumn("positive", F.lit(False)))
    texts = docs.select(doc_id, F.col(text).alias("text"))
    return texts.join(F.broadcast(picked), doc_id).select("positive", "text"), 0.5 if prior is None else prior


def probability_column(docs: DataFrame, text: str, model: LinearModel, start: Callable, *shared) -> Column:
    """Probabilities of whole texts; ``start(*shared)`` returns the function from a list of texts to features."""

    def begin(linear: LinearModel, *values):
        features = start(*values)
        return lambda texts: pa.array(linear.probability(features([t or "" for t in texts.to_pylist()])))

    return text_column(docs.sparkSession, F.col(text), "double", begin, model, *shared)
