"""Models on held-out made-up texts, and the pipeline over small documents."""

from __future__ import annotations

import random
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from recitalytics.llm.jobs import held_out
from recitalytics.llm.language import KINDS_AT_ONCE, text_vectors, trigram_vectors, trigrams

NORTH, SOUTH = "sk tr vå nd øl ig ner het dag fjo", "ci on amo re zza lla ti pio gio qua"


def _share_right(df, label):
    return df.where(held_out() & F.col(label).isNotNull()).agg(
        F.avg((F.col("guess") == F.col(label)).cast("double"))).first()[0]


def test_long_texts_of_many_letters_are_bundled_in_parts():
    text = "".join(chr(0x4E00 + i * 7919 % 20_000) for i in range(30_000))
    assert len(set(trigrams(text).tolist())) > 2 * KINDS_AT_ONCE
    (whole,) = text_vectors([text])
    counted = Counter(trigrams(text).tolist())
    plain = np.array(list(counted.values())) @ trigram_vectors(np.array(list(counted))).astype(float)
    assert np.allclose(whole, plain / np.linalg.norm(plain), atol=1e-4)
