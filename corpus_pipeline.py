"""Preparation of a document corpus for training, from raw documents to packed sequences.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with the same columns; the last one returns the place of each document's tokens
in the training sequences.  ``folder`` holds the labels that models learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recitalytics.llm.jobs import held_out, read, tokenizer_path
from recitalytics.llm.language import language_of, learn_languages
from recitalytics.llm.packing import pack_documents
from recitalytics.llm.secret_scan import without_secrets
from recitalytics.llm.simhash import one_of_each_group
from recitalytics.llm.toxicity import toxicity_score, train_toxicity
from recitalytics.plans.refresh import stage

#: From this score on a document is dropped as toxic.
TOXIC = 0.7


def _beside(docs: DataFrame, found: Column) -> DataFrame:
    """Documents as ``doc`` and what a model says of them as ``found``, whatever their columns are called."""
    return docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language, and name the language of those that had none.

    Null texts and texts without a letter go.  Texts with letters stay also where no
    language could be learned; their ``lang`` then stays null.
    """
    judged = _beside(docs, language_of(docs, learn_languages(docs, ~held_out()))).where("found.lettered")
    named = F.coalesce("doc.lang", F.nullif("found.language", F.lit("und")))
    return judged.select(*[named.alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    model = train_toxicity(docs, read(spark, folder, "labels"), ~held_out())
    return _beside(docs, toxicity_score(docs, model)).where(F.col("found") < TOXIC).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return one_of_each_group(docs, shingle_words=4, radius=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark, and bring the character counts in line."""
    clean = without_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048."""
    return pack_documents(docs, tokenizer_path(), capacity=2048)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir))
    return docs
