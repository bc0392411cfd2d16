"""Ready-to-run jobs over the corpus tables of a folder, one for each operator.

Each takes ``(spark, folder)`` and covers the whole table.  Results carry ids,
spans, scores and digests rather than the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recitalytics.llm.bpe import encode_and_decode
from recitalytics.llm.filter_audit import document_failures, filter_interactions
from recitalytics.llm.language import language_of, learn_languages
from recitalytics.llm.language_model import katz_scores_within
from recitalytics.llm.near_vectors import near_duplicate_vectors
from recitalytics.llm.neighbours import nearest_neighbours
from recitalytics.llm.packing import pack_documents
from recitalytics.llm.quality import quality_score, train_quality
from recitalytics.llm.resampling import importance_ranks
from recitalytics.llm.secret_scan import secret_spans
from recitalytics.llm.sharding import shuffle_into_shards
from recitalytics.llm.simhash import near_duplicate_groups
from recitalytics.llm.toxicity import toxicity_score, train_toxicity


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out() -> Column:
    """A fixed third of the documents, which no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into 8 shards of equal row count, with their sizes and text checksums."""
    sent = shuffle_into_shards(read(spark, folder, "documents"), shards=8)
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return sent.select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    coded = encode_and_decode(read(spark, folder, "documents").select("doc_id", "text"), tokenizer_path())
    return coded.select(
        "doc_id", "bpe.n_tokens", F.sha2("bpe.ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("bpe.decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def scan_for_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, a digest of their spans, and all spans."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(docs).alias("spans"))
    base = F.filter("spans", lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read(spark, folder, "documents"), shingle_words=4, radius=4)


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model trained on the labels that are not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = train_quality(docs, read(spark, folder, "labels"), ~held_out())
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and number of links of every vector."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"), threshold=0.98)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a model trained on the labels that are not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read(spark, folder, "labels"), ~held_out())
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's token pieces in sequences of 2048 tokens."""
    return pack_documents(read(spark, folder, "documents"), tokenizer_path(), capacity=2048)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from profiles of the documents that are not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language_of(docs, learn_languages(docs, ~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )


def resample_toward_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words are like those of the benchmark texts."""
    return importance_ranks(read(spark, folder, "documents"), read(spark, folder, "benchmark"), percent=25)


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, from a model of all but a fixed tenth of the documents."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    apart = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return katz_scores_within(docs, ~apart).select(
        "doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes from each source, in every order of the filters."""
    failures = document_failures(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return filter_interactions(failures)
