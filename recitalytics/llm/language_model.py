"""Katz back-off language model: probabilities of whole texts from discounted n-gram counts.

Tokens are the words of the lower-cased text (A to Z only) and one end of text.
An n-gram seen up to five times gives up part of its count by the Good-Turing
estimate.  What a context's followers give up is shared among all other tokens
in proportion to their probability after the next shorter context, so that
the probabilities after every context add up to one.  After no context at all,
it goes to words never seen, which count as one token.

Texts are tokenized once, in blocks.  A block asks for the counts of its distinct
n-grams; these are added up over all blocks by 64-bit hash and sent back.  It then
knows nearly all of its texts' probabilities, and only tokens that back off are joined
with sums over their context.  No table has to fit into a task.  Null texts count
as empty ones; these consist of the end of text.  Rows that repeat an id are scored each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recitalytics.llm.tasks import map_tables
from recitalytics.plans.refresh import stage

#: Stands for the end of a text, and for the place before its first word.
END, START = 1, 2

#: Counts up to this one are discounted.
DISCOUNTED = 5

#: Texts are tokenized together up to about this many bytes, and make up a block up to the second number.
TOGETHER, BLOCK = 2_000_000, 8_000_000

#: About this many n-grams are added up together.
GRAMS = 2_000_000


def packed(values: np.ndarray) -> bytes:
    """Numbers in compressed form, sorted by the place of their bytes."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).reshape(n)


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts, and the number of tokens in each."""
    words = [t.lower().split() for t in texts]
    ids = {w: xxhash.xxh64_intdigest(w) for w in set().union(*words)}
    sizes = np.array([len(w) + 1 for w in words], np.int32)
    return np.fromiter((i for ws in words for i in (*map(ids.__getitem__, ws), END)), np.uint64, sizes.sum()), sizes


def _blocks():
    """Blocks of texts: their distinct words, and each token as the number of its word, frequent words first."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        first, made = TaskContext.get().partitionId() << 16, 0
        rows, parts, size = [], [], 0

        def block() -> pa.Table:
            tokens, sizes = (np.concatenate(p) for p in zip(*parts))
            words, codes, n = np.unique(tokens, return_inverse=True, return_counts=True)
            order = np.argsort(-n, kind="stable")
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order))
            texts = pa.Table.from_batches(rows).drop_columns("text")
            return pa.table({
                "block": [first + made], "tokens": [len(tokens)],
                "words": [packed(words[order])], "codes": [packed(rank[codes])], "sizes": [packed(sizes)],
            } | {c: pa.ListArray.from_arrays([0, len(texts)], texts[c].combine_chunks()) for c in texts.column_names})

        for batch in batches:
            texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
            start, waiting = 0, 0
            for i, text in enumerate(texts):
                waiting += len(text) + 1
                if waiting > TOGETHER or i == len(texts) - 1:
                    rows.append(batch.slice(start, i + 1 - start))
                    parts.append(_tokens(texts[start : i + 1]))
                    start, size, waiting = i + 1, size + waiting, 0
                    if size > BLOCK:
                        yield block()
                        rows, parts, size, made = [], [], 0, made + 1
        if parts:
            yield block()

    return work


def _after(grams: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Hashes of n-grams that begin one token earlier."""
    return (grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + earlier


class Block:
    """Tokens of a block: ``grams[n]`` are hashes of each token with the ``n`` before it."""

    def __init__(self, row: dict, order: int):
        self.id = row["block"]
        self.sizes = unpacked(row["sizes"], np.int32)
        tokens = unpacked(row["words"], np.uint64)[unpacked(row["codes"], np.int32)]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        place = np.arange(len(tokens)) - self.starts[self.owner]
        self.grams = [tokens]
        for back in range(1, order):
            self.grams.append(_after(self.grams[-1], np.where(place >= back, np.roll(tokens, back), np.uint64(START))))
        self.trained = np.array(row["trained"], bool)
        self.scored = np.array(row["scored"], bool)

    def contexts(self, length: int) -> np.ndarray:
        """Hashes of the ``length`` tokens before each token."""
        nothing = np.array([START], np.uint64)
        for _ in range(length - 1):
            nothing = _after(nothing, np.uint64(START))
        found = np.roll(self.grams[length - 1], 1)
        found[self.starts] = nothing
        return found


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.Array]]:
    """Each stored block by itself, and the ids of its texts."""
    for batch in batches:
        ids, others = batch["doc_id"], batch.drop_columns("doc_id")
        for i in range(len(batch)):
            yield others.slice(i, 1).to_pylist()[0], ids[i].values


def _asking(order: int, buckets: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for row, _ in _rows(batches):
            block = Block(row, order)
            learned = block.trained[block.owner]
            for length, grams in enumerate(block.grams):
                distinct, place = np.unique(grams, return_inverse=True)
                n = np.bincount(place, learned, len(distinct)).astype(np.int32)
                bucket = (distinct >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                ends = np.searchsorted(bucket, np.arange(buckets + 1))
                filled = np.flatnonzero(np.diff(ends))
                parts = [slice(ends[b], ends[b + 1]) for b in filled]
                yield pa.table({
                    "length": np.full(len(parts), length, np.int32), "bucket": filled.astype(np.int32), "block": np.full(len(parts), block.id),
                    "grams": [packed(np.diff(distinct[p], prepend=np.uint64(0))) for p in parts], "n": [packed(n[p]) for p in parts],
                })

    return work


def _add_up(asked: pa.Table) -> pa.Table:
    """Total counts for every block that asked, and how many n-grams have each small count."""
    grams = [np.cumsum(unpacked(g, np.uint64), dtype=np.uint64) for g in asked["grams"].to_pylist()]
    n = np.concatenate([unpacked(c, np.int32) for c in asked["n"].to_pylist()])
    distinct, place = np.unique(np.concatenate(grams), return_inverse=True)
    total = np.bincount(place, n, len(distinct)).astype(np.int64)
    answers = np.split(total[place], np.cumsum([len(g) for g in grams])[:-1])
    small = np.bincount(np.minimum(total, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
    facts = [[int(total.sum()), int((total > 0).sum()), *small[1 : DISCOUNTED + 2].tolist()]] + [None] * (len(grams) - 1)
    return pa.table({
        "length": asked["length"], "bucket": asked["bucket"], "block": asked["block"],
        "totals": pa.array([packed(a) for a in answers], pa.binary()), "facts": pa.array(facts, pa.list_(pa.int64())),
    })


def good_turing(counts_of_counts: dict[int, int], most: int = DISCOUNTED) -> list[float]:
    """Share that an n-gram seen 1, 2, ... ``most`` times keeps of its count.

    Where the counts are too few or too odd for the estimate to lie between 0 and 1, the n-gram
    keeps all but the share of n-grams seen once among those seen once or twice, divided by its count.
    """
    n = [counts_of_counts.get(r, 0) for r in range(most + 2)]
    beyond = (most + 1) * n[most + 1] / n[1] if n[1] else 1.0
    plain = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    kept = []
    for r in range(1, most + 1):
        share = ((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond) if n[r] and beyond < 1 else 0.0
        kept.append(share if 0 < share < 1 else 1 - plain / r)
    return kept


@dataclass(frozen=True)
class Facts:
    """What is known of all learned texts: tokens, distinct words, and the shares kept by n-grams of each length."""

    tokens: int
    words: int
    shares: list[np.ndarray]
    total: float
    unseen: float


def _facts(answers: DataFrame, order: int) -> Facts:
    sums = [F.sum(F.get("facts", F.lit(i))) for i in range(DISCOUNTED + 3)]
    found = {r[0]: r[1:] for r in answers.where("facts is not null").groupBy("length").agg(*sums).collect()}
    shares = []
    for length in range(order):
        small = found.get(length, [0] * (DISCOUNTED + 3))[2:]
        shares.append(np.array([0.0, *good_turing(dict(enumerate(small, 1))), 1.0]))
    tokens, words, *small = found.get(0, [0] * (DISCOUNTED + 3))
    given = sum(r * n * (1 - shares[0][r]) for r, n in enumerate(small[:DISCOUNTED], 1))
    # Words that give nothing up leave one more, unseen, token to the others.
    left, total = (given, tokens) if given > 1e-6 else (1.0, tokens + 1)
    return Facts(tokens, words, shares, total, left / total)


#: Columns of the three kinds of rows that blocks give: texts, sums over contexts, and tokens that need such sums.
FOUND = {
    "row": "long", "n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double", "length": "int",
    "context": "long", "parent": "long", "seen": "long", "given": "double", "below": "double", "backs_off": "boolean",
}
_ARROW = {"long": pa.int64(), "double": pa.float64(), "int": pa.int32(), "boolean": pa.bool_()}


def _found(ids: pa.Array, columns: dict) -> pa.Table:
    """A table with all columns; those not given are null."""
    n = len(columns["length" if "length" in columns else "row"])
    whole = {c: pa.array(columns[c], _ARROW[t]) if c in columns else pa.nulls(n, _ARROW[t]) for c, t in FOUND.items()}
    return pa.table({"doc_id": ids if "score" in columns else pa.nulls(n, ids.type)} | whole)


def _scoring(order: int, facts: Facts):
    """Scores of the texts as far as a block knows them, sums over contexts, and tokens that need such sums."""

    def by_context(length: int, block: Block, counts: list[np.ndarray], after: np.ndarray, pending: np.ndarray, first: int):
        """Tables of one context length; ``after`` has the number of times that each token's context was seen."""
        n, learned = counts[length], block.trained[block.owner]
        contexts, start, place = np.unique(block.contexts(length), return_index=True, return_inverse=True)
        share, shorter = facts.shares[length][np.minimum(n, DISCOUNTED + 1)], counts[length - 1]
        below = shorter * facts.shares[length - 1][np.minimum(shorter, DISCOUNTED + 1)]
        # Every n-gram is met n times over all blocks, so an nth at a time adds up to one.
        given = np.bincount(place, learned * (1 - share), len(contexts))
        below = np.bincount(place, learned * below / np.maximum(n, 1), len(contexts))
        used = np.bincount(place, learned, len(contexts)) > 0
        parent = block.contexts(length - 1)[start] if length > 1 else np.zeros(len(contexts), np.uint64)
        yield {
            "length": np.full(used.sum(), length, np.int32), "context": contexts[used].view(np.int64),
            "parent": parent[used].view(np.int64), "seen": after[start][used], "given": given[used], "below": below[used],
        }
        backs_off = pending & (n == 0) & (after > 0)
        unsure = pending & (n > 0) & (given[place] <= 1e-6)
        for kind, chosen in (("backs_off", backs_off), ("unsure", unsure)):
            where = np.flatnonzero(chosen)
            yield {
                "length": np.full(len(where), length, np.int32), "context": contexts[place[where]].view(np.int64),
                "row": first + block.owner[where], "backs_off": np.full(len(where), kind == "backs_off"),
            }

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for row, ids in _rows(batches):
            block, counts = Block(row, order), []
            for length, grams in enumerate(block.grams):
                parts = sorted((a["bucket"], a["totals"]) for a in row["answers"] if a["length"] == length)
                totals = np.concatenate([unpacked(t, np.int64) for _, t in parts])
                counts.append(totals[np.unique(grams, return_inverse=True)[1]])
            first, texts = block.id << 25, len(block.sizes)
            texts_learned = counts[0][block.starts[0] + block.sizes[0] - 1]  # as many as ends of text
            pending, score = block.scored[block.owner], np.zeros(len(block.owner))
            for length in range(order - 1, 0, -1):
                after = np.roll(counts[length - 1], 1)
                after[block.starts] = texts_learned
                yield from (_found(ids, t) for t in by_context(length, block, counts, after, pending, first))
                n = counts[length]
                found = pending & (n > 0)
                kept = n[found] * facts.shares[length][np.minimum(n[found], DISCOUNTED + 1)]
                score[found] = np.log10(kept / after[found])
                pending = pending & ~found
            n = counts[0]
            kept = n * facts.shares[0][np.minimum(n, DISCOUNTED + 1)] / facts.total
            score[pending] = np.log10(np.where(n > 0, kept, facts.unseen)[pending])
            base = np.log10((n + 0.1) / (facts.tokens + 0.1 * (facts.words + 1)))
            chosen = np.flatnonzero(block.scored)
            yield _found(ids.take(pa.array(chosen)), {
                "row": first + chosen,
                "n_tokens": block.sizes[chosen].astype(np.int64),
                "n_known": np.bincount(block.owner, n > 0, texts).astype(np.int64)[chosen],
                "base_score": np.bincount(block.owner, base, texts)[chosen], "score": np.bincount(block.owner, score, texts)[chosen],
            })

    return work


def _backed_off(found: DataFrame, order: int, total_words: float) -> DataFrame:
    """What sums over contexts add to the texts' scores, a row for each token that needs them."""
    sums = found.where("row is null").groupBy("length", "context").agg(
        F.max("parent").alias("parent"), F.max("seen").alias("seen"), F.sum("given").alias("given"), F.sum("below").alias("below")
    )
    # A context whose followers give nothing up gets one more, unseen, follower.
    total = F.col("seen") + F.when(F.col("given") > 1e-6, 0).otherwise(1)
    sums = sums.withColumn("total", total)
    kept = (F.col("seen") - F.col("given")) / F.col("total")
    parts = []
    for length in range(1, order):
        here = sums.where(F.col("length") == length)
        if length == 1:
            here = here.withColumn("whole", F.lit(float(total_words)))
        else:
            shorter = sums.where(F.col("length") == length - 1).select(F.col("context").alias("parent"), F.col("total").alias("whole"))
            here = here.join(shorter, "parent")
        parts.append(here.select(
            "length", "context", F.log10(F.col("seen") / F.col("total")).alias("change"),
            F.log10((1 - kept) / (1 - F.col("below") / F.col("whole"))).alias("log_backoff"),
        ))
    weights = parts[0]
    for part in parts[1:]:
        weights = weights.unionByName(part)
    tokens = found.where("context is not null and row is not null").select("row", "length", "context", "backs_off")
    score = F.when(F.col("backs_off"), F.col("log_backoff")).otherwise(F.col("change"))
    return tokens.join(weights, ["length", "context"]).select("row", score.alias("score"))


def _scores(docs: DataFrame, order: int) -> DataFrame:
    """Scores of the rows marked ``scored``, learned from those marked ``trained``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        "block long, tokens long, words binary, codes binary, sizes binary, "
        f"doc_id array<{id_type}>, trained array<boolean>, scored array<boolean>"
    )
    blocks = stage(map_tables(docs.select("doc_id", "text", "trained", "scored"), schema, _blocks))
    buckets = 1 + (blocks.agg(F.sum("tokens")).first()[0] or 0) // GRAMS
    asked = map_tables(blocks, "length int, bucket int, block long, grams binary, n binary", _asking, order, buckets)
    answers = stage(asked.groupBy("length", "bucket").applyInArrow(
        _add_up, "length int, bucket int, block long, totals binary, facts array<long>"
    ))
    facts = _facts(answers, order)
    by_block = answers.groupBy("block").agg(F.collect_list(F.struct("length", "bucket", "totals")).alias("answers"))
    columns = f"doc_id {id_type}, " + ", ".join(f"{c} {t}" for c, t in FOUND.items())
    found = stage(map_tables(blocks.join(by_block, "block"), columns, _scoring, order, facts))
    texts = found.where("n_tokens is not null").select("row", "doc_id", "n_tokens", "n_known", "base_score", "score")
    if order > 1:
        more = _backed_off(found, order, facts.total).groupBy("row").agg(F.sum("score").alias("more"))
        texts = texts.join(more, "row", "left").withColumn("score", F.col("score") + F.coalesce("more", F.lit(0.0)))
    return texts.select("doc_id", "n_tokens", "n_known", F.lit(facts.tokens).cast("long").alias("train_tokens"), "base_score", "score")


@dataclass(frozen=True)
class KatzModel:
    """Texts to learn from, and the longest n-grams to count; they are counted together with the texts to score."""

    texts: DataFrame
    order: int


def train_katz(docs: DataFrame, order: int = 2, text: str = "text") -> KatzModel:
    """A model of the n-grams of all ``docs`` up to ``order`` tokens."""
    return KatzModel(docs.select(F.col(text).alias("text")), order)


def katz_scores(docs: DataFrame, model: KatzModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text, one row for each row of ``docs``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``; ``base_score`` takes each token
    by itself, with a tenth added to every count.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.lit(False).alias("trained"), F.lit(True).alias("scored"))
    learned = model.texts.select(
        F.lit(None).cast(docs.schema[doc_id].dataType).alias("doc_id"), "text", F.lit(True).alias("trained"), F.lit(False).alias("scored")
    )
    return _scores(rows.unionByName(learned), model.order)


def katz_scores_within(
    docs: DataFrame, trained: Column, order: int = 2, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Like ``katz_scores`` with a model of those ``docs`` where ``trained`` is true, reading each text once."""
    return _scores(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(trained, F.lit(False)).alias("trained"), F.lit(True).alias("scored")
    ), order)
