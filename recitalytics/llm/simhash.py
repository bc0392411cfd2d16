"""Near-duplicate texts by SimHash fingerprints and BK-trees.

Fingerprints of texts that share most of their word shingles differ in few
bits.  Close fingerprints are found in BK-trees, whose nodes keep their
children by Hamming distance: a search follows only the edges whose distance
differs from its own by no more than the radius.

The trees are shards of the fingerprints.  Two fingerprints within the radius
agree on at least two of ``radius + 2`` blocks of bits, so each fingerprint
has one tree for every pair of blocks, with those that share these bits.
"""

from __future__ import annotations

from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from recitalytics.llm.components import component_roots, connected_components
from recitalytics.llm.tasks import match_groups, text_column
from recitalytics.plans.refresh import stage

BITS = 64


def fingerprint(text: str, shingle_words: int = 4, seed: int = 42) -> int:
    """SimHash of a text's word shingles, as an unsigned 64-bit number.

    ASCII capitals are lowered and words are separated by ASCII white space.  A
    bit is set if it is set in over half of the shingles' XXH64 values.  A text
    with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    width = min(shingle_words, len(words))
    shingles = map(joined.__getitem__, map(slice, starts, [s - 1 for s in starts[width:]]))
    count = len(words) - width + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64, count)
    set_bits = np.zeros(BITS, np.int64)
    for block in np.array_split(hashes, count // 100_000 + 1):
        set_bits += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(set_bits * 2 > count, bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle_words: int, seed: int):
    def work(texts: pa.Array) -> pa.Array:
        prints = [fingerprint(t.as_py() or "", shingle_words, seed) for t in texts]
        return pa.array(np.array(prints, np.uint64).view(np.int64))

    return work


class BKTrees:
    """BK-trees over distinct points, one for each value of ``tree`` (ascending), grown level by level."""

    def __init__(self, points: np.ndarray, tree: np.ndarray):
        self.points = points
        self.trees, self.roots = np.unique(tree, return_index=True)
        place = np.searchsorted(self.trees, tree)  # where each waiting point belongs: first a tree, then an edge
        waiting = np.arange(len(points))
        edges = []
        while len(waiting):
            order = np.argsort(place, kind="stable")
            waiting, place = waiting[order], place[order]
            first = np.append(True, place[1:] != place[:-1])
            node = waiting[first][np.cumsum(first) - 1]  # the first point at a place becomes its node
            edges.append(np.stack([place[first], waiting[first]]))
            distance = np.bitwise_count(points[waiting] ^ points[node]).astype(np.int64)
            waiting, place = waiting[~first], (node * (BITS + 1) + distance)[~first]
        below = np.concatenate(edges[1:], axis=1) if len(edges) > 1 else np.zeros((2, 0), np.int64)
        order = np.argsort(below[0])
        self.edge, self.child = below[0][order], below[1][order]

    def search(self, queries: np.ndarray, tree: np.ndarray, radius: int):
        """Yield ``(query, point)`` index pairs within the radius, each query in its own tree."""
        at = np.minimum(np.searchsorted(self.trees, tree), len(self.trees) - 1)
        query = np.flatnonzero(self.trees[at] == tree)
        node = self.roots[at[query]]
        while len(query):
            distance = np.bitwise_count(queries[query] ^ self.points[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            edge = node * (BITS + 1)
            low = np.searchsorted(self.edge, edge + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edge, edge + np.minimum(distance + radius, BITS), "right")
            width = high - low
            first = np.cumsum(width) - width
            query = np.repeat(query, width)
            node = self.child[np.arange(len(query)) - np.repeat(first - low, width)]


def _link(radius: int, at_once: int = 20_000):
    """Link each fingerprint to the smallest one that it is connected to within the rows at hand."""

    def work(table: pa.Table, fresh: np.ndarray):
        points = table["fingerprint"].to_numpy().view(np.uint64)
        tree, home = table["tree"].to_numpy(), ~table["probe"].to_numpy()
        own = np.flatnonzero(home)
        if not len(own):
            return
        trees = BKTrees(points[own], tree[own])
        asking = np.flatnonzero(fresh)
        root = np.arange(len(points))
        for some in np.array_split(asking, len(asking) // at_once + 1):
            for query, point in trees.search(points[some], tree[some], radius):
                root = component_roots(len(points), some[query], own[point], root)
        linked = np.flatnonzero(root != np.arange(len(points)))
        signed = points.view(np.int64)
        yield pa.table({"a": signed[linked], "b": signed[root[linked]]})

    return work


def linked_fingerprints(prints: DataFrame, radius: int = 4, home_rows: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``radius`` bits of each other.

    Not every close pair is listed, but each is connected.  A tree of more than
    ``home_rows`` fingerprints is split into that many parts as keep to the
    bound; the fingerprints of each part also search the parts after it.
    """
    blocks = radius + 2
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    kept = [m if m < 1 << 63 else m - (1 << 64) for m in (x | y for x, y in combinations(masks, 2))]
    trees = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(kept)])
    rows = prints.select("fingerprint", F.explode(trees).alias("tree"))
    sizes = rows.groupBy("tree").count().where("count > 1")
    parts = F.ceil(F.col("count") / home_rows).cast("int")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    placed = (
        rows.join(sizes.select("tree", parts.alias("parts")), "tree")
        .withColumn("part", part)
        .withColumn("visited", F.explode(F.sequence("part", F.col("parts") - 1)))
    )
    split = F.when(F.col("parts") > 1, F.xxhash64("tree", "visited")).otherwise(F.col("tree"))
    searched = placed.select(split.alias("tree"), (F.col("visited") > F.col("part")).alias("probe"), "fingerprint")
    return match_groups(searched, "tree", "a bigint, b bigint", _link, radius)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, seed: int = 42,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id that a document reaches over links, its
    own included.  Null and empty texts have fingerprint 0 and link like any
    other.  Other columns are left out; rows with a null id keep a null
    ``doc_id``.  Copies count once in the search, whatever their number.
    """
    spark = docs.sparkSession
    prints = stage(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            text_column(spark, F.col(text), "bigint", _fingerprints, shingle_words, seed).alias("fingerprint"),
        )
    )
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(linked_fingerprints(distinct, radius))
    known = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = known.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """One document of each group of near duplicates, with all columns (see ``near_duplicate_groups``).

    It is the one with the smallest id; null ids come last.  Of rows that share
    the id, one stays, and a row's group never depends on another with its id.
    """
    # Rows are told apart by a number of their own, written so that it stays the same.
    rows = stage(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    own_id = F.col("doc").getField(doc_id)
    ordered = rows.select(F.struct(own_id.isNull(), own_id, "row").alias("key"), F.col("doc").getField(text).alias("text"))
    groups = near_duplicate_groups(ordered, doc_id="key", **settings)
    copies = groups.where("doc_id <> component_id").select("doc_id.row")
    return rows.join(copies, "row", "left_anti").select("doc.*")
