"""Approximate nearest neighbours by inner product in a hierarchical k-means tree.

A query visits the leaves best bin first: a priority queue holds the nodes met
so far by the inner product of query and centre.  How many leaves are visited
is calibrated: for some of the queries the true neighbours are found by brute
force, and visits are widened until they hold the wanted share of them.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recitalytics.llm.tasks import map_tables, match_groups
from recitalytics.llm.vectors import bounded_sample, is_usable, matrix, usual_dims
from recitalytics.plans.refresh import stage


class KMeansTree:
    """Tree of centres; leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, branches: int = 8, levels: int = 2, seed: int = 5):
        self.centres: list[np.ndarray] = []  # of each inner node's children
        self.children: list[list[int]] = []  # inner nodes from 0, leaves as -1 - leaf
        self.leaves = 0
        self.dims = sample.shape[1]
        rng = np.random.default_rng(seed)
        self.root = self._grow(sample, branches, levels, rng)

    def _grow(self, rows: np.ndarray, branches: int, levels: int, rng: np.random.Generator) -> int:
        if levels == 0 or len(rows) <= branches:
            self.leaves += 1
            return -self.leaves
        centres = rows[rng.choice(len(rows), branches, replace=False)]
        for _ in range(10):
            near = nearest_centre(rows, centres)
            centres = np.stack([rows[near == i].mean(0) if (near == i).any() else c for i, c in enumerate(centres)])
        near = nearest_centre(rows, centres)
        node = len(self.centres)
        self.centres.append(centres)
        self.children.append([])
        self.children[node] = [self._grow(rows[near == i], branches, levels - 1, rng) for i in range(branches)]
        return node

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        at = np.full(len(rows), self.root)
        while (at >= 0).any():
            for node in np.unique(at[at >= 0]).tolist():
                here = np.flatnonzero(at == node)
                at[here] = np.array(self.children[node])[nearest_centre(rows[here], self.centres[node])]
        return -1 - at

    def visits(self, query: np.ndarray, leaves: int) -> list[int]:
        """The first ``leaves`` leaves to visit, best bin first."""
        waiting, visited = [(0.0, self.root)], []
        while waiting and len(visited) < leaves:
            _, node = heapq.heappop(waiting)
            if node < 0:
                visited.append(-1 - node)
            else:
                for product, child in zip((self.centres[node] @ query).tolist(), self.children[node]):
                    heapq.heappush(waiting, (-product, child))
        return visited


def levels_for(rows: int, leaf_rows: int, branches: int) -> int:
    """Levels of a tree whose leaves hold about ``leaf_rows`` of the rows each, and at least two."""
    levels = 2
    while branches**levels * leaf_rows < rows:
        levels += 1
    return levels


def nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * rows @ centres.T, axis=1)


def best_products(queries: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index pairs and inner products of each query's ``k`` best rows, with all that tie with the last."""
    products = queries @ rows.T
    last = np.partition(products, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(queries), -np.inf)
    with np.errstate(invalid="ignore"):
        query, row = np.nonzero(products >= (last - 1e-9 * np.abs(last))[:, None])
    # Summed row by row: equal vectors get equal products whatever their place.
    return query, row, np.einsum("ij,ij->i", queries[query], rows[row])


def _with_leaf(tree: KMeansTree):
    def work(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield table.append_column("leaf", pa.array(tree.leaf_of(matrix(table["vector"], tree.dims))))

    return work


def _brute_force(queries: np.ndarray, k: int):
    def work(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            query, row, score = best_products(queries, matrix(table["vector"], queries.shape[1]), k)
            yield pa.table({"query": query, "leaf": table["leaf"].to_numpy()[row],
                            "vec_id": table["vec_id"].to_numpy()[row], "score": score})

    return work


def _visit(tree: KMeansTree, leaves: int, parts: dict[int, int]):
    def work(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            visited = [
                [leaf << 32 | part for leaf in tree.visits(q, leaves) for part in range(parts.get(leaf, 0))]
                for q in matrix(table["vector"], tree.dims)
            ]
            row = np.repeat(np.arange(len(visited)), [len(v) for v in visited])
            groups = np.array([g for v in visited for g in v], np.int64)
            yield table.take(pa.array(row)).append_column("bin", pa.array(groups))

    return work


def _search(k: int, cells: int = 2_000_000):
    def work(table: pa.Table, fresh: np.ndarray):
        ids, bins = table["vec_id"].to_numpy(), table["bin"].to_numpy()
        probe = table["probe"].to_numpy()
        vectors = matrix(table["vector"], len(table["vector"][0]))
        starts = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
        for start, stop in zip(starts, [*starts[1:], len(bins)]):
            rows = np.arange(start, stop)
            home, asking = rows[~probe[start:stop]], rows[probe[start:stop] & fresh[start:stop]]
            if len(home) and len(asking):
                for some in np.array_split(asking, len(asking) * len(home) // cells + 1):
                    query, row, score = best_products(vectors[some], vectors[home], k)
                    yield pa.table({"query": ids[some[query]], "vec_id": ids[home[row]], "score": score})

    return work


def _first(df: DataFrame, k: int, by: str, *order: Column | str) -> DataFrame:
    """The first ``k`` rows of each ``by``, numbered from 1 as ``rank``."""
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= k)


def nearest_neighbours(
    df: DataFrame, is_query: Column, k: int = 20, recall: float = 0.96, calibration_queries: int = 200,
    sample_rows: int = 20_000, bin_rows: int = 10_000, branches: int = 8,
    vec_id: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows with the largest inner product found.

    Returns ``query_id``, ``rank`` (from 1; ties go to the smaller id),
    ``vec_id`` and ``score``, in double precision.  With fewer other rows, all
    are returned.  Vectors that are null, zero, not finite or of another than
    the usual length take no part, nor do other columns.

    The tree is fitted on at most ``sample_rows`` vectors and indexes all.  It
    has as many levels as leaves of about ``bin_rows`` vectors take, so a visit costs the
    same in a table of any size; the sample bounds the number of leaves.
    Visits are widened until ``calibration_queries`` of the queries find
    ``recall`` of their true neighbours.  Of equal vectors only the ``k + 1``
    with the smallest ids can be among the results, so only these are indexed;
    equal queries are searched once.  A leaf that still has more than ``bin_rows``
    vectors is split into parts, and its visitors go to each of them.
    """
    spark = df.sparkSession
    rows = df.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    dims = usual_dims(rows, "vector")
    usable = rows.where(is_usable("vector", dims))
    indexed = _first(usable.select("vec_id", "vector"), k + 1, "vector", "vec_id").drop("rank")
    schema = f"vec_id bigint, vector {dict(rows.dtypes)['vector']}"
    queries = usable.where("asks").select(F.col("vec_id").alias("query_id"), "vector")
    asked = stage(queries.groupBy("vector").agg(F.min("query_id").alias("vec_id")).select("vec_id", "vector"))

    levels = levels_for(usable.count(), bin_rows, branches)
    tree = KMeansTree(bounded_sample(usable, "vector", dims, sample_rows), branches, levels)
    shared = spark.sparkContext.broadcast(tree)
    leaves = stage(map_tables(indexed, f"{schema}, leaf bigint", _with_leaf, shared))

    trial = bounded_sample(asked, "vector", dims, calibration_queries)
    found = map_tables(leaves, "query bigint, leaf bigint, vec_id bigint, score double", _brute_force, trial, k + 1)
    true = _first(found, k + 1, "query", F.desc("score"), "vec_id").select("query", "leaf").collect()
    orders = [{leaf: i for i, leaf in enumerate(tree.visits(q, tree.leaves), 1)} for q in trial]
    needed = np.sort([orders[r.query][r.leaf] for r in true])
    visited = int(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else 1

    parts = leaves.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / bin_rows).alias("parts"))
    sizes = {r["leaf"]: r["parts"] for r in parts.collect()}  # no more leaves than sampled vectors
    home = leaves.join(F.broadcast(parts), "leaf").select(
        "vec_id", "vector",
        F.shiftleft("leaf", 32).bitwiseOR(F.pmod(F.xxhash64("vec_id"), "parts")).alias("bin"),
        F.lit(False).alias("probe"),
    )
    visitors = map_tables(asked, f"{schema}, bin bigint", _visit, shared, visited, sizes).withColumn("probe", F.lit(True))
    near = match_groups(
        home.unionByName(visitors), "bin", "query bigint, vec_id bigint, score double", _search, k + 1
    )
    best = _first(near, k + 1, "query", F.desc("score"), "vec_id").drop("rank")
    own = queries.join(asked.withColumnRenamed("vec_id", "query"), "vector").select("query_id", "query")
    answers = own.join(best, "query").where("vec_id <> query_id")
    return _first(answers, k, "query_id", F.desc("score"), "vec_id").select("query_id", "rank", "vec_id", "score")
