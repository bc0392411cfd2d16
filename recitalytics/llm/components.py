"""Connected components of large graphs, and of small ones inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recitalytics.plans.refresh import stage


def component_roots(size: int, a: np.ndarray, b: np.ndarray, root: np.ndarray | None = None) -> np.ndarray:
    """Smallest index that each of ``size`` nodes reaches over the links ``a[i] - b[i]``.

    ``root`` holds the result for earlier links and is carried on from.
    """
    root = np.arange(size) if root is None else root.copy()
    while True:
        low = np.minimum(root[a], root[b])
        open_links = (root[a] != low) | (root[b] != low)
        if not open_links.any():
            return root
        a, b, low = a[open_links], b[open_links], low[open_links]
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (``a``, ``b``: long): ``node``, ``component`` (its smallest node).

    Nodes link in turn their larger neighbours, then themselves and their smaller ones,
    to the smallest neighbour (large-star and small-star), until every
    component is a star around its smallest node.  Each turn is one written
    table in the shared folder; only its row count and checksum reach the
    driver.  Null nodes and loops are left out; an empty table gives no rows.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stage(links)
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(nearest, "a")
        links = stage(
            small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(nearest.select("a", F.col("least").alias("b")))
            .distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
