"""Near-duplicate vectors by cosine, compared tile by tile in the order of principal components.

After a rotation to principal components the first few dimensions hold most of
a vector's length.  Products are accumulated from there, and the norms of the
rest bound what is still to come: a pair is dropped as soon as it cannot reach
the threshold.  The leading component also tells which tiles need to meet.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recitalytics.llm.components import component_roots, connected_components
from recitalytics.llm.tasks import match_groups, ship_package
from recitalytics.llm.vectors import bounded_sample, is_usable, matrix, usual_dims
from recitalytics.plans.refresh import stage

#: Room for rounding in the bounds; pairs are settled by their exact cosine.
SLACK = 1e-9


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Orthogonal axes (columns) by falling share of the sample's squared length."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1]


class Tiles:
    """Unit vectors in principal-component order, with the norms of what follows each step."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray):
        self.unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.turned = self.unit @ axes
        dims = axes.shape[0]
        self.steps = [*range(0, dims, max(1, dims // 4)), dims]
        squares = np.cumsum(self.turned[:, ::-1] ** 2, axis=1)[:, ::-1]
        self.rest = [np.sqrt(squares[:, s]) if s < dims else np.zeros(len(vectors)) for s in self.steps]

    def close_pairs(self, some: np.ndarray, home: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Index pairs of ``some`` x ``home`` whose cosine is at least the threshold."""
        lead = self.steps[1]
        product = self.turned[some, :lead] @ self.turned[home, :lead].T
        able = product + np.outer(self.rest[1][some], self.rest[1][home]) >= threshold - SLACK
        a, b = np.nonzero(able)
        product, a, b = product[a, b], some[a], home[b]
        for low, high, rest in zip(self.steps[1:], self.steps[2:], self.rest[2:]):
            product = product + np.einsum("ij,ij->i", self.turned[a, low:high], self.turned[b, low:high])
            able = product + rest[a] * rest[b] >= threshold - SLACK
            product, a, b = product[able], a[able], b[able]
        exact = np.einsum("ij,ij->i", self.unit[a], self.unit[b]) >= threshold
        return a[exact], b[exact]


def _compare(axes: np.ndarray, threshold: float, cells: int = 1_000_000):
    def work(table: pa.Table, fresh: np.ndarray):
        tiles = Tiles(matrix(table["vector"], len(axes)), axes)
        group, label, copies = (table[c].to_numpy() for c in ("tile", "label_key", "copies"))
        home = ~table["probe"].to_numpy()
        links, root = np.zeros(len(group), np.int64), np.arange(len(group))
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        for start, stop in zip(starts, [*starts[1:], len(group)]):
            rows = np.arange(start, stop)
            own, asking = rows[home[start:stop]], rows[fresh[start:stop]]
            for some in np.array_split(asking, len(asking) * len(own) // cells + 1):
                a, b = tiles.close_pairs(some, own, threshold)
                once = (a > b) & (label[a] == label[b])
                a, b = a[once], b[once]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                root = component_roots(len(group), a, b, root)
        found = np.flatnonzero(links)
        ids = table["node"].to_numpy()
        yield pa.table({"a": ids[found], "b": ids[root[found]], "links": links[found]})

    return work


def near_duplicate_vectors(
    df: DataFrame, threshold: float = 0.98, tile_rows: int = 8_000, sample_rows: int = 20_000,
    vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Links and group of every vector among those with the same label.

    Returns ``vec_id``, ``n_links`` (other vectors with a cosine of at least
    ``threshold``), ``component_id`` (smallest id reachable over links, its own
    included) and ``kept`` (whether that is its own id).  Rows with a null
    label and vectors that are null, zero, not finite or of another than the
    usual length link with nothing.  Other columns are left out.

    Equal vectors are compared once and counted as often as they occur.  Rows
    are judged by their own vector, also where ids repeat or are null.  The
    principal axes come from at most ``sample_rows`` vectors; they decide how
    early pairs are dropped, not which pairs are found.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = df.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    dims = usual_dims(rows, "vector")
    usable = rows.where(F.col("label").isNotNull() & is_usable("vector", dims))
    merged = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = stage(merged.withColumn("node", F.monotonically_increasing_id()))
    axes = principal_axes(bounded_sample(distinct, "vector", dims, sample_rows))

    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    axis = F.array(*[F.lit(float(x)) for x in (axes[:, 0] if dims else [])]).cast("array<double>")
    along = F.aggregate(F.zip_with("vector", axis, lambda x, w: x * w), F.lit(0.0), lambda s, x: s + x)
    placed = distinct.withColumn("lead", along / norm)

    # Labels with more rows than a tile are cut along the leading component.
    sizes = distinct.groupBy("label").count().where(F.col("count") > tile_rows)
    most = sizes.agg(F.max("count")).first()[0] or 0
    shares = [i / (most // tile_rows + 1) for i in range(1, most // tile_rows + 1)]
    if shares:
        cuts = placed.join(sizes, "label", "left_semi").groupBy("label").agg(F.percentile_approx("lead", shares).alias("cuts"))
        placed = placed.join(cuts, "label", "left")
    else:
        placed = placed.withColumn("cuts", F.lit(None).cast("array<double>"))
    cuts = F.coalesce("cuts", F.array().cast("array<double>"))
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + SLACK  # no two linked unit vectors are further apart
    tile = F.size(F.filter(cuts, lambda c: c <= F.col("lead")))
    last = F.size(F.filter(cuts, lambda c: c <= F.col("lead") + reach))
    meeting = placed.select("*", tile.alias("own"), F.explode(F.sequence(tile, last)).alias("visited")).select(
        F.xxhash64("visited", "label").alias("tile"), (F.col("visited") > F.col("own")).alias("probe"),
        F.xxhash64("label").alias("label_key"), "node", "copies", "vector",
    )
    found = stage(match_groups(meeting, "tile", "a bigint, b bigint, links bigint", _compare, axes, threshold))

    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = distinct.join(links, "node", "left").join(connected_components(found), "node", "left").select(
        "label", "vector", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"),
    )
    smallest = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = known.join(smallest, "component").select("label", "vector", "n_links", "component_id")
    component_id = F.coalesce("component_id", "vec_id")
    return rows.join(named, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
