"""Vector operators against brute force, on small rows with odd cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from recitalytics.llm.near_vectors import near_duplicate_vectors
from recitalytics.llm.neighbours import KMeansTree, levels_for, nearest_neighbours

DIMS = 8
ODD = [None, [0.0] * DIMS, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * DIMS, [], [1.0, 2.0]]


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(30, DIMS))
    vectors = [(centres[i % 30] + draw.normal(scale=0.1, size=DIMS)).astype(np.float32).tolist() for i in range(400)]
    vectors += [vectors[0]] * 40 + ODD
    return [(i, v, None if i % 37 == 5 else i % 30 % 4, "x") for i, v in enumerate(vectors)]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    schema = "vec_id long, embedding array<float>, label int, copies string"
    return spark.createDataFrame(rows, schema).repartition(4).cache()


def _usable(rows):
    return {i: np.array(v, float) for i, v, *_ in rows
            if v and len(v) == DIMS and None not in v and np.isfinite(v).all() and np.any(v)}


@pytest.mark.parametrize("tile_rows", [15, 8_000])
def test_links_and_groups_of_near_vectors(vectors, rows, tile_rows):
    good, label = _usable(rows), {i: x for i, _, x, _ in rows}
    linked = {i: set() for i, *_ in rows}
    for i, a in good.items():
        for j, b in good.items():
            if i != j and label[i] is not None and label[i] == label[j]:
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                    linked[i].add(j)
    component = {i: i for i in linked}
    for _ in linked:
        before = dict(component)
        component = {i: min([component[i], *[component[j] for j in linked[i]]]) for i in linked}
        if component == before:
            break
    found = {r.vec_id: r for r in near_duplicate_vectors(vectors, 0.98, tile_rows).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(x) for i, x in linked.items()}
    assert {i: r.component_id for i, r in found.items()} == component
    assert all(r.kept == (i == component[i]) for i, r in found.items())


def test_vectors_with_repeated_and_missing_ids_are_judged_by_themselves(spark):
    a, b, c = [1.0, 0.0], [0.0, 1.0], [-1.0, 0.001]
    rows = [(1, a), (1, b), (4, b), (2, a), (None, c), (None, [-1.0, 0.0]), (9, c)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, label int")
    found = sorted(map(tuple, near_duplicate_vectors(table).collect()), key=str)
    assert found == sorted([
        (1, 1, 1, True), (1, 1, 1, True), (4, 1, 1, False), (2, 1, 1, False),
        (None, 2, 9, False), (None, 2, 9, False), (9, 2, 9, True),
    ], key=str)


@pytest.mark.parametrize("bin_rows", [5, 10_000])
def test_neighbours_with_full_recall_are_the_true_ones(vectors, rows, bin_rows):
    good = _usable(rows)
    found = {}
    answer = nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=5, recall=1.0, bin_rows=bin_rows)
    for r in answer.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == {i for i in good if i % 20 == 0}
    for q, answers in found.items():
        true = sorted(((-np.einsum("i,i", good[q], v), i) for i, v in good.items() if i != q))[:5]
        assert [i for i, _ in answers] == [i for _, i in true]
        assert np.allclose([s for _, s in answers], [-s for s, _ in true], rtol=0, atol=1e-12)


def test_tree_visits_every_leaf_once():
    sample = np.random.default_rng(1).normal(size=(500, DIMS))
    tree = KMeansTree(sample)
    assert sorted(tree.visits(sample[0], tree.leaves)) == list(range(tree.leaves))
    assert set(tree.leaf_of(sample)) <= set(range(tree.leaves))


def test_leaves_follow_the_number_of_rows():
    assert [levels_for(n, 10_000, 8) for n in (0, 640_000, 640_001, 10**9)] == [2, 2, 3, 6]
    sample = np.random.default_rng(1).normal(size=(2_000, DIMS))
    assert KMeansTree(sample, levels=3).leaves > 4 * KMeansTree(sample, levels=2).leaves


@pytest.mark.parametrize("bin_rows", [20, 10_000])
def test_recall_at_the_default_setting(spark, bin_rows):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(40, 16))[draw.integers(0, 40, 4_000)] + 0.5 * draw.normal(size=(4_000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10, bin_rows=bin_rows).collect()
    products = vectors[::20] @ vectors.T
    products[np.arange(200), np.arange(0, 4_000, 20)] = -np.inf
    true = {(20 * q, int(v)) for q, row in enumerate(products) for v in np.argsort(-row)[:10]}
    assert len(true & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(true)
