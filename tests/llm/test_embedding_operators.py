"""Embedding operators against brute force."""

import numpy as np
import pytest

from trialcart.llm.near_vectors import near_duplicate_vectors
from trialcart.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<float>"


@pytest.fixture(scope="module")
def points():
    draw = np.random.default_rng(8)
    base = draw.standard_normal((600, 16))
    group = base[0] + 0.1 * draw.standard_normal((80, 16))
    return np.vstack([base, group, base[5:8], base[5:8] * 2]).astype(np.float32)


@pytest.fixture(scope="module")
def rows(points):
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    return [(i, p.tolist()) for i, p in enumerate(points)] + [(5000 + i, v) for i, v in enumerate(odd)]


def test_links_and_components_equal_brute_force(spark, points, rows):
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    component = np.arange(len(points))
    for _ in range(len(points)):
        new = np.where(near, component[None], len(points)).min(axis=1)
        if (new == component).all():
            break
        component = new
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).toPandas().set_index("vec_id").sort_index()
    assert len(got) == len(rows)
    assert (got.n_links[:len(points)] == near.sum(axis=1) - 1).all()
    assert (got.component_id[:len(points)] == component).all()
    assert (got.n_links[len(points):] == 0).all() and got.kept[len(points):].all()
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_dense_groups_that_are_linked_are_one_component(spark):
    draw = np.random.default_rng(4)
    axes = np.linalg.qr(draw.standard_normal((32, 32)))[0]
    ends = [axes[0], 0.93 * axes[0] + np.sqrt(1 - 0.93 ** 2) * axes[1]]
    points = np.vstack([e + 0.01 * draw.standard_normal((300, 32)) for e in ends])
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    got = near_duplicate_vectors(spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(unit)], "vec_id long, embedding array<double>"))
    got = got.toPandas().set_index("vec_id").sort_index()
    assert (got.component_id == 0).all()
    assert (got.n_links == (unit @ unit.T >= 0.9).sum(axis=1) - 1).all()


def test_nearest_neighbours_reach_the_recall(spark, points, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    got = nearest(table, table.filter("vec_id % 20 = 0"), 10).toPandas()
    scores, hits = points.astype(float) @ points.astype(float).T, 0
    np.fill_diagonal(scores, -np.inf)
    asked = range(0, len(points), 20)
    for query in asked:
        own = got[got.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and (np.diff(own.score) <= 0).all()
        hits += len(set(own.vec_id) & set(np.argsort(-scores[query])[:10].tolist()))
    assert hits >= 0.9 * 10 * len(asked)
    few = spark.createDataFrame(rows[:4], SCHEMA)
    assert nearest(few, few, 10).count() == 12
    assert nearest(few.limit(0), few.limit(0)).count() == 0
