"""Recall of nearest neighbours among vectors without clusters, where long ones are near to few others."""

from __future__ import annotations

import numpy as np

from unifeed.llm import neighbours


def test_recall_of_random_directions(spark):
    n = 40_000
    vectors = np.random.default_rng(8).normal(size=(n, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    got = {}
    for row in neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect():
        got.setdefault(row.query_id, set()).add(row.vec_id)
    found = 0
    for query in range(0, n, 100):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        found += len(got[query] & set(np.argpartition(-score, 20)[:20].tolist()))
    assert found >= 0.9 * 20 * len(got) and len(got) == n // 100


def test_every_vector_of_a_star_is_led_to():
    """A centre with far points in all directions: pruning alone keeps edges to the centre only."""
    points = np.r_[np.zeros((1, 300)), np.eye(300)]
    graph = neighbours.Graph(neighbours.lifted(points))
    assert set(range(301)) <= set(graph.edges.ravel().tolist())
