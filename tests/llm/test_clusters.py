"""Clusters of vectors against plain k-means in Python's whole numbers. All vectors are made up."""

from __future__ import annotations

import hashlib
import math
import random

from unifeed.llm.clusters import cluster_vectors

ROWS = "vec_id long, embedding array<float>, cluster string, code int"


def plain_clusters(vectors: dict[int, list[float]], k: int, rounds: int) -> list[tuple]:
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    start = sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centres = [whole[i] for i in start]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centres)), key=lambda j: (far(v, centres[j]), j))
    for _ in range(rounds):
        own = {i: nearest(v) for i, v in whole.items()}
        for j in range(len(centres)):
            if members := [whole[i] for i in own if own[i] == j]:
                centres[j] = [sum(c) // len(members) for c in zip(*members)]
    own = {i: nearest(v) for i, v in whole.items()}
    distance = {i: far(whole[i], centres[own[i]]) for i in own}
    inertia = {j: sum(d for i, d in distance.items() if own[i] == j) for j in range(len(centres))}
    return sorted((i, own[i], distance[i], inertia[own[i]], sum(inertia.values()),
                   hashlib.sha256(",".join(map(str, centres[own[i]])).encode()).hexdigest()) for i in own)


def as_floats(rows):
    """The values as Spark stores them, in single precision."""
    import numpy as np
    return {i: [float(np.float32(x)) for x in v] for i, v in rows.items()}


def test_equals_plain_clusters(spark):
    draw = random.Random(5)
    for size, n in ((64, 300), (5, 200)):
        centres = [[draw.gauss(0, 0.3) for _ in range(size)] for _ in range(5)]
        good = {i: [draw.gauss(x, 0.1) for x in draw.choice(centres)] for i in range(n)}
        good[n] = good[n + 1] = good[3]  # repeated vectors
        good[n + 2] = [50.0] * size      # far away from all others
        odd = [(900, None), (901, []), (902, [0.1] * (size - 1)), (903, [None] + [0.1] * (size - 1)),
               (904, [float("nan")] * size), (905, [float("inf")] * size)]
        df = spark.createDataFrame([(i, v, "x", 0) for i, v in [*good.items(), *odd]], ROWS)
        got = sorted(map(tuple, cluster_vectors(df, size=size).collect()))
        assert got == plain_clusters(as_floats(good), 8, 10)


def test_few_vectors_and_extremes(spark):
    few = {1: [1.0, 2.0], 2: [1.0, 2.0], 7: [-3.0, 0.5]}
    df = spark.createDataFrame([(i, v, "x", 0) for i, v in few.items()], ROWS)
    assert sorted(map(tuple, cluster_vectors(df, size=2).collect())) == plain_clusters(few, 8, 10)
    assert cluster_vectors(df, size=3).count() == 0
    assert cluster_vectors(df.limit(0)).count() == 0
    huge = spark.createDataFrame([(None, [3e38, -3e38], "x", 0), (1, [0.0, 0.0], "x", 0)], ROWS)
    assert cluster_vectors(huge, size=2).count() == 2
