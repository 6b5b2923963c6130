"""Work of nearest neighbours: shards share tasks with no other, queries walk a graph together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from unifeed.llm import neighbours


def test_each_shard_has_a_partition_of_its_own(spark):
    vectors = np.random.default_rng(4).normal(size=(400, 4))
    table = spark.createDataFrame([([i], v.tolist()) for i, v in enumerate(vectors)],
                                  "ids array<long>, embedding array<double>")
    places = neighbours.dealt(table).select("shard", F.spark_partition_id().alias("place")).distinct().collect()
    assert len(places) == len({r.shard for r in places}) == len({r.place for r in places}) >= neighbours.SHARDS


def test_queries_are_compared_together(monkeypatch):
    vectors = np.random.default_rng(5).normal(size=(3000, 32))
    graph, calls, plain = neighbours.Graph(neighbours.lifted(vectors)), [], neighbours.Graph.distance
    monkeypatch.setattr(neighbours.Graph, "distance",
                        lambda self, query, ids: calls.append(1) or plain(self, query, ids))
    found = graph.settled(np.c_[vectors[:1000], np.zeros(1000)], 10)
    best = np.argsort(-(vectors[:1000] @ vectors.T), axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) for a, b in zip(found.tolist(), best.tolist())]) >= 9
    assert len(calls) <= 60
