"""Recall of nearest neighbours beside one very long vector."""

from __future__ import annotations

import numpy as np
import pytest

from unifeed.llm import neighbours


@pytest.mark.parametrize("longer", [1, 10_000])
def test_recall_beside_a_very_long_vector(spark, longer):
    vectors = np.random.default_rng(6).normal(size=(12_000, 16))
    vectors[77] *= longer
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()
    found = 0
    for q in range(0, 12_000, 100):
        best = [i for i in np.argsort(-(vectors @ vectors[q])) if i != q][:20]
        found += len(set(best) & {r.vec_id for r in got if r.query_id == q})
    print("recall", found / (20 * 120))
    assert found >= 0.9 * 20 * 120
