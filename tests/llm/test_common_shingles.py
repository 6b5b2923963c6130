"""Shingles that many documents hold are recognised whatever their highest bit."""

from __future__ import annotations

import numpy as np

from unifeed.llm import neardup


def test_every_common_shingle_is_found(spark):
    values = np.random.default_rng(8).integers(-2**63, 2**63 - 1, 200).tolist()
    profiles = spark.createDataFrame([([(v, 50) for v in values],)], "common array<struct<shingle:bigint,n:bigint>>")
    common = neardup.common_shingles(profiles)
    items = np.array(values, np.int64).view(np.uint64)
    assert (common[np.minimum(np.searchsorted(common, items), len(common) - 1)] == items).all()
