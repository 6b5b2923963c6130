"""Stopped full loads, reruns of JSON builds, and number formats in JSON cells."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from unifeed.functions import json as J
from unifeed.plans.reports import (BuildOptions, full_load, incremental_load, quarantine_path,
                                   refresh)
from unifeed.sources.sinks import MERGE_LOG, MergeStopped
from unifeed.sources.warehouse import Warehouse
from unifeed.specs import CAMPAIGN, JSON


def test_partial_full_load_is_built_again(spark, sf001, tmp_path):
    wh, path = Warehouse(spark, sf001), str(tmp_path / "target")
    rows = full_load(wh, CAMPAIGN, path).count()
    # what a load stopped halfway leaves: some dates, and no record of an end
    shutil.rmtree(f"{path}/{MERGE_LOG}")
    for part in sorted(tmp_path.glob("target/date=*"))[::2]:
        shutil.rmtree(part)
    assert refresh(wh, CAMPAIGN, path).mode == "full"
    assert spark.read.parquet(path).count() == rows
    assert refresh(wh, CAMPAIGN, path).mode == "incremental"


def test_quarantine_survives_a_stop_and_never_repeats(spark, sf001, tmp_path):
    wh, path, options = Warehouse(spark, sf001), str(tmp_path / "target"), BuildOptions(encoding=JSON)
    full_load(wh, CAMPAIGN, path, options)
    whole = spark.read.parquet(quarantine_path(path)).count()
    middle = wh.table("campaign_feed_json").agg(F.percentile("feed_batch_runtime", 0.5)).first()[0]
    full_load(wh, CAMPAIGN, path, options, before=int(middle))
    with pytest.raises(MergeStopped):
        incremental_load(wh, CAMPAIGN, path, options, lookback_ms=10**13, groups=4, stop_after=1)
    incremental_load(wh, CAMPAIGN, path, options)
    incremental_load(wh, CAMPAIGN, path, options, lookback_ms=10**12)
    assert spark.read.parquet(quarantine_path(path)).count() == whole


def test_whole_numbers_with_decimals(spark):
    cells = spark.createDataFrame([('[{"n": "12.0"}, {"n": 2.5}, {"n": "7"}, {"n": "x"}]',)], "c string")
    numbers = F.transform(J.elements(J.parse("c")), lambda e: J.field(e, "n", "bigint"))
    assert cells.select(numbers).first()[0] == [12, 3, 7, None]
