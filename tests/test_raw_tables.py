"""Reports built from separately stored raw tables equal those built from one combined feed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixtures import DEDUP_ROWS, TABLE, campaign_feed, campaign_row, catalog, day, rates, to_json_feed
from unifeed.__main__ import main
from unifeed.plans.reports import BuildOptions, build_report
from unifeed.sources.feeds import FieldTypeError, MissingFieldError, read_tables
from unifeed.sources.warehouse import Warehouse
from unifeed.specs import CAMPAIGN, JSON, NATIVE

OTHER = "Birch_CA_SearchAdsBQ_campaign"
UNLISTED = "Birch_FR_SearchAdsBQ_campaign"


def _feed(spark):
    rows = [campaign_row(*r[:5], r[5], i + 1) for i, r in enumerate(DEDUP_ROWS)]
    rows += [campaign_row(1, "Alpha", "2024-01-01", "CAD", [99], day(3), 50, table=t)
             for t in (OTHER, UNLISTED)]
    return campaign_feed(spark, rows)


def _store(feed, names, folder):
    for name in names:
        feed.where(F.col("source_table") == name).drop("source_table").write.parquet(f"{folder}/{name}")


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.drop("_last_updated").collect())


def test_separate_tables_give_the_same_report(spark, tmp_path):
    data = str(tmp_path)
    native = _feed(spark)
    rates(spark).write.parquet(f"{data}/currency_rates.parquet")
    listed = [TABLE, OTHER, "Cedar_US_SearchAdsBQ_campaign"]  # the last one holds no rows
    catalog(spark, listed).unionByName(catalog(spark, listed, "adwarehouse_json")).write.parquet(
        f"{data}/feed_catalog.parquet")
    for encoding, feed in ((NATIVE, native), (JSON, to_json_feed(native))):
        feed.write.parquet(f"{data}/{Warehouse(spark, data).feed_name(CAMPAIGN, encoding)}.parquet")
        _store(feed, [TABLE, OTHER, UNLISTED], f"{data}/{encoding}")
        options = BuildOptions(encoding=encoding)
        combined = build_report(Warehouse(spark, data), CAMPAIGN, options)
        separate = build_report(Warehouse(spark, data, f"{data}/{encoding}"), CAMPAIGN, options)
        assert _rows(separate) == _rows(combined)
        assert {r["brand"] for r in separate.select("brand").collect()} == {"Acme", "Birch"}


def test_command_line_chooses_namespace_and_tags(spark, tmp_path):
    data = str(tmp_path)
    rates(spark).write.parquet(f"{data}/currency_rates.parquet")
    catalog(spark, [TABLE], "elsewhere").write.parquet(f"{data}/feed_catalog.parquet")
    _store(_feed(spark), [TABLE], f"{data}/raw")
    target = f"{data}/target"
    out = main(["full", "--data", data, "--target", target, "--report", "campaign", "--raw-tables",
                f"{data}/raw", "--raw-database", "elsewhere", "--default-brand", "House",
                "--store-position", "0"], spark)
    tags = spark.read.parquet(target).select("brand", "store").distinct().collect()
    assert out[0]["target_rows"] > 0
    assert [tuple(r) for r in tags] == [("House", "Acme")]


def test_names_partitions_and_schemas(spark, tmp_path):
    """Each table is known by its own folder's name and checked for itself."""
    folder = str(tmp_path / "raw")
    names = ["Café Noir+{a,b}*_US_SearchAdsBQ_campaign", "Dune_CA_SearchAdsBQ_campaign", "Elm_UK_SearchAdsBQ_campaign"]
    feed = campaign_feed(spark, [campaign_row(i, "A", "2024-01-01", "USD", [i], day(1), i, n)
                                 for i, n in enumerate(names)])
    part = lambda i: feed.where(F.col("source_table") == names[i]).drop("source_table")
    part(0).write.parquet(f"{folder}/{names[0]}")
    for load in (0, 1):
        part(1).write.parquet(f"{folder}/{names[1]}/load={load}")
    part(2).withColumn("_feed_batch_id", F.col("_feed_batch_id").cast("string")).write.parquet(f"{folder}/{names[2]}")
    got = read_tables(spark, folder, [*names, "Fir_US_SearchAdsBQ_campaign"], CAMPAIGN, NATIVE)
    assert got.schema == feed.schema
    assert sorted((r["source_table"], r["_feed_batch_id"]) for r in got.collect()) == sorted(
        [(names[0], 0), (names[1], 1), (names[1], 1), (names[2], 2)])

    bare = part(2).withColumn("metrics", F.transform("metrics", lambda m: m.dropFields("clicks")))
    bare.write.mode("overwrite").parquet(f"{folder}/{names[2]}")
    with pytest.raises(MissingFieldError, match="Elm_UK.*metrics.clicks"):
        read_tables(spark, folder, names, CAMPAIGN, NATIVE)
    part(2).withColumn("_feed_batch_id", F.lit(1.5)).write.mode("overwrite").parquet(f"{folder}/{names[2]}")
    with pytest.raises(FieldTypeError, match="Elm_UK.*_feed_batch_id"):
        read_tables(spark, folder, names, CAMPAIGN, NATIVE)
