"""Audits of raw feeds on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from fixtures import campaign_feed, campaign_row, day, to_json_feed
from unifeed.plans.audits import flatten_campaign_json, store_currency_consistency


def test_tables_without_customers_are_listed(spark, tmp_path):
    rows = [campaign_row(1, "A", "2024-01-01", code, [1], day(1), i, table)
            for i, (table, code) in enumerate([("mixed", "USD"), ("mixed", "CAD"), ("mixed", None), ("one", "USD")])]
    rows += [(name, customers, *rows[0][2:]) for name, customers in (("empty", []), ("null", None))]
    for feed in ("campaign_feed", "shopping_feed"):
        campaign_feed(spark, rows).write.parquet(f"{tmp_path}/{feed}.parquet")
    got = store_currency_consistency(spark, str(tmp_path)).where("feed = 'campaign_feed'").drop("feed")
    assert sorted(map(tuple, got.collect())) == [("empty", [], 0, False), ("mixed", ["CAD", "USD"], 1, False),
                                                 ("null", [], 0, False), ("one", ["USD"], 0, True)]


def test_unparseable_cells_go_to_the_named_table(spark, tmp_path):
    feed = to_json_feed(campaign_feed(spark, [campaign_row(i, "A", "2024-01-01", "USD", [1], day(1), i)
                                              for i in (1, 2)]))
    cut = F.when(F.col("feed_batch_id") == 2, F.lit('[{"id": 2')).otherwise(F.col("campaign"))  # cut off on purpose
    feed.withColumn("campaign", cut).write.parquet(f"{tmp_path}/campaign_feed_json.parquet")
    rows = flatten_campaign_json(spark, str(tmp_path), f"{tmp_path}/bad").collect()
    assert [r["campaign_id"] for r in rows] == ["1"]
    bad = spark.read.parquet(f"{tmp_path}/bad").select("feed_batch_id", "column_name", "raw_text").collect()
    assert list(map(tuple, bad)) == [(2, "campaign", '[{"id": 2')]
