"""The conversion forecast, judged on held-out settled report rows."""

from __future__ import annotations

import datetime as dt

from fixtures import TABLE, day
from unifeed.plans.forecast import backtest, forecast_final_conversions
from unifeed.plans.inputs import flat_rows
from unifeed.sources.warehouse import Warehouse
from unifeed.specs import CAMPAIGN

DAY = dt.date(2024, 1, 1)


def test_forecast_beats_naive_guess_on_held_out_rows(spark, sf01):
    flat = flat_rows(Warehouse(spark, sf01), CAMPAIGN, family_only=True)
    row = backtest(flat).first()
    assert row["cases"] > 100
    assert row["forecast_mae"] < 0.98 * row["naive_mae"]


def test_forecast_covers_every_unsettled_row(spark, sf001):
    flat = flat_rows(Warehouse(spark, sf001), CAMPAIGN, family_only=True)
    out = forecast_final_conversions(flat, settle_days=30)
    assert out.where("lag_days >= 30").count() == 0
    assert out.where("observed_conversions IS NOT NULL AND forecast_conversions IS NULL").count() == 0


def test_only_days_within_the_look_back_are_forecast(spark):
    """Invented feed: day n is loaded on days n+1 and n+7 and doubles its conversions meanwhile."""
    rows = [(TABLE, DAY + dt.timedelta(n), c, "name", 3.0 * (1 + (lag == 7)), day(n + lag), lag)
            for n in range(28) for c in range(5) for lag in (1, 7) if n + lag <= 28]
    flat = spark.createDataFrame(rows + rows[:3], "source_table string, date date, campaign_id long, "
                                 "campaign_name string, conversions double, _feed_batch_runtime long, "
                                 "_feed_batch_id long")
    got = forecast_final_conversions(flat).collect()
    assert {r.date for r in got} == {DAY + dt.timedelta(n) for n in range(22, 28)}
    assert {(r.observed_conversions, r.settled_share, r.forecast_conversions) for r in got} == {(3.0, 0.5, 6.0)}
