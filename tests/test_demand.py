"""The demand forecast against what was bought then, and on made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storelens.jobs import sessions
from storelens.plans.demand import item_demand_forecast


def test_forecast_beats_repeating_the_last_two_weeks(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = {r.item_id: r.predicted for r in sessions.item_demand_forecast(spark, folder).collect()}
    daily = sessions.buys(spark, folder).groupBy("item_id", F.to_date("ts").alias("day")).count().collect()
    last = max(r.day for r in daily)
    bought, before = dict.fromkeys(got, 0), dict.fromkeys(got, 0)
    for r in daily:
        for counts, first in ((bought, 14), (before, 28)):
            if r.item_id in got and first - 14 < (last - r.day).days <= first:
                counts[r.item_id] += r["count"]

    def error(guess):
        return (sum((guess[i] - bought[i]) ** 2 for i in got) / len(got)) ** 0.5

    assert len(got) >= 1000 and min(got.values()) >= 0
    assert error(got) <= 0.95 * error(before)


def test_only_rows_before_the_period_count(spark):
    end = dt.datetime(2014, 9, 30, 12)
    rows = [(item, end - dt.timedelta(days=day)) for item, every in (("a", 1), ("b", 7)) for day in range(0, 150, every)]
    buys = spark.createDataFrame(rows, "item_id string, ts timestamp")
    clicks = spark.createDataFrame([("c", end - dt.timedelta(days=15)), ("d", end - dt.timedelta(days=14))], buys.schema)
    got = {r.item_id: r.predicted for r in item_demand_forecast(clicks, buys).collect()}
    assert set(got) == {"a", "b", "c"} and got["a"] == pytest.approx(14, abs=1) and got["b"] == pytest.approx(2, abs=1)
    earlier = buys.where((F.col("ts") == F.lit(end)) | (F.col("ts") < F.lit(end - dt.timedelta(days=14))))
    assert {r.item_id: r.predicted for r in item_demand_forecast(clicks, earlier).collect()} == pytest.approx(got)
    assert item_demand_forecast(clicks, buys.limit(0)).count() == 0
    assert item_demand_forecast(clicks, buys.where(F.col("ts") == F.lit(end))).count() == 1
