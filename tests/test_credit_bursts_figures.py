"""Purchase credit, word bursts and restated figures against direct solutions on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from storelens.plans import bursts, restated
from storelens.plans.credit import category_purchase_credit


def reach(paths, without=None):
    """The chance of a purchase by walking on step by step, every move into ``without`` being an exit."""
    moves = defaultdict(Counter)
    for path, bought in paths:
        for a, b in itertools.pairwise(["start", *path, "purchase" if bought else "exit"]):
            moves[a][b] += 1
    here, done = {"start": 1.0}, 0.0
    for _ in range(3000):
        after = defaultdict(float)
        for a, chance in here.items():
            for b, n in moves[a].items():
                after[b] += chance * n / sum(moves[a].values())
        done += after.pop("purchase", 0.0)
        after.pop("exit", None), after.pop(without, None)
        here = after
    return done


def test_credit_equals_walking_without_each_category(spark):
    rng, t0 = random.Random(1), dt.datetime(2014, 4, 1, 12)
    paths = [([rng.choice("S012") for _ in range(rng.randint(1, 6))], rng.random() < 0.4) for _ in range(60)]
    clicks = [(s, t0 + dt.timedelta(minutes=k), c) for s, (path, _) in enumerate(paths) for k, c in enumerate(path)]
    buys = [(s, t0 + dt.timedelta(minutes=len(path) - 1)) for s, (path, bought) in enumerate(paths) if bought]
    clicks += [(s, t + dt.timedelta(minutes=1), "after") for s, t in buys] + [(99, t0, None)]  # neither counts
    clicks, buys = spark.createDataFrame(clicks, "session_id long, ts timestamp, category string"), spark.createDataFrame(buys, "session_id long, ts timestamp")
    got = {r.category: r for r in category_purchase_credit(clicks, buys).collect()}
    whole = reach(paths)
    want = {c: 1 - reach(paths, c) / whole for c in "S012"}
    assert {c: r.removal_effect for c, r in got.items()} == pytest.approx(want)
    assert sum(r.credit for r in got.values()) == pytest.approx(sum(b for _, b in paths))
    assert {(r.removal_effect, r.credit) for r in category_purchase_credit(clicks.where("session_id = 99 or category = 'S'"), buys.limit(0)).collect()} == {(0, 0)}
    assert category_purchase_credit(clicks.limit(0), buys).count() == 0


def test_bursts_are_the_cheapest_of_all_assignments(spark):
    rng, price = np.random.default_rng(3), math.log(8)
    gain = np.round(rng.normal(0, 2, (60, 8)), 1)
    for row, found in zip(gain, bursts.bursting(gain, price)):
        def cost(days):
            return price * sum(now and not before for before, now in itertools.pairwise([False, *days])) - sum(g for g, d in zip(row, days) if d)
        assert cost(found.tolist()) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=8))))
    rows = [(dt.datetime(2016, 3, 1 + day, 9), "Flood! flood" if day in (4, 5) and k < 15 else "quiet day") for day in range(10) for k in range(20)]
    got = bursts.word_bursts(spark.createDataFrame(rows, "event_time timestamp, text string")).collect()
    assert [(r.word, r.first_day.day, r.last_day.day) for r in got] == [("flood", 5, 6)]
    p = 30 / 200
    assert got[0].weight == pytest.approx(30 * math.log(2) + 10 * (math.log(1 - 2 * p) - math.log(1 - p)))
    assert bursts.word_bursts(spark.createDataFrame([], "event_time timestamp, text string")).count() == 0


def test_late_lines_restate_earlier_days_and_keep_every_version(spark, tmp_path):
    def lines(rows):
        return spark.createDataFrame(rows, "line string, file string")

    # one undated file comes with the first publication, one with the second
    table, day = str(tmp_path / "figures"), "2014-04-07 10:00:00"
    clicks = [(f"1,{day},7,0", "c/dt=2014-04-07/x"), (f"2,{day},7,0", "c/dt=2014-04-08/x"), (f"3,{day},7,0", "c/undated"), ("no", "c/dt=2014-04-07/x")]
    buys = [(f"1,{day},7,5,1", "b/dt=2014-04-08/x"), (f"1,{day},9,5,1", "b/dt=2014-02-30/x")]
    restated.publish_item_figures(spark, lines(clicks[:1] + clicks[2:]), lines([]), table)
    first = {tuple(r)[2:] for r in restated.read_item_figures(spark, table).collect()}
    assert first == {(dt.date(2014, 4, 7), 1, 0, 0.0)}
    for _ in range(2):  # the second time changes nothing
        restated.publish_item_figures(spark, lines(clicks), lines(buys), table)
        assert {tuple(r)[2:] for r in restated.read_item_figures(spark, table).collect()} == first | {(dt.date(2014, 4, 8), 2, 1, 0.5)}
    reasons = Counter(r.reason for r in spark.read.parquet(table + "/quarantine").collect())
    assert reasons["file without a date"] == 2 and sum(reasons.values()) == 3
