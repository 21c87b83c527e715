"""Shared click sequences against trying every subsequence of made-up sessions."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

from storelens.plans.purchase_paths import purchase_paths


def test_sequences_equal_all_subsequences(spark):
    rng, t0 = random.Random(5), dt.datetime(2014, 4, 1, 12)
    clicks, buys, held = [], [], {True: Counter(), False: Counter()}
    for session in range(200):
        path, bought = [rng.choice("AABCD") for _ in range(rng.randint(1, 8))], rng.random() < 0.5
        until = rng.randint(len(path) // 2, len(path)) if bought else len(path)  # the purchase may come before any click
        clicks += [(session, t0 + dt.timedelta(minutes=k), item) for k, item in enumerate(path)]
        if bought:
            buys += [(session, t0 + dt.timedelta(minutes=until - 1)), (session, t0 + dt.timedelta(minutes=9))]
        path = [item for item, _ in itertools.groupby(path[:until])]
        held[bought].update({s for n in range(2, len(path) + 1) for s in itertools.combinations(path, n)})
    want = {s: (n, n + held[False][s]) for s, n in held[True].items() if n >= 5}
    clicks = spark.createDataFrame(clicks + clicks[:50], "session_id long, ts timestamp, item_id string")
    buys = spark.createDataFrame(buys, "session_id long, ts timestamp")
    rows = purchase_paths(clicks, buys, least_sessions=5).collect()
    assert max(map(len, want)) > 2 and len(rows) == len(want)
    assert {tuple(r.path): (r.buying_sessions, r.sessions) for r in rows} == want
    assert all(r.conversion == r.buying_sessions / r.sessions for r in rows)
    half = purchase_paths(clicks, buys, least_sessions=1, least_share=0.5).collect()
    assert len(half) < len(rows) and {tuple(r.path) for r in half} <= set(want)
    assert purchase_paths(clicks, buys.limit(0)).count() == purchase_paths(clicks.limit(0), buys).count() == 0
