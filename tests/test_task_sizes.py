"""Session figures are worked out in tasks whose size does not follow the table's."""

from __future__ import annotations

from datetime import datetime, timedelta
from storelens.plans import sessions

START = datetime(2014, 4, 1, 16, 50)


def clicked(spark, rows):
    """Clicks from ``session, minutes after the start, item, category``."""
    return spark.createDataFrame([(s, START + timedelta(minutes=m), i, c) for s, m, i, c in rows],
                                 "session_id long, ts timestamp, item_id string, category string")


def test_abandoned_sessions_are_dealt_out_by_rows(spark, monkeypatch):
    monkeypatch.setattr(sessions, "tasks_for", lambda rows: 13)
    clicks = clicked(spark, [(1, 0, "7", "0"), (1, 30, "7", "0"), (1, 60, "8", "0"), (2, 5, "7", "0"), (3, 0, "7", "S"), (3, 20, "9", "S")])
    buys = spark.createDataFrame([(2, START + timedelta(minutes=m), i, p) for m, i, p in
                                  [(10, "7", 50), (55, "7", 60), (55, "7", 40), (56, "7", 0), (61, "7", 99), (-90, "8", 5)]],
                                 "session_id long, ts timestamp, item_id string, price long")
    found = sessions.abandoned_session_value(clicks, buys)
    assert found.rdd.getNumPartitions() == 13
    assert sorted(map(tuple, found.collect())) == [(1, START + timedelta(minutes=60), 2, 2, 65), (3, START + timedelta(minutes=20), 2, 1, 50)]
