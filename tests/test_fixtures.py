"""Small hand-built inputs covering the edge cases of each pipeline.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storelens.functions import logs as L
from storelens.plans import clickstream as CS
from storelens.plans import reviews as R
from storelens.plans import tweets as T

CLICKS = [
    "1,2014-04-01T10:00:00.000Z,9,0",
    "1,2014-04-01T10:00:00.000Z,9,0",
    "2,2014-04-30T23:59:59.999Z,10,0",
    "3,2014-05-01T00:00:00.000Z,10,S",
    "4,2014-05-02T08:00:00.000Z,20,0",
    "5,2014-04-03T09:00:00.000Z,30",
    "6,too-short",
]
BUYS = [
    "1,2014-04-01T10:05:00.000Z,9,500,7",
    "3,2014-05-01T00:05:00.000Z,10,250,1",
    "4,2014-05-02T08:05:00.000Z,20,100,0",
    "7,2014-05-03T08:05:00.000Z,20,100,1",
    "8,2014-05-04T08:05:00.000Z,40,900,1",
]


def lines(spark, rows):
    return spark.createDataFrame([(r, "f") for r in rows], "line string, file string")


def test_click_and_purchase_counts(spark):
    got = sorted(tuple(r) for r in CS.click_counts(lines(spark, CLICKS)).collect())
    assert got == [("10", 2), ("20", 1), ("30", 1), ("9", 2)]
    got = sorted(tuple(r) for r in CS.purchase_counts(lines(spark, BUYS)).collect())
    assert got == [("10", 1), ("20", 2), ("40", 1), ("9", 1)]


def test_success_rates_order_and_ties(spark):
    got = [tuple(r) for r in CS.top_success_rates(lines(spark, CLICKS), lines(spark, BUYS)).collect()]
    # "10" sorts before "9" as text; the click-only item scores 0.0; the buy-only item is absent
    assert got == [("20", 2.0), ("10", 0.5), ("9", 0.5), ("30", 0.0)]
    assert [tuple(r) for r in CS.top_success_rates(lines(spark, CLICKS), lines(spark, BUYS), k=2).collect()] == [
        ("20", 2.0), ("10", 0.5)]


def test_most_clicked_in_april(spark):
    got = [tuple(r) for r in CS.most_clicked_in_month(lines(spark, CLICKS), month=4).collect()]
    assert got == [("9", 2)]
    assert CS.most_clicked_in_month(lines(spark, CLICKS), month=1).count() == 0


def test_third_field(spark):
    cases = [("a,b", None), ("a,b,", ""), ("a,b, c ,d", " c "), ('"a,b",c,d', "c"), ("x,y,z\r", "z")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "line string")
    got = [r[0] for r in df.select(L.raw_item_id(L.drop_trailing_cr(F.col("line")))).collect()]
    assert got == [e for _, e in cases]


REVIEW_COPIES = [("A", 5.0, 50), ("A", 4.0, 50), ("B", 4.5, 100), ("C", 5.0, 99), ("D", 3.0, 98),
                 ("D", None, 2), ("E", 5.0, 100), ("F", 5.0, 100), ("G", 5.0, 100)]


def _reviews(spark):
    rows = [(a, o) for a, o, n in REVIEW_COPIES for _ in range(n)]
    return spark.createDataFrame(rows, "asin string, overall double")


def test_top_rated_per_category_flat(spark):
    meta = spark.createDataFrame(
        [("A", "Atlas", ["Books", "Maps"]), ("B", "Ballads", ["Books"]), ("C", "Cookbook", ["Books"]),
         ("D", "Dice", ["Books", "Toys"]), ("F", "Fan", []), ("G", "Globe", None)],
        "asin string, title string, categories array<string>")
    got = sorted(tuple(r) for r in R.top_rated_per_category(_reviews(spark), meta).collect())
    assert got == [("Books", "Atlas", 100, 4.5), ("Books", "Ballads", 100, 4.5),
                   ("Maps", "Atlas", 100, 4.5), ("Toys", "Dice", 100, 3.0)]


def test_top_rated_per_category_nested(spark):
    meta = spark.createDataFrame(
        [("A", "Atlas", [["Books", "Maps"]]), ("D", "Dice", [["Books"], ["Books", "Maps"]])],
        "asin string, title string, categories array<array<string>>")
    got = sorted((tuple(r[0]), r[1], r[2], r[3]) for r in R.top_rated_per_category(_reviews(spark), meta).collect())
    assert got == [(("Books",), "Dice", 100, 3.0), (("Books", "Maps"), "Atlas", 100, 4.5)]


WORD_REVIEWS = [
    (5.0, "Great, GREAT value!  It's 100% top-notch"),
    (5.0, "works\nwell"),
    (1.0, "I can't... well, can it break? Break!"),
    (1.0, None), (4.5, "great"), (None, "value"),
]


def test_top_words(spark):
    df = spark.createDataFrame(WORD_REVIEWS, "overall double, review_text string")
    got = sorted(tuple(r) for r in R.top_words_by_rating(df).collect())
    assert got == [(1, "break", 2), (1, "can", 1), (5, "great", 2), (5, "topnotch", 1), (5, "value", 1),
                   (5, "workswell", 1)]
    assert [tuple(r) for r in R.top_words_overall(df, k=3).collect()] == [("great", 3), ("break", 2), ("value", 2)]


TWEETS = [
    ("t1.txt", "RT @Data_Fan: We're LOVING #Spark4!\nhttp://ex.am/p1", "rt datafan loving spark httpexamp "),
    ("t2.txt", "It is... 123", ""),
    ("sub/t3.txt", "works\nwell café\tspark", "works caf spark "),
    ("t 4.txt", "spark\u001fspark works", "spark spark works "),
    ("t5.txt", "a　b spark x​y", "b spark xy "),
]


def test_clean_tweets(spark):
    df = spark.createDataFrame([(k, dt.datetime(2016, 3, 1), t) for k, t, _ in TWEETS],
                               "key string, event_time timestamp, text string")
    got = {r["key"]: r["text"] for r in T.clean_tweets(df).collect()}
    assert got == {k: c for k, _, c in TWEETS}
    again = T.clean_tweets(T.clean_tweets(df).withColumn("event_time", F.lit(dt.datetime(2016, 3, 1))))
    assert {r["key"]: r["text"] for r in again.collect()} == got


def test_current_version_wins(spark):
    rows = [("k", dt.datetime(2016, 3, 1), "old words"), ("k", dt.datetime(2016, 3, 2), "new words"),
            ("k", dt.datetime(2016, 3, 2), "newer words"), ("k", dt.datetime(2016, 3, 1), "old words")]
    df = spark.createDataFrame(rows, "key string, event_time timestamp, text string")
    r = T.latest_versions(df).collect()[0]
    assert (r["text"], r["deliveries"], r["versions"]) == ("newer words", 4, 2)
    assert T.clean_tweets(df).collect()[0]["text"] == "newer words "
