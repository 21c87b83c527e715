"""Approximate and learned results checked against exact answers on the sf0.01 tables."""

from __future__ import annotations

import itertools
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from storelens.functions import text as X
from storelens.jobs import reviews as JR
from storelens.jobs import sessions as JS
from storelens.jobs import tweets as JT
from storelens.plans import logs as LG


def _within(est: dict, exact: dict):
    assert set(est) == set(exact)
    errs = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert sum(e <= 0.10 for e in errs) >= 0.95 * len(errs)
    assert max(errs) <= 0.30


def test_distinct_sessions_per_item(spark, sf001, duck):
    est = {r[0]: r[1] for r in JS.approx_distinct_sessions_per_item(spark, sf001).collect()}
    exact = dict(duck.execute(f"WITH {LG.VALID_CLICKS_CTE} SELECT item_id, count(DISTINCT session_id) FROM valid_clicks GROUP BY 1").fetchall())
    _within(est, exact)


def test_distinct_reviewers_per_category(spark, sf001, duck):
    est = {tuple(r[0]): r[1] for r in JR.approx_distinct_reviewers_per_category(spark, sf001).collect()}
    rows = duck.execute("""WITH ap AS (SELECT DISTINCT asin, unnest(categories) AS c FROM products)
        SELECT c, count(DISTINCT reviewer_id) FROM reviews JOIN ap USING (asin) GROUP BY 1""").fetchall()
    _within(est, {tuple(c): n for c, n in rows})


def test_tweet_vocabulary(spark, sf001, duck):
    est = {r[0]: r[1] for r in JT.approx_tweet_vocabulary(spark, sf001).collect()}
    rows = duck.execute(f"""SELECT CAST(event_time AS DATE), count(DISTINCT w) FROM
        (SELECT event_time, unnest({X.duckdb_words('text', 'whitespace')}) AS w FROM tweet_objects) GROUP BY 1""").fetchall()
    _within(est, dict(rows))


def test_session_length_quantiles(spark, sf001, duck):
    lengths = sorted(r[0] for r in duck.execute(
        f"WITH {LG.VALID_CLICKS_CTE} SELECT count(*) FROM valid_clicks GROUP BY session_id").fetchall())
    n = len(lengths)
    for q, length in JS.approx_session_length_quantiles(spark, sf001).collect():
        positions = [i for i, v in enumerate(lengths, 1) if v == length]
        assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_heavy_hitters(spark, sf001, duck):
    got = {r[0]: r[1] for r in JS.approx_top_clicked_items(spark, sf001).collect()}
    counts = dict(duck.execute(f"WITH {LG.VALID_CLICKS_CTE} SELECT item_id, count(*) FROM valid_clicks GROUP BY 1").fetchall())
    total = sum(counts.values())
    assert all(i in got for i, c in counts.items() if c >= 0.01 * total)
    assert all(counts[i] >= 0.005 * total and abs(v - counts[i]) <= 0.02 * counts[i] for i, v in got.items())


def test_near_duplicate_reviews_against_all_pairs(spark, sf001, duck):
    got = {(r[0], r[1]): r[2] for r in JR.near_duplicate_reviews(spark, sf001).collect()}
    docs = duck.execute(f"SELECT oid, list_distinct({X.duckdb_words('review_text', 'space')}) FROM reviews").fetchall()
    docs = sorted((o, set(w)) for o, w in docs if len(set(w)) >= 5)
    exact = {}
    for (a, sa), (b, sb) in itertools.combinations(docs, 2):
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.7:
            exact[(a, b)] = j
    high = [p for p, j in exact.items() if j >= 0.8]
    assert high and sum(p in got for p in high) >= 0.9 * len(high)
    assert all(p in exact and abs(v - exact[p]) < 1e-9 for p, v in got.items())


def test_purchase_prediction_auc(spark, sf001):
    scored = JS.purchase_prediction(spark, sf001)
    buyers = JS.buys(spark, sf001).select("session_id").distinct().withColumn("label", F.lit(1.0))
    clicked = JS.clicks(spark, sf001).select("session_id").distinct()
    held = clicked.where(F.pmod("session_id", F.lit(5)) == 0)
    ev = scored.join(buyers, "session_id", "left").fillna(0.0, ["label"])
    assert ev.count() == held.count()
    assert ev.where((F.col("p_buy") < 0) | (F.col("p_buy") > 1)).count() == 0
    assert BinaryClassificationEvaluator(rawPredictionCol="p_buy", labelCol="label").evaluate(ev) >= 0.70


def test_rating_classifier_auc(spark, sf001):
    scored = JR.rating_classifier(spark, sf001)
    r = JR.reviews(spark, sf001).select("oid", "overall")
    ev = (scored.join(r, "oid").where(F.col("overall").isin(1.0, 2.0, 4.0, 5.0))
          .withColumn("label", (F.col("overall") >= 4).cast("double")))
    assert BinaryClassificationEvaluator(rawPredictionCol="p_positive", labelCol="label").evaluate(ev) >= 0.90


def test_rating_prediction_beats_the_mean(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    reviews = JR.reviews(spark, folder).where("overall in (1, 2, 3, 4, 5)")
    past = reviews.where("unix_review_time % 5 <> 0").agg(F.avg("overall")).first()[0]
    asked = {r.oid: r.overall for r in reviews.where("unix_review_time % 5 = 0").select("oid", "overall").collect()}
    got = {r.oid: r.predicted for r in JR.rating_prediction(spark, folder).collect()}
    assert set(got) == set(asked) and all(1 <= p <= 5 for p in got.values())
    error = sum((got[i] - y) ** 2 for i, y in asked.items()) ** 0.5
    assert error <= 0.99 * sum((past - y) ** 2 for y in asked.values()) ** 0.5
