"""Physical plans have the intended shape: no Python evaluation, bounded top-k, pruned scans."""

from __future__ import annotations

import pytest

from storelens.jobs import clickstream, reviews, sessions, tweets
from storelens.plans import reviews as R

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

QUERIES = [clickstream.click_counts, clickstream.top_success_rates, clickstream.most_clicked_in_month,
           sessions.session_summary, sessions.next_item_transitions, sessions.co_clicked_pairs,
           sessions.item_funnel, sessions.top_items_per_month, sessions.click_log_quality_report,
           reviews.top_words_by_category,
           reviews.approx_distinct_reviewers_per_category, reviews.near_duplicate_reviews,
           tweets.clean_tweets, tweets.daily_top_tweet_words]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, sf001, query):
    text = plan(query(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_global_top_k_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan(clickstream.top_success_rates(spark, sf001))
    assert "TakeOrderedAndProject" in plan(reviews.top_words_overall(spark, sf001))


def test_per_group_top_k_has_partial_group_limit(spark, sf001):
    for df in (sessions.top_items_per_month(spark, sf001), R.top_words_by_rating(reviews.reviews(spark, sf001)),
               tweets.daily_top_tweet_words(spark, sf001),
               R.top_rated_per_category(reviews.reviews(spark, sf001), reviews.products(spark, sf001))):
        assert "WindowGroupLimit" in plan(df)


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(clickstream.click_counts(spark, sf001))
    assert "ReadSchema: struct<line:string>" in text
    text = plan(reviews.review_stats(spark, sf001))
    assert "ReadSchema: struct<asin:string,overall:double>" in text


def test_counts_aggregate_map_side(spark, sf001):
    text = plan(clickstream.click_counts(spark, sf001))
    assert "partial_count" in text


def test_words_by_rating_scans_once(spark, sf001):
    text = plan(R.top_words_by_rating(reviews.reviews(spark, sf001)))
    assert text.count("FileScan parquet") == 1
