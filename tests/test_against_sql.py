"""Every query with an exact result equals its DuckDB SQL statement on the sf0.01 tables."""

from __future__ import annotations

import pytest

from table_rows import rows_of, sql_rows
from storelens.jobs import clickstream, reviews, sessions, streams, tweets
from storelens.plans import catalog as C
from storelens.plans import clickstream as CS
from storelens.plans import logs as LG
from storelens.plans import restated as RF
from storelens.plans import reviews as R
from storelens.plans import sessions as S
from storelens.plans import tweets as T
from storelens.plans.search import REVIEW_SEARCH_SQL

CASES = [
    (clickstream.click_counts, CS.CLICK_COUNTS_SQL),
    (clickstream.purchase_counts, CS.PURCHASE_COUNTS_SQL),
    (clickstream.top_success_rates, CS.TOP_SUCCESS_RATES_SQL),
    (clickstream.success_rate_chain, CS.SUCCESS_RATE_CHAIN_SQL),
    (clickstream.most_clicked_in_month, CS.MOST_CLICKED_IN_APRIL_SQL),
    (sessions.parse_click_lines, LG.PARSE_CLICK_LINES_SQL),
    (sessions.parse_buy_lines, LG.PARSE_BUY_LINES_SQL),
    (sessions.session_summary, S.SESSION_SUMMARY_SQL),
    (sessions.session_length_histogram, S.SESSION_LENGTH_HISTOGRAM_SQL),
    (sessions.daily_conversion, S.DAILY_CONVERSION_SQL),
    (sessions.session_time_to_purchase, S.SESSION_TIME_TO_PURCHASE_SQL),
    (sessions.unclicked_purchases, S.UNCLICKED_PURCHASES_SQL),
    (sessions.next_item_transitions, S.NEXT_ITEM_TRANSITIONS_SQL),
    (sessions.item_dwell_time, S.ITEM_DWELL_TIME_SQL),
    (sessions.co_clicked_pairs, S.CO_CLICKED_PAIRS_SQL),
    (sessions.co_bought_pairs, S.CO_BOUGHT_PAIRS_SQL),
    (sessions.item_funnel, S.ITEM_FUNNEL_SQL),
    (sessions.item_price_range, S.ITEM_PRICE_RANGE_SQL),
    (sessions.top_items_by_revenue, S.TOP_ITEMS_BY_REVENUE_SQL),
    (sessions.buy_only_items, S.BUY_ONLY_ITEMS_SQL),
    (sessions.daily_item_clicks, S.DAILY_ITEM_CLICKS_SQL),
    (sessions.item_click_trend, S.ITEM_CLICK_TREND_SQL),
    (sessions.top_items_per_month, S.TOP_ITEMS_PER_MONTH_SQL),
    (sessions.top_success_rates_by_month, S.TOP_SUCCESS_RATES_BY_MONTH_SQL),
    (sessions.clicks_by_category_code, S.CLICKS_BY_CATEGORY_CODE_SQL),
    (sessions.hourly_click_profile, S.HOURLY_CLICK_PROFILE_SQL),
    (sessions.click_log_quality_report, S.CLICK_LOG_QUALITY_REPORT_SQL),
    (sessions.category_conversion, S.CATEGORY_CONVERSION_SQL),
    (sessions.session_item_revisits, S.SESSION_ITEM_REVISITS_SQL),
    (sessions.abandoned_session_value, S.ABANDONED_SESSION_VALUE_SQL),
    (sessions.restated_item_figures, RF.RESTATED_ITEM_FIGURES_SQL),
    (reviews.well_reviewed_products, R.WELL_REVIEWED_PRODUCTS_SQL),
    (reviews.reviewer_category_affinity, R.REVIEWER_CATEGORY_AFFINITY_SQL),
    (reviews.reviewer_retention, R.REVIEWER_RETENTION_SQL),
    (reviews.product_keywords, R.PRODUCT_KEYWORDS_SQL),
    (reviews.review_search, REVIEW_SEARCH_SQL),
    (reviews.review_stats, R.REVIEW_STATS_SQL),
    (reviews.rating_histogram, R.RATING_HISTOGRAM_SQL),
    (reviews.top_rated_per_category, R.TOP_RATED_PER_CATEGORY_SQL),
    (reviews.top_words_by_rating, R.TOP_WORDS_BY_RATING_SQL),
    (reviews.top_words_overall, R.TOP_WORDS_OVERALL_SQL),
    (reviews.top_words_by_category, R.TOP_WORDS_BY_CATEGORY_SQL),
    (reviews.category_review_volume, R.CATEGORY_REVIEW_VOLUME_SQL),
    (reviews.yearly_category_ratings, R.YEARLY_CATEGORY_RATINGS_SQL),
    (reviews.brand_rating_summary, R.BRAND_RATING_SUMMARY_SQL),
    (reviews.orphan_reviews, R.ORPHAN_REVIEWS_SQL),
    (reviews.monthly_review_volume, R.MONTHLY_REVIEW_VOLUME_SQL),
    (reviews.reviewer_activity, R.REVIEWER_ACTIVITY_SQL),
    (reviews.reviewer_rating_bias, R.REVIEWER_RATING_BIAS_SQL),
    (reviews.most_helpful_reviews, R.MOST_HELPFUL_REVIEWS_SQL),
    (reviews.review_length_by_rating, R.REVIEW_LENGTH_BY_RATING_SQL),
    (reviews.dedupe_reviews, R.DEDUPE_REVIEWS_SQL),
    (reviews.ingest_reviews, R.INGEST_REVIEWS_SQL),
    (reviews.ingest_products, C.INGEST_PRODUCTS_SQL),
    (reviews.related_product_edges, C.RELATED_PRODUCT_EDGES_SQL),
    (reviews.category_price_stats, C.CATEGORY_PRICE_STATS_SQL),
    (tweets.latest_tweet_objects, T.LATEST_TWEET_OBJECTS_SQL),
    (tweets.clean_tweets, T.CLEAN_TWEETS_SQL),
    (tweets.daily_top_tweet_words, T.DAILY_TOP_TWEET_WORDS_SQL),
    (tweets.merge_word_counts, T.MERGE_WORD_COUNTS_SQL),
    (streams.clean_tweets_stream, T.CLEAN_TWEETS_SQL),
    (streams.running_word_counts, T.RUNNING_WORD_COUNTS_SQL),
    (streams.hourly_tweet_word_counts, T.HOURLY_TWEET_WORD_COUNTS_SQL),
    (streams.streaming_click_counts, CS.CLICK_COUNTS_SQL),
    (streams.streaming_session_summary, S.SESSION_SUMMARY_SQL),
    (streams.purchase_attribution_stream, S.PURCHASE_ATTRIBUTION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f"{q.__module__.split('.')[-1]}.{q.__name__}" for q, _ in CASES])
def test_query_equals_sql(spark, sf001, duck, query, sql):
    df = query(spark, sf001)
    got = rows_of(df)
    res = duck.execute(sql)
    assert df.columns == [d[0] for d in res.description]
    assert got == sql_rows(duck, sql)


ODD_CASES = [c for c in CASES if c[0].__name__ in {
    "click_counts", "top_success_rates", "success_rate_chain", "parse_click_lines", "parse_buy_lines",
    "session_summary", "next_item_transitions", "co_clicked_pairs", "item_funnel", "click_log_quality_report",
    "abandoned_session_value", "reviewer_category_affinity", "reviewer_retention", "product_keywords",
    "top_rated_per_category", "top_words_by_rating", "category_review_volume", "dedupe_reviews",
    "ingest_products", "related_product_edges", "latest_tweet_objects", "clean_tweets", "merge_word_counts"}]


@pytest.fixture(scope="module")
def odd_dir():
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    import duckdb
    from table_rows import TABLES
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{odd_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("query,sql", ODD_CASES, ids=[q.__name__ for q, _ in ODD_CASES])
def test_query_equals_sql_on_odd_tables(spark, odd_dir, odd_duck, query, sql):
    assert rows_of(query(spark, odd_dir)) == sql_rows(odd_duck, sql)
