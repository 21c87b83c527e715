"""Entry points for the analytics on validated click and purchase rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storelens.plans import logs as LP
from storelens.plans import sessions as S
from storelens.plans.credit import category_purchase_credit as category_credit
from storelens.plans.purchase_paths import purchase_paths as shared_paths
from storelens.plans.restated import publish_item_figures, read_item_figures
from storelens.sinks.files import write_table
from storelens.sources.tables import read_table


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid click rows of the ``click_lines`` table."""
    return LP.valid_clicks(read_table(spark, data_dir, "click_lines"))


def buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid purchase rows of the ``buy_lines`` table."""
    return LP.valid_buys(read_table(spark, data_dir, "buy_lines"))


def parse_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed click records: valid lines and the quarantine are written to a fresh work folder and
    the valid table is read back."""
    from storelens.session import new_work_dir
    lines = read_table(spark, data_dir, "click_lines")
    valid, _ = run_parse_lines(spark, lines, new_work_dir(spark, "parse-clicks"), "click")
    return spark.read.parquet(valid)


def parse_buy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchase records: valid lines and the quarantine are written to a fresh work folder
    and the valid table is read back."""
    from storelens.session import new_work_dir
    lines = read_table(spark, data_dir, "buy_lines")
    valid, _ = run_parse_lines(spark, lines, new_work_dir(spark, "parse-buys"), "buy")
    return spark.read.parquet(valid)


def run_parse_lines(spark: SparkSession, lines: DataFrame, output_dir: str, kind: str = "click") -> tuple[str, str]:
    """Write ``valid/`` (typed Parquet table) and ``quarantine/`` (file, line, reason) under ``output_dir``.

    The lines are parsed once: the parsed rows are persisted and both tables are written from
    them.  Returns the two paths.
    """
    parse = LP.parse_click_lines_with_reason if kind == "click" else LP.parse_buy_lines_with_reason
    schema = LP.CLICK_SCHEMA if kind == "click" else LP.BUY_SCHEMA
    parsed = parse(lines).persist()
    try:
        valid, quarantine = LP.split_valid(parsed, schema)
        valid_path, quarantine_path = os.path.join(output_dir, "valid"), os.path.join(output_dir, "quarantine")
        write_table(valid, valid_path)
        write_table(quarantine, quarantine_path)
    finally:
        parsed.unpersist()
    return valid_path, quarantine_path


def session_summary(spark, data_dir):
    """One row per session with clicks or buys: click span, clicks, distinct items, buys, revenue."""
    return S.session_summary(clicks(spark, data_dir), buys(spark, data_dir))


def session_length_histogram(spark, data_dir):
    """Sessions per click count, with how many of them bought."""
    return S.session_length_histogram(clicks(spark, data_dir), buys(spark, data_dir))


def daily_conversion(spark, data_dir):
    """Per UTC start day: sessions that started then and the share that bought at any time."""
    return S.daily_conversion(clicks(spark, data_dir), buys(spark, data_dir))


def session_time_to_purchase(spark, data_dir):
    """For sessions with clicks and buys: time and clicks until the first purchase."""
    return S.session_time_to_purchase(clicks(spark, data_dir), buys(spark, data_dir))


def abandoned_session_value(spark, data_dir):
    """What sessions that left without buying were worth, at the last known price of each item."""
    return S.abandoned_session_value(clicks(spark, data_dir), buys(spark, data_dir))


def unclicked_purchases(spark, data_dir):
    """Bought (session, item) pairs with no click on that item in that session."""
    return S.unclicked_purchases(clicks(spark, data_dir), buys(spark, data_dir))


def next_item_transitions(spark, data_dir):
    """Moves from one item directly to a different one within a session."""
    return S.next_item_transitions(clicks(spark, data_dir))


def item_dwell_time(spark, data_dir):
    """Seconds from each click to the next click of its session, summarised per item."""
    return S.item_dwell_time(clicks(spark, data_dir))


def co_clicked_pairs(spark, data_dir):
    """Pairs of items clicked in the same session, with the number of such sessions."""
    return S.co_occurring_pairs(clicks(spark, data_dir))


def co_bought_pairs(spark, data_dir):
    """Pairs of items bought in the same session, with the number of such sessions."""
    return S.co_occurring_pairs(buys(spark, data_dir))


def item_funnel(spark, data_dir):
    """Clicks, purchase lines, units, revenue and success rate for every item in either log."""
    return S.item_funnel(clicks(spark, data_dir), buys(spark, data_dir))


def item_price_range(spark, data_dir):
    """Observed positive prices per item."""
    return S.item_price_range(buys(spark, data_dir))


def top_items_by_revenue(spark, data_dir):
    """The k items with the highest revenue; ties to the smaller id."""
    return S.top_items_by_revenue(buys(spark, data_dir), k=10)


def buy_only_items(spark, data_dir):
    """Items bought but never clicked anywhere."""
    return S.buy_only_items(clicks(spark, data_dir), buys(spark, data_dir))


def daily_item_clicks(spark, data_dir):
    """Clicks per UTC day (of the click timestamp) and item."""
    return S.daily_item_clicks(clicks(spark, data_dir))


def item_click_trend(spark, data_dir):
    """Weekly clicks per item against the week before."""
    return S.item_click_trend(clicks(spark, data_dir))


def top_items_per_month(spark, data_dir):
    """The k most clicked items of every month, ranks 1..k."""
    return S.top_items_per_month(clicks(spark, data_dir), k=10)


def top_success_rates_by_month(spark, data_dir):
    """Each month's k items with the best purchase-to-click ratio in that month."""
    return S.top_success_rates_by_month(clicks(spark, data_dir), buys(spark, data_dir), k=10)


def clicks_by_category_code(spark, data_dir):
    """Clicks, distinct sessions and distinct items per category field value (null = absent)."""
    return S.clicks_by_category_code(clicks(spark, data_dir))


def hourly_click_profile(spark, data_dir):
    """Clicks and purchase lines for each of the 168 hours of the week, empty hours included."""
    return S.hourly_click_profile(spark, clicks(spark, data_dir), buys(spark, data_dir))


def click_log_quality_report(spark, data_dir):
    """Per click log file: lines, invalid, headers, repeated, late and empty-item counts."""
    return S.click_log_quality_report(read_table(spark, data_dir, "click_lines"))


def approx_distinct_sessions_per_item(spark, data_dir):
    """Estimated distinct sessions per item from mergeable HyperLogLog sketches (memory grows with ..."""
    return S.approx_distinct_sessions_per_item(clicks(spark, data_dir))


def approx_session_length_quantiles(spark, data_dir):
    """Median, 90th and 99th percentile of clicks per session (Greenwald-Khanna summaries)."""
    return S.approx_session_length_quantiles(clicks(spark, data_dir))


def approx_top_clicked_items(spark, data_dir):
    """Heavy-hitter items: every item with at least ``share`` of all valid clicks, with counts."""
    return S.approx_top_clicked_items(spark, clicks(spark, data_dir))


def item_rank(spark, data_dir):
    """Random-surfer rank of items over the item-to-item transition graph (weights = counts)."""
    return S.item_rank(clicks(spark, data_dir))


def purchase_prediction(spark, data_dir):
    """``session_id, p_buy`` for held-out sessions (id mod ``holdout_mod`` = 0) with clicks."""
    from storelens.plans.learning import purchase_prediction as predict
    return predict(clicks(spark, data_dir), buys(spark, data_dir))


def item_recommendations(spark, data_dir):
    """``session_id, rank, item_id, score``: up to k recommended items per session."""
    from storelens.plans.learning import item_recommendations as recommend
    return recommend(clicks(spark, data_dir), buys(spark, data_dir), k=10)


def category_conversion(spark, data_dir):
    """Per category code of the click log and UTC month: sessions that clicked in it, how many of ..."""
    return S.category_conversion(clicks(spark, data_dir), buys(spark, data_dir))


def session_item_revisits(spark, data_dir):
    """Per item: sessions that clicked it two or more times, and how many of those bought it."""
    return S.session_item_revisits(clicks(spark, data_dir), buys(spark, data_dir))


def item_association_rules(spark, data_dir):
    """Which sets of viewed items predict interest in a further item, with confidence and lift."""
    from storelens.plans.learning import item_association_rules as rules
    return rules(clicks(spark, data_dir))


def category_purchase_credit(spark, data_dir):
    """What purchases would be lost without each click category, and their credit shared out by that."""
    return category_credit(clicks(spark, data_dir), buys(spark, data_dir))


def purchase_paths(spark, data_dir):
    """Click sequences that buying sessions share, and how often each ends in a purchase."""
    return shared_paths(clicks(spark, data_dir), buys(spark, data_dir))


def item_demand_forecast(spark, data_dir):
    """How often each item will be bought over two weeks, from what was clicked and bought before."""
    from storelens.plans.demand import item_demand_forecast as forecast
    return forecast(clicks(spark, data_dir), buys(spark, data_dir))


def restated_item_figures(spark, data_dir):
    """Every version of each item's daily clicks, purchases and success rate, published into a fresh table."""
    from storelens.session import new_work_dir
    table = new_work_dir(spark, "item-figures")
    publish_item_figures(spark, read_table(spark, data_dir, "click_lines"), read_table(spark, data_dir, "buy_lines"), table)
    return read_item_figures(spark, table)
