"""Session- and item-level analytics on validated click and purchase rows.

Inputs are the typed rows of ``plans.logs`` (``valid_clicks`` / ``valid_buys``).  Patterns used
throughout, chosen so that a hot session or item never lands whole in one task:

* metrics that combine both logs are one aggregation over their union (a single shuffle keyed
  by the group, with map-side partial aggregation), not two aggregations and a join;
* distinct counts are two-level aggregations (first by group and value, then by group);
* rank filters over windows are planned with a partial ``WindowGroupLimit``.
"""

from __future__ import annotations

import math
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions import logs as L
from storelens.operators.materialize import materialize
from storelens.operators.pairs import pairs_within_groups
from storelens.operators.ranking import top_k, top_k_per_group
from storelens.operators.sequence import with_latest, with_next
from storelens.operators.skew import join_facts, tasks_for
from storelens.plans.logs import VALID_BUYS_CTE, VALID_CLICKS_CTE

def _one():
    return F.lit(1).cast("bigint")


def _zero():
    return F.lit(0).cast("bigint")


def _revenue(buys: DataFrame):
    return F.col("price") * F.col("quantity")


# ---------------------------------------------------------------------------------------------
# Sessions


def _session_flags(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Per session: ``clicks``, ``first_click``, ``has_buy`` from one union aggregation."""
    c = clicks.select("session_id", F.col("ts").alias("click_ts"), _one().alias("c"), _zero().alias("b"))
    b = buys.select("session_id", F.lit(None).cast("timestamp").alias("click_ts"), _zero().alias("c"), _one().alias("b"))
    return (c.unionByName(b).groupBy("session_id")
            .agg(F.sum("c").alias("clicks"), F.min("click_ts").alias("first_click"),
                 (F.sum("b") > 0).alias("has_buy")))


def session_summary(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """One row per session with clicks or buys: click span, clicks, distinct items, buys, revenue."""
    per_item = (clicks.groupBy("session_id", "item_id")
                .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi")))
    click_side = (per_item.groupBy("session_id")
                  .agg(F.min("lo").alias("first_click"), F.max("hi").alias("last_click"),
                       F.sum("n").alias("clicks"), F.count(F.lit(1)).alias("distinct_items")))
    buy_side = (buys.groupBy("session_id")
                .agg(F.count(F.lit(1)).alias("buy_lines"), F.sum(_revenue(buys)).alias("revenue")))
    joined = click_side.join(buy_side, "session_id", "full")
    return joined.select(
        "session_id", "first_click", "last_click",
        F.coalesce("clicks", _zero()).alias("clicks"),
        F.coalesce("distinct_items", _zero()).alias("distinct_items"),
        F.coalesce("buy_lines", _zero()).alias("buy_lines"),
        (F.coalesce("buy_lines", _zero()) > 0).alias("bought"),
        F.coalesce("revenue", _zero()).cast("bigint").alias("revenue"))


def session_length_histogram(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Sessions per click count, with how many of them bought."""
    s = _session_flags(clicks, buys).where(F.col("clicks") > 0)
    return (s.groupBy(F.col("clicks").alias("length"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count(F.when(F.col("has_buy"), 1)).alias("buying_sessions"))
            .withColumn("buy_share", F.col("buying_sessions").cast("double") / F.col("sessions")))


def daily_conversion(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Per UTC start day: sessions that started then and the share that bought at any time."""
    s = _session_flags(clicks, buys).where(F.col("first_click").isNotNull())
    return (s.groupBy(L.utc_date("first_click").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count(F.when(F.col("has_buy"), 1)).alias("buying_sessions"))
            .withColumn("conversion", F.col("buying_sessions").cast("double") / F.col("sessions")))


def session_time_to_purchase(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """For sessions with clicks and buys: time and clicks until the first purchase."""
    first_buy = buys.groupBy("session_id").agg(F.min("ts").alias("first_buy"))
    per_session = (join_facts(clicks.select("session_id", "ts"), first_buy, "session_id", "ts")
                   .groupBy("session_id")
                   .agg(F.min("ts").alias("first_click"), F.first("first_buy").alias("first_buy"),
                        F.count(F.when(F.col("ts") <= F.col("first_buy"), 1)).alias("clicks_before_buy")))
    seconds = (F.unix_micros("first_buy") - F.unix_micros("first_click")).cast("double") / F.lit(1e6)
    return per_session.select("session_id", "first_click", "first_buy", seconds.alias("seconds_to_buy"),
                              "clicks_before_buy")


def abandoned_session_value(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """What the items clicked in sessions without a purchase cost, at each item's last known price.

    A price is known from the item's purchases in any session up to the session's last click; a
    price of 0 means unknown.
    """
    visits = materialize(clicks.select("session_id", "ts", "item_id"), "visits")
    tasks = tasks_for(visits)
    # by the hour first, so that a session with very many clicks is no single task's work
    hour = F.date_trunc("hour", "ts").alias("hour")
    hourly = visits.select("*", hour).repartition(tasks, "session_id", "hour").groupBy("session_id", "hour", "item_id").agg(F.max("ts").alias("ts"))
    seen = hourly.repartition(tasks, "session_id").groupBy("session_id", "item_id").agg(F.max("ts").alias("ts"))
    last = F.max("ts").over(Window.partitionBy("session_id"))
    buyers = buys.select("session_id").repartition(tasks, "session_id").distinct()
    items = materialize(seen.join(buyers, "session_id", "left_anti").withColumn("ts", last), "items")
    priced = with_latest(items, buys.where(F.col("price") > 0), "item_id", "ts", "price", tasks=tasks)
    return priced.repartition(tasks, "session_id").groupBy("session_id").agg(
        F.max("ts").alias("last_click"), F.count(F.lit(1)).alias("items"), F.count("price").alias("priced_items"),
        F.coalesce(F.sum("price"), _zero()).cast("bigint").alias("value"))


def unclicked_purchases(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Bought (session, item) pairs with no click on that item in that session."""
    clicked = clicks.groupBy("session_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    session_clicks = clicked.groupBy("session_id").agg(F.sum("n").alias("session_clicks"))
    bought = buys.groupBy("session_id", "item_id").agg(F.count(F.lit(1)).alias("buy_lines"))
    missing = bought.join(clicked, ["session_id", "item_id"], "left_anti")
    return (missing.join(session_clicks, "session_id", "left")
            .select("session_id", "item_id", "buy_lines",
                    F.coalesce("session_clicks", _zero()).alias("session_clicks")))


def next_item_transitions(clicks: DataFrame) -> DataFrame:
    """Moves from one item directly to a different one within a session."""
    seq = with_next(clicks.select("session_id", "ts", "item_id"), "session_id", "ts", "item_id",
                    next_key="to_item")
    moves = seq.where(F.col("to_item").isNotNull() & (F.col("to_item") != F.col("item_id")))
    per_session = (moves.groupBy(F.col("item_id").alias("from_item"), "to_item", "session_id")
                   .agg(F.count(F.lit(1)).alias("n")))
    return (per_session.groupBy("from_item", "to_item")
            .agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("sessions")))


def item_dwell_time(clicks: DataFrame) -> DataFrame:
    """Seconds from each click to the next click of its session, summarised per item."""
    seq = with_next(clicks.select("session_id", "ts", "item_id"), "session_id", "ts", "item_id")
    dwell = (F.unix_micros("next_ts") - F.unix_micros("ts")).cast("double") / F.lit(1e6)
    d = seq.where(F.col("next_ts").isNotNull()).select("item_id", dwell.alias("dwell"))
    return d.groupBy("item_id").agg(F.count(F.lit(1)).alias("dwell_events"),
                                     F.avg("dwell").alias("mean_dwell_seconds"),
                                     F.max("dwell").alias("max_dwell_seconds"))


def co_occurring_pairs(rows: DataFrame) -> DataFrame:
    """``item_a, item_b, sessions``: sessions holding both items (each counted once)."""
    pairs = pairs_within_groups(rows, "session_id", "item_id")
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("sessions"))


# ---------------------------------------------------------------------------------------------
# Items


def item_funnel(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Clicks, purchase lines, units, revenue and success rate for every item in either log."""
    c = clicks.select("item_id", _one().alias("c"), _zero().alias("b"), _zero().alias("u"), _zero().alias("r"))
    b = buys.select("item_id", _zero().alias("c"), _one().alias("b"), F.col("quantity").alias("u"),
                    _revenue(buys).alias("r"))
    agg = (c.unionByName(b).groupBy("item_id")
           .agg(F.sum("c").alias("clicks"), F.sum("b").alias("buy_lines"),
                F.sum("u").alias("units"), F.sum("r").alias("revenue")))
    rate = F.when(F.col("clicks") > 0, F.col("buy_lines").cast("double") / F.col("clicks"))
    return agg.select("item_id", *[F.col(c).cast("bigint").alias(c) for c in ("clicks", "buy_lines", "units", "revenue")],
                      rate.alias("success_rate"))


def item_price_range(buys: DataFrame) -> DataFrame:
    """Observed positive prices per item."""
    priced = buys.where(F.col("price") > 0)
    return priced.groupBy("item_id").agg(F.count(F.lit(1)).alias("lines"), F.min("price").alias("min_price"),
                                          F.max("price").alias("max_price"),
                                          F.count_distinct("price").alias("distinct_prices"))


def top_items_by_revenue(buys: DataFrame, k: int = 10) -> DataFrame:
    """The k items with the highest revenue; ties to the smaller id."""
    per_item = buys.groupBy("item_id").agg(F.sum(_revenue(buys)).cast("bigint").alias("revenue"),
                                            F.sum("quantity").cast("bigint").alias("units"))
    return top_k(per_item, [F.desc("revenue"), F.asc("item_id")], k)


def buy_only_items(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Items bought but never clicked anywhere."""
    bought = buys.groupBy("item_id").agg(F.count(F.lit(1)).alias("buy_lines"), F.min("ts").alias("first_buy"))
    return bought.join(clicks.select("item_id").distinct(), "item_id", "left_anti")


def daily_item_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per UTC day (of the click timestamp) and item."""
    return clicks.groupBy(L.utc_date("ts").alias("day"), "item_id").agg(F.count(F.lit(1)).alias("clicks"))


def item_click_trend(clicks: DataFrame) -> DataFrame:
    """Weekly clicks per item against the week before."""
    weekly = clicks.groupBy("item_id", L.utc_week_start("ts").alias("week_start")).agg(
        F.count(F.lit(1)).alias("clicks"))
    prev = weekly.select("item_id", F.date_add("week_start", 7).alias("week_start"),
                         F.col("clicks").alias("prev_clicks"))
    out = weekly.join(prev, ["item_id", "week_start"], "left")
    return out.select("item_id", "week_start", "clicks", F.coalesce("prev_clicks", _zero()).alias("prev_clicks"),
                      (F.col("clicks") - F.coalesce("prev_clicks", _zero())).alias("change"))


def top_items_per_month(clicks: DataFrame, k: int = 10) -> DataFrame:
    """The k most clicked items of every month, ranks 1..k."""
    monthly = clicks.groupBy(L.utc_month("ts").alias("month"), "item_id").agg(F.count(F.lit(1)).alias("clicks"))
    ranked = top_k_per_group(monthly, "month", [F.desc("clicks"), F.asc("item_id")], k)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "item_id", "clicks")


def top_success_rates_by_month(clicks: DataFrame, buys: DataFrame, k: int = 10) -> DataFrame:
    """Each month's k items with the best purchase-to-click ratio in that month."""
    c = clicks.select(L.utc_month("ts").alias("month"), "item_id", _one().alias("c"), _zero().alias("b"))
    b = buys.select(L.utc_month("ts").alias("month"), "item_id", _zero().alias("c"), _one().alias("b"))
    per = c.unionByName(b).groupBy("month", "item_id").agg(F.sum("c").alias("clicks"), F.sum("b").alias("buys"))
    rated = per.where(F.col("clicks") > 0).select(
        "month", "item_id", (F.col("buys").cast("double") / F.col("clicks")).alias("success_rate"))
    ranked = top_k_per_group(rated, "month", [F.desc("success_rate"), F.asc("item_id")], k)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "item_id", "success_rate")


def clicks_by_category_code(clicks: DataFrame) -> DataFrame:
    """Clicks, distinct sessions and distinct items per category field value (null = absent)."""
    return clicks.groupBy("category").agg(F.count(F.lit(1)).alias("clicks"),
                                           F.count_distinct("session_id").alias("sessions"),
                                           F.count_distinct("item_id").alias("items"))


def hourly_click_profile(spark: SparkSession, clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Clicks and purchase lines for each of the 168 hours of the week, empty hours included."""
    c = clicks.select(L.utc_weekday("ts").alias("weekday"), L.utc_hour("ts").alias("hour"),
                      _one().alias("c"), _zero().alias("b"))
    b = buys.select(L.utc_weekday("ts").alias("weekday"), L.utc_hour("ts").alias("hour"),
                    _zero().alias("c"), _one().alias("b"))
    counts = c.unionByName(b).groupBy("weekday", "hour").agg(F.sum("c").alias("clicks"), F.sum("b").alias("buy_lines"))
    grid = spark.range(168).select((F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"),
                                   F.pmod(F.col("id"), F.lit(24)).cast("int").alias("hour"))
    # both sides have at most 168 rows, so broadcasting the counts is bounded
    out = grid.join(F.broadcast(counts), ["weekday", "hour"], "left")
    return out.select("weekday", "hour", F.coalesce("clicks", _zero()).cast("bigint").alias("clicks"),
                      F.coalesce("buy_lines", _zero()).cast("bigint").alias("buy_lines"))


def category_conversion(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Per category code of the click log and UTC month: sessions that clicked in it, how many of
    them bought anything (any time), and the share.

    Distinct (category, month, session) triples meet the distinct buying sessions in one join;
    a category with a large share of clicks is still one row per session after the distinct.
    """
    triples = clicks.select("category", L.utc_month("ts").alias("month"), "session_id").distinct()
    buyers = buys.select("session_id").distinct().withColumn("bought", F.lit(True))
    joined = triples.join(buyers, "session_id", "left")
    return (joined.groupBy("category", "month")
            .agg(F.count(F.lit(1)).alias("sessions"), F.count("bought").alias("buying_sessions"))
            .withColumn("conversion", F.col("buying_sessions").cast("double") / F.col("sessions")))


def session_item_revisits(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """Per item: sessions that clicked it two or more times, and how many of those bought it.

    ``revisit_sessions`` counts sessions with at least two valid clicks on the item;
    ``bought_after_revisit`` those of them with a purchase line of the same item.
    """
    per = clicks.groupBy("session_id", "item_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    bought = buys.select("session_id", "item_id").distinct().withColumn("bought", F.lit(True))
    joined = per.join(bought, ["session_id", "item_id"], "left")
    return joined.groupBy("item_id").agg(F.count(F.lit(1)).alias("revisit_sessions"),
                                         F.count("bought").alias("bought_after_revisit"))


# ---------------------------------------------------------------------------------------------
# Log quality


def click_log_quality_report(click_lines: DataFrame) -> DataFrame:
    """Per click log file: lines, invalid, headers, repeated, late and empty-item counts.

    Lines are first collapsed to distinct (file, text) with a multiplicity, so every property
    is evaluated once per distinct line and a file's repeated lines cost one row.
    """
    text = L.drop_trailing_cr(F.col("line"))
    distinct_lines = (click_lines.select("file", text.alias("line"))
                      .groupBy("file", "line").agg(F.count(F.lit(1)).alias("copies")))
    enriched = distinct_lines.select(
        "file", "line", "copies",
        *[c.alias(n) for n, c in _line_properties().items()])
    return (enriched.groupBy("file").agg(
        F.sum("copies").alias("lines"),
        F.sum(F.when(F.col("invalid"), F.col("copies")).otherwise(0)).alias("invalid"),
        F.sum(F.when(F.col("header"), F.col("copies")).otherwise(0)).alias("headers"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated"),
        F.sum(F.when(F.col("late"), F.col("copies")).otherwise(0)).alias("late"),
        F.sum(F.when(F.col("empty_item"), F.col("copies")).otherwise(0)).alias("empty_item"))
        .select("file", *[F.col(c).cast("bigint").alias(c) for c in
                          ("lines", "invalid", "headers", "repeated", "late", "empty_item")]))


def _line_properties() -> dict:
    """Column expressions over ``line`` (CR already dropped) and ``file`` for the quality report."""
    parts = L.fields(F.col("line"))
    n = F.size(parts)
    ts = L.parse_utc_timestamp(F.get(parts, 1))
    item = F.trim(F.get(parts, 2))
    valid = (n.isin(3, 4) & F.get(parts, 0).rlike(L.SESSION_ID_PATTERN) & ts.isNotNull()
             & F.coalesce(item.rlike(L.DIGITS_PATTERN), F.lit(False)))
    file_day = F.try_to_date(F.regexp_extract(F.col("file"), r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
    late = valid & F.coalesce(L.utc_date(ts) < file_day, F.lit(False))
    empty_item = F.coalesce(F.regexp_replace(F.get(parts, 2), " ", "") == "", F.lit(False))
    return {"invalid": ~valid, "header": F.col("line").startswith("session_id,"), "late": late,
            "empty_item": empty_item}


# ---------------------------------------------------------------------------------------------
# Approximate statistics


def approx_distinct_sessions_per_item(clicks: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct sessions per item from mergeable HyperLogLog sketches (memory grows
    with each item's distinct sessions only up to 2^lg_k registers)."""
    return clicks.groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("session_id", lg_k)).cast("double").alias("est_sessions"))


def approx_session_length_quantiles(clicks: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                    accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of clicks per session (Greenwald-Khanna summaries)."""
    lengths = clicks.groupBy("session_id").agg(F.count(F.lit(1)).alias("length"))
    qs = F.percentile_approx("length", list(quantiles), accuracy)
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), qs.alias("length"))
    return (lengths.agg(pairs.alias("p")).select(F.explode("p").alias("p"))
            .select(F.col("p.quantile").alias("quantile"), F.col("p.length").cast("bigint").alias("length")))


def approx_top_clicked_items(spark: SparkSession, clicks: DataFrame, share: float = 0.01) -> DataFrame:
    """Heavy-hitter items: every item with at least ``share`` of all valid clicks, with estimates.

    One pass: a frequent-items sketch of fixed size and the click total come from the same
    aggregation.  The sketch errs by less than one click in ten thousand of all clicks, so items are
    taken from three quarters of ``share`` on and none at the limit is missed.
    """
    most = math.ceil(2 / share)  # more items than can reach half the share
    found = clicks.agg(F.expr(f"approx_top_k(item_id, {most}, 65536)").alias("top"), F.count("*").alias("total"))
    return (found.select("total", F.inline("top")).where(F.col("count") >= F.lit(0.75 * share) * F.col("total"))
            .select(F.col("item").alias("item_id"), F.col("count").cast("double").alias("est_clicks")))


# ---------------------------------------------------------------------------------------------
# DuckDB SQL versions.
_W = f"WITH {VALID_CLICKS_CTE}, {VALID_BUYS_CTE}"

PURCHASE_ATTRIBUTION_SQL = f"""
{_W},
c AS (SELECT session_id, item_id, ts, max(category) AS category FROM valid_clicks GROUP BY 1, 2, 3)
SELECT b.session_id, b.item_id, b.ts AS buy_ts, b.price, b.quantity, c.ts AS click_ts, c.category AS click_category
FROM valid_buys b ASOF LEFT JOIN c ON b.session_id = c.session_id AND b.item_id = c.item_id AND b.ts >= c.ts"""

SESSION_SUMMARY_SQL = f"""{_W},
c AS (SELECT session_id, min(ts) AS first_click, max(ts) AS last_click, count(*) AS clicks,
             count(DISTINCT item_id) AS distinct_items FROM valid_clicks GROUP BY 1),
b AS (SELECT session_id, count(*) AS buy_lines, sum(price * quantity) AS revenue FROM valid_buys GROUP BY 1)
SELECT coalesce(c.session_id, b.session_id) AS session_id, first_click, last_click,
       coalesce(clicks, 0) AS clicks, coalesce(distinct_items, 0) AS distinct_items,
       coalesce(buy_lines, 0) AS buy_lines, coalesce(buy_lines, 0) > 0 AS bought,
       CAST(coalesce(revenue, 0) AS BIGINT) AS revenue
FROM c FULL OUTER JOIN b ON c.session_id = b.session_id"""

_SESSIONS = """s AS (SELECT session_id, count(*) AS clicks, min(ts) AS first_click,
       session_id IN (SELECT session_id FROM valid_buys) AS has_buy FROM valid_clicks GROUP BY 1)"""

SESSION_LENGTH_HISTOGRAM_SQL = f"""{_W}, {_SESSIONS}
SELECT clicks AS length, count(*) AS sessions, count(*) FILTER (WHERE has_buy) AS buying_sessions,
       (count(*) FILTER (WHERE has_buy))::DOUBLE / count(*) AS buy_share FROM s GROUP BY 1"""

DAILY_CONVERSION_SQL = f"""{_W}, {_SESSIONS}
SELECT CAST(first_click AS DATE) AS day, count(*) AS sessions,
       count(*) FILTER (WHERE has_buy) AS buying_sessions,
       (count(*) FILTER (WHERE has_buy))::DOUBLE / count(*) AS conversion FROM s GROUP BY 1"""

SESSION_TIME_TO_PURCHASE_SQL = f"""{_W},
fb AS (SELECT session_id, min(ts) AS first_buy FROM valid_buys GROUP BY 1)
SELECT c.session_id, min(c.ts) AS first_click, any_value(fb.first_buy) AS first_buy,
       epoch_us(any_value(fb.first_buy) - min(c.ts)) / 1e6 AS seconds_to_buy,
       count(*) FILTER (WHERE c.ts <= fb.first_buy) AS clicks_before_buy
FROM valid_clicks c JOIN fb USING (session_id) GROUP BY 1"""

ABANDONED_SESSION_VALUE_SQL = f"""{_W},
s AS (SELECT session_id, max(ts) AS last_click FROM valid_clicks
      WHERE session_id NOT IN (SELECT session_id FROM valid_buys) GROUP BY 1),
i AS (SELECT DISTINCT session_id, item_id, last_click FROM valid_clicks JOIN s USING (session_id)),
p AS (SELECT item_id, ts, max(price) AS price FROM valid_buys WHERE price > 0 GROUP BY 1, 2)
SELECT i.session_id, i.last_click, count(*) AS items, count(p.price) AS priced_items,
       CAST(coalesce(sum(p.price), 0) AS BIGINT) AS value
FROM i ASOF LEFT JOIN p ON i.item_id = p.item_id AND i.last_click >= p.ts GROUP BY 1, 2"""

UNCLICKED_PURCHASES_SQL = f"""{_W},
sc AS (SELECT session_id, count(*) AS session_clicks FROM valid_clicks GROUP BY 1)
SELECT b.session_id, b.item_id, count(*) AS buy_lines, coalesce(any_value(sc.session_clicks), 0) AS session_clicks
FROM valid_buys b LEFT JOIN sc USING (session_id)
WHERE NOT EXISTS (SELECT 1 FROM valid_clicks c WHERE c.session_id = b.session_id AND c.item_id = b.item_id)
GROUP BY 1, 2"""

_ORDERED = """o AS (SELECT session_id, ts, item_id,
       lead(ts) OVER w AS next_ts, lead(item_id) OVER w AS next_item
       FROM valid_clicks WINDOW w AS (PARTITION BY session_id ORDER BY ts, item_id))"""

NEXT_ITEM_TRANSITIONS_SQL = f"""{_W}, {_ORDERED}
SELECT item_id AS from_item, next_item AS to_item, count(*) AS transitions,
       count(DISTINCT session_id) AS sessions
FROM o WHERE next_item IS NOT NULL AND next_item <> item_id GROUP BY 1, 2"""

ITEM_DWELL_TIME_SQL = f"""{_W}, {_ORDERED}
SELECT item_id, count(*) AS dwell_events, avg(epoch_us(next_ts - ts) / 1e6) AS mean_dwell_seconds,
       max(epoch_us(next_ts - ts) / 1e6) AS max_dwell_seconds
FROM o WHERE next_ts IS NOT NULL GROUP BY 1"""

CO_CLICKED_PAIRS_SQL = f"""{_W},
s AS (SELECT DISTINCT session_id, item_id FROM valid_clicks)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS sessions
FROM s a JOIN s b ON a.session_id = b.session_id AND a.item_id < b.item_id GROUP BY 1, 2"""

CO_BOUGHT_PAIRS_SQL = f"""{_W},
s AS (SELECT DISTINCT session_id, item_id FROM valid_buys)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS sessions
FROM s a JOIN s b ON a.session_id = b.session_id AND a.item_id < b.item_id GROUP BY 1, 2"""

ITEM_FUNNEL_SQL = f"""{_W},
c AS (SELECT item_id, count(*) AS clicks FROM valid_clicks GROUP BY 1),
b AS (SELECT item_id, count(*) AS buy_lines, sum(quantity) AS units, sum(price * quantity) AS revenue
      FROM valid_buys GROUP BY 1)
SELECT coalesce(c.item_id, b.item_id) AS item_id, coalesce(clicks, 0) AS clicks,
       coalesce(buy_lines, 0) AS buy_lines, CAST(coalesce(units, 0) AS BIGINT) AS units,
       CAST(coalesce(revenue, 0) AS BIGINT) AS revenue,
       CASE WHEN coalesce(clicks, 0) > 0 THEN coalesce(buy_lines, 0)::DOUBLE / clicks END AS success_rate
FROM c FULL OUTER JOIN b ON c.item_id = b.item_id"""

ITEM_PRICE_RANGE_SQL = f"""{_W}
SELECT item_id, count(*) AS lines, min(price) AS min_price, max(price) AS max_price,
       count(DISTINCT price) AS distinct_prices FROM valid_buys WHERE price > 0 GROUP BY 1"""

TOP_ITEMS_BY_REVENUE_SQL = f"""{_W}
SELECT item_id, CAST(sum(price * quantity) AS BIGINT) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM valid_buys GROUP BY 1 ORDER BY revenue DESC, item_id LIMIT 10"""

BUY_ONLY_ITEMS_SQL = f"""{_W}
SELECT item_id, count(*) AS buy_lines, min(ts) AS first_buy FROM valid_buys
WHERE item_id NOT IN (SELECT item_id FROM valid_clicks) GROUP BY 1"""

DAILY_ITEM_CLICKS_SQL = f"""{_W}
SELECT CAST(ts AS DATE) AS day, item_id, count(*) AS clicks FROM valid_clicks GROUP BY 1, 2"""

ITEM_CLICK_TREND_SQL = f"""{_W},
wk AS (SELECT item_id, CAST(date_trunc('week', ts) AS DATE) AS week_start, count(*) AS clicks
       FROM valid_clicks GROUP BY 1, 2)
SELECT a.item_id, a.week_start, a.clicks, coalesce(p.clicks, 0) AS prev_clicks,
       a.clicks - coalesce(p.clicks, 0) AS change
FROM wk a LEFT JOIN wk p ON p.item_id = a.item_id AND p.week_start = a.week_start - INTERVAL 7 DAY"""

TOP_ITEMS_PER_MONTH_SQL = f"""{_W},
m AS (SELECT strftime(ts, '%Y-%m') AS month, item_id, count(*) AS clicks FROM valid_clicks GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY clicks DESC, item_id) AS rank FROM m)
SELECT month, CAST(rank AS INTEGER) AS rank, item_id, clicks FROM r WHERE rank <= 10"""

TOP_SUCCESS_RATES_BY_MONTH_SQL = f"""{_W},
c AS (SELECT strftime(ts, '%Y-%m') AS month, item_id, count(*) AS clicks FROM valid_clicks GROUP BY 1, 2),
b AS (SELECT strftime(ts, '%Y-%m') AS month, item_id, count(*) AS buys FROM valid_buys GROUP BY 1, 2),
j AS (SELECT c.month, c.item_id, coalesce(b.buys, 0)::DOUBLE / c.clicks AS success_rate
      FROM c LEFT JOIN b USING (month, item_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY success_rate DESC, item_id) AS rank FROM j)
SELECT month, CAST(rank AS INTEGER) AS rank, item_id, success_rate FROM r WHERE rank <= 10"""

CLICKS_BY_CATEGORY_CODE_SQL = f"""{_W}
SELECT category, count(*) AS clicks, count(DISTINCT session_id) AS sessions,
       count(DISTINCT item_id) AS items FROM valid_clicks GROUP BY 1"""

HOURLY_CLICK_PROFILE_SQL = f"""{_W},
g AS (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour
      FROM range(1, 8) t(w), range(0, 24) u(h)),
c AS (SELECT isodow(ts) AS weekday, hour(ts) AS hour, count(*) AS n FROM valid_clicks GROUP BY 1, 2),
b AS (SELECT isodow(ts) AS weekday, hour(ts) AS hour, count(*) AS n FROM valid_buys GROUP BY 1, 2)
SELECT g.weekday, g.hour, coalesce(c.n, 0) AS clicks, coalesce(b.n, 0) AS buy_lines
FROM g LEFT JOIN c USING (weekday, hour) LEFT JOIN b USING (weekday, hour)"""

_CL = "regexp_replace(line, '\\r$', '')"
_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?Z| [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?)"

CLICK_LOG_QUALITY_REPORT_SQL = f"""
WITH l AS (SELECT file, {_CL} AS line, string_split({_CL}, ',') AS f FROM click_lines),
p AS (SELECT file, line, f,
        CASE WHEN regexp_full_match(f[2], '{_TS}')
             THEN TRY_CAST(replace(replace(f[2], 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts,
        TRY_CAST(regexp_extract(file, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS file_day
      FROM l),
v AS (SELECT *, (len(f) IN (3, 4) AND regexp_full_match(f[1], '[0-9]{{1,18}}') AND ts IS NOT NULL
                 AND regexp_full_match(trim(f[3], ' '), '[0-9]+')) AS valid FROM p)
SELECT file, count(*) AS lines, count(*) FILTER (WHERE NOT valid) AS invalid,
       count(*) FILTER (WHERE starts_with(line, 'session_id,')) AS headers,
       count(*) - count(DISTINCT line) AS repeated,
       count(*) FILTER (WHERE valid AND CAST(ts AS DATE) < file_day) AS late,
       count(*) FILTER (WHERE len(f) >= 3 AND replace(f[3], ' ', '') = '') AS empty_item
FROM v GROUP BY file"""


def item_rank(clicks: DataFrame, damping: float = 0.85, tol: float = 1e-5) -> DataFrame:
    """Random-surfer rank of items over the item-to-item transition graph (weights = counts)."""
    from storelens.operators.graph import page_rank
    edges = next_item_transitions(clicks).select(F.col("from_item").alias("src"), F.col("to_item").alias("dst"),
                                                  F.col("transitions").cast("double").alias("weight"))
    return page_rank(edges, damping=damping, tol=tol).select(F.col("id").alias("item_id"), "rank")

CATEGORY_CONVERSION_SQL = f"""{_W},
t AS (SELECT DISTINCT category, strftime(ts, '%Y-%m') AS month, session_id FROM valid_clicks),
b AS (SELECT DISTINCT session_id FROM valid_buys)
SELECT category, month, count(*) AS sessions, count(b.session_id) AS buying_sessions,
       count(b.session_id)::DOUBLE / count(*) AS conversion
FROM t LEFT JOIN b USING (session_id) GROUP BY 1, 2"""

SESSION_ITEM_REVISITS_SQL = f"""{_W},
p AS (SELECT session_id, item_id FROM valid_clicks GROUP BY 1, 2 HAVING count(*) >= 2),
b AS (SELECT DISTINCT session_id, item_id FROM valid_buys)
SELECT p.item_id, count(*) AS revisit_sessions, count(b.item_id) AS bought_after_revisit
FROM p LEFT JOIN b USING (session_id, item_id) GROUP BY 1"""
