"""Line counts per item, success rates and the most clicked item of a month, on raw log lines.

These jobs read the item id as raw text (the third comma-separated field, untrimmed) and count
every line that has it, headers and repeats included: they answer "how many log lines name this
id", before any validation.

Click and purchase counts for the success rate are computed in one aggregation over the union
of both logs (one shuffle keyed by item id, with map-side partial sums) instead of two
aggregations and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import logs as L
from storelens.operators.ranking import top_k


def item_ids(lines: DataFrame) -> DataFrame:
    """``item_id`` of every line with at least two commas (one trailing CR dropped first)."""
    item = L.raw_item_id(L.drop_trailing_cr(F.col("line")))
    return lines.select(item.alias("item_id")).where(F.col("item_id").isNotNull())


def click_counts(click_lines: DataFrame) -> DataFrame:
    """``item_id, clicks``: click lines per raw item id."""
    return item_ids(click_lines).groupBy("item_id").agg(F.count(F.lit(1)).alias("clicks"))


def purchase_counts(buy_lines: DataFrame) -> DataFrame:
    """``item_id, buys``: purchase lines per raw item id; price and quantity are not read."""
    return item_ids(buy_lines).groupBy("item_id").agg(F.count(F.lit(1)).alias("buys"))


def click_and_buy_counts(click_lines: DataFrame, buy_lines: DataFrame) -> DataFrame:
    """``item_id, clicks, buys`` for every id in either log, from one shuffle."""
    tagged = (item_ids(click_lines).select("item_id", F.lit(1).alias("c"), F.lit(0).alias("b"))
              .unionByName(item_ids(buy_lines).select("item_id", F.lit(0).alias("c"), F.lit(1).alias("b"))))
    return tagged.groupBy("item_id").agg(F.sum("c").cast("bigint").alias("clicks"),
                                          F.sum("b").cast("bigint").alias("buys"))


def rank_success_rates(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top k ``item_id, success_rate`` among items with clicks > 0; ties to the smaller id."""
    rated = (counts.where(F.col("clicks") > 0)
             .select("item_id", (F.col("buys").cast("double") / F.col("clicks")).alias("success_rate")))
    return top_k(rated, [F.desc("success_rate"), F.asc("item_id")], k)


def top_success_rates(click_lines: DataFrame, buy_lines: DataFrame, k: int = 10) -> DataFrame:
    """Items with the highest purchase-lines / click-lines ratio, computed from the raw logs."""
    return rank_success_rates(click_and_buy_counts(click_lines, buy_lines), k)


def success_rates_from_count_tables(click_counts: DataFrame, buy_counts: DataFrame, k: int = 10) -> DataFrame:
    """Top k rates from two ``key, n`` count tables read back from files (repeated keys summed)."""
    tagged = (click_counts.select(F.col("key").alias("item_id"), F.col("n").alias("c"), F.lit(0).cast("bigint").alias("b"))
              .unionByName(buy_counts.select(F.col("key").alias("item_id"), F.lit(0).cast("bigint").alias("c"),
                                             F.col("n").alias("b"))))
    counts = tagged.groupBy("item_id").agg(F.sum("c").alias("clicks"), F.sum("b").alias("buys"))
    return rank_success_rates(counts, k)


def most_clicked_in_month(click_lines: DataFrame, month: int = 4, year: int | None = None, k: int = 1) -> DataFrame:
    """The k items with the most click lines whose timestamp falls in ``month`` (of ``year``).

    The item id is the raw third field; lines whose timestamp does not parse are dropped.
    """
    line = L.drop_trailing_cr(F.col("line"))
    parts = L.fields(line)
    ts = L.parse_utc_timestamp(F.get(parts, 1))
    day = L.utc_date(ts)
    cond = (F.size(parts) >= 3) & ts.isNotNull() & (F.month(day) == month)
    if year is not None:
        cond = cond & (F.year(day) == year)
    counts = (click_lines.select(F.get(parts, 2).alias("item_id"), cond.alias("keep"))
              .where("keep").groupBy("item_id").agg(F.count(F.lit(1)).alias("clicks")))
    return top_k(counts, [F.desc("clicks"), F.asc("item_id")], k)


# ---------------------------------------------------------------------------------------------
# DuckDB SQL versions.
_RAW_ITEM = "string_split(regexp_replace(line, '\\r$', ''), ',')"

CLICK_COUNTS_SQL = f"""
SELECT f[3] AS item_id, count(*) AS clicks
FROM (SELECT {_RAW_ITEM} AS f FROM click_lines) WHERE len(f) >= 3 GROUP BY 1"""

PURCHASE_COUNTS_SQL = f"""
SELECT f[3] AS item_id, count(*) AS buys
FROM (SELECT {_RAW_ITEM} AS f FROM buy_lines) WHERE len(f) >= 3 GROUP BY 1"""

TOP_SUCCESS_RATES_SQL = f"""
WITH c AS ({CLICK_COUNTS_SQL}), b AS ({PURCHASE_COUNTS_SQL})
SELECT c.item_id, coalesce(b.buys, 0)::DOUBLE / c.clicks AS success_rate
FROM c LEFT JOIN b USING (item_id)
ORDER BY success_rate DESC, item_id LIMIT 10"""

_COUNT_TOKENS = "regexp_extract_all(item_id || chr(9) || CAST(n AS VARCHAR), '[^ \\t\\n\\r\\f]+')"

SUCCESS_RATE_CHAIN_SQL = f"""
WITH cf AS (SELECT {_COUNT_TOKENS} AS t FROM (SELECT item_id, clicks AS n FROM ({CLICK_COUNTS_SQL}))),
     bf AS (SELECT {_COUNT_TOKENS} AS t FROM (SELECT item_id, buys AS n FROM ({PURCHASE_COUNTS_SQL}))),
     c AS (SELECT t[1] AS item_id, sum(CAST(t[2] AS BIGINT)) AS clicks FROM cf
           WHERE len(t) >= 2 AND regexp_full_match(t[2], '[+-]?[0-9]+') GROUP BY 1),
     b AS (SELECT t[1] AS item_id, sum(CAST(t[2] AS BIGINT)) AS buys FROM bf
           WHERE len(t) >= 2 AND regexp_full_match(t[2], '[+-]?[0-9]+') GROUP BY 1)
SELECT c.item_id, coalesce(b.buys, 0)::DOUBLE / c.clicks AS success_rate
FROM c LEFT JOIN b USING (item_id) WHERE c.clicks > 0
ORDER BY success_rate DESC, item_id LIMIT 10"""

_TS_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?Z| [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?)"

MOST_CLICKED_IN_APRIL_SQL = f"""
WITH t AS (
  SELECT f[3] AS item_id, TRY_CAST(replace(replace(f[2], 'T', ' '), 'Z', '') AS TIMESTAMP) AS ts
  FROM (SELECT {_RAW_ITEM} AS f FROM click_lines)
  WHERE len(f) >= 3 AND regexp_full_match(f[2], '{_TS_PATTERN}'))
SELECT item_id, count(*) AS clicks FROM t WHERE ts IS NOT NULL AND month(ts) = 4
GROUP BY 1 ORDER BY clicks DESC, item_id LIMIT 1"""
