"""Text objects (tweets): current versions, cleaning, word counts per day and window.

Words of a text: split on runs of whitespace (the 29-character set of ``functions.text``),
delete every character that is not an ASCII letter, lower-case, and drop empty tokens and stop
words.  Word counts explode the cleaned token array into rows and filter rows, so stop words are
tested by a compiled ``InSet`` instead of an interpreted array lambda.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import logs as L
from storelens.functions import text as X
from storelens.operators.counting import merge_counts
from storelens.operators.ranking import top_k_per_group


def deliveries_per_version(objects: DataFrame) -> DataFrame:
    """``key, event_time, n, text``: deliveries of each version of a key, and its greatest text."""
    objects = L.as_utc_instant(objects, "event_time")
    return objects.groupBy("key", "event_time").agg(F.count(F.lit(1)).alias("n"), F.max("text").alias("text"))


def current_versions(versions: DataFrame) -> DataFrame:
    """One row per key from rows of ``deliveries_per_version``, which may come from several arrivals."""
    per_time = versions.groupBy("key", "event_time").agg(F.sum("n").alias("n"), F.max("text").alias("text"))
    return per_time.groupBy("key").agg(
        F.max(F.struct("event_time", "text")).alias("cur"),
        F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("versions")).select(
        "key", F.col("cur.event_time").alias("event_time"), F.col("cur.text").alias("text"),
        "deliveries", "versions")


def latest_versions(objects: DataFrame) -> DataFrame:
    """Current version per key (latest event_time, ties to the greater text) with counts."""
    return current_versions(deliveries_per_version(objects))


def clean_objects(objects: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its cleaned form: lower-case letters-only non-stop words, each + ' '."""
    return objects.withColumn(text, X.clean_text(F.col(text), "whitespace"))


def clean_tweets(objects: DataFrame) -> DataFrame:
    """``key, text``: the cleaned current version of every stored object."""
    return clean_objects(latest_versions(objects).select("key", "text"))


def tweet_words(objects: DataFrame, keep: tuple = ()) -> DataFrame:
    """One row per word occurrence of every object row (repeats counted), with ``keep`` columns."""
    exploded = objects.select(*keep, F.explode(X.normalized_tokens("text", "whitespace")).alias("word"))
    return exploded.where(X.is_word(F.col("word")))


def word_counts(objects: DataFrame) -> DataFrame:
    """``word, n`` over all rows."""
    return tweet_words(objects).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def daily_top_tweet_words(objects: DataFrame, k: int = 10) -> DataFrame:
    """The k most used words of each UTC day, ranks 1..k, ties to the smaller word."""
    objects = L.as_utc_instant(objects, "event_time")
    words = tweet_words(objects.select(L.utc_date("event_time").alias("day"), "text"), ("day",))
    counts = words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, "day", [F.desc("n"), F.asc("word")], k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "word", "n")


def approx_tweet_vocabulary(objects: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct words per UTC day (HyperLogLog sketch per day)."""
    objects = L.as_utc_instant(objects, "event_time")
    words = tweet_words(objects.select(L.utc_date("event_time").alias("day"), "text"), ("day",))
    return words.groupBy("day").agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("double").alias("est_words"))


def hourly_word_counts(objects: DataFrame) -> DataFrame:
    """``window_start, word, n`` for whole UTC hours of event_time (batch form of the stream)."""
    objects = L.as_utc_instant(objects, "event_time")
    words = tweet_words(objects.select(F.window("event_time", "1 hour").start.alias("window_start"), "text"),
                        ("window_start",))
    return words.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("n"))


def merge_day_into_totals(totals: DataFrame, objects: DataFrame, day: dt.date) -> DataFrame:
    """Saved ``word, n`` totals plus the word occurrences of the objects whose UTC day is ``day``."""
    objects = L.as_utc_instant(objects, "event_time")
    todays = objects.where(L.utc_date("event_time") == F.lit(day))
    return merge_counts(totals.select("word", "n"), word_counts(todays))


# ---------------------------------------------------------------------------------------------
# DuckDB SQL versions.
_WORDS = f"unnest({X.duckdb_words('text', 'whitespace')})"

LATEST_TWEET_OBJECTS_SQL = """
SELECT key, arg_max(event_time, (event_time, text)) AS event_time, arg_max(text, (event_time, text)) AS text,
       count(*) AS deliveries, count(DISTINCT event_time) AS versions
FROM tweet_objects GROUP BY key"""

CLEAN_TWEETS_SQL = f"""
WITH cur AS (SELECT key, arg_max(text, (event_time, text)) AS text FROM tweet_objects GROUP BY key),
w AS (SELECT key, {X.duckdb_words('text', 'whitespace')} AS words FROM cur)
SELECT key, CASE WHEN len(words) > 0 THEN array_to_string(words, ' ') || ' ' ELSE '' END AS text FROM w"""

DAILY_TOP_TWEET_WORDS_SQL = f"""
WITH w AS (SELECT CAST(event_time AS DATE) AS day, {_WORDS} AS word FROM tweet_objects),
c AS (SELECT day, word, count(*) AS n FROM w GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, word) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, word, n FROM r WHERE rank <= 10"""

HOURLY_TWEET_WORD_COUNTS_SQL = f"""
WITH w AS (SELECT date_trunc('hour', event_time) AS window_start, {_WORDS} AS word FROM tweet_objects)
SELECT window_start, word, count(*) AS n FROM w GROUP BY 1, 2"""

MERGE_WORD_COUNTS_SQL = f"""
WITH d AS (SELECT {_WORDS} AS word FROM tweet_objects WHERE CAST(event_time AS DATE) = DATE '2016-05-31'),
u AS (SELECT word, n FROM word_totals UNION ALL SELECT word, 1 AS n FROM d)
SELECT word, CAST(sum(n) AS BIGINT) AS n FROM u GROUP BY 1"""

RUNNING_WORD_COUNTS_SQL = f"""
WITH d AS (SELECT {_WORDS} AS word FROM tweet_objects),
u AS (SELECT word, n FROM word_totals UNION ALL SELECT word, 1 AS n FROM d)
SELECT word, CAST(sum(n) AS BIGINT) AS n FROM u GROUP BY 1"""
