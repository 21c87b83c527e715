"""Entry points for the text-object (tweet) pipelines."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from storelens.plans import tweets as T
from storelens.plans.bursts import word_bursts
from storelens.session import new_work_dir
from storelens.sinks.files import write_word_table
from storelens.sources.tables import read_table

MERGE_DAY = dt.date(2016, 5, 31)


def objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``tweet_objects`` table."""
    return read_table(spark, data_dir, "tweet_objects")


def run_latest_objects(spark: SparkSession, objects_df: DataFrame, table: str, arrival: str) -> DataFrame:
    """Merge one arrival of notices into the table of current objects and return the whole table.

    ``arrival`` names the notices, for example by their day.  The table keeps one row per object
    version and arrival, in a folder per arrival: a merge writes its own notices only, and merging
    an arrival again replaces what it brought before, so nothing is counted twice.
    """
    T.deliveries_per_version(objects_df).write.mode("overwrite").parquet(os.path.join(table, f"arrival={arrival}"))
    return T.current_versions(spark.read.parquet(table))


def latest_tweet_objects(spark, data_dir):
    """Current version per key (latest event_time, ties to the greater text) with delivery and
    version counts, merged into a fresh table of current objects."""
    table = os.path.join(new_work_dir(spark, "latest-objects"), "table")
    return run_latest_objects(spark, objects(spark, data_dir), table, arrival="all")


def clean_tweets(spark, data_dir):
    """``key, text``: the cleaned current version of every stored object, stored under its key in
    a fresh keyed store and read back from it."""
    import os
    return run_clean_tweets(spark, objects(spark, data_dir), os.path.join(new_work_dir(spark, "clean-store"), "store"))


def daily_top_tweet_words(spark, data_dir):
    """The k most used words of each UTC day, ranks 1..k, ties to the smaller word."""
    return T.daily_top_tweet_words(objects(spark, data_dir), k=10)


def approx_tweet_vocabulary(spark, data_dir):
    """Estimated distinct words per UTC day (HyperLogLog sketch per day)."""
    return T.approx_tweet_vocabulary(objects(spark, data_dir))


def tweet_word_bursts(spark, data_dir):
    """The periods in which a word was used far more than usual."""
    return word_bursts(objects(spark, data_dir))


def merge_word_counts(spark: SparkSession, data_dir: str, day: dt.date = MERGE_DAY) -> DataFrame:
    """Saved totals plus one day's objects, written as a new snapshot folder and read back."""
    totals = read_table(spark, data_dir, "word_totals")
    out = os.path.join(new_work_dir(spark, "word-totals"), "snapshot")
    return run_merge_word_counts(spark, totals, objects(spark, data_dir), day, out)


def run_merge_word_counts(spark: SparkSession, totals: DataFrame, objects_df: DataFrame, day: dt.date,
                          output_path: str) -> DataFrame:
    """Write ``word<TAB>n`` (n descending, then word) for totals + ``day``; never over the input."""
    from storelens.sources.objects import read_word_table
    write_word_table(T.merge_day_into_totals(totals, objects_df, day), output_path)
    return read_word_table(spark, output_path)


def run_clean_tweets(spark: SparkSession, objects_df: DataFrame, store: str) -> DataFrame:
    """Clean every object's current version into a store keyed by object key.

    The store is the same change-folder layout the streaming cleaner writes (one folder per
    run), so batch reprocessing and the stream can share it; a newer version always wins.
    """
    import time
    from pyspark.sql import functions as F
    from storelens.functions import text as X
    from storelens.streaming.jobs import read_clean_store
    from storelens.streaming.stores import write_changes
    newest = (objects_df.groupBy("key").agg(F.max(F.struct("event_time", "text")).alias("v"))
              .select("key", F.col("v.event_time").alias("event_time"), F.col("v.text").alias("source")))
    write_changes(newest.withColumn("text", X.clean_text(F.col("source"), "whitespace")), store,
                  int(time.time() * 1000))
    return read_clean_store(spark, store)


def run_clean_object_files(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write the cleaned text of every object below ``input_path`` under its name to ``output_path``.

    An object without surviving words, empty ones included, gives an empty object.  Returns the
    cleaned objects as read back from the output.
    """
    from storelens.sinks.files import write_text_objects
    from storelens.sources.objects import read_text_objects
    write_text_objects(T.clean_objects(read_text_objects(spark, input_path)), output_path)
    return read_text_objects(spark, output_path).select("key", "text")
