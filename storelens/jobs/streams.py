"""Entry points that run the streaming jobs over a table folder until all present data is in.

Each run uses a fresh folder under the session's checkpoint folder for its stream checkpoint
and output, processes everything available (``availableNow``), and returns the published table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storelens.session import new_work_dir
from storelens.sources.logs import read_key_values
from storelens.sources.objects import read_word_table
from storelens.sources.tables import read_table
from storelens.streaming import jobs as SJ
from storelens.streaming.idle import idle_sessions_stream, read_idle_sessions
from storelens.streaming.objects import stream_objects
from storelens.streaming.sources import stream_table
from storelens.streaming.stores import latest_snapshot_path, read_latest

AVAILABLE_NOW = {"availableNow": True}


def table_glob(data_dir: str, name: str) -> str:
    """A file-stream path matching exactly the table's Parquet data (file or folder)."""
    return os.path.join(data_dir, f"{name}.parque[t]")


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = read_table(spark, data_dir, name).schema
    return stream_table(spark, table_glob(data_dir, name), schema)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def clean_tweets_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned current version per key, from the text objects read as a stream."""
    work = new_work_dir(spark, "clean-tweets-stream")
    store, ck = os.path.join(work, "store"), os.path.join(work, "checkpoint")
    _run(SJ.clean_objects_stream(_stream(spark, data_dir, "tweet_objects"), store, ck, AVAILABLE_NOW))
    return SJ.read_clean_store(spark, store)


def run_clean_arriving_objects(spark: SparkSession, input_path: str, output_path: str, checkpoint: str, trigger: dict | None = AVAILABLE_NOW,
                               settle_seconds: float = 60) -> None:
    """Clean the text objects that arrive below ``input_path`` into objects of the same names below ``output_path``.

    By default it ends with the objects that are there; started again with the same ``checkpoint`` it
    goes on with those written since.  With a trigger such as ``{"processingTime": "1 minute"}`` it runs on.
    """
    _run(SJ.clean_object_files_stream(stream_objects(spark, input_path, settle_seconds), output_path, checkpoint, trigger))


def running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time word counts (saved totals + every arriving object), the last published snapshot."""
    work = new_work_dir(spark, "running-word-counts")
    snaps, ck = os.path.join(work, "snapshots"), os.path.join(work, "checkpoint")
    totals = read_table(spark, data_dir, "word_totals")
    _run(SJ.running_word_counts_stream(_stream(spark, data_dir, "tweet_objects"), totals, snaps, ck, AVAILABLE_NOW))
    return read_word_table(spark, latest_snapshot_path(spark, snaps))


def hourly_tweet_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per UTC hour window over the text objects read as a stream."""
    work = new_work_dir(spark, "hourly-word-counts")
    changes, ck = os.path.join(work, "changes"), os.path.join(work, "checkpoint")
    _run(SJ.hourly_word_counts_stream(_stream(spark, data_dir, "tweet_objects"), changes, ck, AVAILABLE_NOW))
    return read_latest(spark, changes, ["window_start", "word"]).select("window_start", "word", "n")


def streaming_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-line counts per raw item id maintained over the click log read as a stream."""
    work = new_work_dir(spark, "click-counts-stream")
    snaps, ck = os.path.join(work, "snapshots"), os.path.join(work, "checkpoint")
    _run(SJ.click_counts_stream(_stream(spark, data_dir, "click_lines"), snaps, ck, AVAILABLE_NOW))
    return read_key_values(spark, latest_snapshot_path(spark, snaps), "item_id", "clicks")


def streaming_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session summaries maintained over the click and purchase logs read as streams."""
    work = new_work_dir(spark, "session-summary-stream")
    changes, ck = os.path.join(work, "changes"), os.path.join(work, "checkpoint")
    _run(SJ.session_summary_stream(_stream(spark, data_dir, "click_lines"), _stream(spark, data_dir, "buy_lines"),
                                   changes, ck, AVAILABLE_NOW))
    cols = ["session_id", "first_click", "last_click", "clicks", "distinct_items", "buy_lines", "bought", "revenue"]
    return read_latest(spark, changes, ["session_id"]).select(*cols)


def close_idle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reported once after 30 quiet minutes, from the click and purchase logs read as streams."""
    work = new_work_dir(spark, "idle-sessions")
    store, ck = os.path.join(work, "store"), os.path.join(work, "checkpoint")
    _run(idle_sessions_stream(_stream(spark, data_dir, "click_lines"), _stream(spark, data_dir, "buy_lines"), store, ck, trigger=AVAILABLE_NOW))
    return read_idle_sessions(spark, store)


def windowed_click_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily event-time click counts per item over the click log stream (late lines dropped), open days included."""
    work = new_work_dir(spark, "windowed-click-counts")
    out, ck = os.path.join(work, "output"), os.path.join(work, "checkpoint")
    _run(SJ.windowed_click_counts_stream(_stream(spark, data_dir, "click_lines"), out, ck, trigger=AVAILABLE_NOW))
    return read_latest(spark, out, ["window_start", "item_id"])


def purchase_attribution_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the click that led to it, from both logs read as streams."""
    work = new_work_dir(spark, "purchase-attribution")
    store, ck = os.path.join(work, "store"), os.path.join(work, "checkpoint")
    _run(SJ.purchase_attribution_stream(_stream(spark, data_dir, "click_lines"), _stream(spark, data_dir, "buy_lines"),
                                        store, ck, AVAILABLE_NOW))
    return SJ.read_attribution(spark, store)
