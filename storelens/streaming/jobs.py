"""Streaming jobs: each takes a streaming DataFrame and output / checkpoint folders and returns
the started ``StreamingQuery``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.functions import logs as L
from storelens.operators.counting import merge_counts
from storelens.operators.sequence import with_latest
from storelens.plans import clickstream as CS
from storelens.plans import logs as LP
from storelens.functions import text as X
from storelens.plans import tweets as TW
from storelens.sinks.files import write_key_values, write_text_objects, write_word_table
from storelens.streaming.stores import compact_changes, publish_snapshot, write_changes


def _start(df_writer, checkpoint: str, trigger: dict | None):
    df_writer = df_writer.option("checkpointLocation", checkpoint)
    if trigger:
        df_writer = df_writer.trigger(**trigger)
    return df_writer.start()


def _upsert(changes: str, keys, version=("batch_id",), compact_every: int = 100):
    """foreachBatch function: write the batch's changed rows, compacting every few batches."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, changes, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_changes(batch.sparkSession, changes, keys, version, upto=batch_id)
    return write


def clean_objects_stream(objects: DataFrame, store: str, checkpoint: str,
                         trigger: dict | None = None, compact_every: int = 100) -> StreamingQuery:
    """Clean arriving text objects into a store keyed by object key.

    Each batch writes, per key, its newest version (event_time, then raw text) with the cleaned
    text; readers take the newest version per key (``read_clean_store``), so an older version
    arriving late never replaces a newer one, and repeats and replays change nothing.
    """
    write = _upsert(store, ["key"], ("event_time", "source"), compact_every)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        newest = (batch.groupBy("key").agg(F.max(F.struct("event_time", "text")).alias("v"))
                  .select("key", F.col("v.event_time").alias("event_time"), F.col("v.text").alias("source")))
        write(newest.withColumn("text", X.clean_text(F.col("source"), "whitespace")), batch_id)
    return _start(objects.writeStream.foreachBatch(upsert), checkpoint, trigger)


def clean_object_files_stream(objects: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each arriving object's cleaned text as an object of the same name below ``output_path``.

    An object without surviving words, empty ones included, gives an empty object, and a rewritten
    one is cleaned again.  Writing the same object twice changes nothing, so neither does a batch
    that is repeated after a stop.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy("key").agg(F.max_by("text", F.struct("event_time", "text")).alias("text"))
        write_text_objects(TW.clean_objects(newest), output_path)
    return _start(objects.writeStream.foreachBatch(write), checkpoint, trigger)


def read_clean_store(spark, store: str) -> DataFrame:
    """``key, text`` of the current version of every key in a clean-objects store."""
    from storelens.streaming.stores import read_latest
    return read_latest(spark, store, ["key"], ["event_time", "source"]).select("key", "text")


def running_word_counts_stream(objects: DataFrame, saved_totals: DataFrame, snapshots: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """All-time word counts over arriving objects plus saved totals, republished every batch.

    The stream keeps occurrence counts in its state store (checkpointed); every batch writes a
    complete ``word<TAB>n`` snapshot (n descending, then word) to a new ``batch=N`` folder.
    """
    counts = TW.word_counts(objects)

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_snapshot(batch.sparkSession, snapshots, batch_id, lambda path: write_word_table(merge_counts(saved_totals, batch), path, "overwrite"))
    return _start(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, trigger)


def hourly_word_counts_stream(objects: DataFrame, changes: str, checkpoint: str,
                              trigger: dict | None = None, compact_every: int = 100) -> StreamingQuery:
    """Word counts per whole UTC hour of event_time; late rows still count (no watermark).

    Update mode: each batch writes the windows and words it changed, with their new totals.
    """
    objects = L.as_utc_instant(objects, "event_time")
    words = TW.tweet_words(objects.select(F.window("event_time", "1 hour").start.alias("window_start"), "text"),
                           ("window_start",))
    counts = words.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts.writeStream.outputMode("update")
                  .foreachBatch(_upsert(changes, ["window_start", "word"], compact_every=compact_every)),
                  checkpoint, trigger)


def click_counts_stream(lines: DataFrame, snapshots: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running click-line counts per raw item id, republished as one ordered TSV file per batch."""
    counts = CS.click_counts(lines)

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_snapshot(batch.sparkSession, snapshots, batch_id,
                         lambda path: write_key_values(batch, path, ["item_id", "clicks"], [F.asc("item_id")], "overwrite"))
    return _start(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, trigger)


def session_summary_stream(click_lines: DataFrame, buy_lines: DataFrame, changes: str, checkpoint: str,
                           trigger: dict | None = None, compact_every: int = 100) -> StreamingQuery:
    """Per-session summaries kept current while click and purchase files arrive.

    Both logs are parsed, unioned and aggregated per session in one stateful aggregation
    (no watermark: late lines still count); each batch upserts the sessions it changed.
    """
    clicks = LP.valid_clicks(click_lines).select(
        "session_id", F.col("ts").alias("click_ts"), "item_id", F.lit(1).alias("c"), F.lit(0).alias("b"),
        F.lit(0).cast("bigint").alias("r"))
    buys = LP.valid_buys(buy_lines).select(
        "session_id", F.lit(None).cast("timestamp").alias("click_ts"), F.lit(None).cast("string").alias("item_id"),
        F.lit(0).alias("c"), F.lit(1).alias("b"), (F.col("price") * F.col("quantity")).alias("r"))
    per_session = clicks.unionByName(buys).groupBy("session_id").agg(
        F.min("click_ts").alias("first_click"), F.max("click_ts").alias("last_click"),
        F.sum("c").cast("bigint").alias("clicks"), F.collect_set("item_id").alias("items"),
        F.sum("b").cast("bigint").alias("buy_lines"), F.sum("r").cast("bigint").alias("revenue"))
    summary = per_session.select(
        "session_id", "first_click", "last_click", "clicks", F.size("items").cast("bigint").alias("distinct_items"),
        "buy_lines", (F.col("buy_lines") > 0).alias("bought"), "revenue")
    return _start(summary.writeStream.outputMode("update")
                  .foreachBatch(_upsert(changes, ["session_id"], compact_every=compact_every)),
                  checkpoint, trigger)


def windowed_click_counts_stream(click_lines: DataFrame, changes: str, checkpoint: str, window: str = "1 day",
                                 lateness: str = "2 days", trigger: dict | None = None) -> StreamingQuery:
    """Clicks per item in event-time windows; lines later than ``lateness`` behind the newest
    event seen are dropped.  Each batch upserts the windows it changed, so a reader of ``changes``
    also sees the windows that are still open."""
    clicks = LP.valid_clicks(click_lines)
    counts = (clicks.withWatermark("ts", lateness)
              .groupBy(F.window("ts", window).alias("w"), "item_id").agg(F.count(F.lit(1)).alias("clicks"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "item_id", "clicks"))
    return _start(counts.writeStream.outputMode("update").foreachBatch(_upsert(changes, ["window_start", "item_id"])),
                  checkpoint, trigger)


def purchase_attribution_stream(click_lines: DataFrame, buy_lines: DataFrame, store: str, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Keep the valid clicks and purchases of both arriving logs for ``read_attribution``.

    Each batch writes its own rows only, repeated clicks once.  No line is too late, since the
    match of a purchase is taken when the store is read.
    """
    clicks = LP.valid_clicks(click_lines).select("session_id", "item_id", "ts", "category", F.lit(False).alias("is_buy"))
    buys = LP.valid_buys(buy_lines).select("session_id", "item_id", "ts", "price", "quantity", F.lit(True).alias("is_buy"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        latest = batch.where("not is_buy").groupBy("session_id", "item_id", "ts", "is_buy").agg(F.max("category").alias("category"))
        write_changes(batch.where("is_buy").unionByName(latest, allowMissingColumns=True), store, batch_id)
    return _start(clicks.unionByName(buys, allowMissingColumns=True).writeStream.foreachBatch(keep), checkpoint, trigger)


def read_attribution(spark, store: str) -> DataFrame:
    """Every purchase of the store with the latest click on its item in its session, at its time or before.

    Of clicks at one instant the greatest category counts; without a click both columns are null.
    """
    kept = spark.read.parquet(store).withColumn("visit", F.struct("session_id", "item_id"))
    clicks = kept.where("not is_buy").select("visit", "ts", F.struct("ts", "category").alias("click"))
    matched = with_latest(kept.where("is_buy").drop("category", "is_buy", "batch_id"), clicks, "visit", "ts", "click")
    return matched.select("session_id", "item_id", F.col("ts").alias("buy_ts"), "price", "quantity",
                          F.col("click.ts").alias("click_ts"), F.col("click.category").alias("click_category"))
