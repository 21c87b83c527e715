"""Reporting shopping sessions once they have gone quiet, while both logs still arrive.

Time is what the logs say: a session is quiet when the latest time seen in either log is more than the
idle time after the session's own.  Each batch keeps three tables below the store:

* ``open/batch=N``: the sessions not reported yet, and in a row without a session the latest time seen;
* ``reports/batch_id=N``: the sessions that this batch found quiet;
* ``late/batch_id=N``: how many rows came for sessions reported by an earlier batch.

``open`` is written last and completes the batch.  A batch that is repeated after a stop starts from the
batch before it and writes the same folders again, so no report is lost or doubled.  The open sessions
are few, since they leave within the idle time; of the reports only the ids are read.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.plans import logs as LP
from storelens.sources.paths import exists, list_children
from storelens.streaming.stores import publish_snapshot, write_changes

OPEN = "session_id bigint, clicks bigint, buys bigint, last timestamp"


def _before(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """The rows that earlier batches wrote below ``folder``."""
    found = [p for p in list_children(spark, folder) if "=" in p.rsplit("/", 1)[-1] and int(p.rsplit("=", 1)[-1]) < batch_id]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def _newest_open(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    found = [p for p in list_children(spark, os.path.join(store, "open")) if int(p.rsplit("=", 1)[-1]) < batch_id and exists(spark, p + "/_SUCCESS")]
    return spark.read.schema(OPEN).parquet(found[-1]) if found else spark.createDataFrame([], OPEN)


def idle_sessions_stream(click_lines: DataFrame, buy_lines: DataFrame, store: str, checkpoint: str,
                         idle: dt.timedelta = dt.timedelta(minutes=30), trigger: dict | None = None) -> StreamingQuery:
    """Report each session below ``store`` as soon as it has been quiet for more than ``idle``; see ``read_idle_sessions``."""
    def rows(valid: DataFrame, is_buy: bool) -> DataFrame:
        return valid.select("session_id", "ts", F.lit(is_buy).alias("is_buy"))

    def close(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if exists(spark, os.path.join(store, "open", f"batch={batch_id:012d}", "_SUCCESS")):
            return
        arrived = batch.groupBy("session_id").agg(F.count_if(~F.col("is_buy")).alias("clicks"), F.count_if("is_buy").alias("buys"), F.max("ts").alias("last"))
        arrived = arrived.persist()  # a summary of one batch
        reported = _before(spark, os.path.join(store, "reports"), batch_id, "session_id bigint")
        write_changes(arrived.join(reported, "session_id", "left_semi").select("session_id", (F.col("clicks") + F.col("buys")).alias("rows")),
                      os.path.join(store, "late"), batch_id)
        known = _newest_open(spark, store, batch_id)
        clock = arrived.select("last").union(known.select("last")).agg(F.max("last").alias("last"))
        latest = clock.first()["last"]
        sessions = (arrived.join(reported, "session_id", "left_anti").unionByName(known.where("session_id is not null")).groupBy("session_id")
                    .agg(F.sum("clicks").alias("clicks"), F.sum("buys").alias("buys"), F.max("last").alias("last")))
        quiet = F.lit(latest) - F.col("last") > F.lit(idle)
        write_changes(sessions.where(quiet).drop("last"), os.path.join(store, "reports"), batch_id)
        still = sessions.where(~quiet).unionByName(clock, allowMissingColumns=True)
        publish_snapshot(spark, os.path.join(store, "open"), batch_id, lambda path: still.write.mode("overwrite").parquet(path))
        arrived.unpersist()

    both = rows(LP.valid_clicks(click_lines), False).unionByName(rows(LP.valid_buys(buy_lines), True))
    writer = both.writeStream.foreachBatch(close).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_idle_sessions(spark: SparkSession, store: str) -> DataFrame:
    """``session_id, clicks, buys, late_rows``: every reported session, with the rows that came after its report."""
    reports = spark.read.schema("session_id bigint, clicks bigint, buys bigint").parquet(os.path.join(store, "reports"))
    late = spark.read.schema("session_id bigint, rows bigint").parquet(os.path.join(store, "late")).groupBy("session_id").agg(F.sum("rows").alias("late_rows"))
    return (reports.select("session_id", "clicks", "buys").join(late, "session_id", "left")
            .withColumn("late_rows", F.coalesce("late_rows", F.lit(0).cast("bigint"))))
