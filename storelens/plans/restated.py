"""Daily figures of every item, published as log files arrive and restated when late lines change them.

Layout of a figures table folder::

    figures/upto=D/      the versions that arrivals up to date D added (Parquet)
    quarantine/upto=D/   the invalid lines and those of undated files (Parquet)

An arrival date is published once: what the table has up to its latest date is never written again, and
files that come later for such a date are left out.  A run that was stopped leaves a folder without a
completion mark, which no reader looks at and the next run writes anew.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.logs import utc_date
from storelens.plans import logs as LP
from storelens.sources.paths import exists, list_children

FIGURES = "item_id string, day date, published_on date, clicks bigint, purchases bigint"


def arrival_date(file) -> F.Column:
    """The date in a file's name, its ``dt=YYYY-MM-DD`` part; null without a valid one."""
    return F.regexp_extract(file, r"(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)", 1).try_cast("date")


def _published(spark: SparkSession, table: str) -> list[str]:
    return [p for p in list_children(spark, os.path.join(table, "figures")) if exists(spark, p + "/_SUCCESS")]


def publish_item_figures(spark: SparkSession, click_lines: DataFrame, buy_lines: DataFrame, table: str) -> None:
    """Add the versions of all arrival dates after the latest one that ``table`` has."""
    done = _published(spark, table)
    latest = done[-1].rsplit("=", 1)[-1] if done else "0001-01-01"
    on = arrival_date(F.col("file"))
    sides, refused = [], []
    for lines, parse, is_buy in ((click_lines, LP.parse_click_lines_with_reason, False), (buy_lines, LP.parse_buy_lines_with_reason, True)):
        lines = lines.where(F.coalesce(on > F.lit(latest).cast("date"), F.lit(True)))
        if done:  # undated files have no date by which they would be known
            known = spark.read.parquet(os.path.join(table, "quarantine")).select("file").where(on.isNull()).distinct()
            lines = lines.join(known, "file", "left_anti")
        parsed = parse(lines).withColumn("published_on", on)
        reason = F.coalesce("reason", F.when(F.col("published_on").isNull(), F.lit("file without a date")))
        refused.append(parsed.withColumn("reason", reason).where("reason is not null").select("file", "line", "reason"))
        sides.append(parsed.where("reason is null and published_on is not null").select(
            "item_id", utc_date("ts").alias("day"), "published_on", F.lit(int(not is_buy)).alias("clicks"), F.lit(int(is_buy)).alias("purchases")))
    added = sides[0].unionByName(sides[1]).groupBy("item_id", "day", "published_on").agg(F.sum("clicks").alias("clicks"), F.sum("purchases").alias("purchases"))
    newest = added.agg(F.max("published_on")).first()[0]
    if newest is None:
        return
    refused[0].unionByName(refused[1]).write.mode("overwrite").parquet(os.path.join(table, "quarantine", f"upto={newest}"))
    so_far = Window.partitionBy("item_id", "day").orderBy("published_on")  # one row per arrival date
    last = F.row_number().over(Window.partitionBy("item_id", "day").orderBy(F.desc("published_on")))
    known = _read(spark, done).withColumn("_last", last).where("_last = 1").drop("_last")
    versions = known.unionByName(added).select("item_id", "day", "published_on", *(F.sum(c).over(so_far).alias(c) for c in ("clicks", "purchases")))
    versions.where(F.col("published_on") > F.lit(latest).cast("date")).write.mode("overwrite").parquet(os.path.join(table, "figures", f"upto={newest}"))


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(FIGURES).parquet(*folders) if folders else spark.createDataFrame([], FIGURES)


def read_item_figures(spark: SparkSession, table: str) -> DataFrame:
    """Every published version, with ``success_rate`` (null without clicks)."""
    rate = F.when(F.col("clicks") > 0, F.col("purchases") / F.col("clicks"))
    return _read(spark, _published(spark, table)).withColumn("success_rate", rate)


RESTATED_ITEM_FIGURES_SQL = f"""
WITH {LP.VALID_CLICKS_CTE}, {LP.VALID_BUYS_CTE},
r AS (SELECT item_id, ts, file, 1 AS c, 0 AS b FROM valid_clicks UNION ALL SELECT item_id, ts, file, 0, 1 FROM valid_buys),
a AS (SELECT item_id, CAST(ts AS DATE) AS day, TRY_CAST(regexp_extract(file, '(^|/)dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(/|$)', 2) AS DATE) AS published_on,
             sum(c) AS c, sum(b) AS b FROM r GROUP BY 1, 2, 3),
v AS (SELECT item_id, day, published_on, CAST(sum(c) OVER w AS BIGINT) AS clicks, CAST(sum(b) OVER w AS BIGINT) AS purchases
      FROM a WHERE published_on IS NOT NULL WINDOW w AS (PARTITION BY item_id, day ORDER BY published_on))
SELECT *, CASE WHEN clicks > 0 THEN purchases / clicks END AS success_rate FROM v"""
