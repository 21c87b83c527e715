"""Entry points for the line-counting jobs on raw click and purchase logs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.plans import clickstream as P
from storelens.session import new_work_dir
from storelens.sinks.files import write_key_values
from storelens.sources.logs import read_counts, read_event_log, read_key_values
from storelens.sources.tables import read_table


def _clicks(spark, data_dir):
    return read_table(spark, data_dir, "click_lines").select("line")


def _buys(spark, data_dir):
    return read_table(spark, data_dir, "buy_lines").select("line")


def click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click lines per raw item id."""
    return P.click_counts(_clicks(spark, data_dir))


def purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines per raw item id."""
    return P.purchase_counts(_buys(spark, data_dir))


def top_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten items with the highest purchase-to-click line ratio."""
    return P.top_success_rates(_clicks(spark, data_dir), _buys(spark, data_dir), k=10)


def most_clicked_in_month(spark: SparkSession, data_dir: str, month: int = 4,
                          year: int | None = None, k: int = 1) -> DataFrame:
    """Most clicked item of a month (April by default, any year)."""
    return P.most_clicked_in_month(_clicks(spark, data_dir), month=month, year=year, k=k)


def success_rate_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-stage chain on the tables of ``data_dir``, with its files in a fresh work folder."""
    work = new_work_dir(spark, "success-rate-chain")
    return run_success_rate_chain(spark, _clicks(spark, data_dir), _buys(spark, data_dir), work)


# ---------------------------------------------------------------------------------------------
# File-to-file jobs


def run_click_counts(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count click lines of the text files under ``input_path``; write one ordered TSV file.

    Fails if ``output_path`` already exists.  Returns the counts as a DataFrame.
    """
    counts = P.click_counts(read_event_log(spark, input_path))
    write_key_values(counts, output_path, ["item_id", "clicks"], [F.asc("item_id")])
    return counts


def run_purchase_counts(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count purchase lines of the text files under ``input_path``; write one ordered TSV file."""
    counts = P.purchase_counts(read_event_log(spark, input_path))
    write_key_values(counts, output_path, ["item_id", "buys"], [F.asc("item_id")])
    return counts


def run_top_success_rates(spark: SparkSession, clicks_path: str, buys_path: str, output_path: str) -> DataFrame:
    """Top ten success rates from raw log folders, in one job; writes one headerless TSV file."""
    top = P.top_success_rates(read_event_log(spark, clicks_path), read_event_log(spark, buys_path))
    write_key_values(top, output_path, ["item_id", "success_rate"], [F.desc("success_rate"), F.asc("item_id")])
    return top


def run_success_rate_chain(spark: SparkSession, click_lines: DataFrame, buy_lines: DataFrame,
                           work_dir: str) -> DataFrame:
    """Click count file, purchase count file, then the top ten rates read back from both files.

    Writes ``clicks/``, ``buys/``, ``rejected/`` (count lines without two tokens or with a
    non-numeric count) and ``top/`` under ``work_dir`` and returns the top-ten DataFrame read
    from ``top/``.
    """
    clicks_out, buys_out = os.path.join(work_dir, "clicks"), os.path.join(work_dir, "buys")
    write_key_values(P.click_counts(click_lines), clicks_out, ["item_id", "clicks"], [F.asc("item_id")])
    write_key_values(P.purchase_counts(buy_lines), buys_out, ["item_id", "buys"], [F.asc("item_id")])
    return run_rates_from_counts(spark, clicks_out, buys_out, work_dir)


def run_rates_from_counts(spark: SparkSession, clicks_path: str, buys_path: str, output_dir: str, k: int = 10) -> DataFrame:
    """The k best success rates from two folders of count files; the logs are not read.

    Writes ``rejected/`` and ``top/``, one headerless TSV file, under ``output_dir``; fails if they
    exist.  Counts of an id that stands in several files or lines of a folder are summed.
    """
    click_back, buy_back = read_counts(spark, clicks_path), read_counts(spark, buys_path)
    rejected = (click_back.where(F.col("reason").isNotNull()).withColumn("source", F.lit("clicks"))
                .unionByName(buy_back.where(F.col("reason").isNotNull()).withColumn("source", F.lit("buys"))))
    rejected.select("source", "line", "reason").write.mode("errorifexists").parquet(os.path.join(output_dir, "rejected"))
    top = P.success_rates_from_count_tables(click_back.where(F.col("reason").isNull()),
                                            buy_back.where(F.col("reason").isNull()), k)
    top_out = os.path.join(output_dir, "top")
    write_key_values(top, top_out, ["item_id", "success_rate"], [F.desc("success_rate"), F.asc("item_id")])
    return read_key_values(spark, top_out, "item_id", "success_rate", "double")


def upsert_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the click log into a fresh totals table, each file as a version of its own in file-name order."""
    from storelens.plans.upserts import merge_click_files, read_totals
    root = new_work_dir(spark, "click-totals")
    merge_click_files(spark, read_table(spark, data_dir, "click_lines").select("line", "file"), root)
    return read_totals(spark, root)
