"""Raw log text files and the tab-separated count files the counting jobs write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line of every file under ``path``: ``line``, ``file``.

    Lines are split on LF only, so a CRLF file keeps its carriage returns for the parsers to drop.
    """
    df = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path))
    return df.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))


COUNT_TOKEN = r"[^ \t\n\r\f]+"


def parse_count_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split ``key count`` lines on runs of space, tab, CR, LF or form feed.

    Token 1 is the key and token 2 the count; further tokens are ignored.  Returns ``key``,
    ``n`` and ``reason`` (null for a usable line; otherwise why it was rejected).
    """
    tokens = F.regexp_extract_all(F.col(line_col), F.lit(COUNT_TOKEN), 0)
    key = F.get(tokens, 0)
    raw_n = F.get(tokens, 1)
    n = F.when(raw_n.rlike(r"^[+-]?[0-9]+\z"), raw_n.try_cast("bigint"))
    reason = (F.when(F.size(tokens) < 2, F.lit("fewer than two tokens"))
              .when(n.isNull(), F.lit("count is not a 64-bit integer")))
    return lines.select(key.alias("key"), n.alias("n"), reason.alias("reason"), F.col(line_col).alias("line"))


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the count files of a folder: ``key``, ``n``, ``reason``, ``line``."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return parse_count_lines(lines.withColumnRenamed("value", "line"))


def read_key_values(spark: SparkSession, path: str, key: str = "key", value: str = "n",
                    value_type: str = "bigint") -> DataFrame:
    """Read a ``key<TAB>value`` file exactly: the key is everything before the last tab
    (empty keys stay ''), the value is cast to ``value_type``."""
    lines = spark.read.text(path, lineSep="\n")
    m = r"(?s)^(.*)\t([^\t]*)\z"
    return lines.select(F.regexp_extract("value", m, 1).alias(key),
                        F.regexp_extract("value", m, 2).cast(value_type).alias(value))
