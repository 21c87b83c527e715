"""Parsing raw click and purchase lines into typed records with a quarantine.

Every line ends up in exactly one place: the typed table when valid, the quarantine (with its
file and a reason) otherwise.  Parsing is a single projection, so it fuses with whatever runs
next in the same whole-stage-codegen stage; unused columns are pruned by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions import logs as L

CLICK_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("item_id", T.StringType(), False),
    T.StructField("category", T.StringType(), True),
    T.StructField("file", T.StringType(), False),
])

BUY_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("item_id", T.StringType(), False),
    T.StructField("price", T.LongType(), False),
    T.StructField("quantity", T.LongType(), False),
    T.StructField("file", T.StringType(), False),
])

QUARANTINE_COLUMNS = ["file", "line", "reason"]


def _fields(lines: DataFrame) -> DataFrame:
    """Stage the parse as successive projections, so the split and each field are computed
    once per row (a CASE branch does not share subexpressions with its siblings).

    The split array passes through a one-element ``explode``: the optimizer moves filters
    down through projections by inlining their expressions, and the generator stops that at the
    split, so a validity filter reads the array instead of splitting the line again for every
    field it checks.
    """
    split = L.fields(L.drop_trailing_cr(F.col("line")))
    staged = lines.select("file", "line", F.explode(F.array(split)).alias("_f"))
    staged = staged.select("file", "line", F.size("_f").alias("_n"), F.get("_f", 0).alias("_sid"),
                           F.get("_f", 1).alias("_ts"), F.trim(F.get("_f", 2)).alias("_item"),
                           F.get("_f", 3).alias("_f3"), F.get("_f", 4).alias("_f4"))
    return staged.select("*", L.parse_utc_timestamp(F.col("_ts")).alias("_time"),
                         F.col("_sid").rlike(L.SESSION_ID_PATTERN).alias("_sid_ok"),
                         F.coalesce(F.col("_item").rlike(L.DIGITS_PATTERN), F.lit(False)).alias("_item_ok"))


def parse_click_lines_with_reason(lines: DataFrame) -> DataFrame:
    """All click lines with typed fields and ``reason`` (null when the line is valid)."""
    f = _fields(lines)
    n = F.col("_n")
    reason = (F.when(~n.isin(3, 4), F.concat(F.lit("expected 3 or 4 fields, found "), n.cast("string")))
              .when(~F.col("_sid_ok"), F.lit("session id is not 1-18 digits"))
              .when(F.col("_time").isNull(), F.lit("unparseable timestamp"))
              .when(~F.col("_item_ok"), F.lit("item id is not digits")))
    f = f.select("*", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return f.select(
        F.when(ok, F.col("_sid").cast("bigint")).alias("session_id"),
        F.col("_time").alias("ts"),
        F.when(ok, F.col("_item")).alias("item_id"),
        F.when(ok, F.col("_f3")).alias("category"),
        "file", "line", "reason")


def parse_buy_lines_with_reason(lines: DataFrame) -> DataFrame:
    """All purchase lines with typed fields and ``reason`` (null when the line is valid)."""
    f = _fields(lines)
    f = f.select("*", F.when(F.col("_f3").rlike(L.DIGITS_PATTERN), F.col("_f3").try_cast("bigint")).alias("_price"),
                 F.when(F.col("_f4").rlike(L.DIGITS_PATTERN), F.col("_f4").try_cast("bigint")).alias("_qty"))
    n = F.col("_n")
    reason = (F.when(n != 5, F.concat(F.lit("expected 5 fields, found "), n.cast("string")))
              .when(~F.col("_sid_ok"), F.lit("session id is not 1-18 digits"))
              .when(F.col("_time").isNull(), F.lit("unparseable timestamp"))
              .when(~F.col("_item_ok"), F.lit("item id is not digits"))
              .when(F.col("_price").isNull(), F.lit("price is not a non-negative integer"))
              .when(F.col("_qty").isNull(), F.lit("quantity is not a non-negative integer")))
    f = f.select("*", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return f.select(
        F.when(ok, F.col("_sid").cast("bigint")).alias("session_id"),
        F.col("_time").alias("ts"),
        F.when(ok, F.col("_item")).alias("item_id"),
        F.col("_price").alias("price"), F.col("_qty").alias("quantity"),
        "file", "line", "reason")


def split_valid(parsed: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(valid rows typed as ``schema``, quarantine ``file, line, reason``) of parsed lines."""
    valid = parsed.where(F.col("reason").isNull()).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    quarantine = parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return valid, quarantine


def parse_click_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid clicks with ``CLICK_SCHEMA``, quarantine ``file, line, reason``)."""
    return split_valid(parse_click_lines_with_reason(lines), CLICK_SCHEMA)


def parse_buy_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid purchases with ``BUY_SCHEMA``, quarantine ``file, line, reason``)."""
    return split_valid(parse_buy_lines_with_reason(lines), BUY_SCHEMA)


def valid_clicks(lines: DataFrame) -> DataFrame:
    return parse_click_lines(lines)[0]


def valid_buys(lines: DataFrame) -> DataFrame:
    return parse_buy_lines(lines)[0]


# ---------------------------------------------------------------------------------------------
# The same parsing in DuckDB SQL, as CTE bodies over the raw tables.
_DUCK_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?Z| [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?)"
_DUCK_TS_VALUE = "TRY_CAST(replace(replace(f[2], 'T', ' '), 'Z', '') AS TIMESTAMP)"

VALID_CLICKS_CTE = f"""valid_clicks AS (
  SELECT CAST(f[1] AS BIGINT) AS session_id, {_DUCK_TS_VALUE} AS ts, trim(f[3], ' ') AS item_id,
         CASE WHEN len(f) = 4 THEN f[4] END AS category, file
  FROM (SELECT string_split(regexp_replace(line, '\\r$', ''), ',') AS f, file FROM click_lines)
  WHERE len(f) IN (3, 4) AND regexp_full_match(f[1], '[0-9]{{1,18}}')
    AND regexp_full_match(f[2], '{_DUCK_TS}') AND {_DUCK_TS_VALUE} IS NOT NULL
    AND regexp_full_match(trim(f[3], ' '), '[0-9]+'))"""

VALID_BUYS_CTE = f"""valid_buys AS (
  SELECT CAST(f[1] AS BIGINT) AS session_id, {_DUCK_TS_VALUE} AS ts, trim(f[3], ' ') AS item_id,
         TRY_CAST(f[4] AS BIGINT) AS price, TRY_CAST(f[5] AS BIGINT) AS quantity, file
  FROM (SELECT string_split(regexp_replace(line, '\\r$', ''), ',') AS f, file FROM buy_lines)
  WHERE len(f) = 5 AND regexp_full_match(f[1], '[0-9]{{1,18}}')
    AND regexp_full_match(f[2], '{_DUCK_TS}') AND {_DUCK_TS_VALUE} IS NOT NULL
    AND regexp_full_match(trim(f[3], ' '), '[0-9]+')
    AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[5], '[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL)"""

PARSE_CLICK_LINES_SQL = f"WITH {VALID_CLICKS_CTE} SELECT session_id, ts, item_id, category, file FROM valid_clicks"
PARSE_BUY_LINES_SQL = f"WITH {VALID_BUYS_CTE} SELECT session_id, ts, item_id, price, quantity, file FROM valid_buys"
