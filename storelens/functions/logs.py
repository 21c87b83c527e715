"""Field extraction and validation for raw comma-separated click and purchase log lines.

Click lines are ``session_id,timestamp,item_id[,category]`` and purchase lines
``session_id,timestamp,item_id,price,quantity``.  Lines arrive raw: headers, truncated lines,
trailing carriage returns, padded ids and two timestamp spellings all occur.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp spellings, both read as UTC:
#   YYYY-MM-DDTHH:MM:SS[.fff]Z   and   YYYY-MM-DD HH:MM:SS[.fff]
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?Z| [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?)\z"
SESSION_ID_PATTERN = r"^[0-9]{1,18}\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(line) -> Column:
    """The line without one trailing carriage return (files written with CRLF endings)."""
    line = _as_col(line)
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - F.lit(1))).otherwise(line)


def fields(line) -> Column:
    """All comma-separated fields of a line, trailing empty fields kept."""
    return F.split(_as_col(line), ",", -1)


def raw_item_id(line) -> Column:
    """Text between the second and third comma (or line end); null when the line has < 2 commas.

    The id is kept exactly: no trimming, so ``' 12'`` and ``'12'`` are different ids.
    """
    return F.get(fields(line), 2)


def parse_utc_timestamp(text) -> Column:
    """TIMESTAMP for an accepted spelling, else null; independent of the session time zone.

    After the shape check, a missing ``Z`` is appended so both spellings read as UTC, and the
    string goes through Spark's built-in cast (a hand-written parser, much faster than a
    pattern-based formatter); impossible dates such as February 30 give null.
    """
    text = _as_col(text)
    utc = F.when(text.endswith("Z"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_PATTERN), utc.try_cast("timestamp"))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_as_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    micros_of_day = F.pmod(F.unix_micros(_as_col(ts)), F.lit(86_400_000_000))
    return F.floor(micros_of_day / F.lit(3_600_000_000)).cast("int")


def utc_weekday(ts) -> Column:
    """ISO weekday (1 = Monday .. 7 = Sunday) of a timestamp in UTC."""
    unix_day = F.floor(F.unix_micros(_as_col(ts)) / F.lit(86_400_000_000))
    # 1970-01-01 was a Thursday (ISO 4)
    return (F.pmod(unix_day + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def utc_month(ts) -> Column:
    """``YYYY-MM`` of a timestamp in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_week_start(ts) -> Column:
    """Monday (UTC) of the week holding a timestamp."""
    day = utc_date(ts)
    return F.date_sub(day, (utc_weekday(ts) - F.lit(1)))


def epoch_seconds_date(seconds) -> Column:
    """UTC date of a count of seconds since 1970."""
    return F.date_from_unix_date(F.floor(_as_col(seconds) / F.lit(86_400)).cast("int"))


def as_utc_instant(df, column: str):
    """``df`` with ``column`` as a TIMESTAMP instant.

    A TIMESTAMP_NTZ column holds UTC wall-clock time; it is shifted to the session time zone's
    wall clock and then read in that zone, which gives the right instant whatever the session
    time zone is.  TIMESTAMP columns are returned unchanged.
    """
    from pyspark.sql.types import TimestampNTZType
    if not isinstance(df.schema[column].dataType, TimestampNTZType):
        return df
    session_tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    shifted = F.convert_timezone(F.lit("UTC"), F.lit(session_tz), F.col(column))
    return df.withColumn(column, shifted.cast("timestamp"))
