"""File sinks.

Aggregation runs in parallel; output is narrowed to one writer task only where the format demands a
single ordered file, and is sorted there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.sources.paths import open_store


def _tsv_line(cols: Sequence[str]) -> Column:
    return F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def write_key_values(df: DataFrame, path: str, columns: Sequence[str], order_by: Sequence[Column],
                     mode: str = "errorifexists") -> None:
    """One headerless ``key<TAB>value`` text file in the given order; by default fails if
    ``path`` exists."""
    # sorted after the one partition is formed: merging sorted partitions would not keep their order
    (df.repartition(1).sortWithinPartitions(*order_by).select(_tsv_line(columns).alias("value"))
       .write.mode(mode).text(path))


def write_by_bucket(df: DataFrame, path: str, bucket: str, columns: Sequence[str],
                    order_by: Sequence[Column]) -> None:
    """One headerless tab-separated file per value of ``bucket`` (folders ``bucket=value``).

    Rows of a bucket are hash-partitioned to one task and sorted there, so each file keeps the
    requested order; a bucket with no rows gets no folder.
    """
    (df.select(bucket, *columns).repartition(bucket)
       .sortWithinPartitions(bucket, *order_by)
       .write.mode("errorifexists").partitionBy(bucket)
       .csv(path, sep="\t", header=False, escape='"', emptyValue="",
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))


def append_report(df: DataFrame, path: str, headers: Sequence[str], order_by: Sequence[Column]) -> None:
    """Append a tab-separated report with display headers; every run adds a file with its header.

    Array columns are written as JSON array text.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() in ("array", "struct", "map"):
            c = F.to_json(c)
        cols.append(c.alias(field.name))
    out = df.repartition(1).sortWithinPartitions(*order_by).select(*cols).toDF(*headers)
    (out.write.mode("append")
        .csv(path, sep="\t", header=True, escape='"', emptyValue="", nullValue="",
             ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))


def write_word_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Serialise word counts as ``word<TAB>count`` lines, highest count first, then word.

    Always writes a new folder: it fails if ``path`` exists, so a snapshot never replaces the
    table it was computed from.
    """
    write_key_values(df, path, ["word", "n"], [F.desc("n"), F.asc("word")], mode)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_text_objects(df: DataFrame, root: str, key: str = "key", text: str = "text") -> None:
    """Store each row's text as the object ``<root>/<key>`` (UTF-8), replacing an earlier one.

    Objects are written from the executors, one partition at a time, through ``pyarrow.fs``
    (local disks, HDFS or object stores); rewriting the same key gives the same object, so a
    retried task is harmless.  Keys that are absolute or contain ``..`` segments are refused.
    """
    def write_partition(rows):
        fs, base = open_store(root)
        fs.create_dir(base, recursive=True)
        for row in rows:
            name = row[key]
            parts = name.split("/")
            if name.startswith("/") or ".." in parts or "" in parts:
                raise ValueError(f"object key outside the store: {name!r}")
            path = base + "/" + name
            fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
            with fs.open_output_stream(path, compression=None) as out:  # also if the name ends in .gz
                out.write((row[text] or "").encode("utf-8"))

    df.select(key, text).foreachPartition(write_partition)
