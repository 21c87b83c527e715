"""Batch-id-keyed output folders for streaming sinks.

Two layouts are used:

* **changes**: each micro-batch appends the rows it changed under ``batch_id=N``; the current
  table is, per key, the row with the highest version (``read_latest``).  Writing is
  proportional to the batch, not to the table, and readers merge at read time.
  ``compact_changes`` writes the current table as a base under ``_base/upto=N``; readers then
  take that base plus only the change folders after N (pruned by the partition filter), so the
  read cost stays proportional to the table, not to its history.
* **snapshots**: each micro-batch republishes the full table under ``batch=N``; the current
  table is the newest complete snapshot (``latest_snapshot_path``).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.paths import exists, list_children


BASE_DIR = "_base"  # a leading underscore keeps it out of the change folders' partition listing


def batch_folder(root: str, batch_id: int, prefix: str = "batch_id") -> str:
    return os.path.join(root, f"{prefix}={batch_id:012d}")


def write_changes(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows; a replayed batch replaces its own folder only."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def _latest_base(spark: SparkSession, root: str) -> tuple[int, str | None]:
    done = [p for p in list_children(spark, os.path.join(root, BASE_DIR))
            if p.rsplit("/", 1)[-1].startswith("upto=") and exists(spark, p + "/_SUCCESS")]
    if not done:
        return -1, None
    path = done[-1]
    return int(path.rsplit("=", 1)[-1]), path


def _current(spark: SparkSession, root: str, keys: Sequence[str], version: Sequence[str], schema=None) -> DataFrame:
    """Newest row per key over the latest base and the change folders after it (all columns)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    base_id, base_path = _latest_base(spark, root)
    rows = reader.parquet(root)
    if base_path is not None:
        rows = rows.where(F.col("batch_id") > base_id).unionByName(spark.read.parquet(base_path))
    values = [c for c in rows.columns if c not in keys]
    order = [F.col(c) for c in version]
    latest = rows.groupBy(*keys).agg(F.max(F.struct(*order, F.struct(*values).alias("_v"))).alias("_m"))
    return latest.select(*keys, *[F.col(f"_m._v.{c}").alias(c) for c in values])


def read_latest(spark: SparkSession, root: str, keys: Sequence[str], version: Sequence[str] = ("batch_id",),
                schema=None) -> DataFrame:
    """The current table of a changes folder: per key, the row with the greatest ``version``.

    Keys are compared with null-safe grouping; one aggregation, no window over a hot key.
    """
    current = _current(spark, root, keys, version, schema)
    return current.select(*[c for c in current.columns if c not in version and c != "batch_id"])


def compact_changes(spark: SparkSession, root: str, keys: Sequence[str], version: Sequence[str] = ("batch_id",),
                    upto: int | None = None) -> str:
    """Write the current table (newest row per key, with its version) as the base ``upto=N``.

    ``N`` is the highest change folder included (the newest one when not given).  Existing change
    folders are left in place; readers skip those at or below the newest base.
    """
    current = _current(spark, root, keys, version)
    if upto is None:
        upto = current.agg(F.max("batch_id")).first()[0]
    path = os.path.join(root, BASE_DIR, f"upto={upto:012d}")
    current.where(F.col("batch_id") <= upto).write.mode("overwrite").parquet(path)
    return path


def publish_snapshot(spark: SparkSession, root: str, batch_id: int, write: Callable[[str], None]) -> str | None:
    """Call ``write(path)`` for this batch's snapshot folder unless it is already complete.

    A folder without ``_SUCCESS`` is an interrupted attempt of this same batch; the writer is
    expected to replace it.
    """
    path = batch_folder(root, batch_id, "batch")
    if exists(spark, os.path.join(path, "_SUCCESS")):
        return None
    write(path)
    return path


def latest_snapshot_path(spark: SparkSession, root: str) -> str | None:
    """The newest complete snapshot folder below ``root``."""
    done = [p for p in list_children(spark, root)
            if p.rsplit("/", 1)[-1].startswith("batch=") and exists(spark, p + "/_SUCCESS")]
    return done[-1] if done else None
