"""Keeping a per-item click total table current by merging newly arrived log files.

Layout of a totals table folder::

    counts/merge=N/     what each file of a merge added (Parquet: version, item_id, clicks)
    totals/version=N/   the table after the last file of that merge (Parquet: item_id, clicks)
    ledger/merge=N/     the files of that merge and their versions (Parquet: file, version)

Every file is a version of its own, in the order of the file names, also if one merge brings many
files; the table can be read as it was after any of them.  N is a merge's last version.

The ledger decides what is committed: the current version is the highest one in the ledger.  A
merge writes its ledger entry last, so a job stopped before that leaves uncommitted folders that no
reader looks at and the next merge writes again.  Files already in the ledger are skipped, which
makes every run safe to repeat.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.logs import drop_trailing_cr, raw_item_id
from storelens.operators.counting import merge_counts
from storelens.sources.paths import exists

LEDGER_SCHEMA = T.StructType([T.StructField("file", T.StringType(), False),
                              T.StructField("version", T.IntegerType(), True)])
TOTALS_SCHEMA = T.StructType([T.StructField("item_id", T.StringType(), True),
                              T.StructField("clicks", T.LongType(), True)])


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    path = os.path.join(root, "ledger")
    if not exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def current_version(spark: SparkSession, root: str) -> int:
    """Number of files merged so far (0 for an empty table)."""
    return _ledger(spark, root).agg(F.max("version")).first()[0] or 0


def read_totals(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The committed totals (empty before the first merge), or those after the file with that ``version``."""
    current = current_version(spark, root)
    if current == 0 or version == 0:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    if version is None or version >= current:
        return spark.read.schema(TOTALS_SCHEMA).parquet(os.path.join(root, "totals", f"version={current}"))
    added = spark.read.parquet(os.path.join(root, "counts")).where(F.col("version") <= version)
    return added.groupBy("item_id").agg(F.sum("clicks").alias("clicks"))


def merge_click_files(spark: SparkSession, lines: DataFrame, root: str) -> int:
    """Merge the click lines of files not yet in the ledger into the totals; return the version.

    ``lines`` has ``line, file``.  Lines are counted per file as ``click_counts`` does; counts of
    existing ids are increased and new ids inserted.
    """
    ledger, before = _ledger(spark, root), current_version(spark, root)
    new_lines = lines.join(F.broadcast(ledger.select("file")), "file", "left_anti")
    # one row per daily file
    files = new_lines.select("file").distinct().select("file", (F.lit(before) + F.row_number().over(Window.orderBy("file"))).alias("version"))
    files = spark.createDataFrame(files.collect(), LEDGER_SCHEMA)
    version = files.agg(F.max("version")).first()[0]
    if version is None:
        return before
    counts = (new_lines.select("file", raw_item_id(drop_trailing_cr("line")).alias("item_id")).where("item_id is not null")
              .groupBy("file", "item_id").agg(F.count(F.lit(1)).alias("clicks")).join(F.broadcast(files), "file").select("version", "item_id", "clicks"))
    path = os.path.join(root, "counts", f"merge={version}")
    counts.write.mode("overwrite").parquet(path)
    totals = merge_counts(read_totals(spark, root), spark.read.schema(counts.schema).parquet(path), key="item_id", value="clicks")
    totals.write.mode("overwrite").parquet(os.path.join(root, "totals", f"version={version}"))
    files.write.mode("overwrite").parquet(os.path.join(root, "ledger", f"merge={version}"))
    return version
