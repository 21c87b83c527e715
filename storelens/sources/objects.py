"""Whole text objects (one row per file) and saved word-count tables."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators.materialize import StepTables
from storelens.sources.paths import open_store

FILES_PER_TASK = 20_000
BYTES_PER_TASK = 128 << 20
BATCH_BYTES = 16 << 20

WORD_TABLE_SCHEMA = T.StructType([
    T.StructField("word", T.StringType(), True),
    T.StructField("n", T.LongType(), True),
])


def list_objects(spark: SparkSession, path: str) -> DataFrame:
    """``key, event_time, size`` of every file below ``path``, except hidden ones.

    Folders are listed level by level, each level's folders in parallel, one row per folder.
    """
    def entries(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs
        fs, base = open_store(path)
        for batch in batches:
            for folder in batch.column("key").to_pylist():
                found = fs.get_file_info(pafs.FileSelector(f"{base}/{folder}".rstrip("/")))
                found = [f for f in found if f.base_name[0] not in "._"]
                for at in range(0, len(found), 10_000):
                    part = found[at:at + 10_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([f.path[len(base) + 1:] for f in part], pa.string()),
                         pa.array([f.mtime for f in part], pa.timestamp("us", "UTC")),
                         pa.array([f.size for f in part], pa.int64()),
                         pa.array([f.type == pafs.FileType.Directory for f in part])], ["key", "event_time", "size", "is_folder"])

    steps = StepTables(spark, "objects")
    folders, levels = spark.createDataFrame([("",)], "key string"), []
    while not levels or not folders.isEmpty():
        listed = folders.repartition(spark.sparkContext.defaultParallelism, "key").mapInArrow(
            entries, "key string, event_time timestamp, size bigint, is_folder boolean")
        levels.append(steps.save(f"level-{len(levels)}", listed))
        folders = levels[-1].where("is_folder").select("key")
    return reduce(DataFrame.union, levels).where("not is_folder").drop("is_folder")


def read_text_objects(spark: SparkSession, path: str) -> DataFrame:
    """One row per file below ``path``: ``key`` (relative path), ``event_time`` (modification
    time) and its whole UTF-8 ``text``, '' for a file without a byte.

    Tasks list the folders and open the files, so a store may hold more files than one process can list.
    """
    def texts(batches):
        import pyarrow as pa
        fs, base = open_store(path)
        for batch in batches:
            start, held, size = 0, [], 0
            for at, key in enumerate(batch.column("key").to_pylist(), 1):
                with fs.open_input_stream(f"{base}/{key}", compression=None) as stream:
                    held.append(stream.read())
                size += len(held[-1])
                if size > BATCH_BYTES or at == batch.num_rows:
                    part = batch.slice(start, at - start)
                    yield pa.RecordBatch.from_arrays([part.column("key"), part.column("event_time"), pa.array(held, pa.binary())],
                                                     ["key", "event_time", "text"])
                    start, held, size = at, [], 0

    listed = list_objects(spark, path)
    files, size = listed.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    tasks = max(spark.sparkContext.defaultParallelism, files // FILES_PER_TASK, size // BYTES_PER_TASK)
    # bytes until here, since Arrow strings must be valid UTF-8 and files need not be
    return (listed.select("key", "event_time").repartition(tasks, "key")
            .mapInArrow(texts, "key string, event_time timestamp, text binary").withColumn("text", F.col("text").cast("string")))


def read_word_table(spark: SparkSession, path: str) -> DataFrame:
    """Saved ``word<TAB>count`` lines; a path that does not exist gives an empty table."""
    try:
        return spark.read.csv(path, schema=WORD_TABLE_SCHEMA, sep="\t")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], WORD_TABLE_SCHEMA)
        raise
