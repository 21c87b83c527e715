"""Existence checks and listings through Hadoop's FileSystem API, so the same code works on local
disks, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the entries directly below ``path`` (empty if it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p))


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def open_store(root: str):
    """The ``pyarrow`` file system of a folder, for use inside tasks, and the folder's path in it."""
    import pyarrow.fs as pafs
    if "://" in root:
        fs, base = pafs.FileSystem.from_uri(root)
    else:
        fs, base = pafs.LocalFileSystem(), root.removeprefix("file:")
    return fs, base.rstrip("/")
