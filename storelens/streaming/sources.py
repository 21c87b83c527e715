"""Streaming source for tables of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_table(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None, recursive: bool = True) -> DataFrame:
    """Rows of the files arriving anywhere under ``path`` (a folder or glob), with a fixed schema."""
    reader = spark.readStream.format(fmt).schema(schema).option("recursiveFileLookup", recursive)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
