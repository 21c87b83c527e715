"""Cutting lineage: write a DataFrame once to the shared checkpoint folder and continue from it."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from storelens.session import new_work_dir
from storelens.sources.paths import delete_tree

# otherwise shuffle files stay until the driver happens to collect garbage
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Queries that run in here have these settings; afterwards the session's own hold again."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialize(df: DataFrame, name: str = "step") -> DataFrame:
    """Compute ``df`` once, write it as a Parquet table in a fresh folder under the session's
    checkpoint folder (``spark.checkpoint.dir``) and return the table read back.

    Later plans start from the written files: they neither recompute the input nor carry its
    lineage, and a lost executor only re-reads files.  One write job, no cache to release.
    """
    return StepTables(df.sparkSession, name).save("table", df)


class StepTables:
    """The written intermediate tables of one run of an iterative job.

    ``save`` writes a table and returns it read back.  Saving again under the same name first
    writes the new table and then removes the folder of the one it replaces, so a long run keeps
    only its latest step on shared storage.  ``drop`` removes a table that is no longer read.
    What was shuffled for a table is removed as soon as the table is written.
    Only folders made by this object are ever removed.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._job, self._made = spark, job, {}

    def save(self, name: str, df: DataFrame) -> DataFrame:
        path = new_work_dir(self._spark, f"{self._job}-{name}")
        with settings(self._spark, FREE_SHUFFLES):
            df.write.parquet(path)
        self.drop(name)
        self._made[name] = path
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self._made:
                delete_tree(self._spark, self._made.pop(name))
