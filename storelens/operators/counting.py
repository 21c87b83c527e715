"""Adding up saved counts.  ``groupBy().agg(sum)`` plans a partial aggregate in every map task
(the combiner) and a final one after the shuffle, so a hot key costs one row per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_counts(previous: DataFrame, new: DataFrame, key: str = "word", value: str = "n") -> DataFrame:
    """Add a batch of counts to saved totals; keys repeated on either side are summed."""
    both = previous.select(key, F.col(value).cast("bigint").alias(value)).unionByName(
        new.select(key, F.col(value).cast("bigint").alias(value)))
    return both.groupBy(key).agg(F.sum(value).cast("bigint").alias(value))
