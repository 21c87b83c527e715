"""Top-k and best-per-group operators.

* ``top_k`` compiles to ``TakeOrderedAndProject``: each task keeps its own k best rows and only
  those meet in the final merge, so no full sort or shuffle of the input happens.
* ``top_k_per_group`` and ``best_per_group`` are rank filters over a window; Spark plans them
  with a partial ``WindowGroupLimit`` before the shuffle, so a group that holds a third of the
  rows still sends at most k rows per input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` (a total order: add a key column to break ties)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group, order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """At most k rows per group, numbered 1..k in ``order`` (no shared ranks)."""
    w = Window.partitionBy(*_cols(group)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def best_per_group(df: DataFrame, group, score: str, nulls_last: bool = True) -> DataFrame:
    """Every row tied for its group's highest ``score`` (a null score ranks below all others)."""
    order = F.col(score).desc_nulls_last() if nulls_last else F.col(score).desc()
    w = Window.partitionBy(*_cols(group)).orderBy(order)
    return (df.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") == 1).drop("_rank"))
