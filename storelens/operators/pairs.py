"""Unordered pairs of distinct items that share a group (co-occurrence), without hot groups.

A plain self-join on the group key sends a whole group to one task, and a group with m items
produces m*(m-1)/2 pairs there.  Here each group's items are hashed into ``ceil(m / block)``
blocks; a block pair (i, j), i <= j, is one join key, so a task never handles more than two
blocks of one group however large the group is.  Each row is replicated once per block of its
group (m * ceil(m / block) rows in total), which is far below the m^2 / 2 pairs the group
produces anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.materialize import materialize
from storelens.operators.skew import join_facts


def pairs_within_groups(df: DataFrame, group: str, item: str, block: int = 1024,
                        left: str = "item_a", right: str = "item_b") -> DataFrame:
    """One row ``group, left, right`` per group and pair of distinct items with left < right.

    The members of the groups are written once under the session's checkpoint folder and read from there.
    """
    members = materialize(df.select(group, item).where(F.col(item).isNotNull()).distinct(), "members")
    # written too, so that Spark knows their size and shuffles no members to meet a few rows; each of them stands for
    # some block^2 / 2 pairs of the result, so they are few next to it
    large = materialize(members.groupBy(group).agg(F.count(F.lit(1)).alias("_m")).where(F.col("_m") > block), "large-groups")
    blocks = F.coalesce(F.ceil(F.col("_m") / F.lit(block)), F.lit(1)).cast("int")
    placed = (join_facts(members, large, group, item, "left")
              .select(group, item, blocks.alias("_nb"))
              .withColumn("_b", F.pmod(F.xxhash64(item), F.col("_nb")).cast("int"))
              .withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_nb") - F.lit(1))))
              .select(group, item, "_b",
                      F.least("_b", "_j").alias("_lo"), F.greatest("_b", "_j").alias("_hi")))
    # both sides are the same plan under two aliases, so Spark shuffles it once and reuses it; the members may be
    # many more than their files let Spark expect, so none are broadcast
    a, b = placed.alias("a"), placed.alias("b")
    on = [F.col(f"a.{group}") == F.col(f"b.{group}"), F.col("a._lo") == F.col("b._lo"), F.col("a._hi") == F.col("b._hi")]
    # one item of each block, or both of the only one; a condition on one side alone would make the sides differ
    cond = (F.col(f"a.{item}") < F.col(f"b.{item}")) & (F.col("a._b") + F.col("b._b") == F.col("a._lo") + F.col("a._hi"))
    return a.join(b.hint("merge"), on).where(cond).select(F.col(f"a.{group}").alias(group), F.col(f"a.{item}").alias(left),
                                            F.col(f"b.{item}").alias(right))
