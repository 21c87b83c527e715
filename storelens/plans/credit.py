"""Credit for purchases by removal: how many would be lost without a category.

Sessions are walks from a start through click categories to a purchase or an exit.  Spark counts the
moves; what remains is an absorbing Markov chain with one state per category, small enough to solve as
a matrix.  Without a category, just the walks that visit it and would then buy are lost, so one inverse
gives the loss for every category at once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.sequence import with_next
from storelens.operators.skew import join_facts


def category_moves(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """``src, dst, bought, n``: moves between categories; a null ``src`` is the start, and a null ``dst``
    the end, which ``bought`` tells to be a purchase or an exit.

    Clicks after a session's first purchase and clicks without a category do not count.
    """
    first_buy = buys.groupBy("session_id").agg(F.min("ts").alias("first_buy"))
    path = join_facts(clicks.where("category is not null").select("session_id", "ts", "category"), first_buy, "session_id", "ts", "left")
    path = path.where("first_buy is null or ts <= first_buy").withColumn("bought", F.col("first_buy").isNotNull())
    begin = path.groupBy("session_id").agg(F.min(F.struct("ts", "category")).alias("first"), F.first("bought").alias("bought"))
    moves = with_next(path, "session_id", "ts", "category").select(F.col("category").alias("src"), F.col("next_key").alias("dst"), "bought")
    moves = moves.unionByName(begin.select(F.lit(None).cast("string").alias("src"), F.col("first.category").alias("dst"), "bought"))
    return moves.groupBy("src", "dst", "bought").agg(F.count(F.lit(1)).alias("n"))


def category_purchase_credit(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """``category, removal_effect, credit``: the share of purchases lost if every move into the category
    were an exit, and the purchases shared out in proportion.

    The driver holds a square matrix of the different categories.
    """
    moves = category_moves(clicks, buys).collect()
    names = sorted({c for m in moves for c in (m.src, m.dst) if c is not None})
    place = {name: k + 1 for k, name in enumerate(names)} | {None: 0}
    walk, bought = np.zeros((len(names) + 1,) * 2), np.zeros(len(names) + 1)
    for m in moves:
        if m.dst is not None:
            walk[place[m.src], place[m.dst]] += m.n
        elif m.bought:
            bought[place[m.src]] += m.n
    total = walk.sum(1) + np.bincount([place[m.src] for m in moves if m.dst is None], [m.n for m in moves if m.dst is None], len(names) + 1)
    purchases, total = bought.sum(), np.maximum(total, 1)
    visits = np.linalg.inv(np.eye(len(total)) - walk / total[:, None])  # expected, from each state
    buys_from = visits @ (bought / total)
    effect = np.zeros(len(names))
    if purchases:
        ever = visits[0, 1:] / np.diag(visits)[1:]
        effect = ever * buys_from[1:] / buys_from[0]
    credit = effect / effect.sum() * purchases if purchases else effect
    return clicks.sparkSession.createDataFrame(list(zip(names, effect.tolist(), credit.tolist())), "category string, removal_effect double, credit double")
