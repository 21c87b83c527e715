"""Click sequences that buying sessions share, and how often they end in a purchase.

Sequences grow by one item at a time.  Every session keeps, for each sequence that it holds, what is
left of its path after the earliest match; the items in there are the sequence's possible next items.
A sequence can only be frequent if it is without its last item, so all frequent ones are reached, of
whatever length.  Sessions without a purchase go through the same steps and are counted alongside.

Only counts are shuffled to find what is frequent.  A session's path is one row, shortened to the items
that can be part of a frequent sequence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.materialize import StepTables


def session_paths(clicks: DataFrame, buys: DataFrame) -> DataFrame:
    """``session_id, bought, rest``: item ids in order of time, then id, immediate repeats merged.

    Of a buying session only clicks up to its first purchase count; sessions without any are left out.
    """
    first_buy = buys.groupBy("session_id").agg(F.min("ts").alias("first_buy"))
    seen = clicks.groupBy("session_id").agg(F.array_sort(F.collect_set(F.struct("ts", "item_id"))).alias("seen"))
    counted = F.filter("seen", lambda c: F.col("first_buy").isNull() | (c.ts <= F.col("first_buy")))
    paths = (seen.join(first_buy, "session_id", "left")
             .select("session_id", F.col("first_buy").isNotNull().alias("bought"), F.transform(counted, lambda c: c.item_id).alias("items")))
    merged = F.filter("items", lambda item, at: (at == 0) | (item != F.get("items", at - 1)))
    return paths.where(F.size("items") > 0).select("session_id", "bought", merged.alias("rest"))


def purchase_paths(clicks: DataFrame, buys: DataFrame, least_sessions: int = 10, least_share: float = 0.001) -> DataFrame:
    """``path, buying_sessions, sessions, conversion`` of each sequence of two or more items that at least
    ``least_sessions`` buying sessions, and that share of them, hold in this order, gaps allowed.
    """
    steps = StepTables(clicks.sparkSession, "paths")
    paths = steps.save("sessions", session_paths(clicks, buys))
    enough = F.col("buying_sessions") >= max(least_sessions, least_share * paths.where("bought").count())

    def counts(held: DataFrame, *key: str) -> DataFrame:
        return held.groupBy(*key).agg(F.count_if("bought").alias("buying_sessions"), F.count(F.lit(1)).alias("sessions")).where(enough)

    items = steps.save("items", counts(paths.select("bought", F.explode(F.array_distinct("rest")).alias("item")), "item"))
    kept = (paths.select("session_id", "bought", F.posexplode("rest").alias("at", "item")).join(items.select("item"), "item", "left_semi")
            .groupBy("session_id", "bought").agg(F.array_sort(F.collect_list(F.struct("at", "item"))).alias("kept")))
    held = steps.save("held", kept.select("bought", F.array().cast("array<string>").alias("path"), F.transform("kept", lambda k: k.item).alias("rest")))
    found = []
    while True:
        longer = held.select("bought", "path", "rest", F.explode(F.array_distinct("rest")).alias("item"))
        frequent = steps.save(f"frequent-{len(found)}", counts(longer, "path", "item"))
        found.append(frequent)
        if frequent.isEmpty():
            break
        after = F.slice("rest", F.array_position("rest", F.col("item")).cast("int") + 1, F.size("rest"))
        held = steps.save("held", longer.join(frequent.select("path", "item"), ["path", "item"])
                          .select("bought", F.array_append("path", F.col("item")).alias("path"), after.alias("rest")).where(F.size("rest") > 0))
    steps.drop("sessions", "items", "held")
    return (reduce(DataFrame.union, found).where(F.size("path") > 0)
            .select(F.array_append("path", F.col("item")).alias("path"), "buying_sessions", "sessions",
                    (F.col("buying_sessions") / F.col("sessions")).alias("conversion")))
