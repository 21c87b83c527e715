"""How often each item will be bought in the next two weeks, for stock planning.

The logs are reduced to counts per item and day, then to blocks of as many days as the forecast covers.
Earlier blocks that have since passed show how well recent, longer past purchases and clicks foretell a
block; a least-squares fit on them gives the weights.  All items serve as examples, in Spark, and only
the few weights return from there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.materialize import StepTables

PAST = 6  # blocks before a forecast that it looks at
LESSONS = 3  # passed blocks that the weights are learnt from


def _signs(block: int) -> dict[str, Column]:
    """What is known about an item before the block that follows ``block``; higher numbers are longer ago."""
    def mean(kind: str, blocks: int) -> Column:
        return sum((F.col(f"{kind}_{block + k}") for k in range(1, blocks)), F.col(f"{kind}_{block}")) / blocks

    return {f"{kind}_mean_{blocks}": mean(kind, blocks) for kind in ("buys", "clicks") for blocks in (1, 3, PAST)}


def item_demand_forecast(clicks: DataFrame, buys: DataFrame, days: int = 14) -> DataFrame:
    """``item_id, predicted``: purchases expected in the ``days`` days before the latest day of purchases.

    That day may be incomplete, so it is left out.  Only rows from before the period are used, and every
    item seen by then has a row.  Without purchases there is no period, and so no row.
    """
    steps = StepTables(clicks.sparkSession, "demand")
    seen = (buys.select("item_id", F.to_date("ts").alias("day"), F.lit(1).alias("buys"), F.lit(0).alias("clicks"))
            .unionByName(clicks.select("item_id", F.to_date("ts").alias("day"), F.lit(0).alias("buys"), F.lit(1).alias("clicks"))))
    daily = steps.save("daily", seen.groupBy("item_id", "day").agg(F.sum("buys").alias("buys"), F.sum("clicks").alias("clicks")))
    last = daily.where("buys > 0").agg(F.max("day")).first()[0]
    if last is None:
        return daily.select("item_id", F.lit(0.0).alias("predicted")).where("false")
    begin = last - dt.timedelta(days)

    block = F.floor((F.datediff(F.lit(begin), "day") - 1) / days)
    counts = [F.coalesce(F.sum(F.when(F.col("block") == k, F.col(kind))), F.lit(0)).alias(f"{kind}_{k}")
              for kind in ("buys", "clicks") for k in range(PAST + LESSONS)]
    items = steps.save("items", daily.where(F.col("day") < F.lit(begin)).withColumn("block", block)
                       .groupBy("item_id").agg(F.max("block").alias("oldest"), *counts))

    names = list(_signs(0))
    lessons = None
    for passed in range(LESSONS):
        known = [sign.alias(name) for name, sign in _signs(passed + 1).items()]
        part = items.where(F.col("oldest") > passed).select(F.col(f"buys_{passed}").cast("double").alias("bought"), *known)
        lessons = part if lessons is None else lessons.unionByName(part)
    if lessons.isEmpty():
        predicted = F.col("buys_0").cast("double")
    else:
        fit = LinearRegression(labelCol="bought", regParam=0.01, solver="normal").fit(VectorAssembler(inputCols=names, outputCol="features").transform(lessons))
        predicted = sum((float(w) * sign for w, sign in zip(fit.coefficients, _signs(0).values())), F.lit(float(fit.intercept)))
    steps.drop("daily")
    return items.select("item_id", F.greatest(predicted, F.lit(0.0)).alias("predicted"))
