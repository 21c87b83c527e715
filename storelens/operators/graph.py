"""Iterative graph operators on edge DataFrames: connected components and random-surfer rank.

Each iteration is a few joins and an aggregation, written as a table in the session's checkpoint
folder and read back.  The next iteration refers to the previous result several times, so without
this cut the plan would grow exponentially, and a lost executor never costs more than one step.
The driver receives one or two numbers per iteration.  Both loops end only when they have
converged.

A node with very many edges, or a label that most nodes share, is no single task's work: wherever
rows meet on such a key, both sides of the join are shuffled for that join alone, which lets Spark
split the crowded partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.materialize import StepTables


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component`` where component is the smallest id of the node's connected component.

    ``nodes`` has column ``id``; ``edges`` has ``src, dst`` (direction ignored).  Each round
    takes the smallest label among a node and its neighbours, then jumps one level through the
    label's own label (pointer jumping), which shortens long chains geometrically.
    """
    steps = StepTables(nodes.sparkSession, "components")
    both = steps.save("edges", edges.select("src", "dst").union(edges.select("dst", "src")).distinct())
    labels = steps.save("labels", nodes.select("id", F.col("id").alias("label"), F.lit(True).alias("changed")))
    while True:
        around = (both.join(labels.select(F.col("id").alias("dst"), "label"), "dst")
                  .groupBy(F.col("src").alias("id")).agg(F.min("label").alias("near")))
        moved = (labels.join(around, "id", "left")
                 .select("id", F.col("label").alias("old"), F.least("label", F.coalesce("near", "label")).alias("label")))
        moved = steps.save("moved", moved)
        # one row per label that has moved on itself: few, even where most nodes share a label
        jump = (moved.where("label < id").select(F.col("id").alias("label"), F.col("label").alias("next"))
                .join(moved.select("label").distinct(), "label"))
        jump = steps.save("jump", jump)
        label = F.least("label", F.coalesce("next", "label"))
        labels = steps.save("labels", moved.join(jump, "label", "left")
                            .select("id", label.alias("label"), (label < F.col("old")).alias("changed")))
        if labels.where("changed").isEmpty():
            steps.drop("edges", "moved", "jump")
            return labels.select("id", F.col("label").alias("component"))


def page_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6) -> DataFrame:
    """``id, rank``: the stationary random-surfer vector over weighted directed edges.

    ``edges`` has ``src, dst, weight``.  Nodes are the ends of edges; a node without out-edges
    spreads its rank evenly over all nodes; ranks sum to 1.  Iterates until the largest relative
    change of any rank is below ``tol``, which it reaches because each step shrinks the distance to
    the solution by the factor ``damping``.
    """
    spark = edges.sparkSession
    steps = StepTables(spark, "rank")
    edges = steps.save("edges", edges.select("src", "dst", "weight"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    trans = steps.save("transitions", edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p")))
    nodes = steps.save("nodes", edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
                       .join(out.select(F.col("src").alias("id"), F.lit(False).alias("dangling")), "id", "left")
                       .select("id", F.coalesce("dangling", F.lit(True)).alias("dangling")))
    steps.drop("edges")
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    ranks = nodes.select("id", F.lit(1.0 / n).alias("rank"))
    dangling_mass = nodes.where("dangling").count() / n
    while True:
        contrib = (trans.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        # the previous rank rides along, so the convergence check is one scan of the written step
        step = steps.save("ranks", nodes.join(contrib, "id", "left")
                          .join(ranks.select("id", F.col("rank").alias("old")), "id")
                          .select("id", "dangling", "old",
                                  (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")))
        # one small job over the written step (observe() is not used: it leaves the session
        # unable to ship fitted ML models to tasks afterwards)
        stats = step.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("delta"),
                         F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dm")).first()
        ranks = step.select("id", "rank")
        dangling_mass = stats["dm"] or 0.0
        if stats["delta"] < tol:
            steps.drop("transitions", "nodes")
            return ranks
