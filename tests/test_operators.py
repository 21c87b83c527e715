"""Operators checked against brute-force versions on small inputs the tests build."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import time

import numpy as np
from pyspark.sql import functions as F

from storelens.operators.graph import connected_components, page_rank
from storelens.operators.materialize import FREE_SHUFFLES, materialize
from storelens.operators.pairs import pairs_within_groups
from storelens.operators.similarity import minhash_signatures


def test_pairs_within_groups_hot_group(spark):
    rnd = random.Random(1)
    rows = [("hot", f"i{j:03d}") for j in range(60)] + [("hot", "i001")]  # one big group, a repeat
    rows += [(f"g{g}", f"i{rnd.randrange(30):03d}") for g in range(40) for _ in range(rnd.randrange(1, 6))]
    rows += [("g0", None)]
    df = spark.createDataFrame(rows, "g string, item string")
    got = sorted(tuple(r) for r in pairs_within_groups(df, "g", "item", block=7).collect())
    groups = {}
    for g, i in rows:
        if i is not None:
            groups.setdefault(g, set()).add(i)
    exp = sorted((g, a, b) for g, items in groups.items() for a, b in itertools.combinations(sorted(items), 2))
    assert got == exp


def test_pairs_shuffle_the_members_of_groups_once(spark):
    rows = [("a", "x"), ("a", "y"), ("a", "y"), ("b", "x"), ("b", None), (None, "x"), (None, "y"), ("c", "z"), ("c", "x"), ("c", "")]
    pairs = pairs_within_groups(spark.createDataFrame(rows, "g string, item string"), "g", "item", block=2)
    assert sorted(map(tuple, pairs.collect())) == [("a", "x", "y"), ("c", "", "x"), ("c", "", "z"), ("c", "x", "z")]
    final = pairs._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("- Exchange hashpartitioning(") == 1 and "ReusedExchange [g#" in final and "SortMergeJoin [g#" in final


def _components_brute(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_connected_components_long_chain_and_islands(spark):
    nodes = [f"n{i:03d}" for i in range(80)]
    edges = [(nodes[i + 1], nodes[i]) for i in range(39)]  # a chain of 40 nodes
    rnd = random.Random(3)
    edges += [(nodes[rnd.randrange(40, 80)], nodes[rnd.randrange(40, 80)]) for _ in range(25)]
    nd = spark.createDataFrame([(n,) for n in nodes], "id string")
    ed = spark.createDataFrame(edges, "src string, dst string")
    got = {r["id"]: r["component"] for r in connected_components(nd, ed).collect()}
    assert got == _components_brute(nodes, edges)


def test_page_rank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("c", "d", 3.0), ("e", "a", 1.0)]
    got = {r["id"]: r["rank"] for r in page_rank(spark.createDataFrame(edges, "src string, dst string, weight double"),
                                                  tol=1e-9).collect()}
    names = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * (r @ p + r[out == 0].sum() / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[k] - r[idx[k]]) / r[idx[k]] for k in names) < 1e-6


def test_models_still_score_after_iterative_operators(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import Vectors
    nd = spark.createDataFrame([("a",), ("b",)], "id string")
    ed = spark.createDataFrame([("a", "b")], "src string, dst string")
    assert connected_components(nd, ed).count() == 2
    page_rank(spark.createDataFrame([("a", "b", 1.0)], "src string, dst string, weight double")).count()
    train = spark.createDataFrame([(Vectors.dense([0.0]), 0.0), (Vectors.dense([1.0]), 1.0)] * 5, ["features", "label"])
    model = LogisticRegression(maxIter=5).fit(train)
    assert model.transform(train).count() == 10


def test_sketches_differ_by_no_more_bits_than_the_sets_do_by_words(spark):
    rng = random.Random(3)
    sets = {k: set(rng.sample(range(60), rng.randint(5, 40))) for k in range(30)}
    rows = [(k, [f"w{x}" for x in words]) for k, words in sets.items()] + [(99, ["a", "b"]), (99, ["c"])]
    got = {r.id: r for r in minhash_signatures(spark.createDataFrame(rows, "id long, words array<string>"), "id", "words", 2).collect()}
    assert all(got[k]._size == len(words) for k, words in sets.items()) and got[99]._size > 1 << 30

    def apart(a, b):
        return sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in ((a._bits0, b._bits0), (a._bits1, b._bits1)))
    found = [(apart(got[a], got[b]), len(sets[a] ^ sets[b])) for a, b in itertools.combinations(sets, 2)]
    assert all(bits <= words for bits, words in found) and sum(bits for bits, _ in found) > sum(words for _, words in found) / 2


def test_a_written_table_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {name for block in disk.getAllBlocks().mkString(",").split(",") if (name := str(block)).startswith("shuffle_")}

    before, own = shuffled(), {key: spark.conf.get(key, None) for key in FREE_SHUFFLES}
    table = materialize(spark.range(50_000).groupBy(F.xxhash64("id").alias("h")).count())
    end = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < end:  # files are removed in the background
        time.sleep(0.1)
    assert not shuffled() - before and table.count() == 50_000
    assert {key: spark.conf.get(key, None) for key in FREE_SHUFFLES} == own
