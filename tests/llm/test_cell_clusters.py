"""Clustering by cells against plain k-means in whole numbers."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np

from storelens.llm import cell_clusters


def plain(rows, k, rounds, scale=256, size=64):
    kept = [(i, [math.floor(scale * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    ids, data = [i for i, _ in kept], np.array([v for _, v in kept], np.int64)
    first = sorted(range(len(ids)), key=lambda j: hashlib.sha256(f"2:{ids[j]}".encode()).hexdigest())[:k]
    centroids = data[first]
    for step in range(rounds + 1):
        distances = ((data[:, None] - centroids[None]) ** 2).sum(2)
        to = distances.argmin(1)
        if step < rounds:
            centroids = np.array([data[to == c].sum(0) // (to == c).sum() if (to == c).any() else centroids[c] for c in range(len(centroids))])
    return {i: (int(c), int(d[c]), tuple(centroids[c].tolist())) for i, c, d in zip(ids, to, distances)}


def test_clusters_match_plain_k_means(spark, sf001):
    vectors = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    want = plain([(r.vec_id, r.embedding) for r in vectors.collect()], 40, 5)
    got = cell_clusters.cluster_vectors(vectors.repartition(5)).collect()
    assert {r.vec_id: (r.cluster, r.distance, tuple(r.centroid)) for r in got} == want and len(got) == len(want)
    assert {r.inertia for r in got} == {sum(d for _, d, _ in want.values())}
    assert all(r.cluster_inertia == sum(d for c, d, _ in want.values() if c == r.cluster) for r in got[:20])


def test_odd_vectors_take_no_part_and_ties_go_to_the_smaller_number(spark):
    rows = [(i, [float(i % 3), 0.5]) for i in range(30)]  # many equal vectors
    odd = [(100, None), (101, []), (102, [1.0]), (103, [None, 1.0]), (104, [float("nan"), 1.0]), (105, [float("-inf"), 1.0]), (106, [1e30, 1.0])]
    vectors = spark.createDataFrame([(*r, 7) for r in rows + odd], "vec_id long, embedding array<float>, cluster int")
    got = cell_clusters.cluster_vectors(vectors, k=5, rounds=3, size=2).collect()
    assert {r.vec_id: (r.cluster, r.distance, tuple(r.centroid)) for r in got} == plain(rows, 5, 3, size=2)
    assert len(cell_clusters.cluster_vectors(vectors.where("vec_id < 3"), size=2).collect()) == 3
    assert cell_clusters.cluster_vectors(vectors.limit(0), size=2).collect() == []


def test_few_vectors_are_decoded_when_clusters_lie_apart():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-200, 200, (10, 64))
    data = centroids[rng.integers(0, 10, 500)] + rng.integers(-10, 10, (500, 64))
    cells = cell_clusters.Cells(data.mean(0), data.std(0))
    numbers = cells.numbers(data)
    assert (cells.unpack(cells.pack(numbers), 64) == numbers).all()
    off = np.sqrt(((data - cells.middles(numbers)) ** 2).sum(1))
    to, looked_at = cell_clusters.Judge(cells, centroids).nearest(numbers, off, lambda rows: data[rows])
    assert (to == ((data[:, None] - centroids[None]) ** 2).sum(2).argmin(1)).all() and looked_at == 0
