"""Centroid clustering (k-means) of vectors that are mostly judged by a few bits per component.

Every vector is written once with an approximation: for each component the number of the cell that
it lies in, a few bits, and the exact distance between the vector and the middle of its cells.  A
lookup table with the distance of each cell's middle to each centroid then gives, by adding up one
entry per component, an interval for the vector's distance to every centroid.  Only where the
intervals of several centroids overlap is the vector itself decoded and compared with those few.

All numbers are integers, so the result does not depend on how the vectors are distributed over
tasks.  The sums of a cluster are kept from round to round: a task reports only the vectors that
changed their cluster, one row of sums per cluster, and what the driver holds is the centroids.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.materialize import StepTables
from storelens.sources.tables import read_table

BITS = 6  # of a cell number
ROWS = 4096  # vectors judged at once
LARGEST = 1 << 27  # component; with it the squared distance of 64 components still fits 64 bits


class Cells:
    """Where the cells of each component lie: equal widths around the mean, the outermost open."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, bits: int = BITS):
        self.bits, self.width = bits, np.maximum(6 * deviation / (1 << bits), 1e-9)
        self._low = mean - 3 * deviation

    def numbers(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip((vectors - self._low) // self.width, 0, (1 << self.bits) - 1).astype(np.uint8)

    def middles(self, numbers: np.ndarray) -> np.ndarray:
        return self._low + (numbers + 0.5) * self.width

    def pack(self, numbers: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(numbers[:, :, None], axis=2)[:, :, 8 - self.bits:]
        return np.packbits(bits.reshape(len(numbers), -1), axis=1)

    def unpack(self, packed: np.ndarray, size: int) -> np.ndarray:
        bits = np.unpackbits(packed, axis=1, count=size * self.bits).reshape(len(packed), size, self.bits)
        return np.packbits(bits, axis=2).reshape(len(packed), size) >> (8 - self.bits)


class Judge:
    """Finds the nearest centroid of vectors from their cells, looking at few of the vectors."""

    def __init__(self, cells: Cells, centroids: np.ndarray):
        self._centroids, size = centroids, centroids.shape[1]
        middles = cells.middles(np.arange(1 << cells.bits)[:, None])
        # one row per component and cell, one column per centroid
        self._table = ((middles.T[:, :, None] - centroids.T[:, None, :]) ** 2).reshape(-1, len(centroids))
        self._first = np.arange(size) << cells.bits
        self._apart = np.sqrt(((centroids[:, None] - centroids[None]).astype(float) ** 2).sum(2))

    def nearest(self, numbers: np.ndarray, off: np.ndarray, vectors) -> tuple[np.ndarray, int]:
        """The nearest centroid of each vector, ties to the smaller number, and how many exact distances it took.

        ``off`` is each vector's distance from the middle of its cells; ``vectors(rows)`` decodes some.
        """
        about = np.zeros((len(numbers), len(self._centroids)))
        for component, first in enumerate(self._first):
            about += self._table[numbers[:, component] + first]
        best = about.argmin(1)
        # by how much a distance can differ from that of the best centroid, seen from the middle of the cells
        reach = 2 * off[:, None] * self._apart[best] * (1 + 1e-9) + 1e-3
        close = about - about[np.arange(len(best)), best][:, None] <= reach
        open_ = np.flatnonzero(close.sum(1) > 1)
        if not len(open_):
            return best, 0
        row, centroid = np.nonzero(close[open_])
        exact = np.full((len(open_), len(self._centroids)), np.iinfo(np.int64).max)
        exact[row, centroid] = squared(vectors(open_)[row], self._centroids[centroid])
        best[open_] = exact.argmin(1)
        return best, len(row)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def whole(vector: Column, scale: int, size: int) -> Column:
    """The vector in whole steps of ``1 / scale``; null unless it has ``size`` finite components of usual magnitude."""
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    return F.when(usable, steps)


def _matrix(column, kind, size: int) -> np.ndarray:
    """A column of equally long binaries as rows of numbers."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), size)


def _sums(clusters: np.ndarray, vectors: np.ndarray, signs: np.ndarray, total: dict) -> None:
    for k in np.unique(clusters):
        of_k = clusters == k
        total[int(k)] = total.get(int(k), 0) + np.append((vectors[of_k] * signs[of_k, None]).sum(0), signs[of_k].sum())


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid`` of every vector, in steps of ``1 / scale``.

    The first centroids are the ``k`` vectors whose ``seed:id`` has the smallest SHA-256.  In each
    round every vector goes to its nearest centroid (ties to the smaller number) and every centroid
    that has vectors becomes their mean, rounded down.  ``distance`` is squared, the inertias are its
    sums over the cluster and over all vectors (null beyond 64 bits).

    Vectors take no part if they are null, have another length than ``size``, or hold a null, NaN,
    infinite or huge (``LARGEST`` steps) component.  With fewer than ``k`` vectors there are fewer
    clusters; an empty table gives an empty result.  Repeated rows each count.
    """
    spark, steps = vectors.sparkSession, StepTables(vectors.sparkSession, "cells")
    rows = vectors.select(F.col(id_col).alias("id"), whole(F.col(vector_col), scale, size).alias("vector")).where("vector is not null")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r.vector for r in rows.orderBy(key, "vector").limit(k).collect()], np.int64).reshape(-1, size)
    id_type = rows.schema["id"].dataType.simpleString()
    if not len(centroids):
        return spark.createDataFrame([], f"{id_col} {id_type}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    cells = _place_cells(rows, size)

    def approximate(batches):
        for batch in batches:
            for a in range(0, len(batch), ROWS):
                part = batch.slice(a, ROWS)
                exact = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(part), size)
                numbers = cells.numbers(exact)
                off = np.sqrt(squared(exact, cells.middles(numbers)))
                packed = cells.pack(numbers)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([r.tobytes() for r in packed], pa.binary()), pa.array(off),
                                                  pa.array([r.tobytes() for r in exact.astype("<i4")], pa.binary())], ["id", "cells", "off", "vector"])

    table = steps.save("vectors", rows.mapInArrow(approximate, f"id {id_type}, cells binary, off double, vector binary"))

    def parts(batches):
        for batch in batches:
            for a in range(0, len(batch), ROWS):
                part = batch.slice(a, ROWS)
                held = part.column("vector")
                yield (part, cells.unpack(_matrix(part.column("cells"), np.uint8, -(-size * cells.bits // 8)), size), part.column("off").to_numpy(),
                       lambda rows, held=held: _matrix(held.take(pa.array(rows)), "<i4", size).astype(np.int64))

    def moves(before: np.ndarray | None, now: np.ndarray):
        """Sums and counts that the clusters gain and lose when the centroids change."""
        def compute(batches):
            old, new, total = None if before is None else Judge(cells, before), Judge(cells, now), {}
            for _, numbers, off, exact in parts(batches):
                to, _ = new.nearest(numbers, off, exact)
                since = None if old is None else old.nearest(numbers, off, exact)[0]
                moved = np.arange(len(to)) if since is None else np.flatnonzero(to != since)
                if len(moved):
                    _sums(to[moved], exact(moved), np.ones(len(moved), np.int64), total)
                    if since is not None:
                        _sums(since[moved], exact(moved), -np.ones(len(moved), np.int64), total)
            if total:
                yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([t.tolist() for t in total.values()], pa.list_(pa.int64()))],
                                                 ["cluster", "sums"])

        found = table.mapInArrow(compute, "cluster int, sums array<bigint>").select("cluster", F.posexplode("sums").alias("place", "value"))
        return found.groupBy("cluster", "place").agg(F.sum("value").alias("value")).collect()  # one number per centroid and component

    sums, before = np.zeros((len(centroids), size + 1), np.int64), None
    for _ in range(rounds):
        for r in moves(before, centroids):
            sums[r["cluster"], r["place"]] += r["value"]
        before, full = centroids, sums[:, -1] > 0
        centroids = centroids.copy()
        centroids[full] = sums[full, :-1] // sums[full, -1:]

    def assign(batches):
        judge = Judge(cells, centroids)
        for part, numbers, off, exact in parts(batches):
            to, _ = judge.nearest(numbers, off, exact)
            away = squared(exact(np.arange(len(to))), centroids[to])
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(to, pa.int32()), pa.array(away, pa.int64())], ["id", "cluster", "distance"])

    assigned = steps.save("assigned", table.mapInArrow(assign, f"id {id_type}, cluster int, distance bigint"))
    steps.drop("vectors")
    per_cluster = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    described = spark.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<bigint>")
    per_cluster = per_cluster.join(F.broadcast(described), "cluster").crossJoin(F.broadcast(assigned.agg(F.try_sum("distance").alias("inertia"))))
    # at most k rows
    return assigned.join(F.broadcast(per_cluster), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def _place_cells(rows: DataFrame, size: int) -> Cells:
    """Cells by each component's mean and deviation over all vectors."""
    def add_up(batches):
        total = np.zeros((3, size))
        for batch in batches:
            exact = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), size).astype(float)
            total += [np.full(size, len(exact)), exact.sum(0), (exact**2).sum(0)]
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), *map(pa.array, total)], ["place", "n", "sum", "squares"])

    found = rows.select("vector").mapInArrow(add_up, "place int, n double, sum double, squares double")
    found = found.groupBy("place").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"), F.sum("squares").alias("squares")).orderBy("place").collect()
    n, sums, squares = np.array([(max(1, r.n), r["sum"], r.squares) for r in found]).reshape(-1, 3).T
    return Cells(sums / n, np.sqrt(np.maximum(0, squares / n - (sums / n) ** 2)))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster of 40, with its distance and a digest of the cluster's centroid."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join("centroid", ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
