"""Approximate nearest neighbours with a forest of sorted hash strings.

A tree is the sorted array of its vectors' hash strings: long strings of bits, each bit the side of
a random hyperplane that the vector lies on.  A query first descends in every tree to its longest
matching prefix; then all trees ascend together, giving up one bit at a time, until the matches
under the common prefix are enough candidates.  So the prefix adapts to how densely the vectors lie
around a query, and no hash length has to be tuned.  Candidates are scored exactly.

The vectors are indexed in blocks, each with a forest of its own in one task, and a query descends
in the forests of all blocks: the work is that of a stated set of queries against all rows.  Equal
vectors, however many, spread over the blocks.  Vectors without structure need many candidates: with
the default settings, a query looks at about two thirds of each block to find over nine in ten of its
neighbours among random 64-dimensional vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.sources.tables import read_table

BLOCK = 16384  # vectors in one forest, and queries served by one task
TREES = 32
BITS = 64
MATCHES = 0.8  # prefix matches over all trees at which the ascent ends, as a share of the block


class PrefixForest:
    """The trees over one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 0):
        self._vectors = vectors
        norms = (vectors**2).sum(1)
        self._longest = np.sqrt(norms.max())
        # one more coordinate gives all vectors the same length, so that a larger inner product is a smaller angle
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(0, norms.max() - norms))])
        self._planes = np.random.default_rng(seed).standard_normal((trees, lifted.shape[1], BITS))
        self._order, self._sorted = [], []
        for planes in self._planes:
            strings = self._strings(lifted, planes)
            self._order.append(np.argsort(strings, kind="stable"))
            self._sorted.append(strings[self._order[-1]])

    @staticmethod
    def _strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ planes > 0, axis=1).view(">u8").astype(np.uint64).ravel()

    def candidates(self, queries: np.ndarray, least: int):
        """For each query the numbers of its candidates: at least ``least`` matches over all trees."""
        lifted = np.column_stack([queries, np.zeros(len(queries))])
        strings = np.stack([self._strings(lifted, planes) for planes in self._planes])
        begin, end = np.zeros(strings.shape, np.int64), np.full(strings.shape, len(self._vectors))
        climbing = np.arange(len(queries))
        for given_up in range(BITS):
            rest = np.uint64((1 << given_up) - 1)
            for tree, array in enumerate(self._sorted):
                own = strings[tree, climbing]
                begin[tree, climbing] = np.searchsorted(array, own & ~rest)
                end[tree, climbing] = np.searchsorted(array, own | rest, "right")
            climbing = climbing[(end[:, climbing] - begin[:, climbing]).sum(0) < least]
            if not len(climbing):
                break
        begin[:, climbing], end[:, climbing] = 0, len(self._vectors)
        for query in range(len(queries)):
            found = np.zeros(len(self._vectors), bool)
            for order, a, b in zip(self._order, begin[:, query], end[:, query]):
                found[order[a:b]] = True
            yield np.flatnonzero(found)


def usable(vector: Column) -> Column:
    """True for vectors of finite numbers that are not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = TREES, matches: float = MATCHES,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, <id>, score``: for each query the ``k`` rows of ``vectors`` found with the
    largest inner product, ties by smaller id.

    Rows with the query's own id are no candidates.  Vectors that are null, all zero or hold a null or
    non-finite number take no part, nor do vectors of another length than the query.  Repeated rows
    are candidates each.
    """
    def rows(df):
        vector = F.col(vector_col).cast("array<double>")
        return df.where(usable(vector)).select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector"), F.size(vector).alias("length"))

    items, asked = rows(vectors), rows(queries)
    blocks, parts = (max(1, -(-df.count() // BLOCK)) for df in (items, asked))
    block = F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(blocks))
    items = items.withColumn("block", block).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = (asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))))

    def search(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        found = [], [], []
        if len(ours) and len(theirs):
            data, wanted = (np.stack(t.column("vector").to_numpy()) for t in (ours, theirs))
            ids, query_ids = (t.column("id").to_numpy() for t in (ours, theirs))
            forest, largest = PrefixForest(data, trees), np.abs(data).max()
            rough = (data / largest).astype(np.float32)
            # a row matches once in each tree at most, so this is k other rows at least, if there are as many
            least = max(int(matches * len(data)), trees * (k + 1))
            for query, own, near in zip(wanted, query_ids, forest.candidates(wanted, least)):
                near = near[ids[near] != own]
                near = near[_leading(rough[near], query, k, largest)]
                scores = (data[near] * query).sum(1)
                best = np.lexsort((ids[near], -scores))[:k] if len(near) <= k else _top(scores, ids[near], k)
                found[0].append(np.full(len(best), own))
                found[1].append(ids[near[best]])
                found[2].append(scores[best])
        kinds = np.int64, np.int64, np.float64
        return pa.table([pa.array(np.concatenate([np.zeros(0, t), *f])) for f, t in zip(found, kinds)], ["query_id", "id", "score"])

    keys = "length", "block", "part"
    near = items.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _leading(rough: np.ndarray, query: np.ndarray, k: int, largest: float) -> np.ndarray:
    """The places of all vectors that can be among the ``k`` with the largest inner product.

    ``rough`` has the vectors divided by ``largest``, their greatest absolute number, in single
    precision.  Whatever lies within its rounding error of the ``k``-th largest stays, to be scored exactly.
    """
    with np.errstate(over="ignore", under="ignore"):
        reach = largest * np.abs(query).sum()
    if len(rough) <= k or not 1e-280 < reach < np.inf:  # where exact scores overflow or vanish, all stay
        return np.arange(len(rough))
    query = query / np.abs(query).max()
    scores = rough @ query.astype(np.float32)
    error = 4 * len(query) * np.finfo(np.float32).eps * np.abs(query).sum()
    return np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k] - error)


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` largest scores in order, ties by smaller id."""
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    best = np.flatnonzero(scores >= least)
    return best[np.lexsort((ids[best], -scores[best]))][:k]


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
