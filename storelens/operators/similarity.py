"""Near-duplicate detection with MinHash signatures and banded locality-sensitive hashing.

A document's signature is ``bands * rows`` MinHash values of its word set, each the minimum of a
64-bit hash of the words under a different seed.  Signatures are computed by exploding the word
sets and aggregating per document (``min`` of a seeded hash per signature position), so the work
runs in whole-stage code generation and is combined map-side before the shuffle.  Documents whose signatures agree on all rows
of some band become candidates, which happens with probability ``1 - (1 - s^rows)^bands`` for
Jaccard similarity ``s`` (about 0.9996 at s = 0.8 and 0.975 at s = 0.7 with 20 x 5).  Candidates
are generated per band bucket with the block-partitioned pair operator, so a bucket shared by
many documents never lands whole in one task, and every candidate is then scored exactly.

Unlike documents share a bucket now and then, and such pairs grow with the square of the documents.
So every document brings a small sketch of its word set to its buckets: one bit for each word, at a
place given by the word's hash.  Two sets differ by at least as many words as their sketches differ
by bits, which rules out most unlike pairs, and never a similar one, before any row is written for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.pairs import pairs_within_groups


def minhash_signatures(docs: DataFrame, id_col: str, set_col: str, num_hashes: int) -> DataFrame:
    """``id_col, _sig, _size, _bits0, _bits1``: ``num_hashes`` MinHash values, size and sketch of each
    document's word set.

    If an id comes with different sets, its size is given as very large, so that its sketch rules out nothing.
    """
    words = (docs.select(id_col, F.xxhash64(set_col).alias("_set"), F.explode(set_col).alias("_w"))
             .select(id_col, "_set", F.xxhash64("_w").alias("_h")))
    mins = [F.min(F.xxhash64("_h", F.lit(i))).alias(f"_m{i}") for i in range(num_hashes)]
    size = F.when(F.min("_set") == F.max("_set"), F.count(F.lit(1))).otherwise(F.lit(1 << 40)).alias("_size")
    bits = [F.expr(f"bit_or(if((_h & 64) = {64 * half}, shiftleft(1L, cast(_h & 63 as int)), 0L))").alias(f"_bits{half}") for half in (0, 1)]
    return words.groupBy(id_col).agg(*mins, size, *bits).select(
        id_col, F.array(*[F.col(f"_m{i}") for i in range(num_hashes)]).alias("_sig"), "_size", "_bits0", "_bits1")


def similar_pairs(docs: DataFrame, id_col: str, set_col: str, threshold: float, bands: int = 20,
                  rows: int = 5, block: int = 1024) -> DataFrame:
    """Pairs ``id_a < id_b`` of documents whose word sets have Jaccard similarity >= threshold.

    ``set_col`` holds each document's distinct words.  Returns ``id_a, id_b, similarity``.
    """
    sig = minhash_signatures(docs, id_col, set_col, bands * rows)
    band_keys = F.array(*[F.xxhash64(F.lit(b), *[F.col("_sig")[b * rows + r] for r in range(rows)])
                          for b in range(bands)])
    # the id comes first, so documents are ordered by it
    doc = F.struct(F.col(id_col).alias("id"), "_size", "_bits0", "_bits1").alias("_doc")
    buckets = sig.where(F.col(id_col).isNotNull()).select(doc, F.explode(band_keys).alias("_bucket"))
    met = pairs_within_groups(buckets, "_bucket", "_doc", block=block, left="a", right="b")
    apart = sum(F.bit_count(F.col(f"a._bits{half}").bitwiseXOR(F.col(f"b._bits{half}"))) for half in (0, 1))
    # at a similarity s, two sets differ by (1 - s) / (1 + s) of the sum of their sizes
    most = F.lit((1 - threshold) / (1 + threshold) + 1e-9) * (F.col("a._size") + F.col("b._size"))
    candidates = met.where(apart <= most).select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")).distinct()
    sets = docs.select(id_col, set_col)
    a = sets.select(F.col(id_col).alias("id_a"), F.col(set_col).alias("_sa"))
    b = sets.select(F.col(id_col).alias("id_b"), F.col(set_col).alias("_sb"))
    scored = candidates.join(a, "id_a").join(b, "id_b").select(
        "id_a", "id_b",
        (F.size(F.array_intersect("_sa", "_sb")) / F.size(F.array_union("_sa", "_sb"))).alias("similarity"))
    return scored.where(F.col("similarity") >= threshold)
