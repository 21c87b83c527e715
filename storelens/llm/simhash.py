"""Near-duplicate detection by SimHash fingerprints within a few bits of each other.

Fingerprints are compared without comparing all pairs, by meeting in the middle: if two of them
differ in at most three bits, then leaving out one of three blocks of bits in which they differ
leaves at most two differing bits, one for either side to cross.  So every distinct fingerprint
emits, for each block left out, all variants of the other bits within one bit, and two near
fingerprints meet in at least one variant.  The variants are shuffled; those that meet are
verified on all 64 bits.

Documents with equal fingerprints are one node from the start, so exact copies add no links.  Nor
do links grow with the square of a crowded variant: what meets there is reduced to the links of a
spanning forest, which joins the same documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.ragged import groups_by_size
from storelens.operators.graph import connected_components
from storelens.operators.materialize import StepTables
from storelens.sources.tables import read_table

BITS = 64
CHUNK = 1 << 18  # shingles voted on at once
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprints_of(texts: list[str | None], shingle: int) -> np.ndarray:
    """The fingerprint of each text: a bit is set if it is set in more than half of the hashes of
    the text's runs of ``shingle`` words, repeats included.

    Words are parted by ASCII white space, and A to Z count as lower case.  A text with fewer words
    is one run; one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    out = np.zeros(len(texts), np.uint64)
    votes, total = np.zeros(BITS, np.int64), 0
    for i, text in enumerate(texts):
        words = text.encode().translate(_LOWER).split() if text else []
        if not words:
            continue
        votes[:], total = 0, max(1, len(words) - shingle + 1)
        for a in range(0, total, CHUNK):
            part = words[a:min(a + CHUNK, total) + shingle - 1]
            runs = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
            hashes = np.array([xxh64_intdigest(r, 42) for r in runs], np.uint64)
            votes += _votes(hashes)
        out[i] = np.packbits(votes * 2 > total, bitorder="little").view(np.uint64)[0]
    return out


def _votes(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit set, the lowest bit first."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    whole = len(bits) // 255 * 255  # 255 rows can be added up in a byte
    votes = bits[whole:].sum(0, dtype=np.int64)
    if whole:
        votes += np.add.reduce(bits[:whole].reshape(-1, 255, BITS), axis=1, dtype=np.uint8).sum(0, dtype=np.int64)
    return votes


def fingerprint_documents(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, bits`` (the fingerprint as a signed 64-bit number) for each row of ``docs``."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def compute(batches):
        for batch in batches:
            for a, b in groups_by_size([1] * len(batch), 1024):
                found = fingerprints_of(batch.column("text")[a:b].to_pylist(), shingle)
                yield pa.RecordBatch.from_arrays([batch.column("id")[a:b], pa.array(found.view(np.int64))], ["id", "bits"])

    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, bits bigint").withColumnRenamed("id", id_col)


def _blocks() -> list[np.uint64]:
    """The masks of the bits that stay when one of three blocks is left out."""
    edges = np.linspace(0, BITS, 4).astype(int)
    every = (1 << BITS) - 1
    return [np.uint64(every ^ (((1 << int(b - a)) - 1) << int(a))) for a, b in zip(edges[:-1], edges[1:])]


def _ball(mask: np.uint64, radius: int) -> np.ndarray:
    """All ways to flip up to ``radius`` of the bits in ``mask``."""
    single = np.array([1 << k for k in range(BITS) if int(mask) >> k & 1], np.uint64)
    flips = {0}
    for _ in range(radius):
        flips |= {f ^ int(s) for f in flips for s in single}
    return np.array(sorted(flips), np.uint64)


def near_links(fingerprints: DataFrame, distance: int = 3, block: int = 2048) -> DataFrame:
    """``src, dst``: links that join all distinct ``bits`` differing in at most ``distance`` bits.

    Not every near pair is listed, but any two near fingerprints are connected through the links.
    """
    if not 1 <= distance <= 3:
        raise ValueError("distance must be 1 to 3")
    masks = _blocks()
    balls = [_ball(m, distance // 2) for m in masks]

    def emit(batches):
        for batch in batches:
            bits = batch.column("bits").to_numpy(zero_copy_only=False).view(np.uint64)
            for a in range(0, len(bits), 1024):
                part = bits[a:a + 1024]
                for k, (mask, ball) in enumerate(zip(masks, balls)):
                    variants = ((part & mask)[:, None] ^ ball).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(variants), k, np.int8)), pa.array(variants.view(np.int64)),
                         pa.array(np.repeat(part, len(ball)).view(np.int64))], ["left_out", "variant", "bits"])

    def link(batches):
        held = None
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("left_out", "variant", "bits")])
            rows = rows if held is None else np.concatenate([held, rows], 1)
            new = np.flatnonzero((rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])) + 1
            cut = int(new[-1]) if len(new) else 0  # the last variant may go on in the next batch
            yield from _links(rows[:, :cut], distance, block)
            held = rows[:, cut:]
        if held is not None:
            yield from _links(held, distance, block)

    variants = fingerprints.select("bits").mapInArrow(emit, "left_out tinyint, variant bigint, bits bigint")
    met = variants.repartition("left_out", "variant").sortWithinPartitions("left_out", "variant")
    return met.mapInArrow(link, "src bigint, dst bigint").distinct()


def _links(rows: np.ndarray, distance: int, block: int):
    """Links among rows sorted by variant, each variant for itself."""
    if not rows.shape[1]:
        return
    fresh = np.append(True, (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1]))
    starts = np.flatnonzero(fresh)
    sizes = np.diff(np.append(starts, rows.shape[1]))
    bits = rows[2].view(np.uint64)
    pairs = starts[sizes == 2]
    near = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= distance]
    found = [np.stack([bits[near], bits[near + 1]])]
    found += [_forest(bits[s:s + n], distance, block) for s, n in zip(starts[sizes > 2], sizes[sizes > 2])]
    src, dst = np.concatenate(found, 1)
    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(src, dst).view(np.int64)), pa.array(np.maximum(src, dst).view(np.int64))], ["src", "dst"])


def _forest(bits: np.ndarray, distance: int, block: int) -> np.ndarray:
    """Links of a spanning forest over the near pairs of some fingerprints.

    Whatever a fingerprint reaches leaves the rest that later ones are compared with, so a crowd of
    near copies takes few comparisons each.
    """
    rest, links = np.unique(bits), []
    while len(rest):
        front, rest = rest[:1], rest[1:]
        while len(front) and len(rest):
            part, front = front[:max(1, block * block // len(rest))], front[max(1, block * block // len(rest)):]
            near = np.bitwise_count(part[:, None] ^ rest) <= distance
            reached = near.any(0)
            links.append(np.stack([part[near[:, reached].argmax(0)], rest[reached]]))
            front, rest = np.append(front, rest[reached]), rest[~reached]
    return np.concatenate(links, 1) if links else np.zeros((2, 0), np.uint64)


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fingerprint, component_id`` for each row of ``docs``, repeated rows included.

    ``fingerprint`` has 16 hexadecimal digits.  ``component_id`` is the smallest id that is
    reachable over documents whose fingerprints differ in at most ``distance`` bits; null if only
    rows without an id are.  Null, empty and blank texts have fingerprint 0 and are linked like any
    other.
    """
    steps = StepTables(docs.sparkSession, "simhash")
    prints = steps.save("fingerprints", fingerprint_documents(docs, shingle, id_col, text_col))
    nodes = steps.save("nodes", prints.groupBy("bits").agg(F.min(id_col).alias("least")))
    links = steps.save("links", near_links(nodes, distance))
    groups = connected_components(links.select(F.col("src").alias("id")).union(links.select("dst")).distinct(), links)
    linked = nodes.join(groups.withColumnRenamed("id", "bits"), "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    # both sides are written tables' own shuffles, so a crowded component or fingerprint can be split
    named = steps.save("components", linked.select("bits", "component").join(least, "component").select("bits", "component_id"))
    return prints.join(named, "bits").select(id_col, F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word runs, and the group of near copies it is in."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
