"""Finding benchmark passages in documents, also when some characters were changed.

The search rests on the q-gram lemma: a passage of ``m`` characters that differs from a text in at
most ``e`` edits shares at least ``m - q + 1 - q * e`` runs of ``q`` characters with it, and all of
them lie within ``e + 1`` neighbouring diagonals (a diagonal is the distance between the run's
places in text and passage).  So shared runs are counted in bands of diagonals; two neighbouring
bands that together reach the bound are a region worth aligning, and everything else is ruled out.
The regions left are verified by an alignment that stays within the band.

Letters A to Z count as lower case; other ASCII characters than letters and digits count as spaces,
and a row of them as one.  ``q`` is as large as the bound allows for every passage.

Passages of under ``SHORTEST`` bytes also occur by chance, within other sentences.  They are looked for
without edits, and only as whole sentences or lines.
"""

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from storelens.llm.ragged import groups_by_size, mix64, spread
from storelens.sources.tables import read_table

MOST_Q = 8
CHUNK = 1 << 21  # bytes of text searched at once
BLOCK_BYTES = 2 << 20  # bytes of benchmark text that one pass over the documents looks for
SHORTEST = 24  # bytes of a passage that may have edits
SHARED = 1 << 22  # shared runs counted at once
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else 32 for b in range(256))


_ENDS = b"\n\r.!?:;|\"()[]{}"
_END = re.compile(rb"""[.!?:;"')\]}]*""")  # belongs to the sentence before it
_SENTENCES = bytes(10 if b in _ENDS else _FOLD[b] for b in range(256))


def fold(data: bytes) -> bytes:
    """The text in lower case, with single spaces for everything else than letters and digits."""
    return b" ".join(data.translate(_FOLD).split())


def unfolded(data: bytes) -> np.ndarray:
    """The place in ``data`` of each byte of the folded text."""
    blank = np.frombuffer(data.translate(_FOLD), np.uint8) == 32
    return np.flatnonzero(~(blank & np.append(True, blank[:-1])[:len(blank)]))


def sentences(data: bytes) -> Iterator[tuple[bytes, int, int]]:
    """``(folded sentence, begin, end)`` of every sentence or line with a letter or digit."""
    begin = 0
    for part in data.translate(_SENTENCES).split(b"\n"):
        words = part.split()
        if words:
            yield b" ".join(words), begin + len(part) - len(part.lstrip()), begin + len(part.rstrip())
        begin += len(part) + 1


def _grams(data: bytes, q: int) -> np.ndarray:
    """The ``q`` bytes from each place on, as one hashed number."""
    runs = np.ndarray((max(0, len(data) - q + 1),), "<u8", data + bytes(8), 0, (1,))
    return mix64(runs & np.uint64((1 << 8 * q) - 1))


class PassageIndex:
    """The runs of all passages of one block, and the edits that each passage allows."""

    def __init__(self, ids: list, texts: list[str], edits: float):
        folded = [fold(t.encode()) for t in texts]
        kept = [k for k, t in enumerate(folded) if len(t) >= SHORTEST]
        self.ids, self.texts = ids, folded
        self._short: dict[bytes, list[tuple[int, list[bytes]]]] = {}  # by their first sentence
        for k, t in enumerate(folded):
            if t and len(t) < SHORTEST:
                parts = [part for part, _, _ in sentences(texts[k].encode())]
                self._short.setdefault(parts[0], []).append((k, parts))
        self.size = np.array([len(t) for t in folded], np.int64)
        self.edits = (np.array([len(t.encode()) for t in texts], np.int64) * edits).astype(np.int64)  # of the passage as it is written
        # the lemma must ask for one shared run at least
        q = self.q = int(min([MOST_Q, *(self.size[kept] // (self.edits[kept] + 1))]))
        if q < 1:
            raise ValueError("so many edits leave nothing of a passage")
        self.least = self.size - q + 1 - q * self.edits
        runs = np.concatenate([np.zeros(0, np.uint64)] + [_grams(folded[k], q) for k in kept])
        order = np.argsort(runs, kind="stable")
        count = self.size[kept] - q + 1
        self.item = np.repeat(np.array(kept, np.int64), count)[order]
        self.place = spread(np.zeros(len(kept), np.int64), count)[order]
        self.runs, self.first, self.count = np.unique(runs[order], return_index=True, return_counts=True)
        bits = max(12, int(len(runs) * 8).bit_length())
        self._shift = np.uint64(64 - bits)
        self._seen = np.zeros(1 << bits, bool)
        self._seen[self._bucket(self.runs)] = True

    def _bucket(self, runs):
        return (runs >> self._shift).view(np.int64)

    def regions(self, data: bytes):
        """``(passage, begin, end)`` of every region of ``data`` that reaches its passage's bound."""
        grams = _grams(data, self.q)
        at = np.flatnonzero(self._seen.take(self._bucket(grams)))
        if not len(at) or not len(self.runs):
            return
        found = np.minimum(np.searchsorted(self.runs, grams[at]), len(self.runs) - 1)
        true = self.runs[found] == grams[at]
        at, found = at[true], found[true]
        bands = len(data) + int(self.size.max()) + 2
        keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b in groups_by_size(self.count[found].tolist(), SHARED):
            shared = spread(self.first[found[a:b]], self.count[found[a:b]])
            item = self.item[shared]
            diagonal = np.repeat(at[a:b], self.count[found[a:b]]) - self.place[shared] + self.size[item]  # not negative
            part = np.unique(item * bands + diagonal // (self.edits[item] + 1), return_counts=True)
            keys.append(part[0])
            counts.append(part[1])
        key, which = np.unique(np.concatenate(keys), return_inverse=True)
        count = np.bincount(which, np.concatenate(counts), len(key)).astype(np.int64)
        # a band and the next one, if that is there
        both = count.copy()
        both[:-1] += np.where(key[1:] == key[:-1] + 1, count[1:], 0)
        item, band = key // bands, key % bands
        for k in np.flatnonzero(both >= self.least[item]):
            i = int(item[k])
            e, m = int(self.edits[i]), int(self.size[i])
            begin = int(band[k]) * (e + 1) - m
            yield i, max(0, begin - e), begin + 2 * (e + 1) + m + e

    def search(self, texts: list[str]):
        """``(text, passage, begin, end, edits)`` of every passage found; places are characters."""
        whole = [t.encode() for t in texts]
        raw = [fold(t) for t in whole]
        data = b"\0".join(raw) + b"\0"
        starts = np.cumsum([0] + [len(r) + 1 for r in raw])
        places: dict[int, np.ndarray] = {}
        found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for i, begin, end in self.regions(data):
            for t in range(int(np.searchsorted(starts, begin, "right")) - 1, int(np.searchsorted(starts, min(end, len(data) - 1), "right"))):
                a, b = max(begin, starts[t]) - starts[t], min(end, starts[t + 1] - 1) - starts[t]
                hit = self._verify(self.texts[i], raw[t][a:b], int(self.edits[i])) if b - a >= len(self.texts[i]) - self.edits[i] else None
                if hit:
                    at = places[t] if t in places else places.setdefault(t, unfolded(whole[t]))
                    found.setdefault((t, i), []).append((hit[2], int(at[a + hit[0]]), int(at[a + hit[1] - 1]) + 1))
        if self._short:
            for t, text in enumerate(whole):
                for i, a, b in self._whole_sentences(text):
                    found.setdefault((t, i), []).append((0, a, b))
        for (t, i), hits in found.items():
            taken: list[tuple[int, int]] = []
            for edits, a, b in sorted(hits):  # of overlapping finds the one with the fewest edits
                if all(b <= x or a >= y for x, y in taken):
                    taken.append((a, b))
                    b = _END.match(whole[t], b).end()
                    yield t, i, len(whole[t][:a].decode("utf-8", "ignore")), len(whole[t][:b].decode("utf-8", "ignore")), edits

    def _whole_sentences(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """``(passage, begin, end)`` of the short passages that are sentences of a text."""
        own = list(sentences(text))
        for k, (first, begin, _) in enumerate(own):
            for i, parts in self._short.get(first, ()):
                if [s for s, _, _ in own[k:k + len(parts)]] == parts:
                    yield i, begin, own[k + len(parts) - 1][2]

    @staticmethod
    def _verify(passage: bytes, region: bytes, edits: int) -> tuple[int, int, int] | None:
        at = region.find(passage)
        if at >= 0:
            return at, at + len(passage), 0
        end = align(passage, region, edits)
        if end is None:
            return None
        back = align(passage[::-1], region[:end[1]][::-1], edits)
        return end[1] - back[1], end[1], end[0]


def align(passage: bytes, region: bytes, most: int) -> tuple[int, int] | None:
    """``(edits, end)`` of the best place of ``passage`` within ``region``, None beyond ``most`` edits.

    A region is hardly longer than its passage, so one row of the table holds just the band of
    diagonals between them.
    """
    text, band = np.frombuffer(region, np.uint8), len(region) - len(passage) + 2 * most + 1
    step = np.arange(band)
    # column c of row r stands for the text's first r + c - most characters
    row = np.where((step >= most) & (step - most <= len(text)), 0, most + 1)
    padded = np.concatenate([np.zeros(most + 1, np.uint8), text, np.zeros(band + most + 1, np.uint8)])
    for r, letter in enumerate(passage, 1):
        left_out = np.append(row[1:], most + 1) + 1
        row = np.minimum(row + (padded[r:r + band] != letter), left_out)
        end = r + step - most
        row = np.where((end >= 0) & (end <= len(text)), row, most + 1)
        row = np.minimum.accumulate(row - step) + step  # extra letters in the text
        if row.min() > most:
            return None
    end = len(passage) + step - most
    row = np.where((end >= 0) & (end <= len(text)), row, most + 1)
    best = int(row.argmin())
    return (int(row[best]), int(end[best])) if row[best] <= most else None


def _blocks(benchmark: DataFrame, item_col: str, text_col: str):
    """The different passages in blocks of about ``BLOCK_BYTES``, each as a broadcast of ids and texts.

    Every block is searched for in a pass of its own, so memory stays the same however large the
    benchmark is.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text")).where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        yield benchmark.sparkSession.sparkContext.broadcast((part.column("item_id").to_pylist(), part.column("text").to_pylist()))


def find_passages(docs: DataFrame, benchmark: DataFrame, edits: float = 0.1, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``id, item_id, begin, end, edits``: each place in ``docs`` that holds a passage of
    ``benchmark`` with at most the share ``edits`` of its characters changed.

    Documents without such a place, null and empty texts have no row.  Repeated document rows each
    have theirs, repeated passages count once.  Passages of under ``SHORTEST`` bytes are found without
    edits and as whole sentences or lines; those without a letter or digit are not looked for.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    item = benchmark.select(F.col(item_col).alias("item_id")).limit(0)
    found = [rows.mapInArrow(_searcher(block, edits, item.toArrow().schema.field(0).type),
                             f"id {rows.schema['id'].dataType.simpleString()}, item_id {item.schema[0].dataType.simpleString()}, "
                             "begin bigint, end bigint, edits bigint") for block in _blocks(benchmark, item_col, item_text_col)]
    return reduce(DataFrame.union, found).withColumnsRenamed({"id": id_col, "item_id": item_col})


def drop_passages(docs: DataFrame, benchmark: DataFrame, edits: float = 0.1, text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``benchmark``, as ``find_passages`` finds them.

    Null and empty texts stay.
    """
    for block in _blocks(benchmark, item_col, item_text_col):
        docs = docs.where(~_holder(block, edits)(F.coalesce(text_col, F.lit(""))))
    return docs


def _holder(shared, edits: float):
    @F.pandas_udf(BooleanType())
    def holds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = PassageIndex(*shared.value, edits)
        for texts in batches:
            found = np.zeros(len(texts), bool)
            for a, b in groups_by_size([len(t) for t in texts], CHUNK):
                found[[a + hit[0] for hit in index.search(texts.iloc[a:b].tolist())]] = True
            yield pd.Series(found)

    return holds


def _searcher(shared, edits: float, item_type: pa.DataType):
    def search(batches):
        index = PassageIndex(*shared.value, edits)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in groups_by_size([len(t) for t in texts], CHUNK):
                found = list(index.search(texts[a:b]))
                if found:
                    text, item, *places = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array([a + t for t in text])), pa.array([index.ids[i] for i in item], item_type),
                         *(pa.array(p, pa.int64()) for p in places)], ["id", "item_id", "begin", "end", "edits"])
    return search


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark passage with up to a tenth of it changed."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
