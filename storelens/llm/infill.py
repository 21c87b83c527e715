"""Fill-in-the-middle examples: every text is cut in three, and the middle moves to the end.

A text is a sequence of units, each a word with the white space before it, or the white space at the
very end.  Where to cut is drawn as a number of units, so the cuts have to be found from counts.  The
texts of a batch are one array of character classes (inside a word, end of a word, white space, last
white space of a text), held as a wavelet matrix: two bit vectors with their running counts.  A rank
query counts the characters of one class before a place; the ranks of the two classes that end a unit
add up to the number of units before it.  A bisection on these ranks finds both cuts of all texts at
once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storelens.llm.ragged import groups_by_size
from storelens.sources.tables import read_table

CHUNK = 1 << 21  # characters indexed at once
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
INNER, WORD_END, BLANK, LAST_BLANK = range(4)
ADDED = "n bigint, form string, prefix_chars bigint, middle_chars bigint"


class WaveletMatrix:
    """Rank queries on a sequence of two-bit classes."""

    def __init__(self, classes: np.ndarray):
        high, low = classes >> 1, classes & 1
        # the second level holds the low bits, those under a high 0 first
        second = np.concatenate([low[high == 0], low[high == 1]])
        self._ones = [np.concatenate([[0], np.cumsum(bits, dtype=np.int64)]) for bits in (high, second)]
        self._zeros = int(len(classes) - self._ones[0][-1])

    def rank(self, kind: int, places: np.ndarray) -> np.ndarray:
        """How many of the first ``places`` characters are of a class."""
        ones = self._ones[0][places]
        begin, end = (self._zeros, self._zeros + ones) if kind >> 1 else (0, places - ones)
        found = self._ones[1][end] - self._ones[1][begin]
        return found if kind & 1 else end - begin - found


class Units:
    """The units of several texts."""

    def __init__(self, texts: list[str]):
        letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.starts = self.ends - np.array([len(t) for t in texts], np.int64)
        blank = (letters == 32) | ((letters >= 9) & (letters <= 13))
        last = np.zeros(len(letters), bool)
        last[self.ends[self.ends > self.starts] - 1] = True
        before_blank = np.append(blank[1:], True)[:len(letters)]
        self._matrix = WaveletMatrix((2 * blank + np.where(blank, last, before_blank | last)).astype(np.uint8))
        self.counts = self.before(self.ends) - self.before(self.starts)

    def before(self, places: np.ndarray) -> np.ndarray:
        """The number of units that end within the first ``places`` characters of all texts."""
        return self._matrix.rank(WORD_END, places) + self._matrix.rank(LAST_BLANK, places)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """For each text the length in characters of its first so many units."""
        wanted, low, high = self.before(self.starts) + units, self.starts.copy(), self.ends.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.before(middle) >= wanted
            low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
        return low - self.starts


def draws(seed: int, key) -> tuple[int, int, int, int]:
    """Four numbers below 2^32 that only depend on the seed and a document's id."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return tuple(int.from_bytes(digest[k:k + 4]) for k in (0, 4, 8, 12))


def fill_in_middle(docs: DataFrame, seed: int = 42, plain_percent: int = 50, spm_percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, the text rearranged, with ``n, form, prefix_chars, middle_chars``.

    ``n`` is the number of units.  ``form`` tells the order: ``psm`` has the marked prefix, suffix and
    middle, ``spm`` the suffix first, and ``plain`` is the text as it was.  About ``plain_percent`` of
    the texts stay plain and ``spm_percent`` of the others are ``spm``.  A text that is empty or
    already holds one of the markers is always plain; null counts as empty.  Prefix or middle may be
    empty.  The draws depend on seed and id only, so repeated rows are cut alike; rows without an id
    share theirs.  Columns named like the added ones are replaced.
    """
    schema = StructType([f for f in docs.schema if f.name not in ("n", "form", "prefix_chars", "middle_chars")])
    names = [*schema.names, "n", "form", "prefix_chars", "middle_chars"]

    def arrange(text: str, n: int, first: int, second: int, drawn) -> tuple[str, str, int | None, int | None]:
        if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or drawn[2] % 100 >= 100 - plain_percent:
            return text, "plain", None, None
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        if drawn[3] % 100 < spm_percent:
            return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", "spm", len(prefix), len(middle)
        return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", "psm", len(prefix), len(middle)

    def transform(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(text_col).to_pylist()]
            for a, b in groups_by_size([len(t) for t in texts], CHUNK):
                units = Units(texts[a:b])
                drawn = [draws(seed, key) for key in batch.column(id_col)[a:b].to_pylist()]
                places = np.sort([[d[0] % (n + 1), d[1] % (n + 1)] for d, n in zip(drawn, units.counts.tolist())], axis=1)
                cuts = units.cut(places[:, 0]).tolist(), units.cut(places[:, 1]).tolist()
                text, form, prefix, middle = zip(*map(arrange, texts[a:b], units.counts.tolist(), *cuts, drawn))
                part = batch.slice(a, b - a)
                kept = [pa.array(text, pa.string()) if c == text_col else part.column(c) for c in schema.names]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(units.counts), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())], names)

    return docs.select(schema.names).mapInArrow(transform, _with_added(schema))


def _with_added(schema: StructType) -> StructType:
    return StructType([*schema, *StructType.fromDDL(ADDED)])


def restored(text, form) -> Column:
    """The text as it was, from the rearranged one and its form."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (text, form))
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    prefix, suffix = F.when(form == "psm", F.get(parts, 1)).otherwise(F.get(parts, 2)), F.when(form == "psm", F.get(parts, 2)).otherwise(F.get(parts, 1))
    return F.when(form == "plain", text).otherwise(F.concat(prefix, F.get(parts, 3), suffix))


def document_infills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut for filling in the middle, as digests of the result and of the text restored from it."""
    cut = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                      F.sha2(restored("text", "form"), 256).alias("restored_sha256"))
