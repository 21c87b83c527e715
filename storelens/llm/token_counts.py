"""Exact token counts under a byte-level byte-pair vocabulary, without keeping any token.

A text is split into pre-tokens by the vocabulary's pattern.  The pre-tokens of a batch that were
not counted before are held together as one ragged array of symbols; in each round every sequence
merges all places of its own lowest-ranked pair, until no sequence has a pair left.  The symbols
that survive are the tokens.  Each task remembers the counts of up to ``REMEMBER`` pre-tokens.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.pieces import default_tokenizer, read_small_file
from storelens.llm.ragged import PairTable, groups_by_size
from storelens.sources.tables import read_table

# the split pattern that goes with byte-level vocabularies of this kind
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBER = 1_000_000
CHUNK = 1 << 20


class TokenCounter:
    """Counts tokens as the vocabulary's own library does with its default settings: a special
    token's string inside a text is that one token."""

    def __init__(self, vocabulary: bytes):
        import regex

        spec = json.loads(vocabulary)
        byte_level = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or byte_level.get("type") != "ByteLevel" \
                or byte_level["add_prefix_space"] or any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("only plain byte-level byte-pair vocabularies are supported")
        ids = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        # value: the pair's rank, then the id of the merged symbol
        self._pairs = PairTable([ids[a] for a, _ in merges], [ids[b] for _, b in merges],
                                [(rank << 32) | ids[a + b] for rank, (a, b) in enumerate(merges)])
        self._bytes = np.array([ids[c] for c in _byte_letters()], np.int64)
        self._split = regex.compile(PRE_TOKENS)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self._known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        tokens, extra = [], []
        for text in texts:
            parts = self._special.split(text)
            extra.append(len(parts) - 1)
            tokens.append([t for part in parts for t in self._split.findall(part)] if len(parts) > 1 else self._split.findall(text))
        if len(self._known) > REMEMBER:
            self._known.clear()
        known = self._known
        new = list({t for row in tokens for t in row if t not in known})
        for a, b in groups_by_size([len(t) for t in new], CHUNK):
            known.update(zip(new[a:b], self._merge([t.encode() for t in new[a:b]])))
        return [n + sum(map(known.__getitem__, row)) for n, row in zip(extra, tokens)]

    def _merge(self, sequences: list[bytes]) -> list[int]:
        """How many symbols each sequence of bytes is left with."""
        symbols = self._bytes[np.frombuffer(b"".join(sequences), np.uint8)]
        size = np.array([len(s) for s in sequences], np.int64)
        result, row = size.copy(), np.arange(len(size))
        while len(size):
            heads = np.cumsum(size) - size
            pairs = np.full(len(symbols), PairTable.NONE, np.uint64)
            pairs[:-1] = self._pairs.get(symbols[:-1], symbols[1:])
            pairs[heads + size - 1] = PairTable.NONE  # a sequence's last symbol begins no pair
            lowest = np.minimum.reduceat(pairs, heads)
            open_ = lowest != PairTable.NONE
            hit = (pairs == np.repeat(lowest, size)) & np.repeat(open_, size)
            # of overlapping places, as in "aaa", every second one merges, from the left
            at = np.flatnonzero(hit)
            fresh = np.append(True, np.diff(at) > 1)[: len(at)]
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = (pairs[at] & np.uint64(0xFFFFFFFF)).view(np.int64)
            stay = np.repeat(open_, size)
            stay[at + 1] = False
            size = np.add.reduceat(stay, heads, dtype=np.int64)[open_]
            row, symbols = row[open_], symbols[stay]
            result[row] = size
        return result.tolist()


def _byte_letters() -> list[str]:
    """The letter by which byte-level vocabularies write each byte: printable bytes stand for
    themselves, the others for the code points from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def count_tokens(docs: DataFrame, vocabulary: bytes, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, n_tokens, over_limit`` for each row of ``docs``, repeated rows included.

    ``n_bytes`` is the text's length in UTF-8; ``over_limit`` tells that it has more than ``limit``
    tokens.  A null text counts as empty: no bytes, no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary file
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def count(batches):
        counter = TokenCounter(shared.value)
        for batch in batches:
            texts = batch.column("text")
            sizes = texts.cast(pa.binary()).cast(pa.large_binary())
            lengths = np.diff(np.frombuffer(sizes.buffers()[1], np.int64, len(sizes) + 1, sizes.offset * 8)).tolist()
            counts = []
            for a, b in groups_by_size(lengths, 4 * CHUNK):
                counts += counter.count(texts[a:b].to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lengths, pa.int64()), pa.array(counts, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    return (rows.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it overflows a context of 1,024 tokens."""
    vocabulary = read_small_file(vocabulary_path or default_tokenizer("byte_bpe_50k.json"))
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
