"""SentencePiece encoding with seeded merge-dropout, and decoding.

A byte-pair model encodes a text by an agenda: of all neighbouring symbols whose union is a piece,
the pair with the best-scored piece is merged first (the leftmost of equals), until no pair is
left.  With merge-dropout each candidate that comes up is skipped for good with a given
probability, so a text gets different segmentations, all of which decode to the same text.  Here
the skip is no random draw but a keyed hash of the seed, the document's key and the candidate's
place: a task that runs again, on any executor, repeats the same segmentation, while another seed
gives another one.

Merges never reach over the start of a word, so the agendas of all words in a batch advance
together, one candidate each at a time, as numpy operations.  Memory is bounded by ``CHUNK``
characters; only a single word (text without a space) longer than that is held whole.
"""

from __future__ import annotations

import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.ragged import PairTable, groups_by_size, mix64, spread
from storelens.sources.tables import read_table

SPACE = "▁"  # how pieces write a space
CHUNK = 1 << 18
LONG_WORD = 1024  # characters; a longer word has an agenda of its own, which takes n log n steps
_NONE = PairTable.NONE


class PieceCodec:
    """Encodes and decodes with one byte-pair model.

    A character without a piece becomes its UTF-8 bytes.  So does the character that pieces use for
    a space, which would otherwise come back as a space.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        names = [sp.id_to_piece(i) for i in ids]
        words = [i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        pieces = {names[i]: i for i in words}
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        # characters that only occur inside pieces get ids after the model's own
        chars = {c for p in pieces for c in p} - set(pieces)
        pieces |= {c: len(names) + k for k, c in enumerate(sorted(chars))}
        self.size = len(names)
        self._bare = len(names) + len(chars)  # the symbol of all characters that are in no piece
        self._gone = self._bare + 1  # the symbol of a place that was merged into the one before
        self._char_id = np.full(0x110000, self._bare, np.int64)
        self._joins = np.zeros(0x110000, bool)  # characters that occur in a longer piece
        for piece, i in pieces.items():
            if len(piece) == 1:
                self._char_id[ord(piece)] = i
            else:
                self._joins[[ord(c) for c in piece]] = True
        for table in (self._char_id, self._joins):
            table[ord(" ")] = table[ord(SPACE)]
        self._char_id[ord(SPACE)], self._joins[ord(SPACE)] = self._bare, False
        long = [i for i in words if len(names[i]) > 1]
        # an agenda entry: rank of the piece's score, then place in the batch, then the piece
        self._id_bits = (self._gone + 1).bit_length()
        rank = {s: r for r, s in enumerate(sorted({sp.get_score(i) for i in long}, reverse=True))}
        entry = {i: (rank[sp.get_score(i)] << (64 - self._id_bits)) | i for i in long}
        splits = [(pieces[names[i][:k]], pieces[names[i][k:]], entry[i]) for i in long for k in range(1, len(names[i]))
                  if names[i][:k] in pieces and names[i][k:] in pieces]
        self._pairs = PairTable(*(zip(*splits) if splits else ([], [], [])))
        surface = [bytes([int(n[3:5], 16)]) if sp.is_byte(i) else b"" if sp.is_control(i)
                   else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        self._surface = np.frombuffer(b"".join(surface), np.uint8)
        self._length = np.array([len(s) for s in surface], np.int64)
        self._offset = np.cumsum(self._length) - self._length

    def encode(self, texts: list[str | None], keys: np.ndarray, dropout: float = 0.0,
               seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all texts, one after the other, and how many each text has.

        ``keys`` holds a 64-bit key for each text.  A null or empty text has no pieces.
        """
        parts = [(i, at, part) for i, text in enumerate(texts) if text for at, part in _cut(" " + text)]
        ids, counts = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        for a, b in groups_by_size([len(p) for _, _, p in parts], CHUNK):
            owner = np.array([i for i, _, _ in parts[a:b]])
            key = mix64(keys[owner] ^ np.uint64(seed % 2**64))
            found, n = self._merge([p for _, _, p in parts[a:b]], np.array([at for _, at, _ in parts[a:b]], np.uint64), key, dropout)
            ids.append(found)
            np.add.at(counts, owner, n)
        return np.concatenate(ids), counts

    def _merge(self, parts, offsets, keys, dropout):
        points = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(p) for p in parts], np.int64)
        first = np.cumsum(lengths) - lengths
        n = len(points)
        symbol, joins, space = self._char_id[points], self._joins[points], points == 32
        start = np.empty(n, bool)
        start[0] = True
        start[1:] = (space[1:] & ~space[:-1]) | ~joins[1:] | ~joins[:-1]
        start[first] = True
        begins = np.flatnonzero(start)
        after = np.arange(1, n + 1)
        before = np.arange(-1, n - 1)
        before[begins] = after[np.append(begins[1:], n) - 1] = -1
        order = np.full(n, _NONE, np.uint64)
        id_bits, id_mask = np.uint64(self._id_bits), np.uint64((1 << self._id_bits) - 1)
        place_mask = np.uint64((1 << (64 - self._id_bits)) - 1)

        def look(at):
            """Puts the pair that begins at each place on its word's agenda, if it is a piece."""
            order[at] = self._pairs.get(symbol.take(at), symbol.take(after.take(at))) | (at.view(np.uint64) << id_bits)

        look(np.flatnonzero(after >= 0))
        size = np.diff(np.append(begins, n))
        part = np.searchsorted(first, begins, "right") - 1
        limit = np.uint64(int(dropout * 2**32))
        for k in np.flatnonzero(size > LONG_WORD):
            place = int(offsets[part[k]]) + int(begins[k] - first[part[k]])
            word = slice(begins[k], begins[k] + size[k])
            symbol[word] = self._merge_long(symbol[word].tolist(), place, int(keys[part[k]]), int(limit))
        many = (size > 1) & (size <= LONG_WORD)
        size, part, places = size[many], part[many], spread(begins[many], size[many])
        heads = np.cumsum(size) - size
        while len(size):
            best = np.minimum.reduceat(order.take(places), heads)
            live = np.flatnonzero(best != _NONE)
            if len(live) < 0.8 * len(size):  # words that are finished, and merged places, drop out
                keep = np.zeros(len(size), bool)
                keep[live] = True
                keep = np.repeat(keep, size) & (symbol.take(places) != self._gone)
                size = np.add.reduceat(keep, heads, dtype=np.int64)[live]
                places, part, heads = places[keep], part[live], np.cumsum(size) - size
                best, live = best[live], np.arange(len(live))
            best = best.take(live)
            at = ((best & place_mask) >> id_bits).view(np.int64)
            made = (best & id_mask).view(np.int64)
            gone = after.take(at)
            if dropout:
                owner = part.take(live)
                place = (at - first.take(owner)).view(np.uint64) + offsets.take(owner)
                candidate = (place << np.uint64(24)) ^ ((gone - at).view(np.uint64) << np.uint64(56)) ^ made.view(np.uint64)
                skip = (mix64(keys.take(owner) ^ candidate) >> np.uint64(32)) < limit
                order[at[skip]] = _NONE
                kept = np.flatnonzero(~skip)
                at, gone, made = at.take(kept), gone.take(kept), made.take(kept)
            symbol[at], symbol[gone], order[gone] = made, self._gone, _NONE
            then = after.take(gone)
            after[at] = then
            more = np.flatnonzero(then >= 0)
            before[then.take(more)] = right = at.take(more)
            order[at] = _NONE
            left = before.take(at)
            look(np.concatenate([right, left[left >= 0]]))
        return self._emit(points, symbol, first, lengths)

    def _merge_long(self, symbol: list[int], place: int, key: int, limit: int) -> list[int]:
        """The same merges for one word, which begins at ``place``, with a heap as its agenda."""
        n, known, every = len(symbol), {}, (1 << 64) - 1
        after, before, entry = [*range(1, n), -1], list(range(-1, n - 1)), [every] * n
        agenda: list[int] = []

        def look(at):
            pair = symbol[at], symbol[after[at]]
            if pair not in known:
                known[pair] = int(self._pairs.get(*np.array(pair)[:, None])[0])
            entry[at] = known[pair] | (at << self._id_bits)
            if entry[at] != every:
                heapq.heappush(agenda, entry[at])

        for at in range(n - 1):
            look(at)
        while agenda:
            best = heapq.heappop(agenda)
            at = (best & ((1 << (64 - self._id_bits)) - 1)) >> self._id_bits
            if entry[at] != best:  # one of its symbols was merged in the meantime
                continue
            entry[at], made, gone = every, best & ((1 << self._id_bits) - 1), after[at]
            if limit:
                candidate = ((place + at) << 24) ^ ((gone - at) << 56) ^ made
                if int(mix64(np.array([key ^ (candidate & every)], np.uint64))[0]) >> 32 < limit:
                    continue
            symbol[at], symbol[gone], entry[gone] = made, self._gone, every
            after[at] = after[gone]
            if after[at] >= 0:
                before[after[at]] = at
                look(at)
            if before[at] >= 0:
                look(before[at])
        return symbol

    def _emit(self, points, symbol, first, lengths):
        """Ids of the surviving symbols, those without a piece as their UTF-8 bytes."""
        left = np.flatnonzero(symbol != self._gone)
        ids, point = symbol[left], points[left]
        bare = ids >= self.size
        width = np.where(bare, 1 + (point > 0x7F) + (point > 0x7FF) + (point > 0xFFFF), 1).astype(np.int64)
        out = np.repeat(ids, width)
        raw = np.frombuffer(point[bare].astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        out[np.repeat(bare, width)] = self.byte_ids[raw]
        ends = np.cumsum(np.append(0, width))
        return out.astype(np.int32), np.diff(ends[np.searchsorted(left, np.append(first, first[-1] + lengths[-1]))])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ``counts`` ids; bytes that are no UTF-8 become U+FFFD."""
        width = self._length[ids]
        ends = np.append(0, np.cumsum(width))[np.append(0, np.cumsum(counts))]
        data = np.concatenate([self._surface[:0]] + [
            self._surface[spread(self._offset[ids[a:a + CHUNK]], width[a:a + CHUNK])] for a in range(0, len(ids), CHUNK)]).tobytes()
        return [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(ends[:-1], ends[1:])]


def _cut(text: str):
    """``(offset, part)``: a text in parts of about ``CHUNK`` characters, cut where a word begins."""
    begin = 0
    while len(text) - begin > CHUNK:
        end = text.find(" ", begin + CHUNK)
        while end > 0 and text[end - 1] == " ":
            end = text.find(" ", end + 1)
        if end < 0:
            break
        yield begin, text[begin:end]
        begin = end
    yield begin, text[begin:]


def read_small_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def default_tokenizer(name: str) -> str:
    """The path of a vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_pieces(docs: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 0,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, piece_ids, n_pieces, lossless`` for each row of ``docs``, repeated rows included.

    ``lossless`` tells that decoding the ids gave the text back exactly, which is checked for every
    text.  A null text has null ids, no count and a null ``lossless``; an empty text has no ids.
    ``dropout`` 0 gives the model's usual segmentation.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one vocabulary file
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col)).alias("key"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def encode(batches):
        codec = PieceCodec(shared.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            keys = batch.column("key").to_numpy(zero_copy_only=False).view(np.uint64)
            for a, b in groups_by_size([len(t or "") for t in texts], 4 * CHUNK):
                ids, counts = codec.encode(texts[a:b], keys[a:b], dropout, seed)
                back = codec.decode(ids, counts)
                null = np.array([t is None for t in texts[a:b]])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32(), mask=np.append(null, False)), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[a:b], lists, pa.array(counts, pa.int64(), mask=null),
                     pa.array([x == y for x, y in zip(back, texts[a:b])], pa.bool_(), mask=null)],
                    ["id", "piece_ids", "n_pieces", "lossless"])

    return (rows.mapInArrow(encode, f"id {kind}, piece_ids array<int>, n_pieces bigint, lossless boolean")
            .withColumnRenamed("id", id_col))


def decode_pieces(encoded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "piece_ids") -> DataFrame:
    """``id, text`` for each row of ``encoded``; null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).cast("array<int>").alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()

    def decode(batches):
        codec = PieceCodec(shared.value)
        for batch in batches:
            lists = batch.column("ids")
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            texts = codec.decode(lists.flatten().to_numpy(zero_copy_only=False), counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(texts, pa.string(), mask=np.asarray(lists.is_null()))], ["id", "text"])

    return rows.mapInArrow(decode, f"id {kind}, text string").withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document's pieces under merge-dropout of one in ten, each checked to decode to its text."""
    model = read_small_file(model_path or default_tokenizer("piece_bpe_32k.model"))
    return encode_pieces(read_table(spark, data_dir, "documents"), model)
