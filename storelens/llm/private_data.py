"""Finding personal data: validated formats first, then identifiers in the same contexts.

E-mail addresses, IP addresses, card and phone numbers are recognised by their format and checks, and
secrets (keys, tokens, passwords) as long mixed strings that are assigned to such a name.  They are the
seeds.  The words beside a seed and the form of the seed (its letters and digits
without their values) induce lexical patterns, and other tokens of digits or with an ``@`` that
stand in the same patterns are candidates.  Patterns and instances form a graph that Spark scores in
rounds until the scores settle: a pattern is as good as its instances, a candidate half as good as its
best pattern, so no pattern can vouch for itself.  Where a pattern ends up with high confidence, its
candidates are reported as further spans of its kind.  Contexts
that personal data merely happen to stand in also hold other things, score low and discover nothing.

Every text is read once, whole; only spans and candidates with their contexts go on from there.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from storelens.llm.ragged import groups_by_size
from storelens.operators.materialize import StepTables
from storelens.sources.tables import read_table

BASE = ["email", "ip", "card", "phone"]  # told by their format alone
KINDS = [*BASE, "secret"]
CONFIDENCE = 0.75  # of a pattern that may discover identifiers: three of its five values are seeds, at least
SUPPORT = 5  # different seeds that such a pattern was induced by, at least
TRUST = 0.5  # what a candidate keeps of its best pattern's confidence; below 1, so that scores settle by the share of seeds
SETTLED = 1e-6  # largest change of a confidence in the last round
CHUNK = 4 << 20

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"""(?:key|secret|token|passw(?:or)?d|pwd|credentials?)["']?\s{0,9}[:=]\s{0,9}["']?([A-Za-z0-9+/_.=-]{16,})""", re.I)
_TOKEN = re.compile(r"[^\s]*[0-9@][^\s]*")
_MIXED = re.compile(r"[A-Za-z0-9]{16,}")
LEAST_DIGITS, MOST_DIGITS = 9, 19  # of an identifier that is written in several tokens
_WORD = re.compile(r"\w+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Goes from one ``@`` to the next, so a text without addresses costs one search."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield start, done
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def formats(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the seeds in a text, by start and then kind."""
    found = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part) <= 3 and int(part or 0) <= 255 for part in (part.lstrip("0") for part in m[0].split("."))):
                found.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
        for m in _SECRET.finditer(text):
            if _DIGIT.search(m[1]) and re.search("[A-Za-z]", m[1]):
                found.append(("secret", *m.span(1)))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def written(spans: list[tuple[str, int, int]]) -> str:
    """``kind:start:end`` of each span, by start and then kind, joined by commas."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))))


def _form(text: str) -> str:
    """Digits as 9, each run of letters as one a, long mixtures of both by their length; a long form by its digest."""
    text = _MIXED.sub(lambda m: m[0] if m[0].isdigit() or m[0].isalpha() else f"\0{len(m[0])}\0", text)
    form = re.sub(r"[^\W\d_]+", "a", _DIGIT.sub("9", text)) if "\0" not in text else text
    return form if len(form) <= 100 else hashlib.sha256(form.encode(errors="surrogatepass")).hexdigest()


class _Words:
    """The words of a text, to find those beside a place."""

    def __init__(self, text: str):
        self._found = [m.span() for m in _WORD.finditer(text)]
        self._text, self._starts, self._ends = text, [a for a, _ in self._found], [b for _, b in self._found]

    def beside(self, start: int, end: int) -> Iterator[tuple[str, str | None]]:
        """The last word that ends before the place and the first that begins after it, if there are any."""
        for side, k in (("<", bisect_right(self._ends, start) - 1), (">", bisect_left(self._starts, end))):
            yield side, self._text[slice(*self._found[k])].lower() if 0 <= k < len(self._found) else None


def _patterns(text: str, words: _Words, start: int, end: int) -> list[str]:
    """The form with the word on either side, and with the sort of word on either side."""
    form, out = _form(text[start:end]), []
    for side, word in words.beside(start, end):
        sort = "" if word is None else "9" if _DIGIT.search(word) else "a"
        word = word or ""
        out += [f"{side}{word if len(word) <= 100 else _form(word)} {form}", f"{side}{sort}: {form}"]
    return out


class _Covered:
    """Places that are taken, as ranges that do not overlap."""

    def __init__(self, spans=()):
        self._ranges: list[tuple[int, int]] = []
        for _, a, b in sorted(spans, key=lambda s: s[1]):
            if self._ranges and a < self._ranges[-1][1]:
                self._ranges[-1] = self._ranges[-1][0], max(b, self._ranges[-1][1])
            else:
                self._ranges.append((a, b))

    def free(self, start: int, end: int) -> bool:
        k = bisect_left(self._ranges, (end,))  # ranges from k on begin at or after the end
        return k == 0 or self._ranges[k - 1][1] <= start

    def take(self, start: int, end: int) -> None:
        insort(self._ranges, (start, end))


def _candidates(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Tokens outside the seeds that could be identifiers, alone and in rows with as many digits as an identifier."""
    covered, row = _Covered(taken), []
    for m in _TOKEN.finditer(text):
        start, end = m.span()
        while end > start and not text[end - 1].isalnum():
            end -= 1
        while start < end and not (text[start].isalnum() or text[start] in "+("):
            start += 1
        if start == end or not covered.free(start, end):
            row = []
            continue
        yield start, end
        digits = len(_DIGIT.findall(text, start, end))
        row = [(a, n + digits) for a, n in row if n + digits <= MOST_DIGITS] if row and start - last == 1 else []
        yield from ((a, end) for a, n in row if n >= LEAST_DIGITS)
        row.append((start, digits))
        last = end


_FOUND = ("row bigint, id {}, spans string, digest string, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, n_secret bigint, "
          "seen array<struct<kind:string,start:int,end:int,value:string,patterns:array<string>>>")


def _read_texts(batches):
    """Seeds of every text, and with them all that the patterns need."""
    from pyspark import TaskContext

    row = TaskContext.get().partitionId() << 40
    seen_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("patterns", pa.list_(pa.string()))]))
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for a, b in groups_by_size([len(t) for t in texts], CHUNK):
            base, digests, counts, seen = [], [], [], []
            for text in texts[a:b]:
                spans = formats(text)
                base.append(written(spans))
                digests.append(hashlib.sha256(written([s for s in spans if s[0] in BASE]).encode()).hexdigest())
                counts.append([sum(k == kind for k, _, _ in spans) for kind in KINDS])
                words = _Words(text) if "@" in text or _DIGIT.search(text) else None
                places = spans + [(None, *c) for c in _candidates(text, spans)] if words else []
                seen.append([{"kind": k, "start": s, "end": e, "value": text[s:e], "patterns": _patterns(text, words, s, e)} for k, s, e in places])
            rows = pa.array(range(row, row + b - a), pa.int64())
            row += b - a
            yield pa.RecordBatch.from_arrays(
                [rows, batch.column("id")[a:b], pa.array(base, pa.string()), pa.array(digests, pa.string()),
                 *(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(seen, seen_type)],
                ["row", "id", "spans", "digest", *(f"n_{k}" for k in KINDS), "seen"])


def score_patterns(seen: DataFrame, steps: StepTables) -> DataFrame:
    """``pattern, kind, confidence`` of the patterns that seeds induce.

    ``seen`` has a row ``kind, value, pattern`` for each occurrence; ``kind`` is null for candidates.
    Confidence is the mean score of a pattern's different values.  A seed scores 1, a candidate
    ``TRUST`` times the confidence of its best pattern of that kind.  Each round at least halves the
    distance to the one set of scores for which this holds.
    """
    edges = steps.save("edges", seen.groupBy("pattern", "value").agg(F.min("kind").alias("kind")))
    induced = edges.groupBy("pattern").agg(F.count("*").alias("n"), *(F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in KINDS))
    induced = steps.save("induced", induced.select("pattern", "n", F.inline(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(k).alias("seeds")) for k in KINDS))))
                         .where(F.col("seeds") >= SUPPORT))
    open_ = steps.save("open", edges.where("kind is null").select("pattern", "value").join(induced.select("pattern", "kind"), "pattern"))
    scores = steps.save("scores", induced.select("pattern", "kind", (F.col("seeds") / F.col("n")).alias("confidence")))
    change = 1.0
    while change > SETTLED:
        values = open_.join(scores, ["pattern", "kind"]).groupBy("value", "kind").agg((TRUST * F.max("confidence")).alias("score"))
        gained = open_.join(values, ["value", "kind"]).groupBy("pattern", "kind").agg(F.sum("score").alias("gained"))
        last = scores.select("pattern", "kind", F.col("confidence").alias("last"))
        confidence = (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / F.col("n")
        scores = steps.save("scores", induced.join(gained, ["pattern", "kind"], "left").join(last, ["pattern", "kind"]).select(
            "pattern", "kind", confidence.alias("confidence"), F.abs(confidence - F.col("last")).alias("change")))
        change = scores.agg(F.max("change")).first()[0] or 0.0
    return scores.drop("change")


@F.pandas_udf(StringType())
def _with_found(spans, found):
    """The seeds' spans and the found ones; of overlapping finds the longest stays."""
    import pandas as pd

    def merge(base, more):
        taken = [(k, int(a), int(b)) for k, a, b in (s.split(":") for s in base.split(",") if s)]
        covered = _Covered(taken)
        for new in sorted(more, key=lambda s: (s["start"] - s["end"], s["start"])):
            if covered.free(new["start"], new["end"]):
                covered.take(new["start"], new["end"])
                taken.append((new["kind"], int(new["start"]), int(new["end"])))
        return written(taken)

    return pd.Series([None if m is None else merge(s, m) for s, m in zip(spans, found)], dtype=object)


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_email, n_ip, n_card, n_phone, n_secret, base_sha256, spans`` for each row of ``docs``.

    The counts are those of the seeds alone, and the digest is that of the kinds told by their format;
    ``spans`` also lists what the patterns discovered.  Places are characters, the end exclusive.  Repeated rows each have theirs; a null
    text counts as empty and has no spans.
    """
    steps = StepTables(docs.sparkSession, "private")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = steps.save("texts", rows.mapInArrow(_read_texts, _FOUND.format(rows.schema["id"].dataType.simpleString())))
    seen = texts.select("row", F.inline("seen")).select("row", "kind", "start", "end", "value", F.explode("patterns").alias("pattern"))
    scores = score_patterns(seen.select("kind", "value", "pattern"), steps)
    sure = steps.save("sure", scores.where(F.col("confidence") >= CONFIDENCE))
    best = F.max_by("kind", F.struct("confidence", "kind"))
    found = (seen.where("kind is null").drop("kind").join(sure, "pattern").groupBy("row", "start", "end").agg(best.alias("kind"))
             .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("found")))
    found = steps.save("found", found)
    steps.drop("edges", "induced", "open", "scores", "sure")
    spans = F.coalesce(_with_found(F.when(F.col("found").isNotNull(), F.col("spans")), F.col("found")), F.col("spans"))
    return texts.drop("seen").join(found, "row", "left").select(
        F.col("id").alias(id_col), *(f"n_{k}" for k in KINDS), F.col("digest").alias("base_sha256"), spans.alias("spans"))


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_private_data(read_table(spark, data_dir, "documents"))
