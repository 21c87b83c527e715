"""Fill-in-the-middle cuts against a plain tokenizer, and their exact way back."""

from __future__ import annotations

import hashlib
import random
import re

from storelens.llm import infill


def expected(key, text):
    """The definition, word by word."""
    text = text or ""
    units = re.findall(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_cuts_match_the_definition_and_texts_come_back(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "bc", " ", "\t", "\n ", "é", "😀", " ", "<", "S>", "<P"]) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    texts += [None, "", " ", "\n\t ", "a", "x" * 300_000, "word " * 60_000, "has <S> inside", "same", "same"]
    rows = [(k, t, "x", None) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, other int")
    cut = infill.fill_in_middle(docs)
    assert cut.columns == ["doc_id", "text", "other", "n", "form", "prefix_chars", "middle_chars"]
    got = {r.doc_id: r for r in cut.withColumn("back", infill.restored("text", "form")).collect()}
    for key, text, _, _ in rows:
        r = got[key]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.text) == expected(key, text)
        assert r.back == (text or "")
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(docs.limit(0)).count() == 0
    assert infill.fill_in_middle(spark.createDataFrame([(None, "a b")], "doc_id long, text string")).count() == 1
