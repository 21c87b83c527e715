"""The similarity join against comparing all pairs of sets."""

from __future__ import annotations

import random

import pytest

from storelens.llm import shingle_join

WORDS = "the quick brown fox jumps over a lazy dog while nine old wizards brew strong tea near cold rivers".split()


def brute_force(rows, percent=80, words=5):
    """``{id: (set size, smallest id reachable)}``."""
    sets = {}
    for key, text in rows:
        parts = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        sets[key] = {tuple(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set()
    group = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(group[i], group[j])
            changed |= group[i] != low or group[j] != low
            group[i] = group[j] = low
    return {i: (len(sets[i]), group[i]) for i in sets}, len(links)


def corpus(seed):
    """Made-up texts: families of edited copies, a passage that many share, short texts and exact copies."""
    rng = random.Random(seed)
    passage = " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(40))
    rows = []
    for family in range(12):
        base = [rng.choice(WORDS) + str(rng.randrange(300)) for _ in range(rng.choice([4, 5, 6, 9, 30, 120, 400]))]
        for _ in range(rng.choice([1, 3, 25])):
            words = list(base)
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            if rng.random() < 0.3:
                words += [rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(rng.randint(0, max(1, len(base) // 5)))]
            rows.append(" ".join(words))
    rows += [passage + " " + " ".join(rng.choice(WORDS) + str(rng.randrange(10**6)) for _ in range(rng.randint(0, 60))) for _ in range(40)]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_groups_match_all_pairs(spark, seed, monkeypatch):
    monkeypatch.setattr(shingle_join, "STARS", seed - 1)  # also without comparing crowds with one member first
    rows = corpus(seed)
    want, links = brute_force(rows)
    got = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert links > 50 and {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_odd_texts(spark):
    text = " ".join(WORDS)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, text), (4, text), (None, text.upper()), (6, "one"), (7, "One"), (8, "a b c d"), (9, "a b c d e"),
            (10, "x " * 200_000), (11, "x x x x x"), (4, "another text under the same id")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")
    got = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs).collect())
    n = len(WORDS) - 4
    assert got == sorted([("1", 0, 1), ("2", 0, 2), ("3", 0, 3), ("4", n, 4), ("4", n, 4), ("None", n, 4), ("6", 1, 6), ("7", 1, 6), ("8", 1, 8), ("9", 1, 9),
                          ("10", 1, 10), ("11", 1, 10), ("4", 2, 4)])
    assert shingle_join.near_duplicates(docs.limit(0)).count() == 0
