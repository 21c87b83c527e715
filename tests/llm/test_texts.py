"""The text operators against brute force, exact round trips and their libraries, with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
import time

import pytest

from storelens.llm import decontaminate, languages, licenses, line_runs, pieces, private_data, simhash, token_counts

WORDS = "the quick brown fox jumps over a lazy dog while nine old wizards brew strong tea near cold rivers".split()


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


# made-up rows: null, empty, blank, repeated and very long texts, and columns named like the operators' own
ODD = [(1, None, "x"), (2, "", None), (3, " \n\t ", "x"), (4, prose(1), "x"), (4, prose(1), "x"), (None, prose(2), "x"),
       (6, "日本語 ▁ 😀 é\x00", "x"), (7, "a" * 300_000, "x"), (8, prose(3, 30_000), "x")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet"))


def test_pieces_match_the_library_without_dropout_and_always_decode(odd):
    import sentencepiece

    model = pieces.read_small_file(pieces.default_tokenizer("piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = {r.doc_id: r for r in pieces.encode_pieces(odd, model, dropout=0).collect()}
    for key, text, _ in ODD:
        if text and "▁" not in text:
            assert plain[key].piece_ids == library.encode(text)
    assert plain[1].piece_ids is None and plain[1].lossless is None and plain[2].piece_ids == []
    first, again, other = (pieces.encode_pieces(odd, model, 0.2, seed).collect() for seed in (1, 1, 2))
    assert first == again != other
    assert all(r.lossless for r in first + other if r.doc_id != 1)
    back = pieces.decode_pieces(pieces.encode_pieces(odd, model, 0.2), model)
    assert sorted(map(str, (r.text for r in back.collect()))) == sorted(str(t) for _, t, _ in ODD)
    assert pieces.encode_pieces(odd.limit(0), model).count() == 0


def test_token_counts_match_the_library(odd, docs):
    import tokenizers

    vocabulary = token_counts.read_small_file(token_counts.default_tokenizer("byte_bpe_50k.json"))
    library = tokenizers.Tokenizer.from_str(vocabulary.decode())
    special = odd.sparkSession.createDataFrame([(9, "aaa<|endoftext|> it's  'street\n\n", "x")], odd.schema)
    rows = odd.union(special).select("doc_id", "text").union(docs.select("doc_id", "text").limit(200))
    got = sorted((str(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(rows, vocabulary).collect())
    want = []
    for r in rows.collect():
        n = len(library.encode(r.text or "", add_special_tokens=False).ids)
        want.append((str(r.doc_id), len((r.text or "").encode()), n, n > 1024))
    assert got == sorted(want)


def test_languages_on_held_out_documents(spark, docs, odd):
    held_out = languages.is_held_out(docs["doc_id"])
    model = languages.fit_languages(docs.where(~held_out), per_language=60)
    told = languages.identify_languages(docs.where(held_out), model).collect()
    assert sum(r.lang == r.lang_pred for r in told) >= 0.97 * len(told)
    odd_rows = {r.doc_id: r for r in languages.identify_languages(odd, model).collect()}
    assert all(odd_rows[k].lang_pred == "und" and odd_rows[k].score == 0 for k in (1, 2, 3))
    assert odd_rows[4].lang_pred == "en" and 0 < odd_rows[4].score <= 1
    nothing = languages.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in languages.identify_languages(odd, nothing).collect()} == {"und"}


def test_line_runs_match_brute_force(spark, odd):
    rng = random.Random(5)
    lines = ["a", "bb", "ccc", "line number one", "x y z w v u", "q", "dd"]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 9)))) for i in range(60)]
    gone = [set() for _ in rows]
    for h in range(1, 10):
        seen = set()
        for (_, text), out in zip(rows, gone):
            own = text.split("\n")
            for i in range(len(own) - h + 1):
                run = tuple(own[i:i + h])
                if run in seen and sum(map(len, run)) >= line_runs.LEAST_CHARS:
                    out.update(range(i, i + h))
                seen.add(run)
    want = {i: "\n".join(x for k, x in enumerate(t.split("\n")) if k not in out) for (i, t), out in zip(rows, gone)}
    got = line_runs.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == want
    menus = [(1, "Home\nNews\nShop"), (2, "x\nHome\nNews\nShop"), (3, "1\n2\n3\n4\n5\n6\na much longer line here"), (4, "1\n2\n3\n4\n5\n6\na much longer line here"),
             (5, "6\na much longer line here\n1\n2"), (6, "\n".join(["-"] * 30))]
    got = line_runs.drop_repeated_lines(spark.createDataFrame(menus, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: menus[0][1], 2: "x", 3: menus[2][1], 4: "", 5: "1\n2", 6: "-"}
    # the repeated row is one document, and no other line is repeated
    kept = line_runs.drop_repeated_lines(odd).collect()
    assert sorted(map(str, (r.text for r in kept))) == sorted(str(t) for _, t, _ in ODD) and all(r.n_removed == 0 for r in kept)
    assert line_runs.drop_repeated_lines(odd.limit(0)).count() == 0


def test_near_duplicates_match_brute_force(spark, odd):
    rng = random.Random(2)
    rows = [(i, prose(i % 40, 400)) for i in range(120)]
    for i in range(40, 120):
        words = rows[i][1].split()
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = "changed"
        rows[i] = (i, " ".join(words))
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = {i: int(r.fingerprint, 16) for i, r in got.items()}
    group = {i: i for i in prints}
    while True:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if new == group:
            break
        group = new
    assert {i: r.component_id for i, r in got.items()} == group and len(set(group.values())) < 120
    blank = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(odd).collect()}
    assert blank[1] == blank[2] == blank[3] == ("0" * 16, 1)
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_passages_are_found_with_edits_and_clean_texts_left_alone(spark, odd):
    passage = "A curious benchmark question about volcanic islands and the birds that nest there."
    edited = passage.replace("volcanic", "vulcanic").replace("birds", "bird").upper()
    rows = [(1, prose(1) + " " + passage + prose(2)), (2, edited), (3, prose(3)), (4, passage[:40])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, passage), (7, passage), (8, None), (9, "tea")], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_passages(docs, items).collect()}
    assert set(found) == {1, 2} and found[1].edits == 0 and found[2].edits == 2
    assert rows[0][1][found[1].begin:found[1].end].strip() == passage
    assert {r.doc_id for r in decontaminate.drop_passages(docs, items).collect()} == {3, 4}
    assert decontaminate.find_passages(odd, items).count() == 0 and decontaminate.drop_passages(odd, items).count() == len(ODD)
    assert decontaminate.find_passages(docs, items.limit(0)).count() == 0


def fewest_edits(passage, text):
    """The fewest edits that turn ``passage`` into some part of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(passage, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j - 1] + (letter != other), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def test_found_passages_equal_a_full_search():
    rng = random.Random(9)
    passages = ["".join(rng.choice("abcd  ") for _ in range(n)) for n in [*range(24, 42), 60, 100]]
    passages = [" ".join(p.split()) for p in passages]
    passages = [p for p in passages if len(p) >= decontaminate.SHORTEST]
    texts = []
    for _ in range(150):
        letters = list(rng.choice(passages))
        for _ in range(rng.randint(0, 6)):
            at = rng.randrange(len(letters))
            letters[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "x"])
        texts.append(" ".join(("xyz " * rng.randint(0, 9) + "".join(letters) + " zyx" * rng.randint(0, 9)).split()))
    index = decontaminate.PassageIndex(list(range(len(passages))), passages, 0.1)
    got = {(t, i): edits for t, i, _, _, edits in index.search(texts)}
    want = {(t, i): n for t, text in enumerate(texts) for i, p in enumerate(passages) if (n := fewest_edits(p, text)) <= len(p) // 10}
    assert got == want and len({n for n in want.values()}) > 3


def test_blanks_take_seconds_and_short_passages_are_whole_sentences(spark):
    items = [(k, f"The river {WORDS[k % len(WORDS)]}{k} flows {'_' * 20} the sea") for k in range(300)] + [(900, "What is 2 + 2?"), (901, "____"), (902, "tea")]
    rows = [(1, "-" * 1_000_000), (2, "Quiz: what is 2+2? Think."), (3, "I asked what is 2 + 2 again and drank tea"), (4, "one\nTea!\ntwo"),
            (5, "the river the0 flows ... the sea"), (6, "ha " * 300_000)]
    begin = time.time()
    found = decontaminate.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    exact = {(r.doc_id, r.item_id): rows[r.doc_id - 1][1][r.begin:r.end] for r in found if r.edits == 0}
    assert exact == {(2, 900): "what is 2+2?", (4, 902): "Tea!", (5, 0): rows[4][1]}
    assert {r.doc_id for r in found} == {2, 4, 5} and time.time() - begin < 60


def test_licences_in_other_spelling(spark, odd):
    mit = licenses.LICENSES["MIT"][-1]
    rows = [(1, "Copyright (c) 2020 Nobody\n" + mit.replace(". ", ".\n").upper()), (2, "Intro.\nReleased under the M.I.T. Licence"), (3, prose(1))]
    known = licenses.known_digests(spark)
    got = {(r.doc_id, r.license, r.line) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert got == {(1, "MIT", None), (2, "MIT", 1)}
    assert licenses.scan_licenses(odd, known).count() == 0


def found_licences(spark, texts):
    """``(key, license, line)`` of everything found in ``texts``, a dict of documents."""
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    return {tuple(r) for r in licenses.scan_licenses(docs, licenses.known_digests(spark)).select("doc_id", "license", "line").collect()}


def test_full_licence_texts_with_and_without_heading(spark):
    body = licenses.LICENSES["MIT"][-1].removeprefix("MIT License ")
    texts = {"bare": f"Copyright (c) 2020 Nobody\n\n{body}\n", "headed": f"The MIT License (MIT)\n\nCopyright (c) 2020 Nobody\n\n{body}\n"}
    want = {(key, "MIT", None) for key in texts} | {(key, "MIT", 2 if key == "bare" else 4) for key in texts}
    assert found_licences(spark, texts) == want
    folder = "/usr/share/common-licenses"  # of Debian and its relatives
    names = {"Apache-2.0": "Apache-2.0", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0-1.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only",
             "LGPL-2.1": "LGPL-2.1-only", "LGPL-3": "LGPL-3.0-only", "MPL-2.0": "MPL-2.0"}
    if not os.path.isdir(folder):
        pytest.skip(f"no licence texts in {folder}")
    texts = {}
    for name in names:
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            texts[name] = file.read()
    assert {(key, name) for key, name, line in found_licences(spark, texts) if line is None} == set(names.items())


def test_only_copyright_statements_are_left_out_of_licences(spark):
    mit = licenses.LICENSES["MIT"][-1]
    texts = {str(width): textwrap.fill(mit, width) for width in range(20, 120)}
    assert found_licences(spark, texts) == {(width, "MIT", None) for width in texts}
    notices = ["Copyright 2019 A. Nobody. Licensed under the MIT License.", "(c) 2019 Nobody, Inc. All rights reserved. Released under the MIT License.",
               "© Nobody. This project is licensed under the MIT License."]
    assert found_licences(spark, {"x": "\n".join(["Intro", *notices])}) == {("x", "MIT", line) for line in (1, 2, 3)}


def test_private_data_by_format_and_by_context(spark, odd):
    # all identifiers are made up for the test
    text = "mail a.b@c-d.org, 10.0.0.256 or 10.0.0.25 card 4111 1111 1111 1111 call +1 (212) 555-0101."
    assert private_data.written(private_data.formats(text)) == "email:5:16,ip:32:41,card:47:66,phone:72:89"
    assert private_data.formats("x@y 4111111111111112 +12 1.2.3") == []
    rows = [(i, f"please pay with card 4{i:02d}0000000000{(-sum_luhn(f'4{i:02d}0000000000')) % 10} today") for i in range(60)]
    rows.append((99, f"please pay with card 4990000000000{(1 - sum_luhn('4990000000000')) % 10} today"))  # fails the check digit
    got = {r.doc_id: r for r in private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].n_card == 1 for i in range(60))
    assert got[99].n_card == 0 and got[99].spans == "card:21:35"
    assert all(r.spans == "" for r in private_data.find_private_data(odd).collect())


def plain_formats(text):
    """The base formats by their plain definition: leftmost matches, failing ones dropped."""
    def digits(match):
        return "".join(c for c in match if c.isdigit())

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and sum_luhn(digits(m)[:-1]) % 10 == -int(m[-1]) % 10),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    found = [(kind, *m.span()) for kind, (pattern, good) in kinds.items() for m in re.finditer(pattern, text) if good(m[0])]
    return sorted(found, key=lambda s: (s[1], private_data.KINDS.index(s[0])))


def test_base_formats_match_their_plain_definition():
    rng = random.Random(4)
    parts = ["@", ".", "a", "b-", "%", "+", "1", "25", "255", "0", "4111111111111111", "(", ") ", " ", "-", "é", "x.org", "10.0.0.1", "+49 30 "]
    hits = 0
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        want = plain_formats(text)
        hits += len(want)
        assert [s for s in private_data.formats(text) if s[0] in private_data.BASE] == want, text
    assert hits > 5_000


def test_texts_with_very_many_or_very_long_identifiers_take_seconds(spark):
    rows = [(1, "0" * 5000 + ".0.0.0"), (2, " ".join(f"user{i}@example.org" for i in range(50_000))), (3, "12 " * 50_000), (4, "1.2.3.4," * 50_000)]
    begin = time.time()
    got = {r.doc_id: r for r in private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].n_ip == 1 and got[2].n_email == 50_000 and got[4].n_ip == 50_000 and time.time() - begin < 90
    assert private_data.find_private_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_unseen_secrets_are_discovered_by_their_context(spark):
    # made-up keys: 40 are assigned to a telling name, 20 only stand where those do, 20 are checksums of files
    rng = random.Random(8)
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(80)]
    say = [f'set token = "{k}" there' for k in keys[:40]] + [f"your token {k} there" for k in keys[40:60]] + [f"file checksum {k} ok" for k in keys[60:]]
    rows = [(i, f"{prose(i, rng.randint(1, 9))} {t}") for i, t in enumerate(say)]
    got = {r.doc_id: r for r in private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    found = {i for i, t in rows if got[i].spans and all(t[slice(*map(int, s.split(":")[1:]))] == keys[i] for s in got[i].spans.split(","))}
    assert found >= set(range(40)) and not found & set(range(60, 80))
    assert len(found & set(range(40, 60))) >= 18


def test_order_numbers_that_are_valid_cards_by_chance_do_not_make_others_cards(spark):
    # made-up numbers: 5 pass the check digit, 8 do not
    heads = [f"4{i:02d}000000000000" for i in range(13)]
    rows = [(i, f"we sent order {head}{(-sum_luhn(head) + (i >= 5)) % 10} today") for i, head in enumerate(heads)]
    got = {r.doc_id: r for r in private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.spans for i, r in got.items()} == {i: "card:14:30" if i < 5 else "" for i in range(13)}


def test_long_identifiers_share_patterns_only_in_the_same_form():
    one, same, other = ("1-" * 60 + end for end in ("a1", "b2", "1a"))
    patterns = [private_data._patterns(text, private_data._Words(text), 0, len(text)) for text in (one, same, other)]
    assert patterns[0] == patterns[1] and not set(patterns[0]) & set(patterns[2])


def sum_luhn(digits: str) -> int:
    """The check sum of a number that still lacks its last digit."""
    return sum(sum(divmod(2 * int(d), 10)) if k % 2 == 0 else int(d) for k, d in enumerate(reversed(digits)))
