"""Vector search against brute force, and archives that survive conversion."""

from __future__ import annotations

import hashlib
import os

import numpy as np

from storelens.llm import prefix_forest, warc


def test_neighbours_are_exact_scores_of_mostly_the_nearest(spark, sf001):
    vectors = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    got = prefix_forest.nearest(vectors, vectors.where("vec_id % 20 = 0")).collect()
    rows = vectors.collect()
    ids, data = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    hits = 0
    for query in {r.query_id for r in got}:
        scores = (data * data[ids == query][0]).sum(1)
        near = set(ids[np.argsort(-np.where(ids == query, -np.inf, scores), kind="stable")[:20]])
        found = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in found] == list(range(1, 21)) and all(r.score == scores[ids == r.vec_id][0] for r in found)
        hits += len(near & {r.vec_id for r in found})
    assert hits >= 0.9 * len(got)


def test_odd_vectors_take_no_part_and_ties_go_to_the_smaller_id(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]),
            (7, []), (8, [1.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = prefix_forest.nearest(vectors, vectors).where("query_id in (0, 8)").orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]
    assert prefix_forest.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_few_vectors_are_scored_exactly_and_none_of_the_nearest_is_lost():
    rng = np.random.default_rng(0)
    data = np.concatenate([rng.standard_normal((3000, 64)), np.repeat(rng.standard_normal((1, 64)), 500, 0)])

    def left(vectors, query):
        largest = np.abs(vectors).max()
        return set(prefix_forest._leading((vectors / largest).astype(np.float32), query, 20, largest))

    for query in (data[5], data[-1], data[5] * 1e-30):
        scores = (data * query).sum(1)
        assert set(np.flatnonzero(scores >= np.sort(scores)[-20])) <= left(data, query)  # all 500 equal ones, if they are the nearest
        assert len(left(data, query)) <= 530
    assert len(left(data, data[5])) <= 30
    for scale in (1e200, 1e-200):  # inner products are infinite or 0, so ids decide
        assert len(left(data * scale, data[5] * scale)) == len(data)
    assert left(data[:3], data[0]) == {0, 1, 2}


def test_archives_of_both_versions_convert_with_revisits(spark, tmp_path):
    # made-up pages: two equal large payloads, two equal small ones, line breaks and a header line inside a payload
    pages = {5: b"same " * 40, 3: b"same " * 40, 8: b"tiny", 9: b"tiny", 1: b"\nhttp://x 1 2 text/html 3\r\n\r\nWARC/1.1\r\n\xff", 2: b""}
    for version, part in ((1, (5, 8, 1)), (2, (3, 9, 2))):
        about = b"%d 0 test\nfields\n" % version
        data = b"filedesc://t 0.0.0.0 20140401 text/plain %d\n%b\n" % (len(about), about)
        for page in part:
            body = b"HTTP/1.1 200 OK\r\nX-Id: %d\r\n\r\n" % page + pages[page]
            data += b"http://host/a page/%d 192.0.2.1 20140401120000 text/html %b%d\n%b\n" % (page, b"200 - - 0 t " if version == 2 else b"", len(body), body)
        (tmp_path / "arc").mkdir(exist_ok=True)
        (tmp_path / "arc" / f"v{version}.arc").write_bytes(data)
    warc.convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), first_by="X-Id")
    records = {int(bytes(r.head).split(b"X-Id: ")[1].split()[0]): r for r in warc.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert set(records) == set(pages)
    assert {k for k, r in records.items() if r.warc_type == "revisit"} == {5} and records[5].refers_to_id == records[3].record_id
    assert all(r.payload_digest == hashlib.sha256(pages[k]).hexdigest() for k, r in records.items())
    assert all(bytes(r.payload) == pages[k] for k, r in records.items() if k != 5)
    assert records[1].date == "2014-04-01T12:00:00Z" and records[1].target_uri == "http://host/a page/1"
