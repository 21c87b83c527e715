"""Streams give the batch result whatever the batching, including across a stop and restart.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

from storelens.operators.counting import merge_counts
from storelens.plans import clickstream as CS
from storelens.plans import sessions as S
from storelens.plans import logs as LP
from storelens.plans import tweets as T
from storelens.sources.objects import read_word_table
from storelens.sources.logs import read_key_values
from storelens.streaming import jobs as SJ
from storelens.streaming.idle import idle_sessions_stream, read_idle_sessions
from storelens.streaming import objects
from storelens.streaming.objects import stream_objects
from storelens.streaming.sources import stream_table
from storelens.streaming.stores import latest_snapshot_path, read_latest

NOW = {"availableNow": True}
OBJ_SCHEMA = "key string, event_time timestamp, text string"
LINE_SCHEMA = "line string, file string"


def _drop(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


OBJECTS_1 = [("a.txt", dt.datetime(2016, 3, 1, 10), "Hello #World!"), ("b.txt", dt.datetime(2016, 3, 1, 11), "the  end"),
             ("c.txt", dt.datetime(2016, 3, 2, 9), "new version"), ("c.txt", dt.datetime(2016, 3, 2, 9), "new version")]
OBJECTS_2 = [("c.txt", dt.datetime(2016, 3, 1, 9), "old version arrives late"),
             ("d.txt", dt.datetime(2016, 3, 3, 0, 30), "works well spark"),
             ("a.txt", dt.datetime(2016, 3, 1, 10), "Hello #World!")]


def test_clean_store_survives_restart(spark, tmp_path):
    src, store, ck = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "ck")
    os.makedirs(src)
    _drop(spark, OBJECTS_1, OBJ_SCHEMA, src, "p1")
    _run(SJ.clean_objects_stream(stream_table(spark, src, OBJ_SCHEMA), store, ck, NOW, compact_every=1))
    _drop(spark, OBJECTS_2, OBJ_SCHEMA, src, "p2")
    _run(SJ.clean_objects_stream(stream_table(spark, src, OBJ_SCHEMA), store, ck, NOW))
    _run(SJ.clean_objects_stream(stream_table(spark, src, OBJ_SCHEMA), store, ck, NOW))  # nothing new
    batch = T.clean_tweets(spark.createDataFrame(OBJECTS_1 + OBJECTS_2, OBJ_SCHEMA))
    assert _sorted(SJ.read_clean_store(spark, store).collect()) == _sorted(batch.collect())
    assert {r["key"]: r["text"] for r in batch.collect()}["c.txt"] == "new version "


def test_running_word_counts_across_restart(spark, tmp_path):
    src, snaps, ck = str(tmp_path / "in"), str(tmp_path / "snaps"), str(tmp_path / "ck")
    os.makedirs(src)
    totals = spark.createDataFrame([("spark", 10), ("hello", 1)], "word string, n long")
    _drop(spark, OBJECTS_1, OBJ_SCHEMA, src, "p1")
    _run(SJ.running_word_counts_stream(stream_table(spark, src, OBJ_SCHEMA), totals, snaps, ck, NOW))
    first = latest_snapshot_path(spark, snaps)
    _drop(spark, OBJECTS_2, OBJ_SCHEMA, src, "p2")
    _run(SJ.running_word_counts_stream(stream_table(spark, src, OBJ_SCHEMA), totals, snaps, ck, NOW))
    last = latest_snapshot_path(spark, snaps)
    assert first != last
    expected = merge_counts(totals, T.word_counts(spark.createDataFrame(OBJECTS_1 + OBJECTS_2, OBJ_SCHEMA)))
    assert _sorted(read_word_table(spark, last).collect()) == _sorted(expected.collect())
    lines = [r[0] for r in spark.read.text(last).collect()]
    assert lines[0] == "spark\t11"


def test_hourly_word_counts_keep_late_rows(spark, tmp_path):
    src, changes, ck = str(tmp_path / "in"), str(tmp_path / "changes"), str(tmp_path / "ck")
    os.makedirs(src)
    _drop(spark, OBJECTS_1, OBJ_SCHEMA, src, "p1")
    _run(SJ.hourly_word_counts_stream(stream_table(spark, src, OBJ_SCHEMA), changes, ck, NOW))
    _drop(spark, OBJECTS_2, OBJ_SCHEMA, src, "p2")
    _run(SJ.hourly_word_counts_stream(stream_table(spark, src, OBJ_SCHEMA), changes, ck, NOW))
    got = read_latest(spark, changes, ["window_start", "word"]).select("window_start", "word", "n")
    exp = T.hourly_word_counts(spark.createDataFrame(OBJECTS_1 + OBJECTS_2, OBJ_SCHEMA))
    assert _sorted(got.collect()) == _sorted(exp.collect())


CLICKS_1 = [("1,2014-04-01T10:00:00.000Z,9,0", "d1"), ("1,2014-04-01T10:05:00.000Z,10,S\r", "d1"), ("bad", "d1")]
CLICKS_2 = [("2,2014-04-02 10:00:00.000,9,0", "d2"), ("1,2014-04-03T10:00:00.000Z, 11 ,0", "d2"),
            ("1,2014-04-01T10:00:00.000Z,9,0", "d2")]
BUYS_1 = [("1,2014-04-01T10:06:00.000Z,10,500,2", "b1"), ("3,2014-04-01T10:06:00.000Z,10,0,0", "b1")]
BUYS_2 = [("2,2014-04-02T11:00:00.000Z,9,100,1", "b2"), ("session_id,timestamp,item_id,price,quantity", "b2")]


def test_session_summary_and_click_counts_streams(spark, tmp_path):
    c_src, b_src = str(tmp_path / "c"), str(tmp_path / "b")
    os.makedirs(c_src)
    os.makedirs(b_src)
    changes, ck = str(tmp_path / "changes"), str(tmp_path / "ck")
    snaps, ck2 = str(tmp_path / "snaps"), str(tmp_path / "ck2")
    for c_rows, b_rows, name in ((CLICKS_1, BUYS_1, "p1"), (CLICKS_2, BUYS_2, "p2")):
        _drop(spark, c_rows, LINE_SCHEMA, c_src, name)
        _drop(spark, b_rows, LINE_SCHEMA, b_src, name)
        _run(SJ.session_summary_stream(stream_table(spark, c_src, LINE_SCHEMA), stream_table(spark, b_src, LINE_SCHEMA),
                                       changes, ck, NOW, compact_every=1))
        _run(SJ.click_counts_stream(stream_table(spark, c_src, LINE_SCHEMA), snaps, ck2, NOW))
    clicks = spark.createDataFrame(CLICKS_1 + CLICKS_2, LINE_SCHEMA)
    buys = spark.createDataFrame(BUYS_1 + BUYS_2, LINE_SCHEMA)
    exp = S.session_summary(LP.valid_clicks(clicks), LP.valid_buys(buys))
    cols = exp.columns
    got = read_latest(spark, changes, ["session_id"]).select(*cols)
    assert _sorted(got.collect()) == _sorted(exp.collect())
    counts = read_key_values(spark, latest_snapshot_path(spark, snaps), "item_id", "clicks")
    assert _sorted(counts.collect()) == _sorted(CS.click_counts(clicks).collect())


def test_raw_text_object_stream(spark, tmp_path):
    src, store, ck = tmp_path / "objects", str(tmp_path / "store"), str(tmp_path / "ck")
    (src / "sub").mkdir(parents=True)
    texts = {"t1.txt": "RT @Data_Fan: We're LOVING #Spark4!", "sub/t3.txt": "works\nwell café\tspark",
             "t 4.txt": "spark\u001fspark works", "a+b.txt": "It is... 123"}
    for k, t in texts.items():
        (src / k).write_text(t, encoding="utf-8")
    time.sleep(1.1)
    _run(SJ.clean_objects_stream(stream_objects(spark, str(src), 0), store, ck, NOW))
    got = {r["key"]: r["text"] for r in SJ.read_clean_store(spark, store).collect()}
    assert got == {"t1.txt": "rt datafan loving spark ", "sub/t3.txt": "works caf spark ",
                   "t 4.txt": "spark spark works ", "a+b.txt": ""}


def test_arriving_objects_named_like_compressed_files_are_read_back_as_text(spark, tmp_path):
    from storelens.jobs.streams import run_clean_arriving_objects
    from storelens.sources.objects import read_text_objects
    raw, cleaned = tmp_path / "raw", tmp_path / "cleaned"
    raw.mkdir()
    (raw / "notes.gz").write_text("Plain Words")
    time.sleep(1.1)
    run_clean_arriving_objects(spark, str(raw), str(cleaned), str(tmp_path / "checkpoint"), settle_seconds=0)
    assert [(r["key"], r["text"]) for r in read_text_objects(spark, str(cleaned)).collect()] == [("notes.gz", "plain words ")]


def _shares(root, begin=10):
    """The keys and texts of each task that reads what was written below ``root`` since ``begin``."""
    reader = objects.ArrivingObjects({"path": str(root), "settle_seconds": "0"}).streamReader(None)
    shares = reader.partitions({"before": begin}, {"before": int(time.time()) + 2})
    return [[row for batch in reader.read(share) for row in zip(batch["key"].to_pylist(), batch["text"].to_pylist())] for share in shares]


def _put(root, texts, at=None):
    for name, text in texts.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text, encoding="utf-8")
        if at is not None:
            os.utime(root / name, (at, at))


def test_small_folders_of_arriving_objects_share_a_task(tmp_path, monkeypatch):
    monkeypatch.setattr(objects, "OBJECTS_PER_TASK", 20)
    assert _shares(tmp_path) == []
    texts = {f"day-{k}/{i}.txt": "x" for k in range(12) for i in range(5)} | {"day-1/empty.txt": "", "top.txt": "z"}
    many = {f"many/{i}.txt": "y" for i in range(45)}
    _put(tmp_path, texts | many)
    tasks = _shares(tmp_path)
    assert len(tasks) <= 8  # three of them for the large folder
    assert sorted(row for task in tasks for row in task) == sorted((texts | many).items())


def test_tasks_of_arriving_objects_are_bounded_by_bytes_and_by_what_they_list(tmp_path, monkeypatch):
    monkeypatch.setattr(objects, "BATCH_BYTES", 1000)
    monkeypatch.setattr(objects, "LISTED_PER_TASK", 60)
    _put(tmp_path / "long", {f"{k}/a.txt": "x" * 600 for k in range(3)})
    assert [len(task) for task in _shares(tmp_path / "long")] == [1, 1, 1]
    _put(tmp_path / "old", {f"{k}/{i}.txt": "x" for k in range(3) for i in range(50)}, at=5)
    _put(tmp_path / "old", {f"{k}/new.txt": "x" for k in range(3)})
    assert [len(task) for task in _shares(tmp_path / "old")] == [1, 1, 1]


def test_arriving_objects_are_cleaned_under_their_names_across_a_restart(spark, tmp_path):
    src, out, ck = tmp_path / "in", tmp_path / "out", str(tmp_path / "ck")

    def put(objects):
        for name, text in objects.items():
            (src / name).parent.mkdir(parents=True, exist_ok=True)
            (src / name).write_text(text, encoding="utf-8")

    def cleaned():
        return {str(f.relative_to(out)): f.read_text(encoding="utf-8") for f in out.rglob("*") if f.is_file() and not f.name.startswith(".")}

    def wait_for(want):
        until = time.time() + 60
        while cleaned() != want and time.time() < until:
            time.sleep(0.2)
        assert cleaned() == want

    def start():
        return SJ.clean_object_files_stream(stream_objects(spark, str(src), 0), str(out), ck, {"processingTime": "1 second"})

    query = start()  # the store does not exist yet
    put({"a.txt": "Hello #World!", "day one/b+c.txt": "", "day one/the.txt": "the 123"})
    want = {"a.txt": "hello world ", "day one/b+c.txt": "", "day one/the.txt": ""}
    wait_for(want)
    put({"late/empty.txt": "", "a.txt": ""})  # one is new, one is rewritten, both while the stream runs
    want |= {"late/empty.txt": "", "a.txt": ""}
    wait_for(want)
    query.stop()
    put({"day one/b+c.txt": "spark works", "x/y/z.txt": ""})  # while it is stopped
    query = start()
    want |= {"day one/b+c.txt": "spark works ", "x/y/z.txt": ""}
    wait_for(want)
    query.stop()


def test_sessions_are_reported_once_when_quiet(spark, tmp_path):
    clicks, buys, store, ck = (str(tmp_path / name) for name in ("clicks", "buys", "store", "ck"))
    os.makedirs(clicks), os.makedirs(buys)

    def run():
        streams = (stream_table(spark, folder, LINE_SCHEMA, max_files_per_trigger=1) for folder in (clicks, buys))
        _run(idle_sessions_stream(*streams, store, ck, trigger=NOW))
        return {tuple(r) for r in read_idle_sessions(spark, store).collect()}

    def click(session, time):
        return f"{session},2014-04-10T{time}:00.000Z,7,0", "f"

    _drop(spark, [click(1, "10:00"), click(1, "10:05"), click(2, "10:20"), ("no line", "f")], LINE_SCHEMA, clicks, "p1")
    assert run() == set()
    _drop(spark, [("1,2014-04-10T10:06:00.000Z,7,5,1", "f"), ("3,2014-04-10T10:36:00.000Z,7,5,1", "f")], LINE_SCHEMA, buys, "p2")
    assert run() == set()  # exactly 30 minutes are not more than 30 minutes
    _drop(spark, [click(3, "10:37")], LINE_SCHEMA, clicks, "p3")
    assert run() == {(1, 2, 1, 0)}
    assert run() == {(1, 2, 1, 0)}  # nothing new
    _drop(spark, [click(1, "12:00"), click(1, "10:07"), click(2, "10:21")], LINE_SCHEMA, clicks, "p4")  # a late row moves the clock, too
    assert run() == {(1, 2, 1, 2), (2, 2, 0, 0), (3, 1, 1, 0)}
    shutil.rmtree(os.path.join(store, "open", "batch=000000000003"))  # as if it had been stopped before its last step
    last = os.path.join(ck, "commits", "3")
    os.remove(last), os.remove(os.path.join(ck, "commits", ".3.crc"))
    assert run() == {(1, 2, 1, 2), (2, 2, 0, 0), (3, 1, 1, 0)}


def test_windowed_click_counts_drop_too_late_lines(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(src)
    first = [("1,2014-04-10T10:00:00.000Z,7,0", "f1"), ("1,2014-04-10T11:00:00.000Z,7,0", "f1"),
             ("2,2014-04-05T09:00:00.000Z,8,0", "f1")]
    # arrives after the newest event (April 10) is known: April 9 is within two days, April 1 is not
    second = [("3,2014-04-09T12:00:00.000Z,7,0", "f2"), ("4,2014-04-01T12:00:00.000Z,9,0", "f2"),
              ("5,2014-04-13T00:00:00.000Z,7,0", "f2")]
    _drop(spark, first, LINE_SCHEMA, src, "p1")
    _run(SJ.windowed_click_counts_stream(stream_table(spark, src, LINE_SCHEMA), out, ck, trigger=NOW))
    _drop(spark, second, LINE_SCHEMA, src, "p2")
    _run(SJ.windowed_click_counts_stream(stream_table(spark, src, LINE_SCHEMA), out, ck, trigger=NOW))
    got = {(r["window_start"].day, r["item_id"]): r["clicks"] for r in read_latest(spark, out, ["window_start", "item_id"]).collect()}
    assert got[(10, "7")] == 2 and got[(9, "7")] == 1 and got[(5, "8")] == 1
    assert (1, "9") not in got  # too late: dropped
    assert got[(13, "7")] == 1  # its window is still open


def test_change_store_compaction(spark, tmp_path):
    from storelens.streaming.stores import compact_changes, write_changes
    root = str(tmp_path / "store")
    schema = "k string, v long"
    write_changes(spark.createDataFrame([("a", 1), ("b", 1)], schema), root, 0)
    write_changes(spark.createDataFrame([("a", 2)], schema), root, 1)
    compact_changes(spark, root, ["k"])
    write_changes(spark.createDataFrame([("b", 5), ("c", 1)], schema), root, 2)
    write_changes(spark.createDataFrame([("a", 3)], schema), root, 3)
    got = sorted(tuple(r) for r in read_latest(spark, root, ["k"]).collect())
    assert got == [("a", 3), ("b", 5), ("c", 1)]
    compact_changes(spark, root, ["k"])
    assert sorted(tuple(r) for r in read_latest(spark, root, ["k"]).collect()) == got


def test_purchase_is_matched_again_when_its_click_arrives_late(spark, tmp_path):
    clicks, buys, store, ck = (str(tmp_path / n) for n in ("clicks", "buys", "store", "ck"))
    os.makedirs(clicks), os.makedirs(buys)

    def run():
        _run(SJ.purchase_attribution_stream(stream_table(spark, clicks, LINE_SCHEMA), stream_table(spark, buys, LINE_SCHEMA), store, ck, NOW))
        return _sorted((r.item_id, r.click_category) for r in SJ.read_attribution(spark, store).collect())
    bought = "1,2014-04-07T12:00:00.000Z,{},5,1"
    _drop(spark, [(bought.format(7), "f"), (bought.format(7), "f"), (bought.format(8), "f")], LINE_SCHEMA, buys, "p1")
    _drop(spark, [("1,2014-04-07T09:00:00.000Z,7,0", "f"), ("1,2014-04-07T13:00:00.000Z,8,0", "f")], LINE_SCHEMA, clicks, "p1")
    assert run() == [("7", "0"), ("7", "0"), ("8", None)]
    _drop(spark, [("1,2014-04-07T12:00:00.000Z,7,S", "f"), ("1,2014-04-07T12:00:00.000Z,7,1", "f"),
                  ("1,2014-04-07T12:00:00.000Z,7,S", "f")], LINE_SCHEMA, clicks, "p2")
    assert run() == [("7", "S"), ("7", "S"), ("8", None)]
    assert len(run()) == 3  # nothing new
