"""File-writing jobs: outputs on disk, ordering, headers, laws between outputs.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from storelens.jobs import clickstream as JC
from storelens.jobs import reviews as JR
from storelens.jobs import sessions as JS
from storelens.jobs import tweets as JT
from storelens.plans import clickstream as CS
from storelens.plans import upserts as U


def _lines(path):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_run_click_counts_from_text_files(spark, tmp_path):
    logs = tmp_path / "clicks" / "dt=2014-04-01"
    logs.mkdir(parents=True)
    (logs / "a.dat").write_bytes(b"1,2014-04-01T10:00:00.000Z,9,0\r\n1,2014-04-01T10:00:00.000Z,9,0\r\n"
                                 b"2,2014-04-01T11:00:00.000Z,10,0\r\nshort,line\r\n")
    (logs / "b.dat").write_text("3,2014-04-01T12:00:00.000Z,,S\n4,2014-04-01T12:00:00.000Z, 10 ,0\n")
    out = str(tmp_path / "counts")
    JC.run_click_counts(spark, str(tmp_path / "clicks"), out)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    assert _lines(out) == ["\t1", " 10 \t1", "10\t1", "9\t2"]
    with pytest.raises(Exception):
        JC.run_click_counts(spark, str(tmp_path / "clicks"), out)


def test_success_rate_chain_reports_rejected_lines(spark, tmp_path):
    clicks = spark.createDataFrame([("1,t,9",), ("1,t,9",), ("1,t, 9",), ("1,t,",), ("1,t,10",)], "line string")
    buys = spark.createDataFrame([("1,t,9,1,1",), ("1,t,10,1,1",), ("1,t,10,1,1",)], "line string")
    top = JC.run_success_rate_chain(spark, clicks, buys, str(tmp_path / "chain"))
    assert sorted(tuple(r) for r in top.collect()) == [("10", 2.0), ("9", 1 / 3)]
    rejected = spark.read.parquet(str(tmp_path / "chain" / "rejected")).collect()
    assert [(r["source"], r["line"]) for r in rejected] == [("clicks", "\t1")]


def test_top_words_by_rating_files(spark, tmp_path):
    rows = [(5.0, "great great value"), (1.0, "broken junk broken"), (3.0, None), (4.5, "ignored words")]
    df = spark.createDataFrame(rows, "overall double, review_text string")
    out = str(tmp_path / "words")
    JR.run_top_words_by_rating(spark, df, out)
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "rating=*"))) == ["rating=1", "rating=5"]
    assert _lines(os.path.join(out, "rating=5")) == ["great\t2", "value\t1"]
    assert _lines(os.path.join(out, "rating=1")) == ["broken\t2", "junk\t1"]


def test_top_rated_report_appends_with_headers(spark, tmp_path):
    reviews = spark.createDataFrame([("A", 5.0)] * 3 + [("B", 4.0)] * 3, "asin string, overall double")
    products = spark.createDataFrame([("A", "Atlas", [["Books", "Maps"]]), ("B", "Ball, \"big\"", [["Toys"]])],
                                     "asin string, title string, categories array<array<string>>")
    report = str(tmp_path / "report")
    for _ in range(2):
        JR.run_top_rated_per_category(spark, reviews, products, report, min_reviews=3)
    files = sorted(glob.glob(os.path.join(report, "part-*")))
    assert len(files) == 2
    text = open(files[0], encoding="utf-8").read().splitlines()
    assert text[0] == "categories\tItem title\tnumber of reviews\taverage user rating"
    assert text[1] == '"[""Books"",""Maps""]"\tAtlas\t3\t5.0'


def test_upserts_file_by_file_with_rerun_and_stop(spark, tmp_path, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "click_lines.parquet")).select("line", "file")
    files = sorted(r[0] for r in lines.select("file").distinct().collect())[:12]
    part = lines.where(F.col("file").isin(files))
    root = str(tmp_path / "totals")
    for i, f in enumerate(files):
        U.merge_click_files(spark, part.where(F.col("file") == f), root)
        if i == 5:
            # a run stopped after writing its totals but before its ledger entry
            v = U.current_version(spark, root) + 1
            U.read_totals(spark, root).write.parquet(os.path.join(root, "totals", f"version={v}"))
    v = U.current_version(spark, root)
    U.merge_click_files(spark, part.where(F.col("file") == files[0]), root)  # rerun: no change
    assert U.current_version(spark, root) == v == len(files)
    got = sorted(tuple(r) for r in U.read_totals(spark, root).collect())
    assert got == sorted(tuple(r) for r in CS.click_counts(part).collect())


def test_each_file_of_one_merge_is_a_version(spark, tmp_path):
    # made-up lines; two of the files come with the first merge, both and a third one with the second
    lines = spark.createDataFrame([("1,t,7", "b"), ("1,t,7", "a"), ("1,t,8", "a"), ("no item", "a"), ("2,t,7\r", "c"), ("2,t,9", "c")], "line string, file string")
    root = str(tmp_path / "totals")
    assert U.merge_click_files(spark, lines.where("file < 'c'"), root) == 2 and U.merge_click_files(spark, lines, root) == 3
    assert U.merge_click_files(spark, lines, root) == 3
    got = [{r.item_id: r.clicks for r in U.read_totals(spark, root, v).collect()} for v in range(4)]
    assert got == [{}, {"7": 1, "8": 1}, {"7": 2, "8": 1}, {r.item_id: r.clicks for r in CS.click_counts(lines).collect()}]


def test_parse_lines_law_and_quarantine(spark, tmp_path, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "click_lines.parquet"))
    valid_path, q_path = JS.run_parse_lines(spark, lines, str(tmp_path / "parsed"), "click")
    valid, quarantine = spark.read.parquet(valid_path), spark.read.parquet(q_path)
    assert valid.count() + quarantine.count() == lines.count()
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    assert quarantine.where(F.col("line").startswith("session_id,")).count() > 0


def test_ingest_laws(spark, tmp_path, sf001):
    reviews, quarantine = JR.run_ingest_reviews(spark, os.path.join(sf001, "reviews.parquet"), str(tmp_path / "r"))
    assert reviews.count() + quarantine.count() == spark.read.parquet(os.path.join(sf001, "reviews.parquet")).count()
    products, conflicts = JR.run_ingest_products(spark, os.path.join(sf001, "products.parquet"), str(tmp_path / "p"))
    assert products.count() == products.select("asin").distinct().count()
    all_asins = spark.read.parquet(os.path.join(sf001, "products.parquet")).select("asin").distinct().count()
    assert products.count() + conflicts.select("asin").distinct().count() == all_asins
    deduped = JR.run_dedupe_reviews(spark, spark.read.parquet(os.path.join(sf001, "reviews.parquet")), str(tmp_path / "d"))
    assert deduped.agg(F.sum("copies")).first()[0] == spark.read.parquet(os.path.join(sf001, "reviews.parquet")).count()


def test_arrivals_of_notices_merge_into_the_table_of_current_objects(spark, tmp_path):
    table = str(tmp_path / "table")
    monday, tuesday = dt.datetime(2016, 5, 2), dt.datetime(2016, 5, 3)

    def merge(arrival, rows):
        merged = JT.run_latest_objects(spark, spark.createDataFrame(rows, "key string, event_time timestamp, text string"), table, arrival)
        return {r.key: (r.text, r.deliveries, r.versions) for r in merged.collect()}
    merge("first", [("a", tuesday, "new"), ("a", tuesday, "new"), ("b", monday, "b")])
    late = [("a", monday, "old"), ("a", tuesday, "new"), ("c", monday, "c")]
    expected = {"a": ("new", 4, 2), "b": ("b", 1, 1), "c": ("c", 1, 1)}
    assert merge("second", late) == expected
    assert merge("second", late) == expected  # merged again


def test_clean_tweets_store_keeps_newest(spark, tmp_path):
    store = str(tmp_path / "store")
    old = spark.createDataFrame([("k", dt.datetime(2016, 3, 2), "Newer Text"), ("j", dt.datetime(2016, 3, 1), "a b c")],
                                "key string, event_time timestamp, text string")
    JT.run_clean_tweets(spark, old, store)
    late = spark.createDataFrame([("k", dt.datetime(2016, 3, 1), "older text")], "key string, event_time timestamp, text string")
    got = {r["key"]: r["text"] for r in JT.run_clean_tweets(spark, late, store).collect()}
    assert got == {"k": "newer text ", "j": "b c "}


def test_reading_text_objects_lists_no_single_file_in_the_plan(spark, tmp_path):
    from storelens.sources.objects import read_text_objects
    for k in range(300):
        (tmp_path / f"{k}.txt").write_bytes(b"" if k % 50 == 0 else b"text %d" % k)
    objects = read_text_objects(spark, str(tmp_path))
    assert len(objects.inputFiles()) < 100
    assert {r["key"]: r["text"] for r in objects.collect()} == {f"{k}.txt": f"text {k}" if k % 50 else "" for k in range(300)}


def test_write_text_objects_exact_names(spark, tmp_path):
    from storelens.sinks.files import write_text_objects
    from storelens.sources.objects import read_text_objects
    root = str(tmp_path / "objects")
    df = spark.createDataFrame([("a.txt", "x y "), ("sub/b c.txt", ""), ("plus+sign.txt", "z ")], "key string, text string")
    write_text_objects(df, root)
    write_text_objects(df, root)  # rewriting is harmless
    back = {r["key"]: r["text"] for r in read_text_objects(spark, root).collect()}
    assert back == {"a.txt": "x y ", "sub/b c.txt": "", "plus+sign.txt": "z "}
    assert (tmp_path / "objects" / "sub" / "b c.txt").read_text() == ""
    with pytest.raises(Exception):
        write_text_objects(spark.createDataFrame([("../escape.txt", "x")], "key string, text string"), root)


def test_review_stats_in_sql_equals_dataframe(spark, sf001):
    from storelens.plans import reviews as R
    df = spark.read.parquet(os.path.join(sf001, "reviews.parquet"))
    a = sorted(tuple(r) for r in R.review_stats(df).collect())
    b = sorted(tuple(r) for r in R.review_stats_sql(df).collect())
    assert a == b


def test_command_line_click_counts(tmp_path):
    import subprocess
    import sys
    logs = tmp_path / "clicks"
    logs.mkdir()
    (logs / "a.dat").write_text("1,2014-04-01T10:00:00.000Z,9,0\n2,2014-04-01T10:00:00.000Z,9,0\n3,x,10\nshort\n")
    out = tmp_path / "out"
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-m", "storelens", "--master", "local[2]", "click-counts", str(logs), str(out)],
                   check=True, cwd=root, timeout=300, capture_output=True)
    assert _lines(str(out)) == ["10\t1", "9\t2"]


def test_clean_object_files_keeps_every_name(spark, tmp_path):
    raw, cleaned = tmp_path / "raw", str(tmp_path / "cleaned")
    (raw / "day").mkdir(parents=True)
    (raw / "day" / "one.txt").write_text("The RED fox!\n")
    (raw / "wordless").write_text("the 12")
    (raw / "empty").write_text("")
    want = {"day/one.txt": "red fox ", "wordless": "", "empty": ""}
    assert {r["key"]: r["text"] for r in JT.run_clean_object_files(spark, str(raw), cleaned).collect()} == want
    again = JT.run_clean_object_files(spark, cleaned, str(tmp_path / "again"))
    assert {r["key"]: r["text"] for r in again.collect()} == want


def test_rates_from_count_files(spark, tmp_path):
    from storelens.jobs.clickstream import run_rates_from_counts
    clicks, buys, out = tmp_path / "clicks", tmp_path / "buys", str(tmp_path / "out")
    (clicks / "april").mkdir(parents=True)
    buys.mkdir()
    (clicks / "a.tsv").write_text("1\t3\n2\t4\r\nbroken\n", newline="")
    (clicks / "april" / "b.tsv").write_text("1\t1\n3\t0\n")
    (buys / "a.tsv").write_text("1\t2\n3\t5\n2\tmany\n")
    assert [tuple(r) for r in run_rates_from_counts(spark, str(clicks), str(buys), out).collect()] == [("1", 0.5), ("2", 0.0)]
    rejected = spark.read.parquet(out + "/rejected").collect()
    assert {(r["source"], r["line"]) for r in rejected} == {("clicks", "broken"), ("buys", "2\tmany")}
    with pytest.raises(Exception, match="(?i)exists"):
        run_rates_from_counts(spark, str(clicks), str(buys), out)
