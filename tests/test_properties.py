"""Properties over generated inputs: idempotent cleaning, split-invariant counting, partitioning-
independent results.  The texts and log lines are generated for the tests."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storelens.functions import text as X
from storelens.operators.counting import merge_counts
from storelens.plans import clickstream as CS
from storelens.plans import tweets as T

ALPHABET = st.sampled_from(list("abcXYZ '-.,!\t\n 　\u001fé12") + ["well", "the", "spark", " can "])
TEXTS = st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=8)
LINES = st.lists(st.sampled_from(["1,t,9", "1,t,9,S", "2,t,10\r", "x,y", "3,t,,0", "4,t, 9 ,1", "a,b,c,d,e", ""]),
                 min_size=1, max_size=30)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(texts=TEXTS)
def test_cleaning_is_idempotent_and_letters_only(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(X.clean_text(F.col("t")).alias("t"))
    twice = once.select(X.clean_text(F.col("t")).alias("t"))
    a, b = [r[0] for r in once.collect()], [r[0] for r in twice.collect()]
    assert a == b
    assert all(set(s) <= set("abcdefghijklmnopqrstuvwxyz ") for s in a)


@SETTINGS
@given(texts=TEXTS, cut=st.integers(min_value=0, max_value=8))
def test_merging_counts_of_a_split_equals_counting_all(spark, texts, cut):
    rows = [(str(i), t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "key string, text string")
    left, right = spark.createDataFrame(rows[:cut], df.schema), spark.createDataFrame(rows[cut:], df.schema)
    whole = sorted(tuple(r) for r in T.word_counts(df).collect())
    merged = sorted(tuple(r) for r in merge_counts(T.word_counts(left), T.word_counts(right)).collect())
    assert whole == merged


@SETTINGS
@given(lines=LINES, parts=st.integers(min_value=1, max_value=5))
def test_counts_sum_to_countable_lines_whatever_the_partitioning(spark, lines, parts):
    df = spark.createDataFrame([(x,) for x in lines], "line string").repartition(parts)
    counts = CS.click_counts(df)
    total = counts.agg(F.sum("clicks")).first()[0] or 0
    assert total == sum(1 for x in lines if x.count(",") >= 2)
    baseline = sorted(tuple(r) for r in CS.click_counts(df.coalesce(1)).collect())
    assert sorted(tuple(r) for r in counts.collect()) == baseline
