"""Tokenizer and stop-word definitions."""

from __future__ import annotations

import sys

from pyspark.sql import functions as F

from storelens.functions import text as X


def test_stop_words_match_spark_list_without_apostrophes(spark):
    from pyspark.ml.feature import StopWordsRemover
    derived = {w.replace("'", "") for w in StopWordsRemover.loadDefaultStopWords("english")}
    derived -= {"can", "don", "just", "now", "s", "t", "will"}
    assert set(X.STOP_WORDS) == derived and len(X.STOP_WORDS) == 172


def test_whitespace_class_is_pythons(spark):
    python_ws = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())
    text = "a" + "a".join(python_ws) + "a"
    df = spark.createDataFrame([(text,)], "t string")
    parts = df.select(X.split_tokens("t", "whitespace").alias("p")).first()["p"]
    assert parts == text.split() and len(python_ws) == 29


def test_space_tokenizer_keeps_newlines_inside_words(spark):
    df = spark.createDataFrame([("works\nwell  top-notch café",)], "t string")
    assert df.select(X.clean_words("t", "space")).first()[0] == ["workswell", "topnotch", "caf"]


def test_null_text_gives_no_words(spark):
    df = spark.createDataFrame([(None,)], "t string")
    row = df.select(X.clean_words("t").alias("w"), X.clean_text(F.col("t")).alias("c")).first()
    assert row["w"] == [] and row["c"] == ""


def test_texts_are_cleaned_once(spark):
    df = spark.createDataFrame([("The Works, again: works!",), ("",), ("the 12",), (None,)], "t string")
    cleaned = df.select(X.clean_text(F.col("t")).alias("c"))
    assert [r[0] for r in cleaned.collect()] == ["works works ", "", "", ""]
    assert cleaned._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1


def test_joined_words_end_with_a_space_each(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), (None,)], "w array<string>")
    assert [r[0] for r in df.select(X.join_words("w")).collect()] == ["a b ", "", ""]
