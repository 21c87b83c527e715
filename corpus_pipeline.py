"""Prepares a table of documents for training a language model.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the stage before it
kept.  Its result is written as Parquet before the next stage reads it, so a lost executor never
costs more than the stage at work.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.decontaminate import drop_passages
from storelens.llm.languages import UNDETERMINED, fit_languages, has_letter, identify_languages, is_held_out
from storelens.llm.line_runs import drop_repeated_lines
from storelens.llm.pieces import default_tokenizer, encode_pieces, read_small_file
from storelens.llm.simhash import near_duplicates
from storelens.operators.materialize import StepTables
from storelens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a language, that is, without a letter, and names missing languages."""
    model = fit_languages(docs.where(~is_held_out(F.col("doc_id"))))
    if not model.families:  # nothing to learn from
        return docs.where(has_letter(F.col("text")))
    told = identify_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED)
    return told.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts line runs that an earlier document has; a document that was nothing else goes."""
    cut = drop_repeated_lines(docs).where((F.col("n_removed") == 0) | has_letter(F.col("text")))
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies, once if its row is repeated.

    Documents without an id cannot be told apart and stay.
    """
    first = near_duplicates(docs.where("doc_id is not null")).where("doc_id = component_id").select("doc_id").distinct()
    once = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.lit(1)))
    kept = docs.join(first, "doc_id", "left_semi").withColumn("_row", once).where("_row = 1")
    return kept.select(docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return drop_passages(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' pieces, each checked to decode to its text."""
    return encode_pieces(docs, read_small_file(default_tokenizer("piece_bpe_32k.model")))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder and returns the encoded rest."""
    steps = StepTables(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        docs = steps.save(name, stage(spark, docs, data_dir))
        if number:
            steps.drop(STAGES[number - 1][0])
    return docs
