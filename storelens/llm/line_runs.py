"""Removing repeated runs of lines with a suffix array over line ids.

Each document is a sequence of line ids, and each line begins a suffix.  The suffixes are ranked by
prefix doubling: knowing their order by the first ``h`` lines, the ranks at a line and ``h`` lines
on give the order by the first ``2h``.  Suffixes that share a rank are an interval of the suffix
array with a common prefix of at least ``h`` lines, that is, a run of lines that occurs several
times.  A suffix that is alone in its interval has no longer copy anywhere and is dropped, so the
array shrinks from round to round and the rounds end by themselves at the longest repeated run.

Of every interval the first place in the corpus stays, and its other places are later copies.  A run
of any length is known by two intervals that overlap, one from its first line and one up to its last.
A maximal repeated run counts from a number of characters on, and then it is the union of the shortest
runs within it that have as many.  So besides the intervals themselves only those are looked up, which
differ from single lines where lines are short.  A line that everybody uses is one interval with very many
places: it is counted before it is shuffled, and where its places get their rank the join can split
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from storelens.operators.materialize import StepTables
from storelens.sources.tables import read_table

LEAST_CHARS = 10  # a shorter run is as likely chance as copy


def _document(id_col: str, text_col: str):
    """A document's place in the corpus order; rows with the same id and text are one document."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text"))


@F.pandas_udf(ArrayType(StructType([StructField("line", IntegerType()), StructField("lines", IntegerType())])))
def _shortest_runs(lengths, least):
    """From and up to each line, the shortest run of several lines with enough characters."""
    import numpy as np
    import pandas as pd

    def runs(chars, enough):
        total = np.append(0, np.cumsum(chars, dtype=np.int64))
        line = np.arange(len(chars))
        after = np.searchsorted(total, total[:-1] + enough)  # the run from a line ends before this one
        before = np.searchsorted(total, total[1:] - enough, "right") - 1
        found = {(int(a), int(b - a)) for a, b in zip(line, after) if b <= len(chars)} | {(int(a), int(b + 1 - a)) for a, b in zip(before, line) if a >= 0}
        return [{"line": a, "lines": n} for a, n in found if n > 1]

    return pd.Series([runs(c, e) for c, e in zip(lengths, least)])


def _between(windows: DataFrame, ranked: DataFrame, h: int) -> DataFrame:
    """``doc, line, lines``: the later copies among runs of more than ``h`` and less than ``2 h`` lines."""
    ranks = ranked.select("doc", "line", "rank")
    runs = windows.where((F.col("lines") > h) & (F.col("lines") < 2 * h)).join(ranks, ["doc", "line"]).distinct()
    ends = ranks.select("doc", (F.col("line") + h).alias("end"), F.col("rank").alias("last"))
    runs = runs.withColumn("end", F.col("line") + F.col("lines")).join(ends, ["doc", "end"]).distinct()
    first = runs.groupBy("lines", "rank", "last").agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return runs.join(first, ["lines", "rank", "last"]).where(F.struct("doc", "line") != F.col("first")).select("doc", "line", "lines")


def later_copies(docs: DataFrame, least_chars: int = LEAST_CHARS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, lines``: for each document the sorted numbers of its lines that are later copies."""
    steps = StepTables(docs.sparkSession, "lines")
    lines = (docs.where(F.col(text_col).isNotNull())
             .select(_document(id_col, text_col).alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("line", "content"))
             .select("doc", "line", F.xxhash64("content").alias("rank"), F.xxhash64(F.lit(1), "content").alias("next"),  # a 128-bit line id
                     F.length("content").alias("chars"), (F.length("content") < least_chars).alias("short")))
    suffixes = steps.save("suffixes", lines)
    lengths = F.transform(F.split(text_col, "\n"), F.length)
    windows = (docs.where(F.exists(lengths, lambda n: n < least_chars))
               .select(_document(id_col, text_col).alias("doc"), F.inline(_shortest_runs(lengths, F.lit(least_chars)))))
    windows = steps.save("windows", windows.distinct())
    copies, h, place = None, 1, F.struct("doc", "line")
    while True:
        intervals = (suffixes.groupBy("rank", "next").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
                     .orderBy("rank", "next")  # increasing numbers of sorted rows are ranks that keep their order
                     .select("rank", "next", "first", F.monotonically_increasing_id().alias("new_rank")))
        intervals = steps.save("intervals", intervals)
        if intervals.isEmpty():
            steps.drop("suffixes", "intervals", "windows", "ranked")
            break
        ranked = (suffixes.join(intervals, ["rank", "next"])
                  .select("doc", "line", F.col("new_rank").alias("rank"), "chars", "short", (place != F.col("first")).alias("later")))
        ranked = steps.save("ranked", ranked)
        # a longer run says nothing new where each of its lines is a deleted copy by itself
        found = ranked.where(F.col("later") & (F.col("chars") >= least_chars) & (F.col("short") | F.lit(h == 1)))
        found = steps.save(f"copies-{h}", found.select("doc", "line", F.lit(h).alias("lines")).union(_between(windows, ranked, h)))
        copies = found if copies is None else copies.union(found)
        ahead = Window.partitionBy("doc").orderBy("line").rangeBetween(h, h)
        suffixes = steps.save("suffixes", ranked.select(
            "doc", "line", "rank", F.first("rank").over(ahead).alias("next"), (F.col("chars") + F.first("chars").over(ahead)).alias("chars"),
            (F.col("short") | F.first("short").over(ahead)).alias("short")).where("next is not null"))
        h *= 2
    if copies is None:
        copies = suffixes.select("doc", "line", F.lit(1).alias("lines")).limit(0)
    numbers = copies.select("doc", F.explode(F.sequence("line", F.col("line") + F.col("lines") - 1)).alias("line"))
    return numbers.groupBy("doc").agg(F.sort_array(F.collect_set("line")).alias("lines"))


@F.pandas_udf(StringType())
def _without(texts, lines):
    import pandas as pd

    def cut(text, numbers):
        gone = set(numbers.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([None if t is None else cut(t, n) for t, n in zip(texts, lines)])


def drop_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with repeated line runs cut from the text, and ``n_removed``.

    The corpus order is by id.  A repeated run, however many lines it has, counts from ``least_chars``
    characters on, so a single short line stays unless it is part of such a run.  A text that consists of later copies
    becomes empty.  Null texts stay null and empty ones empty; rows that repeat the same id and text
    are one document and keep the same lines.  A column named ``n_removed`` is replaced.
    """
    copies = later_copies(docs, least_chars, id_col, text_col)
    copies = StepTables(docs.sparkSession, "lines").save("copies", copies)
    found = (docs.drop("n_removed").withColumn("_doc", _document(id_col, text_col))
             .join(copies.withColumnsRenamed({"doc": "_doc", "lines": "_lines"}).hint("shuffle_hash"), "_doc", "left"))
    cut = _without(F.when(F.col("_lines").isNotNull(), F.col(text_col)), F.col("_lines"))
    return (found.withColumn("_cut", cut).withColumn(text_col, F.coalesce("_cut", text_col))
            .withColumn("n_removed", F.size(F.coalesce("_lines", F.array().cast("array<int>")))).drop("_doc", "_lines", "_cut"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the line runs that an earlier document or place has too."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
