"""Keyword search over review texts: a word index kept as a table, and answers ranked by BM25.

The index lists, for every word, the reviews that hold it.  It is written in order of the words, so a
question reads only the row groups of its own words, and a word that nearly every review holds is
spread over several files.  Each review with words is also listed once under the empty word: these rows
give the number and mean length of reviews without a look at the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions import text as X
from storelens.plans.reviews import explode_words

QUESTIONS = ("battery charger broke", "stale coffee taste", "Gift for my kid")


def write_review_index(reviews: DataFrame, path: str) -> None:
    """Write ``word, oid, asin, length, n``: how often each word occurs in each review of ``length`` words."""
    words = reviews.select("oid", "asin", X.clean_words("review_text").alias("words")).where(F.size("words") > 0)
    listed = words.select("oid", "asin", F.size("words").alias("length"), F.explode(F.concat("words", F.array(F.lit("")))).alias("word"))
    postings = listed.groupBy("word", "oid", "asin", "length").agg(F.count(F.lit(1)).alias("n"))
    postings.repartitionByRange("word", "oid").sortWithinPartitions("word", "oid").write.parquet(path)


def search_reviews(spark: SparkSession, path: str, questions=QUESTIONS, k: int = 10) -> DataFrame:
    """``query, rank, oid, asin, score``: the ``k`` best reviews for each question, from the index in ``path``.

    Scores are compared to six decimals, ties go to the smaller oid.  A question without words, or whose
    words no review holds, has no rows.
    """
    index = spark.read.parquet(path)
    asked = explode_words(spark.createDataFrame([(q,) for q in dict.fromkeys(questions)], "query string"), "query", ("query",)).distinct()
    words = sorted({row.word for row in asked.collect()})
    total = index.where("word = ''").agg(F.count(F.lit(1)).alias("reviews"), F.avg("length").alias("length")).first()
    hits = index.where(F.col("word").isin(words))
    holders = hits.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (total.reviews - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    # one row for each word of a question
    weights = asked.join(holders, "word").select("query", "word", rarity.alias("rarity"))
    gain = F.col("rarity") * 2.2 * F.col("n") / (F.col("n") + 0.3 + 0.9 * F.col("length") / F.lit(total.length))
    scored = hits.join(F.broadcast(weights), "word").groupBy("query", "oid", "asin").agg(F.sum(gain).alias("score"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.round("score", 6).desc(), "oid"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "oid", "asin", "score")


_QUESTION_ROWS = ", ".join(f"('{q}')" for q in QUESTIONS)

REVIEW_SEARCH_SQL = f"""
WITH r AS (SELECT oid, asin, {X.duckdb_words('review_text', 'space')} AS words FROM reviews),
t AS (SELECT count(*) AS reviews, avg(len(words)) AS length FROM r WHERE len(words) > 0),
q AS (SELECT DISTINCT query, unnest({X.duckdb_words('query', 'space')}) AS word FROM (VALUES {_QUESTION_ROWS}) v(query)),
p AS (SELECT oid, asin, length, word, count(*) AS n
      FROM (SELECT oid, asin, len(words) AS length, unnest(words) AS word FROM r) GROUP BY ALL),
d AS (SELECT word, count(*) AS holders FROM p GROUP BY 1),
s AS (SELECT q.query, p.oid, p.asin, sum(ln(1 + (t.reviews - d.holders + 0.5) / (d.holders + 0.5))
             * 2.2 * p.n / (p.n + 0.3 + 0.9 * p.length / t.length)) AS score
      FROM q JOIN p USING (word) JOIN d USING (word), t GROUP BY 1, 2, 3),
k AS (SELECT query, (row_number() OVER (PARTITION BY query ORDER BY round(score, 6) DESC, oid))::INT AS rank, oid, asin, score FROM s)
SELECT * FROM k WHERE rank <= 10"""
