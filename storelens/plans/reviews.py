"""Review analytics: per-product statistics, category reports, word frequencies, ingestion.

Category paths come from the product catalogue: an asin belongs to every path listed in any of
its product rows, once per path (``asin_paths``).  Reviews are aggregated per asin *before* they
meet the catalogue, so the join carries one row per asin and path instead of one per review,
and a product holding a large share of all reviews costs one partial aggregate per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions import logs as L
from storelens.functions import text as X
from storelens.operators.ranking import best_per_group, top_k, top_k_per_group
from storelens.operators.skew import join_facts
from storelens.sources.collections import register_views

RATINGS = (1.0, 2.0, 3.0, 4.0, 5.0)


def _rating() -> F.Column:
    """Integer rating 1-5 when ``overall`` is exactly one of the five stars, else null."""
    return F.when(F.col("overall").isin(*RATINGS), F.col("overall").cast("int"))


def bucket_by_rating(reviews: DataFrame, ratings=RATINGS) -> DataFrame:
    """Reviews whose ``overall`` is exactly one of ``ratings``, with an integer ``rating`` column.

    One ``isin`` filter, pushed to the scan, instead of a scan per rating.
    """
    return reviews.where(F.col("overall").isin(*ratings)).withColumn("rating", F.col("overall").cast("int"))


def with_min_reviews(stats: DataFrame, n: int = 100, col: str = "review_count") -> DataFrame:
    """Products with at least ``n`` reviews (inclusive threshold after aggregation)."""
    return stats.where(F.col(col) >= n)


def explode_categories(df: DataFrame, col: str = "categories", out: str = "category") -> DataFrame:
    """One row per element of the categories array (one level deep); null or empty arrays give
    no row, a path listed twice gives two."""
    return df.select(*[c for c in df.columns if c != col], F.explode(col).alias(out))


def attach_metadata(stats: DataFrame, metadata: DataFrame) -> DataFrame:
    """Inner join of per-asin statistics with product rows; repeated product rows repeat."""
    return stats.join(metadata, "asin", "inner")


def asin_paths(products: DataFrame) -> DataFrame:
    """Distinct ``asin, category`` pairs: every category path of any of the asin's product rows."""
    return (products.select("asin", F.explode("categories").alias("category"))
            .where(F.col("category").isNotNull()).distinct())


def per_asin(reviews: DataFrame) -> DataFrame:
    """``asin, reviews, rated, rating_sum`` per reviewed asin (one row per asin)."""
    return reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("reviews"),
                                       F.count("overall").alias("rated"),
                                       F.sum("overall").alias("rating_sum"))


def review_stats(reviews: DataFrame) -> DataFrame:
    """Reviews, rated reviews and mean rating per asin."""
    return reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("review_count"),
                                       F.count("overall").alias("rated_count"),
                                       F.avg("overall").alias("avg_rating"))


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Reviews per asin at each star rating, plus the rest (null or other values)."""
    r = _rating()
    counts = [F.count(F.when(r == i, 1)).alias(f"n{i}") for i in range(1, 6)]
    return reviews.groupBy("asin").agg(*counts, F.count(F.when(r.isNull(), 1)).alias("other"))


def top_rated_per_category(reviews: DataFrame, products: DataFrame, min_reviews: int = 100) -> DataFrame:
    """Per category path, every well-reviewed product tied for the highest mean rating.

    Each matching product row yields a row (repeated product rows repeat), each listed path
    yields a row (a path listed twice yields two), and a null mean ranks below all others.
    """
    stats = with_min_reviews(reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("review_count"),
                                                         F.avg("overall").alias("avg_rating")), min_reviews)
    rows = explode_categories(attach_metadata(stats, products.select("asin", "title", "categories")))
    return best_per_group(rows, "category", "avg_rating").select("category", "title", "review_count", "avg_rating")


REVIEW_STATS_SPARK_SQL = """
SELECT asin, count(*) AS review_count, count(overall) AS rated_count, avg(overall) AS avg_rating
FROM reviews GROUP BY asin"""


def review_stats_sql(reviews: DataFrame) -> DataFrame:
    """``review_stats`` written in Spark SQL over the collection registered as view ``reviews``."""
    register_views(reviews.sparkSession, reviews=reviews)
    return reviews.sparkSession.sql(REVIEW_STATS_SPARK_SQL)


def explode_words(df: DataFrame, text: str, keep: tuple[str, ...] = (), on: str = "space") -> DataFrame:
    """One row per word occurrence (after cleaning) with the ``keep`` columns.

    Words are filtered as rows after the explode, so the stop-word test is a compiled ``InSet``
    inside whole-stage codegen rather than an interpreted lambda over arrays.
    """
    exploded = df.select(*keep, F.explode(X.normalized_tokens(text, on)).alias("word"))
    return exploded.where(X.is_word(F.col("word")))


def top_words_by_rating(reviews: DataFrame, k: int = 500) -> DataFrame:
    """The k most frequent words in reviews of each star rating, ties to the smaller word."""
    rated = bucket_by_rating(reviews).select("rating", "review_text")
    counts = explode_words(rated, "review_text", ("rating",)).groupBy("rating", "word").agg(
        F.count(F.lit(1)).alias("n"))
    return top_k_per_group(counts, "rating", [F.desc("n"), F.asc("word")], k).select("rating", "word", "n")


def top_words_overall(reviews: DataFrame, k: int = 2000) -> DataFrame:
    """The k most frequent words over all review texts, whatever their rating."""
    counts = explode_words(reviews, "review_text").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.desc("n"), F.asc("word")], k)


def top_words_by_category(reviews: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent review words of each category path."""
    per_asin_words = explode_words(reviews, "review_text", ("asin",)).groupBy("asin", "word").agg(
        F.count(F.lit(1)).alias("n"))
    per_path = (per_asin_words.join(asin_paths(products), "asin")
                .groupBy("category", "word").agg(F.sum("n").alias("n")))
    return top_k_per_group(per_path, "category", [F.desc("n"), F.asc("word")], k).select("category", "word", "n")


def category_review_volume(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Products with reviews, reviews and mean rating per category path."""
    joined = per_asin(reviews).join(asin_paths(products), "asin")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"), F.sum("reviews").alias("reviews"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"))


def yearly_category_ratings(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews and mean rating per category path and UTC year of the review."""
    yearly = (reviews.groupBy("asin", F.year(L.epoch_seconds_date("unix_review_time")).alias("year"))
              .agg(F.count(F.lit(1)).alias("reviews"), F.count("overall").alias("rated"),
                   F.sum("overall").alias("rating_sum")))
    joined = yearly.join(asin_paths(products), "asin")
    return joined.groupBy("category", "year").agg(
        F.sum("reviews").alias("reviews"), F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating")
    ).select("category", F.col("year").cast("int").alias("year"), "reviews", "avg_rating")


def approx_distinct_reviewers_per_category(reviews: DataFrame, products: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct reviewers per category path.

    One HyperLogLog sketch per asin is built where the reviews are, then the sketches (not the
    reviewer ids) are joined to the paths and merged, so the estimate never needs the reviews of
    a whole path in one place.
    """
    sketches = reviews.groupBy("asin").agg(F.hll_sketch_agg("reviewer_id", lg_k).alias("sk"))
    merged = sketches.join(asin_paths(products), "asin").groupBy("category").agg(
        F.hll_union_agg("sk").alias("sk"))
    return merged.select("category", F.hll_sketch_estimate("sk").cast("double").alias("est_reviewers"))


def brand_rating_summary(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviewed products, reviews and mean rating per brand."""
    brands = products.select("asin", "brand").where(F.col("brand").isNotNull()).distinct()
    joined = per_asin(reviews).join(brands, "asin")
    return joined.groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"), F.sum("reviews").alias("reviews"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"))


def orphan_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviewed asins that have no product record, with their review counts."""
    return (reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("reviews"))
            .join(products.select("asin"), "asin", "left_anti"))


def monthly_review_volume(reviews: DataFrame) -> DataFrame:
    """Reviews, reviewers, products and mean rating per UTC month of the review time."""
    month = F.date_format(L.epoch_seconds_date("unix_review_time"), "yyyy-MM")
    return reviews.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("reviewer_id").alias("reviewers"),
        F.count_distinct("asin").alias("products"), F.avg("overall").alias("avg_rating"))


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct products, mean rating given and first / last review date."""
    day = L.epoch_seconds_date("unix_review_time")
    per_product = reviews.groupBy("reviewer_id", "asin").agg(
        F.count(F.lit(1)).alias("n"), F.count("overall").alias("rated"), F.sum("overall").alias("s"),
        F.min(day).alias("first"), F.max(day).alias("last"))
    return per_product.groupBy("reviewer_id").agg(
        F.sum("n").alias("reviews"), F.count(F.lit(1)).alias("products"),
        F.try_divide(F.sum("s"), F.sum("rated")).alias("avg_rating"),
        F.min("first").alias("first_review"), F.max("last").alias("last_review"))


def reviewer_rating_bias(reviews: DataFrame) -> DataFrame:
    """How far each reviewer's ratings sit above or below the reviewed products' means.

    The sum of a reviewer's deviations is the sum of their ratings minus, per product, their
    number of ratings times the product mean.  So ratings are first aggregated per (reviewer,
    product), and only those aggregates meet the per-product means: a product with a large
    share of all reviews contributes one row per reviewer to the join, not one per review.
    """
    rated = reviews.where(F.col("overall").isNotNull())
    pairs = rated.groupBy("reviewer_id", "asin").agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("s"))
    means = pairs.groupBy("asin").agg((F.sum("s") / F.sum("n")).alias("product_mean"))
    joined = join_facts(pairs, means, "asin", "reviewer_id")
    return joined.groupBy("reviewer_id").agg(
        F.sum("n").alias("rated"),
        ((F.sum("s") - F.sum(F.col("n") * F.col("product_mean"))) / F.sum("n")).alias("mean_deviation"))


def most_helpful_reviews(reviews: DataFrame, k: int = 3, min_votes: int = 5) -> DataFrame:
    """Per product, the k reviews with the best helpful-vote ratio among well-voted reviews."""
    helpful, total = F.get(F.col("helpful"), 0), F.get(F.col("helpful"), 1)
    voted = (reviews.select("asin", "oid", helpful.alias("helpful_votes"), total.alias("total_votes"))
             .where((F.col("total_votes") >= min_votes) & (F.col("helpful_votes") <= F.col("total_votes")))
             .withColumn("helpful_ratio", F.col("helpful_votes").cast("double") / F.col("total_votes")))
    ranked = top_k_per_group(voted, "asin", [F.desc("helpful_ratio"), F.desc("helpful_votes"), F.asc("oid")], k)
    return ranked.select("asin", F.col("rank").cast("int").alias("rank"), "oid", "helpful_votes",
                         "total_votes", "helpful_ratio")


def review_length_by_rating(reviews: DataFrame) -> DataFrame:
    """Review counts and token-length statistics per star rating."""
    tokens = F.size(F.filter(X.split_tokens("review_text", "whitespace"), lambda t: t != ""))
    rated = reviews.select(_rating().alias("rating"),
                           F.when(F.col("review_text").isNotNull(), tokens).alias("tokens"))
    return (rated.where(F.col("rating").isNotNull()).groupBy("rating").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("tokens").alias("with_text"),
        F.avg("tokens").alias("mean_tokens"), F.max("tokens").cast("bigint").alias("max_tokens")))


COPY_COLUMNS = ("reviewer_id", "asin", "overall", "review_text", "summary", "unix_review_time")


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One row per group of imported copies (equal on all content columns, nulls equal)."""
    return reviews.groupBy(*COPY_COLUMNS).agg(F.min("oid").alias("oid"), F.count(F.lit(1)).alias("copies")).select(
        "oid", "reviewer_id", "asin", "overall", "unix_review_time", "copies")


REVIEW_TABLE_SCHEMA = T.StructType([
    T.StructField("oid", T.StringType(), False),
    T.StructField("reviewer_id", T.StringType(), False),
    T.StructField("asin", T.StringType(), False),
    T.StructField("rating", T.IntegerType(), False),
    T.StructField("review_text", T.StringType(), True),
    T.StructField("summary", T.StringType(), True),
    T.StructField("review_date", T.DateType(), False),
    T.StructField("helpful_votes", T.LongType(), False),
    T.StructField("total_votes", T.LongType(), False),
])


def ingest_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed review table, quarantine ``oid, reason`` with the raw row) for a review collection."""
    helpful, total = F.get(F.col("helpful"), 0), F.get(F.col("helpful"), 1)
    reason = (F.when(F.col("overall").isNull(), F.lit("missing rating"))
              .when(~F.col("overall").isin(*RATINGS), F.lit("rating is not a whole star 1-5"))
              .when(F.col("helpful").isNull() | (F.size("helpful") != 2), F.lit("helpful is not two numbers"))
              .when(helpful.isNull() | total.isNull(), F.lit("helpful is not two numbers"))
              .when((helpful < 0) | (total < 0), F.lit("negative helpful votes"))
              .when(helpful > total, F.lit("more helpful votes than votes")))
    tagged = reviews.withColumn("_reason", reason)
    valid = tagged.where(F.col("_reason").isNull()).select(
        "oid", "reviewer_id", "asin", F.col("overall").cast("int").alias("rating"), "review_text", "summary",
        L.epoch_seconds_date("unix_review_time").alias("review_date"),
        helpful.alias("helpful_votes"), total.alias("total_votes"))
    quarantine = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, quarantine


WELL_REVIEWED_PRODUCTS_SQL = """
SELECT p.asin, p.title, p.categories, s.review_count, s.avg_rating
FROM products p
JOIN (SELECT asin, count(*) AS review_count, avg(overall) AS avg_rating
      FROM reviews GROUP BY asin HAVING count(*) >= 100) s ON p.asin = s.asin"""


def ask_collections(reviews: DataFrame, products: DataFrame, question: str = WELL_REVIEWED_PRODUCTS_SQL) -> DataFrame:
    """The answer to a SQL question over the collections, which it calls ``reviews`` and ``products``."""
    register_views(reviews.sparkSession, reviews=reviews, products=products)
    return reviews.sparkSession.sql(question)


def reviewer_category_affinity(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """The category paths that each reviewer reviews most, ties included, and their mean rating there."""
    per_product = reviews.groupBy("reviewer_id", "asin").agg(
        F.count(F.lit(1)).alias("n"), F.count("overall").alias("rated"), F.sum("overall").alias("s"))
    per_path = per_product.join(asin_paths(products), "asin").groupBy("reviewer_id", "category").agg(
        F.sum("n").alias("reviews"), F.try_divide(F.sum("s"), F.sum("rated")).alias("avg_rating"))
    return best_per_group(per_path, "reviewer_id", "reviews")


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """Per month of first review and later month: the share of those reviewers who wrote in it."""
    day = L.epoch_seconds_date("unix_review_time")
    months = reviews.select("reviewer_id", (F.year(day) * 12 + F.month(day) - 1).alias("month")).distinct()
    joined = F.min("month").over(Window.partitionBy("reviewer_id"))
    active = (months.withColumn("first", joined).groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active")))
    # every member is active in the cohort's own month
    members = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("first"))
    return active.withColumn("reviewers", members).select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
        "months_since", "reviewers", "active", (F.col("active") / F.col("reviewers")).alias("retention"))


def product_keywords(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k words of each product's reviews that are frequent there and rare among other products.

    A word scores its occurrences times the logarithm of how few products have it; scores are
    compared at six decimals, ties go to the smaller word.
    """
    counts = explode_words(reviews, "review_text", ("asin",)).groupBy("asin", "word").agg(F.count(F.lit(1)).alias("n"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("having"))
    total = counts.select(F.count_distinct("asin")).scalar()
    scored = counts.join(spread, "word").withColumn("score", F.col("n") * F.ln((total + 1) / (F.col("having") + 1)))
    top = top_k_per_group(scored, "asin", [F.desc(F.round("score", 6)), F.asc("word")], k)
    return top.select("asin", "rank", "word", "n", "score")


# ---------------------------------------------------------------------------------------------
# DuckDB SQL versions.
_PATHS = "ap AS (SELECT DISTINCT asin, c AS category FROM (SELECT asin, unnest(categories) AS c FROM products) WHERE c IS NOT NULL)"
_RATING = "CASE WHEN overall IN (1.0, 2.0, 3.0, 4.0, 5.0) THEN CAST(overall AS INTEGER) END"

REVIEW_STATS_SQL = """
SELECT asin, count(*) AS review_count, count(overall) AS rated_count, avg(overall) AS avg_rating
FROM reviews GROUP BY asin"""

RATING_HISTOGRAM_SQL = f"""
SELECT asin, {', '.join(f"count(*) FILTER (WHERE overall = {i}.0) AS n{i}" for i in range(1, 6))},
       count(*) FILTER (WHERE overall IS NULL OR overall NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)) AS other
FROM reviews GROUP BY asin"""

TOP_RATED_PER_CATEGORY_SQL = """
WITH s AS (SELECT asin, count(*) AS review_count, avg(overall) AS avg_rating FROM reviews
           GROUP BY asin HAVING count(*) >= 100),
r AS (SELECT unnest(p.categories) AS category, p.title, s.review_count, s.avg_rating
      FROM s JOIN products p USING (asin)),
k AS (SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY avg_rating DESC NULLS LAST) AS rk FROM r)
SELECT category, title, review_count, avg_rating FROM k WHERE rk = 1"""

_REVIEW_WORDS = f"""w AS (SELECT {_RATING} AS rating, asin, unnest({X.duckdb_words('review_text', 'space')}) AS word
      FROM reviews)"""

TOP_WORDS_BY_RATING_SQL = f"""
WITH {_REVIEW_WORDS},
c AS (SELECT rating, word, count(*) AS n FROM w WHERE rating IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY rating ORDER BY n DESC, word) AS rk FROM c)
SELECT rating, word, n FROM r WHERE rk <= 500"""

TOP_WORDS_OVERALL_SQL = f"""
WITH {_REVIEW_WORDS}
SELECT word, count(*) AS n FROM w GROUP BY 1 ORDER BY n DESC, word LIMIT 2000"""

TOP_WORDS_BY_CATEGORY_SQL = f"""
WITH {_REVIEW_WORDS}, {_PATHS},
c AS (SELECT ap.category, w.word, count(*) AS n FROM w JOIN ap USING (asin) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY n DESC, word) AS rk FROM c)
SELECT category, word, n FROM r WHERE rk <= 20"""

CATEGORY_REVIEW_VOLUME_SQL = f"""
WITH {_PATHS}
SELECT ap.category, count(DISTINCT r.asin) AS products, count(*) AS reviews, avg(r.overall) AS avg_rating
FROM reviews r JOIN ap USING (asin) GROUP BY 1"""

YEARLY_CATEGORY_RATINGS_SQL = f"""
WITH {_PATHS}
SELECT ap.category, CAST(year(to_timestamp(r.unix_review_time)) AS INTEGER) AS year,
       count(*) AS reviews, avg(r.overall) AS avg_rating
FROM reviews r JOIN ap USING (asin) GROUP BY 1, 2"""

REVIEWER_CATEGORY_AFFINITY_SQL = f"""
WITH {_PATHS},
c AS (SELECT r.reviewer_id, ap.category, count(*) AS reviews, avg(r.overall) AS avg_rating
      FROM reviews r JOIN ap USING (asin) GROUP BY 1, 2)
SELECT * FROM c QUALIFY reviews = max(reviews) OVER (PARTITION BY reviewer_id)"""

REVIEWER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT reviewer_id, date_trunc('month', to_timestamp(unix_review_time) AT TIME ZONE 'UTC') AS month FROM reviews),
f AS (SELECT reviewer_id, min(month) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, count(*) AS reviewers FROM f GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       any_value(reviewers) AS reviewers, count(*) AS active, count(*)::DOUBLE / any_value(reviewers) AS retention
FROM m JOIN f USING (reviewer_id) JOIN s USING (cohort) GROUP BY ALL"""

PRODUCT_KEYWORDS_SQL = f"""
WITH {_REVIEW_WORDS},
c AS (SELECT asin, word, count(*) AS n FROM w GROUP BY 1, 2),
d AS (SELECT word, count(*) AS having_word FROM c GROUP BY 1),
s AS (SELECT asin, word, n, n * ln(((SELECT count(DISTINCT asin) FROM c) + 1) / (having_word + 1)) AS score
      FROM c JOIN d USING (word)),
r AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY round(score, 6) DESC, word) AS rank FROM s)
SELECT asin, CAST(rank AS INTEGER) AS rank, word, n, score FROM r WHERE rank <= 10"""

BRAND_RATING_SUMMARY_SQL = """
WITH b AS (SELECT DISTINCT asin, brand FROM products WHERE brand IS NOT NULL)
SELECT b.brand, count(DISTINCT r.asin) AS products, count(*) AS reviews, avg(r.overall) AS avg_rating
FROM reviews r JOIN b USING (asin) GROUP BY 1"""

ORPHAN_REVIEWS_SQL = """
SELECT asin, count(*) AS reviews FROM reviews WHERE asin NOT IN (SELECT asin FROM products) GROUP BY 1"""

MONTHLY_REVIEW_VOLUME_SQL = """
SELECT strftime(to_timestamp(unix_review_time), '%Y-%m') AS month, count(*) AS reviews,
       count(DISTINCT reviewer_id) AS reviewers, count(DISTINCT asin) AS products, avg(overall) AS avg_rating
FROM reviews GROUP BY 1"""

REVIEWER_ACTIVITY_SQL = """
SELECT reviewer_id, count(*) AS reviews, count(DISTINCT asin) AS products, avg(overall) AS avg_rating,
       CAST(min(to_timestamp(unix_review_time)) AS DATE) AS first_review,
       CAST(max(to_timestamp(unix_review_time)) AS DATE) AS last_review
FROM reviews GROUP BY 1"""

REVIEWER_RATING_BIAS_SQL = """
WITH r AS (SELECT * FROM reviews WHERE overall IS NOT NULL),
m AS (SELECT asin, avg(overall) AS mean FROM r GROUP BY 1)
SELECT reviewer_id, count(*) AS rated, avg(overall - mean) AS mean_deviation FROM r JOIN m USING (asin) GROUP BY 1"""

MOST_HELPFUL_REVIEWS_SQL = """
WITH v AS (SELECT asin, oid, helpful[1] AS helpful_votes, helpful[2] AS total_votes,
                  helpful[1]::DOUBLE / helpful[2] AS helpful_ratio
           FROM reviews WHERE helpful[2] >= 5 AND helpful[1] <= helpful[2]),
r AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY helpful_ratio DESC, helpful_votes DESC, oid) AS rank FROM v)
SELECT asin, CAST(rank AS INTEGER) AS rank, oid, helpful_votes, total_votes, helpful_ratio FROM r WHERE rank <= 3"""

REVIEW_LENGTH_BY_RATING_SQL = f"""
WITH t AS (SELECT {_RATING} AS rating, review_text,
                  len(list_filter(regexp_split_to_array(review_text, '[{X.DUCKDB_WHITESPACE_CHARS}]+'), lambda x: x <> '')) AS tokens
           FROM reviews)
SELECT rating, count(*) AS reviews, count(review_text) AS with_text, avg(tokens) AS mean_tokens,
       CAST(max(tokens) AS BIGINT) AS max_tokens
FROM t WHERE rating IS NOT NULL GROUP BY 1"""

DEDUPE_REVIEWS_SQL = """
SELECT min(oid) AS oid, reviewer_id, asin, overall, unix_review_time, count(*) AS copies
FROM reviews GROUP BY reviewer_id, asin, overall, review_text, summary, unix_review_time"""

INGEST_REVIEWS_SQL = """
SELECT oid, reviewer_id, asin, CAST(overall AS INTEGER) AS rating, review_text, summary,
       CAST(to_timestamp(unix_review_time) AS DATE) AS review_date,
       helpful[1] AS helpful_votes, helpful[2] AS total_votes
FROM reviews
WHERE overall IN (1.0, 2.0, 3.0, 4.0, 5.0) AND len(helpful) = 2 AND helpful[1] >= 0 AND helpful[2] >= 0
  AND helpful[1] <= helpful[2]"""


def near_duplicate_reviews(reviews: DataFrame, threshold: float = 0.7, min_words: int = 5) -> DataFrame:
    """Pairs of reviews (``oid_a < oid_b``) whose distinct-word sets have Jaccard >= threshold.

    Words are split on single spaces and cleaned as for the word counts; only reviews with at
    least ``min_words`` distinct words take part.  Exact copies are pairs with similarity 1.
    """
    from storelens.operators.similarity import similar_pairs
    docs = (reviews.select("oid", F.array_distinct(X.clean_words("review_text", "space")).alias("words"))
            .where(F.size("words") >= min_words))
    pairs = similar_pairs(docs, "oid", "words", threshold)
    return pairs.select(F.col("id_a").alias("oid_a"), F.col("id_b").alias("oid_b"), "similarity")
