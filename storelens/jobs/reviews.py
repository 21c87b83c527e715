"""Entry points for the review and product-catalogue analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.plans import catalog as C
from storelens.plans import reviews as R
from storelens.plans.search import search_reviews, write_review_index
from storelens.sources.collections import PRODUCT_SCHEMA, REVIEW_SCHEMA
from storelens.sources.tables import read_table


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``reviews`` table."""
    return read_table(spark, data_dir, "reviews")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``products`` table."""
    return read_table(spark, data_dir, "products")


def review_stats(spark, data_dir):
    """Reviews, rated reviews and mean rating per asin."""
    return R.review_stats(reviews(spark, data_dir))


def review_search(spark, data_dir):
    """The ten best reviews for each of three keyword questions, answered from a freshly written word index."""
    from storelens.session import new_work_dir
    index = new_work_dir(spark, "review-index")
    write_review_index(reviews(spark, data_dir), index)
    return search_reviews(spark, index)


def rating_histogram(spark, data_dir):
    """Reviews per asin at each star rating, plus the rest (null or other values)."""
    return R.rating_histogram(reviews(spark, data_dir))


def top_rated_per_category(spark, data_dir):
    """Per category path, every well-reviewed product tied for the highest mean rating.

    Also appends the tab-separated report to a fresh work folder (``report/``).
    """
    import os
    from storelens.session import new_work_dir
    report = os.path.join(new_work_dir(spark, "top-rated-report"), "report")
    return run_top_rated_per_category(spark, reviews(spark, data_dir), products(spark, data_dir), report)


def well_reviewed_products(spark, data_dir, question: str = R.WELL_REVIEWED_PRODUCTS_SQL):
    """Products with at least 100 reviews and their ratings, or the answer to any other SQL question
    over the collections ``reviews`` and ``products``."""
    return R.ask_collections(reviews(spark, data_dir), products(spark, data_dir), question)


def reviewer_category_affinity(spark, data_dir):
    """The category paths that each reviewer reviews most and their mean rating there."""
    return R.reviewer_category_affinity(reviews(spark, data_dir), products(spark, data_dir))


def reviewer_retention(spark, data_dir):
    """Share of the reviewers who began in a month that still writes in later months."""
    return R.reviewer_retention(reviews(spark, data_dir))


def product_keywords(spark, data_dir):
    """The ten words that set each product's reviews apart from those of other products."""
    return R.product_keywords(reviews(spark, data_dir))


def top_words_by_rating(spark, data_dir):
    """The 500 most frequent words in reviews of each star rating, ties to the smaller word.

    Written as one ``word<TAB>count`` file per rating in a fresh work folder and read back.
    """
    import os
    from pyspark.sql import functions as F
    from storelens.session import new_work_dir
    out = os.path.join(new_work_dir(spark, "words-by-rating"), "words")
    run_top_words_by_rating(spark, reviews(spark, data_dir), out, k=500)
    back = spark.read.csv(out, sep="\t", schema="word STRING, n BIGINT, rating INT")
    return back.select(F.col("rating").cast("int").alias("rating"), "word", "n")


def top_words_overall(spark, data_dir):
    """The k most frequent words over all review texts, whatever their rating."""
    return R.top_words_overall(reviews(spark, data_dir), k=2000)


def top_words_by_category(spark, data_dir):
    """The k most frequent review words of each category path."""
    return R.top_words_by_category(reviews(spark, data_dir), products(spark, data_dir), k=20)


def category_review_volume(spark, data_dir):
    """Products with reviews, reviews and mean rating per category path."""
    return R.category_review_volume(reviews(spark, data_dir), products(spark, data_dir))


def yearly_category_ratings(spark, data_dir):
    """Reviews and mean rating per category path and UTC year of the review."""
    return R.yearly_category_ratings(reviews(spark, data_dir), products(spark, data_dir))


def approx_distinct_reviewers_per_category(spark, data_dir):
    """Estimated distinct reviewers per category path."""
    return R.approx_distinct_reviewers_per_category(reviews(spark, data_dir), products(spark, data_dir))


def brand_rating_summary(spark, data_dir):
    """Reviewed products, reviews and mean rating per brand."""
    return R.brand_rating_summary(reviews(spark, data_dir), products(spark, data_dir))


def orphan_reviews(spark, data_dir):
    """Reviewed asins that have no product record, with their review counts."""
    return R.orphan_reviews(reviews(spark, data_dir), products(spark, data_dir))


def monthly_review_volume(spark, data_dir):
    """Reviews, reviewers, products and mean rating per UTC month of the review time."""
    return R.monthly_review_volume(reviews(spark, data_dir))


def reviewer_activity(spark, data_dir):
    """Per reviewer: reviews, distinct products, mean rating given and first / last review date."""
    return R.reviewer_activity(reviews(spark, data_dir))


def reviewer_rating_bias(spark, data_dir):
    """How far each reviewer's ratings sit above or below the reviewed products' means."""
    return R.reviewer_rating_bias(reviews(spark, data_dir))


def most_helpful_reviews(spark, data_dir):
    """Per product, the k reviews with the best helpful-vote ratio among well-voted reviews."""
    return R.most_helpful_reviews(reviews(spark, data_dir), k=3, min_votes=5)


def review_length_by_rating(spark, data_dir):
    """Review counts and token-length statistics per star rating."""
    return R.review_length_by_rating(reviews(spark, data_dir))


def dedupe_reviews(spark, data_dir):
    """One row per group of imported copies (equal on all content columns, nulls equal),
    written as a Parquet table in a fresh work folder and read back."""
    import os
    from storelens.session import new_work_dir
    return run_dedupe_reviews(spark, reviews(spark, data_dir), os.path.join(new_work_dir(spark, "dedupe"), "reviews"))


def ingest_reviews(spark, data_dir):
    """Typed review table read with the declared nested schema; the table and its quarantine are
    written to a fresh work folder and the table is read back."""
    import os
    from storelens.session import new_work_dir
    from storelens.sources.tables import table_path
    return run_ingest_reviews(spark, table_path(data_dir, "reviews"), new_work_dir(spark, "ingest-reviews"))[0]


def ingest_products(spark, data_dir):
    """One row per non-conflicting asin read with the declared nested schema; the keyed table and
    the conflict report are written to a fresh work folder and the table is read back."""
    from storelens.session import new_work_dir
    from storelens.sources.tables import table_path
    return run_ingest_products(spark, table_path(data_dir, "products"), new_work_dir(spark, "ingest-products"))[0]


def related_product_edges(spark, data_dir):
    """Distinct ``asin, relation, related_asin`` links with ``known`` = target is in the catalogue."""
    return C.related_product_edges(products(spark, data_dir))


def product_related_components(spark, data_dir):
    """Clusters of products connected by bought-together and also-bought links."""
    return C.product_related_components(products(spark, data_dir))


def category_price_stats(spark, data_dir):
    """Member products, priced products and price range per category path."""
    return C.category_price_stats(products(spark, data_dir))


def near_duplicate_reviews(spark, data_dir):
    """Pairs of reviews (``oid_a < oid_b``) whose distinct-word sets have Jaccard >= threshold."""
    return R.near_duplicate_reviews(reviews(spark, data_dir))


def rating_classifier(spark, data_dir):
    """``oid, p_positive`` for held-out usable reviews (oid ending in hex digit 0 or 1)."""
    from storelens.plans.learning import rating_classifier as classify
    return classify(reviews(spark, data_dir))


def rating_prediction(spark, data_dir):
    """The star rating expected of each held-out review, from past ratings alone."""
    from storelens.plans.learning import rating_prediction as predict
    return predict(reviews(spark, data_dir))


def review_topics(spark, data_dir):
    """(``oid, topic, weights`` per review, ``topic, term_rank, term, weight`` per topic)."""
    from storelens.plans.learning import review_topics as topics
    return topics(reviews(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# File-writing jobs

REPORT_HEADERS = ("categories", "Item title", "number of reviews", "average user rating")


def run_top_rated_per_category(spark: SparkSession, reviews_df: DataFrame, products_df: DataFrame,
                               report_path: str, min_reviews: int = 100) -> DataFrame:
    """Append the best-rated products per category path to a tab-separated report.

    Each run appends one part file with its own header row, ordered by category; paths are
    written as JSON array text.
    """
    from pyspark.sql import functions as F
    from storelens.sinks.files import append_report
    top = R.top_rated_per_category(reviews_df, products_df, min_reviews)
    append_report(top, report_path, REPORT_HEADERS, [F.col("category")])
    return top


def run_top_words_by_rating(spark: SparkSession, reviews_df: DataFrame, output_dir: str, k: int = 500) -> DataFrame:
    """Write one headerless ``word<TAB>count`` file per rating (``rating=N``), most frequent first."""
    from pyspark.sql import functions as F
    from storelens.sinks.files import write_by_bucket
    top = R.top_words_by_rating(reviews_df, k)
    write_by_bucket(top, output_dir, "rating", ["word", "n"], [F.desc("n"), F.asc("word")])
    return top


def run_dedupe_reviews(spark: SparkSession, reviews_df: DataFrame, output_path: str) -> DataFrame:
    """Write the deduplicated review table (Parquet)."""
    from storelens.sinks.files import write_table
    out = R.dedupe_reviews(reviews_df)
    write_table(out, output_path)
    return spark.read.parquet(output_path)


def run_ingest_reviews(spark: SparkSession, path: str, output_dir: str, format: str = "parquet", **options):
    """Read a review collection with the declared schema; write ``reviews/`` and ``quarantine/``."""
    import os
    from storelens.sinks.files import write_table
    from storelens.sources.collections import read_collection
    valid, quarantine = R.ingest_reviews(read_collection(spark, path, format, REVIEW_SCHEMA, **options))
    write_table(valid, os.path.join(output_dir, "reviews"))
    write_table(quarantine, os.path.join(output_dir, "quarantine"))
    return spark.read.parquet(os.path.join(output_dir, "reviews")), spark.read.parquet(os.path.join(output_dir, "quarantine"))


def run_ingest_products(spark: SparkSession, path: str, output_dir: str, format: str = "parquet", **options):
    """Read product metadata with the declared schema; write ``products/`` keyed by asin (bucketed
    folders by a hash of the asin) and ``conflicts/`` with every distinct row of a conflicting asin."""
    import os
    from pyspark.sql import functions as F
    from storelens.sinks.files import write_table
    from storelens.sources.collections import read_collection
    clean, conflicts = C.ingest_products(read_collection(spark, path, format, PRODUCT_SCHEMA, **options))
    keyed = clean.withColumn("bucket", F.pmod(F.xxhash64("asin"), F.lit(64)))
    write_table(keyed.repartition("bucket").sortWithinPartitions("asin"), os.path.join(output_dir, "products"),
                partition_by=["bucket"])
    write_table(conflicts, os.path.join(output_dir, "conflicts"))
    return (spark.read.parquet(os.path.join(output_dir, "products")).drop("bucket"),
            spark.read.parquet(os.path.join(output_dir, "conflicts")))
