"""Document collections (reviews, product metadata) with explicit nested schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEW_SCHEMA = T.StructType([
    T.StructField("oid", T.StringType(), False),
    T.StructField("reviewer_id", T.StringType(), False),
    T.StructField("asin", T.StringType(), False),
    T.StructField("reviewer_name", T.StringType(), True),
    T.StructField("helpful", T.ArrayType(T.LongType(), True), False),
    T.StructField("review_text", T.StringType(), True),
    T.StructField("overall", T.DoubleType(), True),
    T.StructField("summary", T.StringType(), True),
    T.StructField("unix_review_time", T.LongType(), False),
    T.StructField("review_time", T.StringType(), False),
])

RELATED_SCHEMA = T.StructType([
    T.StructField("also_bought", T.ArrayType(T.StringType(), True), True),
    T.StructField("also_viewed", T.ArrayType(T.StringType(), True), True),
    T.StructField("bought_together", T.ArrayType(T.StringType(), True), True),
])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("asin", T.StringType(), False),
    T.StructField("title", T.StringType(), True),
    T.StructField("brand", T.StringType(), True),
    T.StructField("price", T.DoubleType(), True),
    T.StructField("categories", T.ArrayType(T.ArrayType(T.StringType(), True), True), True),
    T.StructField("related", RELATED_SCHEMA, True),
    T.StructField("description", T.StringType(), True),
])


def read_collection(spark: SparkSession, path: str, format: str = "parquet", schema=None,
                    **options) -> DataFrame:
    """Load a document collection from any Spark source (Parquet, JSON Lines, ...).

    Pass ``schema`` to skip inference; options are handed to the source unchanged.
    """
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def register_views(spark: SparkSession, **tables: DataFrame) -> None:
    """Make loaded collections queryable with ``spark.sql`` under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
