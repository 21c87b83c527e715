"""Product catalogue: keyed product table, related-product edges, clusters, category prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.graph import connected_components
from storelens.operators.skew import join_facts
from storelens.plans.reviews import asin_paths

PRODUCT_COLUMNS = ("asin", "title", "brand", "price", "categories", "related", "description")
RELATIONS = ("also_bought", "also_viewed", "bought_together")


def ingest_products(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per non-conflicting asin, conflicting asins with each of their distinct rows).

    Exact repeats collapse; an asin with two or more different rows is a conflict.  One
    aggregation over distinct rows finds both: a group of one row is the product itself.
    """
    rows = products.select(*PRODUCT_COLUMNS).distinct()
    grouped = rows.groupBy("asin").agg(F.count(F.lit(1)).alias("_rows"),
                                       F.first(F.struct(*PRODUCT_COLUMNS)).alias("_p"))
    clean = grouped.where(F.col("_rows") == 1).select("_p.*")
    conflicts = (grouped.where(F.col("_rows") > 1).select("asin")
                 .join(rows, "asin").select(*PRODUCT_COLUMNS))
    return clean, conflicts


def related_product_edges(products: DataFrame) -> DataFrame:
    """Distinct ``asin, relation, related_asin`` links with ``known`` = target is in the catalogue."""
    links = None
    for rel in RELATIONS:
        part = products.select("asin", F.lit(rel).alias("relation"),
                               F.explode(F.col(f"related.{rel}")).alias("related_asin"))
        links = part if links is None else links.unionByName(part)
    links = links.where(F.col("related_asin").isNotNull() & (F.col("related_asin") != F.col("asin"))).distinct()
    known = products.select(F.col("asin").alias("related_asin")).distinct().withColumn("known", F.lit(True))
    return (links.join(known, "related_asin", "left")
            .select("asin", "relation", "related_asin", F.coalesce("known", F.lit(False)).alias("known")))


def product_related_components(products: DataFrame, relations=("also_bought", "bought_together")) -> DataFrame:
    """Clusters of products connected by bought-together and also-bought links.

    ``component`` is the smallest asin of the connected component and ``size`` its node count;
    links to asins outside the catalogue are ignored.
    """
    nodes = products.select(F.col("asin").alias("id")).distinct()
    edges = None
    for rel in relations:
        part = products.select(F.col("asin").alias("src"), F.explode(F.col(f"related.{rel}")).alias("dst"))
        edges = part if edges is None else edges.unionByName(part)
    edges = edges.where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    # keep only links whose both ends are products
    edges = (edges.join(nodes.withColumnRenamed("id", "dst"), "dst", "left_semi")
             .join(nodes.withColumnRenamed("id", "src"), "src", "left_semi"))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return join_facts(labels, sizes, "component", "id").select(F.col("id").alias("asin"), "component", "size")


def category_price_stats(products: DataFrame) -> DataFrame:
    """Member products, priced products and price range per category path."""
    prices = (products.where(F.col("price").isNotNull()).groupBy("asin")
              .agg(F.avg("price").alias("price")))
    members = asin_paths(products).join(prices, "asin", "left")
    return members.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"), F.count("price").alias("priced"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"), F.avg("price").alias("mean_price"))


# ---------------------------------------------------------------------------------------------
# DuckDB SQL versions.
INGEST_PRODUCTS_SQL = """
WITH d AS (SELECT DISTINCT asin, title, brand, price, categories, related, description FROM products),
k AS (SELECT asin FROM d GROUP BY asin HAVING count(*) = 1)
SELECT d.* FROM d JOIN k USING (asin)"""

RELATED_PRODUCT_EDGES_SQL = """
WITH l AS (
  SELECT asin, 'also_bought' AS relation, unnest(related.also_bought) AS related_asin FROM products
  UNION ALL SELECT asin, 'also_viewed', unnest(related.also_viewed) FROM products
  UNION ALL SELECT asin, 'bought_together', unnest(related.bought_together) FROM products),
d AS (SELECT DISTINCT * FROM l WHERE related_asin IS NOT NULL AND related_asin <> asin)
SELECT asin, relation, related_asin, related_asin IN (SELECT asin FROM products) AS known FROM d"""

CATEGORY_PRICE_STATS_SQL = """
WITH ap AS (SELECT DISTINCT asin, c AS category FROM (SELECT asin, unnest(categories) AS c FROM products) WHERE c IS NOT NULL),
pr AS (SELECT asin, avg(price) AS price FROM products WHERE price IS NOT NULL GROUP BY 1)
SELECT category, count(*) AS products, count(price) AS priced, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS mean_price
FROM ap LEFT JOIN pr USING (asin) GROUP BY 1"""
