"""Graph queries: product identity clusters and the category hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import first_brand_key, kept_pieces
from larder.functions.udfs import name_key
from larder.operators.graph import bfs_depth, connected_components
from larder.plans.models import snapshot
from larder.sources.tables import raw_products


def identity_links(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Product ids (nodes) and their (normalized name, first brand) keys (hubs)."""
    rows = raw.where(F.col("id").isNotNull()).select("id", "product_name", "brands")
    nodes = rows.select(F.col("id").alias("node")).distinct()
    keyed = rows.where(F.col("product_name").isNotNull() & F.col("brands").isNotNull()).select(
        "id", "product_name", first_brand_key(F.col("brands")).alias("brand_key")
    ).distinct()
    # The Python helper sees each distinct name once.
    names = keyed.select("product_name").distinct().withColumn("name_key", name_key(F.col("product_name")))
    links = keyed.join(names, "product_name").where(
        (F.length("name_key") > 0) & (F.length("brand_key") > 0)
    ).select(F.col("id").alias("node"), F.struct("name_key", "brand_key").alias("hub"))
    return nodes, links


def product_identity_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product id: its cluster (smallest id linked to it through shared name and brand) and cluster size."""
    nodes, links = identity_links(raw_products(spark, data_dir))
    components = connected_components(nodes, links)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("product_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def category_tree_levels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: distinct parents, depth below a root (NULL when unreachable) and current products."""
    products = snapshot(spark, data_dir).select("product_id", kept_pieces(F.col("categories")).alias("p"))
    pieces = products.select("product_id", F.explode("p").alias("node"))
    counts = pieces.groupBy("node").agg(F.count_distinct("product_id").alias("n_products"))
    pairs = products.where(F.size("p") > 1).select(
        F.explode(F.arrays_zip(F.slice("p", 1, F.size("p") - 1), F.slice("p", 2, F.size("p") - 1))).alias("e")
    )
    edges = pairs.select(F.col("e.0").alias("parent"), F.col("e.1").alias("child")).where(
        F.col("parent") != F.col("child")
    ).distinct()
    parents = edges.groupBy(F.col("child").alias("node")).agg(F.count(F.lit(1)).alias("n_parents"))
    nodes = counts.join(parents, "node", "left").select(
        "node", F.coalesce("n_parents", F.lit(0)).cast("long").alias("n_parents"), "n_products"
    )
    roots = nodes.where(F.col("n_parents") == 0).select("node")
    depths = bfs_depth(nodes, edges, roots)
    return nodes.join(depths, "node", "left").select(
        F.col("node").alias("category"), "n_parents", F.col("depth").cast("int"), "n_products"
    )
