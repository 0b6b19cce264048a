"""Free-text queries: pack quantities and near-duplicate product names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.quantity import with_parsed_quantity
from larder.functions.udfs import name_key
from larder.operators.similarity import near_duplicates
from larder.plans.models import snapshot
from larder.workspace import new_work_dir

# Smallest similarity (1 - edit distance / longer length) for two names to count as near duplicates.
MIN_NAME_SIMILARITY = 0.85


def quantity_normalize_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current product: its quantity text parsed into pack count, unit amount, unit and total in g, ml or pieces."""
    return with_parsed_quantity(snapshot(spark, data_dir).select("product_id", "quantity"), "quantity")


def product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current product that has a name: ``product_id`` and ``name``, normalized for comparison."""
    products = snapshot(spark, data_dir).where(F.col("product_name").isNotNull()).select("product_id", "product_name")
    return products.select("product_id", name_key(F.col("product_name")).alias("name")).where(F.length("name") > 0)


def near_duplicate_names_query(
    spark: SparkSession, data_dir: str, min_similarity: float = MIN_NAME_SIMILARITY
) -> DataFrame:
    """Pairs of nearly identical product names, with the number of products behind each.

    Names are compared after Unicode normalization, lower-casing and white-space
    folding.  A name that several products share is paired with itself.  The names of
    all products are written to the job's work folder, to resolve a row to its products.
    """
    folder = new_work_dir(spark, "product-names")
    product_names(spark, data_dir).write.parquet(folder)
    per_name = spark.read.parquet(folder).groupBy("name").agg(F.count("*").alias("products")).checkpoint(eager=True)
    pairs = near_duplicates(per_name.select("name"), "name", min_similarity)
    a, b = (per_name.select(F.col("name").alias(f"key_{x}"), F.col("products").alias(f"products_{x}")) for x in "ab")
    columns = [F.col("key_a").alias("name_a"), F.col("key_b").alias("name_b"), "similarity", "products_a", "products_b"]
    shared = per_name.where("products > 1").select(
        F.col("name").alias("name_a"),
        F.col("name").alias("name_b"),
        F.lit(1.0).alias("similarity"),
        F.col("products").alias("products_a"),
        F.col("products").alias("products_b"),
    )
    return pairs.join(a, "key_a").join(b, "key_b").select(*columns).unionByName(shared)
