"""Queries over laboratory-verified nutrition grades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.time import iso_to_ts
from larder.operators.asof import as_of_join
from larder.sources.tables import raw_products, read_table


def grade_known_at_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded row with the verified grade that was known at its load, so that later ones do not leak into it."""
    rows = raw_products(spark, data_dir).select(
        F.col("id").alias("product_id"), iso_to_ts(F.col("ingested_at")).alias("ingested_at"), "nutriscore_grade"
    )
    verified = read_table(spark, data_dir, "verified_grades").select("product_id", "verified_at", "verification_id", "grade")
    found = as_of_join(rows, verified, "product_id", "ingested_at", ["verified_at", "verification_id"])
    return found.select(
        "product_id", "ingested_at", "nutriscore_grade", F.col("known.grade").alias("verified_grade"), "known.verified_at"
    )
