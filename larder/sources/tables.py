"""Read the catalog's tables from a folder of Parquet files or from the Spark catalog."""

from pyspark.sql import DataFrame, SparkSession

from larder.schema import RAW_COLUMNS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and column pruning reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append-only raw product table, with its twelve columns in table order."""
    return read_table(spark, data_dir, "raw_products").select(*RAW_COLUMNS)
