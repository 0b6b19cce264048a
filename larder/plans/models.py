"""The catalog models: staged products, the product dimension and the current snapshot.

``stg_products`` filters, renames and types the raw table; ``dim_products``
derives each product's primary category, primary country and country count.
Both are one projection over a scan: no shuffle, the NULL-id filter reaches the
Parquet reader and only the needed columns are read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import first_country, first_piece, list_length
from larder.functions.time import ISO_INSTANT_PATTERN
from larder.operators.latest import latest_staged_rows
from larder.schema import DIM_COLUMNS, STG_COLUMNS
from larder.sources.tables import raw_products


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# The staging projection as Spark SQL, shared by the DataFrame path and the published view.
# The batch stamp must be ISO-8601 with an offset; anything else stops the query.
STG_EXPRESSIONS = (
    "id AS product_id",
    "product_name",
    "brands",
    "categories",
    "quantity",
    "nutriscore_grade",
    "ecoscore_grade",
    "countries_tags AS countries_sold",
    "stores",
    "timestamp_seconds(created_t) AS creation_at",
    "timestamp_seconds(last_modified_t) AS last_modified_at",
    "CASE WHEN ingested_at IS NULL THEN CAST(NULL AS TIMESTAMP)"
    f" WHEN ingested_at RLIKE {_sql_literal(ISO_INSTANT_PATTERN)}"
    " AND try_to_timestamp(ingested_at) IS NOT NULL THEN try_to_timestamp(ingested_at)"
    " ELSE CAST(raise_error(concat('malformed ingested_at instant: ', ingested_at)) AS TIMESTAMP)"
    " END AS ingested_at",
)

STG_FILTER = "id IS NOT NULL"


def stg_products(raw: DataFrame) -> DataFrame:
    """Staging model: raw rows with an id, renamed and typed into twelve columns."""
    return raw.where(STG_FILTER).selectExpr(*STG_EXPRESSIONS)


def stg_view_sql(raw_table: str) -> str:
    """Body of the staging view over a catalog table, so later appends show through."""
    return f"SELECT {', '.join(STG_EXPRESSIONS)} FROM {raw_table} WHERE {STG_FILTER}"


def dim_columns(stg: DataFrame, *more: str) -> DataFrame:
    """Apply the dimension's column rules to staged rows, one row out per row in; ``more`` columns are copied."""
    return stg.select(
        "product_id",
        "product_name",
        "brands",
        first_piece(F.col("categories")).alias("primary_category"),
        "nutriscore_grade",
        "ecoscore_grade",
        first_country(F.col("countries_sold")).alias("primary_country"),
        list_length(F.col("countries_sold")).alias("nb_countries"),
        *more,
    )


def dim_products(stg: DataFrame) -> DataFrame:
    """Product dimension: per staged row, primary category, primary country and country count."""
    return dim_columns(stg).select(*DIM_COLUMNS)


def dim_products_with_quantity(stg: DataFrame) -> DataFrame:
    """Product dimension for buyers: with the pack quantity, without the environmental grade, and with a narrow country count."""
    columns = dim_columns(stg, "quantity").withColumn("nb_countries", F.col("nb_countries").cast("int"))
    return columns.select(
        "product_id",
        "product_name",
        "brands",
        "primary_category",
        "quantity",
        "nutriscore_grade",
        "primary_country",
        "nb_countries",
    )


def latest_product_snapshot(stg: DataFrame) -> DataFrame:
    """One current staged row per product, plus the product's number of staged rows."""
    return latest_staged_rows(stg, with_counts=True)


def current_products(stg: DataFrame) -> DataFrame:
    """The current-products table: the snapshot without its row counts."""
    return latest_staged_rows(stg, with_counts=False).select(*STG_COLUMNS)


def dim_products_current(stg: DataFrame) -> DataFrame:
    """Product dimension built from each product's current row: one row per product."""
    return dim_products(current_products(stg))


def stg_products_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging model over the raw files, without publishing it."""
    return stg_products(raw_products(spark, data_dir))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension over the raw files, without publishing it."""
    return dim_products(stg_products(raw_products(spark, data_dir)))


def latest_product_snapshot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_product_snapshot(stg_products(raw_products(spark, data_dir)))


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current staged row per product (without counts), the base of the catalog reports."""
    return current_products(stg_products(raw_products(spark, data_dir)))


def current_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current product dimension, the base of the dimension reports."""
    return dim_products_current(stg_products(raw_products(spark, data_dir)))
