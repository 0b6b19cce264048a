"""Data-check queries over the staged products and the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import strip_edges
from larder.functions.time import iso_to_ts, utc_date
from larder.operators.quality import (
    ACCEPTED_VALUES,
    duplicated_values,
    load_rules,
    null_rows,
    quality_report,
    rejected_values,
)
from larder.plans.models import dim_products, stg_products
from larder.schema import ACCEPTED_GRADES, RAW_COLUMNS
from larder.sources.tables import raw_products, read_table
from larder.workspace import new_work_dir


def check_unique_product_id_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged product id on two or more rows, with its row count."""
    return duplicated_values(stg_products(raw_products(spark, data_dir)), "product_id")


def check_not_null_product_name_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged row without a product name (warn severity); repeats kept."""
    stg = stg_products(raw_products(spark, data_dir))
    return null_rows(stg, "product_name").select("product_id", "brands", "ingested_at")


def allowed_values(rules: DataFrame, model: str, column: str) -> DataFrame:
    """The accepted values declared for a column of a model, one per row."""
    return rules.where(
        (F.col("model") == model) & (F.col("column_name") == column) & (F.col("rule") == ACCEPTED_VALUES)
    ).select(F.explode("accepted_values").alias("value"))


def check_accepted_grades_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged nutrition grade outside the declared accepted values, with its row count."""
    stg = stg_products(raw_products(spark, data_dir))
    allowed = allowed_values(read_table(spark, data_dir, "quality_rules"), "stg_products", "nutriscore_grade")
    return rejected_values(stg, "nutriscore_grade", allowed)


def test_models(spark: SparkSession, raw: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Evaluate the declared checks on both models built over ``raw``."""
    stg = stg_products(raw)
    models = {"stg_products": stg, "dim_products": dim_products(stg)}
    return quality_report(spark, models, load_rules(rules_df))


def test_models_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return test_models(spark, raw_products(spark, data_dir), read_table(spark, data_dir, "quality_rules"))


def _grade_is_rejected(grade):
    return grade.isNotNull() & ~grade.isin(list(ACCEPTED_GRADES))


def quality_trend_by_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC ingestion day, failures of the four product checks counted within the day."""
    raw = raw_products(spark, data_dir).select(
        "id", "product_name", "nutriscore_grade", utc_date(iso_to_ts(F.col("ingested_at"))).alias("day")
    )
    # One token per row and check; the counts per (day, check, token) are combined map-side.
    tokens = raw.select(
        "day",
        F.inline(
            F.array(
                F.struct(F.lit("unique_product_id").alias("check"), F.col("id").alias("token")),
                F.struct(
                    F.lit("not_null_product_id").alias("check"),
                    F.when(F.col("id").isNull(), F.lit("")).alias("token"),
                ),
                F.struct(
                    F.lit("not_null_product_name").alias("check"),
                    F.when(F.col("id").isNotNull() & F.col("product_name").isNull(), F.lit("")).alias("token"),
                ),
                F.struct(
                    F.lit("accepted_nutriscore_grade").alias("check"),
                    F.when(F.col("id").isNotNull() & _grade_is_rejected(F.col("nutriscore_grade")), F.col("nutriscore_grade")).alias("token"),
                ),
                F.struct(F.lit("_rows").alias("check"), F.lit("").alias("token")),
            )
        ),
    ).where(F.col("token").isNotNull())
    counted = tokens.groupBy("day", "check", "token").agg(F.count(F.lit(1)).alias("n"))
    contribution = (
        F.when(F.col("check") == "unique_product_id", (F.col("n") > 1).cast("long"))
        .when(F.col("check") == "accepted_nutriscore_grade", F.lit(1).cast("long"))
        .otherwise(F.col("n"))
    )
    per_day = counted.groupBy("day").pivot(
        "check", ["unique_product_id", "not_null_product_id", "not_null_product_name", "accepted_nutriscore_grade", "_rows"]
    ).agg(F.sum(contribution))
    checks = ["unique_product_id", "not_null_product_id", "not_null_product_name", "accepted_nutriscore_grade"]
    return per_day.select(
        "day",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("check"),
                        F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias("failures"),
                    )
                    for c in checks
                ]
            )
        ),
        F.col("_rows").cast("long").alias("rows"),
    )


def row_issues(raw: DataFrame) -> DataFrame:
    """Add ``reasons``: the sorted row-level error rules a raw row fails."""
    reasons = F.array_sort(
        F.filter(
            F.array(
                F.when(F.col("id").isNull(), F.lit("null_id")),
                F.when(_grade_is_rejected(F.col("nutriscore_grade")), F.lit("bad_grade")),
            ),
            lambda r: r.isNotNull(),
        )
    )
    return raw.withColumn("reasons", reasons)


def write_quarantine(raw: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean rows and the quarantined rows with their reasons as two tables; returns both, read back.

    The tables are ``<root>/clean`` and ``<root>/quarantined``.  Each is written straight
    from a scan of its own: a single write into two partitions would have to sort every
    task's rows first.
    """
    marked, spark = row_issues(raw), raw.sparkSession
    failed = F.size("reasons") > 0
    tables = {"clean": marked.where(~failed).select(*RAW_COLUMNS), "quarantined": marked.where(failed)}
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/{name}")
    return tuple(spark.read.schema(rows.schema).parquet(f"{root}/{name}") for name, rows in tables.items())


def quarantine_invalid_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows failing a row-level error check, with the sorted list of failed rules.

    The clean rows and the quarantined rows are written as two tables in the
    job's work folder; the quarantine is read back.
    """
    _, quarantined = write_quarantine(raw_products(spark, data_dir), new_work_dir(spark, "quarantine"))
    return quarantined


def invalid_timestamp_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose creation, edit or ingestion times are missing or contradict each other."""
    raw = raw_products(spark, data_dir)
    created, modified = F.col("created_t"), F.col("last_modified_t")
    ingested_micros = F.unix_micros(iso_to_ts(F.col("ingested_at")))
    issues = F.array_sort(
        F.filter(
            F.array(
                F.when(created.isNull(), F.lit("created_missing")),
                F.when(created <= 0, F.lit("created_not_positive")),
                F.when(modified.isNull(), F.lit("modified_missing")),
                F.when(modified < created, F.lit("modified_before_created")),
                F.when(modified * F.lit(1_000_000) > ingested_micros, F.lit("modified_after_ingest")),
            ),
            lambda r: r.isNotNull(),
        )
    )
    return (
        raw.select("id", "created_t", "last_modified_t", "ingested_at", issues.alias("issues"))
        .where(F.size("issues") > 0)
    )


def grade_value_repair_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rejected nutrition grade, the accepted value it becomes once trimmed and lower-cased, and its rows."""
    grades = (
        raw_products(spark, data_dir)
        .where(_grade_is_rejected(F.col("nutriscore_grade")))
        .groupBy(F.col("nutriscore_grade").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    fixed = F.lower(strip_edges(F.col("value")))
    return grades.select(
        "value",
        F.when(fixed.isin(list(ACCEPTED_GRADES)), fixed).alias("repaired"),
        "n_records",
    )


def exact_duplicate_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of raw rows equal in all twelve columns (NULL equal to NULL), with their sizes."""
    return (
        raw_products(spark, data_dir)
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def duplicate_id_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repeated product id: rows, batches, distinct edit times and first and last load."""
    raw = raw_products(spark, data_dir).where(F.col("id").isNotNull()).select(
        "id", "last_modified_t", iso_to_ts(F.col("ingested_at")).alias("ingested_ts")
    )
    return (
        raw.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("ingested_ts").alias("n_batches"),
            F.count_distinct("last_modified_t").alias("n_modified"),
            F.min("ingested_ts").alias("first_ingested_at"),
            F.max("ingested_ts").alias("last_ingested_at"),
        )
        .where(F.col("n_rows") > 1)
    )
