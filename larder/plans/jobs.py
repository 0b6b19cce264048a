"""Queries that run the write jobs on one fetch run or on the raw table and return what they wrote."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.jobs.extract import extract_and_load, ingest_run_to_lake
from larder.jobs.transform import ModelNames, run_models
from larder.plans.feed import run_row_counts
from larder.plans.models import (
    dim_products,
    dim_products_current,
    dim_products_with_quantity,
    stg_products,
    stg_view_sql,
)
from larder.schema import RAW_SCHEMA
from larder.sinks.lake import lake_schema, read_lake
from larder.sinks.tables import publish_table, publish_view
from larder.sources.pages import classify_pages
from larder.sources.tables import raw_products, read_table
from larder.workspace import new_database_name, new_work_dir


def first_writable_run(spark: SparkSession, data_dir: str) -> tuple[int, datetime]:
    """The smallest run id whose pages would make a non-empty batch, and its start instant.

    Runs are tried in the order of their ids, a few at first and then twice as many each
    time, so that only the pages of those tried are read and parsed.
    """
    runs = read_table(spark, data_dir, "ingest_runs").where("n_pages > 0")
    pages = read_table(spark, data_dir, "api_pages")
    left, size = runs, 8
    while (last := left.orderBy("run_id").limit(size).agg(F.max("run_id")).first()[0]) is not None:
        tried = left.where(F.col("run_id") <= last)
        first = left.agg(F.min("run_id")).first()[0]
        own = pages.where(F.col("run_id").between(first, last))
        writable = run_row_counts(classify_pages(own), tried).where("writable").select("run_id")
        row = writable.join(runs, "run_id").select("run_id", F.unix_micros("started_at").alias("us")).orderBy("run_id").first()
        if row:
            return int(row.run_id), datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=int(row.us))
        left, size = runs.where(F.col("run_id") > last), 2 * size
    raise LookupError("no fetch run has a complete, non-empty set of pages")


def extract_and_load_query(
    spark: SparkSession, data_dir: str, run_id: int | None = None, run_at: datetime | None = None
) -> DataFrame:
    """Extract one run (by default the first writable one, stamped at its start) and return the rows appended."""
    if run_id is None:
        run_id, started = first_writable_run(spark, data_dir)
        run_at = run_at or started
    if run_at is None:
        raise ValueError("run_at is required with run_id")
    work = new_work_dir(spark, "extract")
    namespace = new_database_name("raw")
    report = extract_and_load(
        spark,
        read_table(spark, data_dir, "api_pages"),
        read_table(spark, data_dir, "ingest_runs"),
        run_id,
        run_at,
        f"{work}/lake",
        namespace,
        f"{work}/{namespace}.db",
    )
    return spark.table(report.table) if report.table else spark.createDataFrame([], RAW_SCHEMA)


def ingest_to_lake_query(
    spark: SparkSession, data_dir: str, run_id: int | None = None, run_at: datetime | None = None
) -> DataFrame:
    """Land one run as its UTC day of a new lake; return the lake's rows of that day."""
    if run_id is None:
        run_id, started = first_writable_run(spark, data_dir)
        run_at = run_at or started
    if run_at is None:
        raise ValueError("run_at is required with run_id")
    root = new_work_dir(spark, "lake")
    report = ingest_run_to_lake(
        spark, read_table(spark, data_dir, "api_pages"), read_table(spark, data_dir, "ingest_runs"), run_id, run_at, root
    )
    if report.day is None:
        return read_lake_empty(spark)
    day = report.day
    return read_lake(spark, root).where(
        (F.col("year") == f"{day.year:04d}") & (F.col("month") == f"{day.month:02d}") & (F.col("day") == f"{day.day:02d}")
    )


def read_lake_empty(spark: SparkSession) -> DataFrame:
    """An empty lake read: no day was written."""
    return spark.createDataFrame([], lake_schema())


def run_models_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the raw table over the raw product files, build the models, return the published dimension."""
    work = new_work_dir(spark, "models")
    raw_table = declare_raw_table(spark, data_dir, work)
    staging, marts = new_database_name("staging"), new_database_name("marts")
    names = ModelNames(staging, marts)
    return run_models(spark, raw_table, names, f"{work}/{staging}.db", f"{work}/{marts}.db")


def declare_raw_table(spark: SparkSession, data_dir: str, work: str) -> str:
    """Declare a catalog table over the raw product files (nothing is copied) in a new namespace."""
    namespace = new_database_name("raw")
    spark.sql(f"CREATE DATABASE {namespace} LOCATION '{work}/{namespace}.db'")
    table = f"{namespace}.products"
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{data_dir.rstrip('/')}/raw_products.parquet'")
    return table


def _new_namespace(spark: SparkSession, prefix: str, work: str) -> str:
    namespace = new_database_name(prefix)
    spark.sql(f"CREATE DATABASE {namespace} LOCATION '{work}/{namespace}.db'")
    return namespace


def stg_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view over the raw table and read it (later appends show through)."""
    work = new_work_dir(spark, "staging")
    raw_table = declare_raw_table(spark, data_dir, work)
    view = f"{_new_namespace(spark, 'staging', work)}.stg_products"
    publish_view(spark, view, stg_view_sql(raw_table))
    return spark.table(view)


def dim_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view, publish the product dimension table and read the table."""
    return run_models_query(spark, data_dir)


def dim_products_current_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the one-row-per-product dimension as a table rebuilt on each run; read the table."""
    work = new_work_dir(spark, "marts")
    table = f"{_new_namespace(spark, 'marts', work)}.dim_products_current"
    publish_table(spark, dim_products_current(stg_products(raw_products(spark, data_dir))), table)
    return spark.table(table)


def republish_changed_mart_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product dimension, then republish it from a model with other columns; read the table by its name."""
    work = new_work_dir(spark, "marts")
    table = f"{_new_namespace(spark, 'marts', work)}.dim_products"
    staged = stg_products(raw_products(spark, data_dir))
    publish_table(spark, dim_products(staged), table)
    publish_table(spark, dim_products_with_quantity(staged), table)
    return spark.table(table)
