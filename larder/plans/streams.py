"""Queries that run the streaming jobs over the catalog's tables until caught up and return their results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.quality import load_rules
from larder.plans.lake import backfill_lake
from larder.sinks.tables import ensure_namespace
from larder.sources.tables import raw_products, read_table
from larder.streaming.balance import stream_grade_balance
from larder.streaming.catalog import stream_feed_to_catalog
from larder.streaming.common import table_stream
from larder.streaming.feed_load import stream_feed_outages, stream_feed_sessions
from larder.streaming.jobs import (
    stream_current_products,
    stream_daily_volume,
    stream_fetch_monitor,
    stream_lake_into_table,
    stream_pages_into_raw,
)
from larder.streaming.periods import distinct_products, summarize_days
from larder.streaming.refetch import stream_pages_to_refetch
from larder.workspace import new_database_name, new_work_dir


def stream_lake_to_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a lake, stream it into a raw table, then restart the stream (which must add nothing)."""
    work = new_work_dir(spark, "lake-stream")
    backfill_lake(raw_products(spark, data_dir), f"{work}/lake")
    stream_lake_into_table(spark, f"{work}/lake", f"{work}/table", f"{work}/checkpoint", max_files_per_trigger=8)
    return stream_lake_into_table(spark, f"{work}/lake", f"{work}/table", f"{work}/checkpoint")


def stream_pages_to_raw_query(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "pages-stream")
    pages = table_stream(spark, data_dir, "api_pages")
    records, _ = stream_pages_into_raw(spark, pages, f"{work}/rows", f"{work}/checkpoint")
    return records


def stream_feed_to_catalog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension published in a new namespace from the streamed page bodies alone."""
    work = new_work_dir(spark, "live-catalog")
    marts = new_database_name("marts")
    ensure_namespace(spark, marts, f"{work}/{marts}.db")
    rules = load_rules(read_table(spark, data_dir, "quality_rules"))
    pages = table_stream(spark, data_dir, "api_pages")
    return stream_feed_to_catalog(spark, pages, rules, f"{marts}.dim_products", work, f"{work}/checkpoint")


def stream_current_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "current-stream")
    raw = table_stream(spark, data_dir, "raw_products").select(*raw_products(spark, data_dir).columns)
    return stream_current_products(spark, raw, f"{work}/current", f"{work}/checkpoint")


def stream_daily_volume_query(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "volume-stream")
    raw = table_stream(spark, data_dir, "raw_products")
    return stream_daily_volume(spark, raw, f"{work}/out", f"{work}/checkpoint")


def stream_fetch_monitor_query(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "fetch-stream")
    attempts = table_stream(spark, data_dir, "fetch_attempts")
    return stream_fetch_monitor(spark, attempts, f"{work}/out", f"{work}/checkpoint")


def stream_feed_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of requests to the feed, kept current over the attempt log."""
    work = new_work_dir(spark, "sessions-stream")
    return stream_feed_sessions(spark, table_stream(spark, data_dir, "fetch_attempts"), work, f"{work}/checkpoint")


def stream_feed_outages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outage alarms of the feed, kept current over the attempt log."""
    work = new_work_dir(spark, "outages-stream")
    return stream_feed_outages(spark, table_stream(spark, data_dir, "fetch_attempts"), work, f"{work}/checkpoint")


def stream_pages_to_refetch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested pages without usable records, from the streamed run, attempt and page tables."""
    work = new_work_dir(spark, "refetch-stream")
    runs, attempts, pages = (table_stream(spark, data_dir, name) for name in ("ingest_runs", "fetch_attempts", "api_pages"))
    return stream_pages_to_refetch(spark, runs, attempts, pages, work, f"{work}/checkpoint")


def grade_balance_by_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products gained, lost and held per day, category and grade, kept current over the raw table."""
    work = new_work_dir(spark, "grade-balance")
    return stream_grade_balance(spark, table_stream(spark, data_dir, "raw_products"), work, f"{work}/checkpoint")


def distinct_products_any_period_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct products per month and over all time, at every level of country, category and grade."""
    work = new_work_dir(spark, "period-sketches")
    summarize_days(spark, table_stream(spark, data_dir, "raw_products"), f"{work}/days", f"{work}/checkpoint")
    months = distinct_products(spark, f"{work}/days", F.substring(F.col("day").cast("string"), 1, 7))
    return months.unionByName(distinct_products(spark, f"{work}/days", F.lit("all")))
