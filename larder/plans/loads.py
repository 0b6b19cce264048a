"""Load reports over the append-only raw table: stamps, daily volume, arrivals and gaps.

A batch is one distinct ``ingested_at`` instant; a day is the UTC date of that
instant.  Per-batch counts are taken first (a handful of rows per batch), so
day-level questions run on pre-aggregated data.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.time import MICROS_PER_DAY, date_parts, iso_to_ts, utc_date, whole_days_between
from larder.sources.tables import raw_products


def stamped(raw: DataFrame) -> DataFrame:
    """Add ``ingested_ts`` (the batch instant) and ``day`` (its UTC date)."""
    ts = iso_to_ts(F.col("ingested_at"))
    return raw.withColumn("ingested_ts", ts).withColumn("day", utc_date(F.col("ingested_ts")))


def ingest_stamp_parse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct batch stamp text with its instant, UTC date and lake partition parts."""
    stamps = raw_products(spark, data_dir).groupBy("ingested_at").agg(F.count(F.lit(1)).alias("n_rows"))
    ts = iso_to_ts(F.col("ingested_at"))
    day = utc_date(ts)
    year, month, dom = date_parts(day)
    return stamps.select(
        "ingested_at",
        ts.alias("ingested_ts"),
        day.alias("utc_date"),
        year.alias("year"),
        month.alias("month"),
        dom.alias("day"),
        "n_rows",
    )


def ingest_volume(raw: DataFrame) -> DataFrame:
    """Per UTC day: batches, rows, distinct products and rows without an id."""
    rows = stamped(raw.select("id", "ingested_at"))
    return rows.groupBy("day").agg(
        F.count_distinct("ingested_ts").alias("n_batches"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_products"),
        F.count_if(F.col("id").isNull()).alias("n_null_id"),
    )


def ingest_volume_by_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_volume(raw_products(spark, data_dir))


def new_products_by_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC ingestion day, products delivered for the first time and the running total."""
    rows = stamped(raw_products(spark, data_dir).select("id", "ingested_at"))
    days = rows.select("day").distinct()
    first_seen = (
        rows.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("ingested_ts").alias("first_ts"))
        .groupBy(utc_date(F.col("first_ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("new_products"))
    )
    per_day = days.join(first_seen, "day", "left").select(
        "day", F.coalesce("new_products", F.lit(0)).cast("long").alias("new_products")
    )
    # One row per calendar day reaches this window, so a single partition is fine.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("cumulative_products", F.sum("new_products").over(running).cast("long"))


def rolling_active_products_query(spark: SparkSession, data_dir: str, window_days: int = 7) -> DataFrame:
    """Per calendar day from the first to the last load, distinct products seen in the trailing window."""
    rows = stamped(raw_products(spark, data_dir).select("id", "ingested_at"))
    seen = rows.where(F.col("id").isNotNull()).select("id", "day").distinct()
    # Each (product, day) counts towards the window_days days that end on or after it.
    covered = seen.select(
        "id", F.explode(F.sequence(F.col("day"), F.date_add("day", window_days - 1))).alias("day")
    ).distinct()
    active = covered.groupBy("day").agg(F.count(F.lit(1)).alias("active_products"))
    span = rows.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return calendar.join(active, "day", "left").select(
        "day", F.coalesce("active_products", F.lit(0)).cast("long").alias("active_products")
    )


def products_missing_recently_query(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Products absent from every load during the last ``days`` days of the feed."""
    rows = stamped(raw_products(spark, data_dir).select("id", "ingested_at"))
    latest_load = rows.select(F.max("ingested_ts")).scalar()
    last_seen = rows.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("product_id")).agg(
        F.max("ingested_ts").alias("last_seen_at")
    )
    gap = F.unix_micros(latest_load) - F.unix_micros(F.col("last_seen_at"))
    return last_seen.where(gap > F.lit(days * MICROS_PER_DAY)).select(
        "product_id", "last_seen_at", whole_days_between(F.col("last_seen_at"), latest_load).alias("days_missing")
    )


def batch_counts(raw: DataFrame) -> DataFrame:
    """Rows per batch (distinct instant) with the batch's UTC day."""
    return stamped(raw.select("ingested_at")).groupBy("day", "ingested_ts").agg(F.count(F.lit(1)).alias("rows"))


def lake_table_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: rows in the append-only table versus rows the day-replacing lake keeps."""
    per_batch = batch_counts(raw_products(spark, data_dir))
    per_day = per_batch.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("rows").alias("table_rows"),
        F.max_by("rows", "ingested_ts").alias("lake_rows"),
    )
    return per_day.select(
        "day",
        "n_batches",
        F.col("table_rows").cast("long"),
        F.col("lake_rows").cast("long"),
        (F.col("table_rows") - F.col("lake_rows")).cast("long").alias("surplus"),
    )
