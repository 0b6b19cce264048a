"""The streaming jobs: lake to table, pages to raw records, current products, daily volume, fetch monitor."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.time import iso_to_ts, utc_date
from larder.plans.feed import page_outcomes
from larder.plans.models import current_products, stg_products
from larder.schema import RAW_COLUMNS
from larder.sinks.lake import lake_schema
from larder.sources.pages import classify_pages, records_and_rejects
from larder.streaming.common import BucketedTable, VersionedTable, folder_stream, run_until_caught_up


def stream_lake_into_table(
    spark: SparkSession, lake_root: str, table_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Load every lake file into the raw table exactly once, across any number of stops and restarts.

    The file source records the files it has processed in the checkpoint and
    the Parquet sink commits each batch in its own log, so a restart skips files
    already loaded and never writes a batch twice.  Partition columns are not
    stored in the table.
    """
    lake = folder_stream(spark, lake_root, lake_schema(), max_files_per_trigger).select(*RAW_COLUMNS)
    run_until_caught_up(lake.writeStream.format("parquet").option("path", table_root), checkpoint)
    return spark.read.parquet(table_root).select(*RAW_COLUMNS)


def stream_pages_into_raw(
    spark: SparkSession, pages: DataFrame, root: str, checkpoint: str
) -> tuple[DataFrame, DataFrame]:
    """Unnest streamed page bodies into typed records and quarantine unparseable pages; returns both tables.

    One stream parses each page once and writes both, to ``<root>/rejected=false`` and
    ``<root>/rejected=true``.  The Parquet sink commits them together, so a restart never
    repeats a (page_id, record_index).
    """
    rows = records_and_rejects(classify_pages(pages), "page_id", "run_id", "page")
    rows = rows.withColumn("rejected", F.col("reason").isNotNull())
    run_until_caught_up(rows.writeStream.partitionBy("rejected").format("parquet").option("path", root), checkpoint)
    written = spark.read.schema(rows.schema).parquet(root)
    records = written.where(~F.col("rejected")).drop("reason", "rejected")
    return records, written.where("rejected").select("page_id", "run_id", "page", "reason")


def stream_current_products(
    spark: SparkSession,
    raw: DataFrame,
    table_root: str,
    checkpoint: str,
    publish: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Keep the current-products table up to date as raw rows stream in.

    Each micro-batch is merged with the earlier rows of the buckets that it touches, and
    the newest row of every product stays.  Neither the order of arrival nor a repeated
    batch changes the result.  ``publish`` gets the whole table after every batch.
    """
    table = BucketedTable(table_root, stg_products(spark.createDataFrame([], raw.schema)).schema, "product_id")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.update(stg_products(batch), current_products)
        if publish:
            publish(table.read(spark))

    run_until_caught_up(raw.writeStream.foreachBatch(upsert), checkpoint)
    return table.read(spark)


def stream_daily_volume(spark: SparkSession, raw: DataFrame, out_root: str, checkpoint_root: str) -> DataFrame:
    """Running daily load counts; late batches count on their own UTC day and no row is dropped.

    Row counts are a streaming aggregate per day.  Distinct batches and products
    per day come from a second stream that removes repeated (day, kind, value)
    tokens with checkpointed de-duplication state before counting them.
    """
    rows = raw.select("id", "ingested_at").withColumn("day", utc_date(iso_to_ts(F.col("ingested_at"))))
    counts = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("id").isNull()).alias("n_null_id")
    )
    tokens = rows.select(
        "day",
        F.inline(
            F.array(
                F.struct(F.lit("batch").alias("kind"), F.unix_micros(iso_to_ts(F.col("ingested_at"))).cast("string").alias("value")),
                F.struct(F.lit("product").alias("kind"), F.col("id").alias("value")),
            )
        ),
    ).where(F.col("value").isNotNull())
    distinct_counts = tokens.dropDuplicates(["day", "kind", "value"]).groupBy("day", "kind").agg(
        F.count(F.lit(1)).alias("n")
    )
    counts_table = VersionedTable(f"{out_root}/counts")
    distinct_table = VersionedTable(f"{out_root}/distinct")
    run_until_caught_up(
        counts.writeStream.outputMode("complete").foreachBatch(lambda df, bid: counts_table.commit(df, bid)),
        f"{checkpoint_root}/counts",
    )
    run_until_caught_up(
        distinct_counts.writeStream.outputMode("complete").foreachBatch(lambda df, bid: distinct_table.commit(df, bid)),
        f"{checkpoint_root}/distinct",
    )
    c = counts_table.read(spark, "day date, n_rows long, n_null_id long")
    d = distinct_table.read(spark, "day date, kind string, n long")
    per_day = d.groupBy("day").agg(
        F.sum(F.when(F.col("kind") == "batch", F.col("n"))).alias("n_batches"),
        F.sum(F.when(F.col("kind") == "product", F.col("n"))).alias("n_products"),
    )
    return c.join(per_day, "day", "left").select(
        "day",
        F.coalesce("n_batches", F.lit(0)).cast("long").alias("n_batches"),
        F.col("n_rows").cast("long"),
        F.coalesce("n_products", F.lit(0)).cast("long").alias("n_products"),
        F.col("n_null_id").cast("long"),
    )


def stream_fetch_monitor(spark: SparkSession, attempts: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Live page fetch outcomes from the attempt log; a repeated attempt_id counts once."""
    outcomes = page_outcomes(attempts.dropDuplicates(["attempt_id"]))
    table = VersionedTable(out_root)
    run_until_caught_up(
        outcomes.writeStream.outputMode("complete").foreachBatch(lambda df, bid: table.commit(df, bid)), checkpoint
    )
    schema = page_outcomes(spark.createDataFrame([], attempts.schema)).schema
    return table.read(spark, schema)
