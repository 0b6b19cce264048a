"""The live catalog: from page bodies of the feed to a checked product dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.time import iso_text
from larder.operators.quality import Rule
from larder.plans.merging import publish_if_it_passes, repaired_rows
from larder.plans.models import dim_products
from larder.schema import RAW_COLUMNS
from larder.sinks.tables import table_exists
from larder.sources.pages import classify_pages, records_and_rejects
from larder.streaming.common import folder_stream, run_until_caught_up
from larder.streaming.jobs import stream_current_products

CLEAN, BAD_ROW, BAD_PAGE = "clean", "quarantined_row", "quarantined_page"


def judged_records(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """The records of page bodies as raw rows stamped with their page's arrival, each with its ``outcome`` and ``reasons``."""
    rows = records_and_rejects(classify_pages(pages), "page_id", "received_at")
    rows = repaired_rows(rows.withColumn("ingested_at", iso_text(F.col("received_at"))), rules)
    unusable = F.col("reason").isNotNull()
    outcome = F.when(unusable, BAD_PAGE).when(F.size("reasons") > 0, BAD_ROW).otherwise(CLEAN)
    reasons = F.when(unusable, F.array("reason")).otherwise(F.col("reasons"))
    return rows.select("page_id", "record_index", *RAW_COLUMNS, reasons.alias("reasons"), outcome.alias("outcome"))


def stream_feed_to_catalog(
    spark: SparkSession, pages: DataFrame, rules: list[Rule], table: str, root: str, checkpoint: str
) -> DataFrame:
    """Take in newly arrived pages and publish the product dimension that follows from all pages so far.

    A first stream parses every page once and writes its rows to ``<root>/rows``, parted by
    outcome: clean rows, rows that fail a check, and pages that cannot be used, the latter
    two with their reasons.  A second one merges clean rows into the current products and
    publishes their dimension, if it passes its checks, in one catalog step; until
    then readers see the previous one.  Both go on from their checkpoints, and merging a
    row again changes nothing.  ``rules`` apply to pages that arrive from now on.
    """
    rows = judged_records(pages, rules)
    sink = rows.writeStream.partitionBy("outcome").format("parquet").option("path", f"{root}/rows")
    run_until_caught_up(sink, f"{checkpoint}/rows")
    clean = folder_stream(spark, f"{root}/rows", rows.schema).where(F.col("outcome") == CLEAN).select(*RAW_COLUMNS)

    def publish(products: DataFrame) -> None:
        publish_if_it_passes(spark, dim_products(products), rules, table)

    current = stream_current_products(spark, clean, f"{root}/current", f"{checkpoint}/current", publish)
    if not table_exists(spark, table):
        publish(current)
    return spark.table(table)
