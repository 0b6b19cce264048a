"""Lake queries: backfill by day, read a day range, replay batches, compact files.

Each query writes into a fresh folder under the session's checkpoint directory
(shared storage on a cluster) and returns what it reads back.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.time import iso_to_ts, utc_date
from larder.operators.difference import table_difference
from larder.schema import RAW_COLUMNS
from larder.sinks.lake import (
    compact_days,
    read_day_range,
    read_lake,
    with_day_parts,
    with_stamp_day_parts,
    write_days,
)
from larder.sources.tables import raw_products
from larder.workspace import new_work_dir

# Default day range for the range read: the turn of the year.
RANGE_FIRST = date(2025, 12, 1)
RANGE_LAST = date(2026, 1, 31)


def backfill_lake(raw: DataFrame, lake_root: str) -> None:
    """Write every raw row to the partition of its batch's UTC day; all batches of a day are kept."""
    write_days(with_stamp_day_parts(raw.select(*RAW_COLUMNS)), lake_root)


def lake_backfill_by_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the whole raw table into a new lake and read the lake back."""
    root = new_work_dir(spark, "lake")
    backfill_lake(raw_products(spark, data_dir), root)
    return read_lake(spark, root)


def lake_range_read_query(
    spark: SparkSession, data_dir: str, first: date = RANGE_FIRST, last: date = RANGE_LAST
) -> DataFrame:
    """Backfill a lake, then read only the partitions of days in [first, last]."""
    root = new_work_dir(spark, "lake")
    backfill_lake(raw_products(spark, data_dir), root)
    return read_day_range(spark, root, first, last)


def latest_batch_per_day(raw: DataFrame) -> DataFrame:
    """The rows of each UTC day's latest batch (distinct ingested_at instant), repeats kept."""
    rows = raw.select(*RAW_COLUMNS).withColumn("_ts", iso_to_ts(F.col("ingested_at")))
    rows = rows.withColumn("_day", utc_date(F.col("_ts")))
    latest = rows.groupBy("_day").agg(F.max("_ts").alias("_ts"))
    # One row per calendar day in the feed: a small, bounded side.
    keep = rows.join(F.broadcast(latest), ["_day", "_ts"], "left_semi")
    return with_day_parts(keep, F.col("_day")).drop("_day", "_ts")


def replay_batches(raw: DataFrame, lake_root: str) -> None:
    """Replay loaded batches into the lake, where a later batch of a day replaces earlier ones.

    Replacing a day with each of its batches in time order leaves exactly the
    day's latest batch, so only that batch is written (dynamic overwrite of the
    day).  Rerunning, or replaying any batches and then the latest per day,
    gives the same lake.
    """
    write_days(latest_batch_per_day(raw), lake_root)


def lake_replay_loads_query(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "lake")
    replay_batches(raw_products(spark, data_dir), root)
    return read_lake(spark, root)


def rows_replaced_in_lake_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that the lake no longer holds, because a later batch of their day replaced them.

    A lake of every batch is compared with the lake that replays leave; days with one
    batch are equal and are not compared row by row.  ``n_copies`` counts equal rows.
    """
    work = new_work_dir(spark, "lakes")
    backfill_lake(raw_products(spark, data_dir), f"{work}/all")
    replay_batches(raw_products(spark, data_dir), f"{work}/kept")
    lakes = [read_lake(spark, f"{work}/{name}") for name in ("all", "kept")]
    gone = table_difference(*lakes, F.concat("year", "month", "day"))
    return gone.select(*(F.col(f"row.{c}") for c in RAW_COLUMNS), (F.col("n_left") - F.col("n_right")).alias("n_copies"))


def compact_lake(spark: SparkSession, lake_root: str) -> DataFrame:
    """Compact the fragmented days of a lake folder; return the whole lake."""
    compact_days(spark, lake_root)
    return read_lake(spark, lake_root)
