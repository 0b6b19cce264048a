"""Live views of how the feed is loaded and how it answers, over all runs: request sessions and outages.

Both are spans in the time order of all attempts, and attempts may arrive late.  The
attempts are kept by day.  When a batch arrives, spans that were settled before its
earliest attempt stay as they are, and only attempts after them are read and ordered
again.  So current input costs a look at the latest spans, and a late attempt corrects the
spans it touches.  An attempt that is logged twice counts once.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.time import utc_date
from larder.operators.timeline import with_latest, with_neighbours
from larder.schema import RETRYABLE_STATUS
from larder.streaming.common import VersionedTable, run_until_caught_up

SESSION_GAP = timedelta(seconds=60)
OUTAGE_GAP = timedelta(hours=1)
OUTAGE_FAILURES = 5

ATTEMPTS = "attempt_id long, run_id long, requested_at timestamp, failed boolean"
SESSIONS = "started_at timestamp, last_requested_at timestamp, n_attempts long, n_runs long, n_failed long, settled_at timestamp"
SERIES = (
    "first_attempt_id long, opened_at timestamp, closed_at timestamp, n_failures long, n_runs long, "
    "last_requested_at timestamp, settled_at timestamp"
)


def plain_attempts(log: DataFrame) -> DataFrame:
    """The log's columns that matter here; an attempt failed if it timed out or was told to come back later."""
    failed = F.col("timed_out") | F.coalesce(F.col("status_code") == RETRYABLE_STATUS, F.lit(False))
    return log.select("attempt_id", "run_id", "requested_at", failed.alias("failed"))


def sessions_of(attempts: DataFrame) -> DataFrame:
    """Unbroken stretches of requests: each at most a minute after the one before."""
    placed = with_neighbours(attempts, ["requested_at", "attempt_id"])
    begins = F.col("before").isNull() | (F.col("requested_at") > F.col("before.requested_at") + F.lit(SESSION_GAP))
    spans = with_latest(placed, "requested_at", F.when(begins, F.col("requested_at"))).groupBy(F.col("latest").alias("started_at"))
    found = spans.agg(
        F.max("requested_at").alias("last_requested_at"),
        F.count("*").alias("n_attempts"),
        F.count_distinct("run_id").alias("n_runs"),
        F.count_if("failed").alias("n_failed"),
    )
    return found.withColumn("settled_at", F.col("last_requested_at") + F.lit(SESSION_GAP))


def failure_series_of(attempts: DataFrame) -> DataFrame:
    """Rows of consecutive failures, each at most an hour after the one before; ``opened_at`` is NULL below five."""
    placed = with_neighbours(attempts, ["requested_at", "attempt_id"])
    near = F.col("requested_at") <= F.col("before.requested_at") + F.lit(OUTAGE_GAP)
    begins = F.col("failed") & ~F.coalesce(F.col("before.failed") & near, F.lit(False))
    marked = with_latest(placed, "requested_at", F.when(begins, F.struct("position", "attempt_id"))).where("failed")
    fifth = F.col("position") == F.col("latest.position") + OUTAGE_FAILURES - 1
    last = F.max(F.struct("position", "requested_at", "after"))
    found = marked.groupBy(F.col("latest.attempt_id").alias("first_attempt_id")).agg(
        F.max(F.when(fifth, F.col("requested_at"))).alias("opened_at"),
        F.count("*").alias("n_failures"),
        F.count_distinct("run_id").alias("n_runs"),
        last.alias("last"),
    )
    quiet = F.col("last.requested_at") + F.lit(OUTAGE_GAP)
    answered = ~F.col("last.after.failed") & (F.col("last.after.requested_at") <= quiet)
    closed = F.when(answered, F.col("last.after.requested_at")).otherwise(quiet)
    return found.select(
        "first_attempt_id",
        "opened_at",
        closed.alias("closed_at"),
        "n_failures",
        "n_runs",
        F.col("last.requested_at").alias("last_requested_at"),
        closed.alias("settled_at"),
    )


def keep_spans(
    spark: SparkSession, log: DataFrame, spans_of: Callable[[DataFrame], DataFrame], schema: str, root: str, checkpoint: str
) -> DataFrame:
    """Keep the spans of a streamed attempt log current under ``root``; returns them once caught up.

    ``settled_at`` is the last instant at which one more attempt could change a span.
    A batch that runs again starts from the same earlier spans and gives the same ones.
    """
    table = VersionedTable(f"{root}/spans")
    store = f"{root}/attempts"

    def update(batch: DataFrame, batch_id: int) -> None:
        own = f"{store}/batch={batch_id}"
        dated = batch.withColumn("day", utc_date(F.col("requested_at")))
        dated.write.mode("overwrite").partitionBy("day").parquet(own)
        earliest = spark.read.schema(ATTEMPTS).parquet(own).agg(F.min("requested_at").alias("at")).where("at IS NOT NULL")
        before = table.read(spark, schema, before=batch_id)
        kept = before.join(F.broadcast(earliest), F.col("settled_at") < F.col("at")).drop("at")
        resume = kept.agg(F.max("last_requested_at").alias("at")).first().at
        attempts = spark.read.schema(f"{ATTEMPTS}, day date").option("basePath", store).parquet(f"{store}/batch=*")
        if resume is not None:
            after = F.lit(resume)
            attempts = attempts.where((F.col("day") >= utc_date(after)) & (F.col("requested_at") > after))
        again = spans_of(attempts.drop("day", "batch").dropDuplicates(["attempt_id"]))
        table.commit(kept.unionByName(again), batch_id)

    run_until_caught_up(plain_attempts(log).writeStream.foreachBatch(update), checkpoint)
    return table.read(spark, schema)


def stream_feed_sessions(spark: SparkSession, log: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Sessions of requests over all runs, with their failures."""
    return keep_spans(spark, log, sessions_of, SESSIONS, root, checkpoint).drop("settled_at")


def stream_feed_outages(spark: SparkSession, log: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Alarms of a feed that stopped answering: raised at the fifth failure in a row, closed by an answer or a quiet hour."""
    series = keep_spans(spark, log, failure_series_of, SERIES, root, checkpoint)
    return series.where("opened_at IS NOT NULL").drop("last_requested_at", "settled_at")
