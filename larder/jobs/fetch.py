"""Fetch many runs from the live feed, then land and load each complete batch.

Every run stands alone: a page that the feed refuses, or a body that cannot be used,
fails its run, which then writes nothing, and the other runs go on.  What the feed
delivered is written before anything else happens, so no page is requested again by
later steps.  (A task that is lost while it requests pages starts its runs again.)

The lake keeps one batch per UTC day, the last one landed.  All batches land together in
a folder of the lake that its readers do not see, and each day is then replaced by its
batch with the latest stamp.  So the steps do not grow with the batches of a day, and no
reader meets two of them.  Each batch is read back from the lake and appended to the raw
table that its run names.  Raw tables made here keep each row's run in a last column.
"""

import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.feed import USABLE_STATES
from larder.functions.time import iso_text, utc_date
from larder.schema import LAKE_PARTITION_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from larder.sinks.lake import with_day_parts, write_days
from larder.sinks.tables import append_rows, ensure_namespace
from larder.sources.feed import FeedUnavailable, Requests
from larder.sources.pages import classify_pages, unnest_records
from larder.workspace import new_work_dir

FETCHED = "run_id long, page int, attempts int, received_at timestamp, body string, failure string"
#: Where batches land in the lake; Spark's readers pass over names that begin so.
LANDED = "_landed"
TABLE_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("run_id", T.LongType())])


def live_requests(url: str) -> Callable[[dict], Requests]:
    """Request each run's pages from ``url`` with the run's own page size, fields and sender."""
    return lambda run: Requests(url, run["page_size"], run["fields"], run["user_agent"])


def fetch_runs(runs: DataFrame, requests_of: Callable[[dict], Requests], tasks: int = 1) -> DataFrame:
    """Request pages 1 to ``n_pages`` of every run: a row per page, and one with ``failure`` if the run broke off.

    ``requests_of`` turns a run's row into the way its pages are requested.  Each task
    sends one request at a time; more tasks multiply the load on the feed.
    """
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.timestamp("us", "UTC"), pa.string(), pa.string()]
    names = [column.split()[0] for column in FETCHED.split(", ")]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                run = batch.slice(at, 1).to_pylist()[0]
                rows = []
                try:
                    for page, answer, attempts in requests_of(run).pages(1, run["n_pages"]):
                        received = answer.received_at or datetime.now(timezone.utc)
                        rows.append((run["run_id"], page, attempts, received, answer.body, None))
                except (FeedUnavailable, OSError) as failure:
                    rows.append((run["run_id"], None, None, None, None, str(failure)))
                if rows:
                    arrays = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(arrays, names=names)

    return runs.repartition(tasks, "run_id").sortWithinPartitions("run_id").mapInArrow(fetch, FETCHED)


def judged_runs(runs: DataFrame, fetched: DataFrame, pages: DataFrame) -> DataFrame:
    """Per run: why it failed, its records, its stamp, and whether it is the last batch of its day (NULL: nothing to land)."""
    bad = F.min(F.when(~F.col("body_state").isin(list(USABLE_STATES)), F.struct("page", "body_state")))
    bodies = pages.groupBy("run_id").agg(
        bad.alias("bad"), F.sum("n_records").alias("fetched"), F.max("received_at").alias("stamp")
    )
    broken = fetched.where("failure IS NOT NULL").select("run_id", "failure")
    judged = runs.select("run_id", "target_table").join(bodies, "run_id", "left").join(broken, "run_id", "left")
    unusable = F.when(F.col("bad").isNotNull(), F.format_string("body of page %d is %s", "bad.page", "bad.body_state"))
    judged = judged.withColumn("failure", F.coalesce("failure", unusable)).drop("bad")
    judged = judged.withColumn("fetched", F.coalesce("fetched", F.lit(0)).cast("long"))
    complete = F.col("failure").isNull() & (F.col("fetched") > 0)
    judged = judged.withColumn("landed_on", F.when(complete, utc_date(F.col("stamp"))))
    batch = F.struct("stamp", "run_id")
    last = batch == F.max(batch).over(Window.partitionBy("landed_on"))
    return judged.withColumn("last", F.when(F.col("landed_on").isNotNull(), last))


def fetch_land_load(
    spark: SparkSession,
    runs: DataFrame,
    requests_of: Callable[[dict], Requests],
    lake_root: str,
    namespace: str,
    namespace_location: str | None = None,
    tasks: int = 1,
) -> DataFrame:
    """Fetch all runs, land each complete batch in the lake and append it to its raw table.

    Returns a row per run: ``run_id``, ``target_table``, ``failure`` (NULL if it went
    well) and its records ``fetched``, ``written`` to the lake and ``loaded``, counted in
    the bodies, in the lake's files and in the raw table.
    """
    work = new_work_dir(spark, "fetched-runs")
    fetch_runs(runs, requests_of, tasks).write.parquet(f"{work}/fetched")
    fetched = spark.read.parquet(f"{work}/fetched")
    classify_pages(fetched.where("failure IS NULL")).drop("doc", "body").write.parquet(f"{work}/pages")
    pages = spark.read.parquet(f"{work}/pages")
    judged_runs(runs, fetched, pages).write.parquet(f"{work}/runs")
    judged = spark.read.parquet(f"{work}/runs")
    ensure_namespace(spark, namespace, namespace_location)
    tables = [row.target_table for row in judged.where("last IS NOT NULL").select("target_table").distinct().collect()]
    batches = with_day_parts(judged.where("last IS NOT NULL"), F.col("landed_on"))
    batches = batches.select("run_id", "target_table", "stamp", "last", *LAKE_PARTITION_COLUMNS)
    stamped = unnest_records(pages, "run_id").join(batches, "run_id").withColumn("ingested_at", iso_text(F.col("stamp")))
    stamped = stamped.select(*TABLE_SCHEMA.names, "target_table", "last", *LAKE_PARTITION_COLUMNS)
    landing = f"{lake_root.rstrip('/')}/{LANDED}/{uuid.uuid4().hex[:12]}"
    write_days(stamped, landing)
    landed = spark.read.schema(stamped.schema).parquet(landing)
    write_days(landed.where("last").select(*RAW_COLUMNS, *LAKE_PARTITION_COLUMNS), lake_root)
    for table in tables:
        own = landed.where(F.col("target_table") == table)
        append_rows(spark, own.select(*TABLE_SCHEMA.names), f"{namespace}.{table}", TABLE_SCHEMA)
    written = landed.groupBy("run_id").agg(F.count("*").alias("written"))
    report = judged.select("run_id", "target_table", "failure", "fetched").join(written, "run_id", "left")
    loaded = loaded_rows(spark, namespace, tables).groupBy("run_id").agg(F.count("*").alias("loaded"))
    return report.join(loaded, "run_id", "left").fillna(0, ["written", "loaded"])


def loaded_rows(spark: SparkSession, namespace: str, tables: list[str]) -> DataFrame:
    """The rows of several raw tables together, each with its run."""
    rows = spark.createDataFrame([], TABLE_SCHEMA)
    for table in tables:
        rows = rows.unionByName(spark.table(f"{namespace}.{table}").select(*TABLE_SCHEMA.names))
    return rows
