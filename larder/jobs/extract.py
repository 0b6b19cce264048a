"""Extract a fetch run's pages into the lake and append the batch to the raw table.

The run's pages are checked as a whole before anything is written: every page
1..n_pages must have arrived with a usable body, otherwise the run fails and
writes nothing.  A batch with zero records writes nothing either.  The batch is
stamped with the run instant, landed as that instant's UTC day (replacing only
that day), read back from the lake and appended to the raw table.
"""

import uuid
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.functions.feed import USABLE_STATES
from larder.functions.time import iso_stamp
from larder.plans.feed import first_delivery_per_page
from larder.schema import RAW_COLUMNS, RAW_SCHEMA
from larder.sinks.lake import day_dir, write_days
from larder.sinks.tables import append_rows, ensure_namespace
from larder.sources.feed import FeedSource, read_feed_pages
from larder.sources.pages import classify_pages, unnest_records
from larder.workspace import new_work_dir


class RunFailed(RuntimeError):
    """A fetch run cannot be loaded: a page is missing or its body is unusable."""


@dataclass
class RunPlan:
    """What a fetch run asked for."""

    run_id: int
    n_pages: int
    target_table: str


@dataclass
class ExtractReport:
    """Counts the extract job reports."""

    run_id: int
    records_per_page: dict[int, int] = field(default_factory=dict)
    fetched: int = 0
    written: int = 0
    loaded: int = 0
    day: date | None = None
    lake_day_dir: str | None = None
    table: str | None = None


def run_plan(runs: DataFrame, run_id: int) -> RunPlan:
    """Read one run's request settings (a single row) from the run table."""
    rows = runs.where(F.col("run_id") == F.lit(run_id)).select("run_id", "n_pages", "target_table").take(2)
    if len(rows) != 1:
        raise RunFailed(f"run {run_id} is not in the run table exactly once")
    r = rows[0]
    return RunPlan(int(r.run_id), int(r.n_pages), r.target_table)


def run_pages(pages: DataFrame, plan: RunPlan) -> DataFrame:
    """The run's pages 1..n_pages, each once (a repeated delivery is ignored), classified."""
    classified = classify_pages(pages.where(F.col("run_id") == F.lit(plan.run_id)))
    firsts = first_delivery_per_page(classified.select("page_id", "run_id", "page", "body_state", "n_records"))
    kept = firsts.where(F.col("page").between(1, plan.n_pages)).select("page_id")
    return classified.join(kept, "page_id", "left_semi")


def check_run(pages: DataFrame, plan: RunPlan) -> dict[int, int]:
    """Validate a run's pages and return records per page; raise RunFailed when unusable.

    Only one summary row per page of the run comes back to the driver.
    """
    summary = pages.select("page", "body_state", "n_records").collect()
    if len(summary) > plan.n_pages:
        raise RunFailed(f"run {plan.run_id}: more pages than requested")
    states = {int(r.page): (r.body_state, r.n_records) for r in summary}
    missing = [p for p in range(1, plan.n_pages + 1) if p not in states]
    if missing:
        raise RunFailed(f"run {plan.run_id}: pages {missing} never arrived")
    bad = {p: s for p, (s, _) in states.items() if s not in USABLE_STATES}
    if bad:
        raise RunFailed(f"run {plan.run_id}: unusable page bodies {bad}")
    return {p: int(n or 0) for p, (_, n) in sorted(states.items())}


def stamped_batch(pages: DataFrame, run_at: datetime) -> DataFrame:
    """The run's records with the eleven declared fields and the batch stamp."""
    records = unnest_records(pages, "page", "page_id")
    return records.withColumn("ingested_at", F.lit(iso_stamp(run_at))).select(*RAW_COLUMNS)


def ingest_run_to_lake(
    spark: SparkSession, pages: DataFrame, runs: DataFrame, run_id: int, run_at: datetime, lake_root: str
) -> ExtractReport:
    """Fetch-guard-stamp-land: turn one run's pages into a single replaced UTC day of the lake."""
    return land_pages(pages, run_plan(runs, run_id), run_at, lake_root)


def land_pages(pages: DataFrame, plan: RunPlan, run_at: datetime, lake_root: str) -> ExtractReport:
    """Check a run's pages as a whole, then stamp their records and land them as one UTC day of the lake."""
    report = ExtractReport(plan.run_id)
    if plan.n_pages == 0:
        return report
    pages_of_run = run_pages(pages, plan)
    report.records_per_page = check_run(pages_of_run, plan)
    report.fetched = sum(report.records_per_page.values())
    if report.fetched == 0:
        return report
    day = run_at.astimezone(timezone.utc).date()
    batch = stamped_batch(pages_of_run, run_at)
    landed = batch.withColumn("year", F.lit(f"{day.year:04d}")).withColumn(
        "month", F.lit(f"{day.month:02d}")
    ).withColumn("day", F.lit(f"{day.day:02d}"))
    written = Observation(f"land_{uuid.uuid4().hex[:8]}")
    write_days(landed.observe(written, F.count(F.lit(1)).alias("rows")), lake_root)
    report.day = day
    report.lake_day_dir = day_dir(lake_root, day)
    report.written = int(written.get["rows"])
    return report


def load_lake_day(spark: SparkSession, day_folder: str, table: str, namespace_location: str | None = None) -> int:
    """Append one landed lake day to a raw table, creating its namespace and the table when missing.

    The day's files carry no partition columns; a column missing from them is
    NULL in the appended rows; extra columns or lossy type changes are rejected.
    Returns the rows loaded.
    """
    namespace = table.rsplit(".", 1)[0] if "." in table else None
    if namespace:
        ensure_namespace(spark, namespace, namespace_location)
    day_rows = spark.read.parquet(day_folder)
    return append_rows(spark, day_rows, table, RAW_SCHEMA)


def extract_and_load(
    spark: SparkSession,
    pages: DataFrame,
    runs: DataFrame,
    run_id: int,
    run_at: datetime,
    lake_root: str,
    namespace: str,
    namespace_location: str | None = None,
) -> ExtractReport:
    """Whole extract script: land the run's batch as one lake day, then append it to the raw table.

    The raw table is ``<namespace>.<target_table of the run>``.
    """
    report = ingest_run_to_lake(spark, pages, runs, run_id, run_at, lake_root)
    if report.written == 0:
        return report
    report.table = f"{namespace}.{run_plan(runs, run_id).target_table}"
    report.loaded = load_lake_day(spark, report.lake_day_dir, report.table, namespace_location)
    return report


def fetch_and_load(
    spark: SparkSession,
    url: str,
    n_pages: int,
    run_at: datetime,
    lake_root: str,
    table: str,
    namespace_location: str | None = None,
    source: type[FeedSource] = FeedSource,
    **options,
) -> ExtractReport:
    """Request pages from the live feed, land their records as one lake day and append them to a raw table.

    The pages are written before they are checked and parsed, so none is requested
    twice.  ``options`` are those of the feed source.
    """
    plan = RunPlan(0, n_pages, table)
    if n_pages <= 0:
        return ExtractReport(plan.run_id)
    folder = new_work_dir(spark, "fetched-pages")
    read_feed_pages(spark, url, n_pages, source, **options).write.parquet(folder)
    pages = spark.read.parquet(folder).select(
        F.col("page").cast("long").alias("page_id"), F.lit(plan.run_id).cast("long").alias("run_id"), "page", "body"
    )
    report = land_pages(pages, plan, run_at, lake_root)
    if report.written:
        report.table = table
        report.loaded = load_lake_day(spark, report.lake_day_dir, table, namespace_location)
    return report
