"""Feed reports: page bodies, record fields, schema drift and the HTTP attempt log.

The attempt log repeats about 1% of its rows (same ``attempt_id``).  Reports
that group by page first repartition by (run, page), so removing the repeats
and aggregating share one shuffle.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.feed import NO_PRODUCTS, OK, element_members, json_type
from larder.functions.time import floor_div, utc_date
from larder.schema import MAX_ATTEMPTS, PAGE_PAUSE_MS, RETRYABLE_STATUS
from larder.sources.pages import classify_pages, page_elements, quarantined_pages, unnest_records
from larder.sources.tables import read_table
from larder.workspace import checkpoint_root, new_work_dir


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_pages(read_table(spark, data_dir, "api_pages"))


def page_record_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per received page: its body state and the number of product records it holds."""
    return _pages(spark, data_dir).select("page_id", "run_id", "page", "body_state", "n_records")


def json_envelope_unnest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed record row per products-array element of every received page.

    Pages that cannot be parsed are written to a quarantine table (page_id,
    run_id, page, reason) in the job's work folder.  Bodies are parsed once:
    the classified pages, with their typed records and without the body text,
    are checkpointed, and both outputs are read from them.
    """
    checkpoint_root(spark)
    pages = _pages(spark, data_dir).select("page_id", "run_id", "page", "body_state", "records").checkpoint(eager=True)
    quarantined_pages(pages).write.parquet(new_work_dir(spark, "page-quarantine"))
    return unnest_records(pages, "page_id", "run_id", "page")


def record_members(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Record objects, and (run_id, page_id, record_index, key, type) for each of their members."""
    elements = page_elements(_pages(spark, data_dir), "run_id", "page_id")
    objects = elements.select("run_id", "page_id", "record_index", element_members(F.col("element")).alias("m"))
    objects = objects.where(F.col("m").isNotNull())
    return objects, objects.select(
        "run_id", "page_id", "record_index", F.explode("m").alias("key", "value")
    ).select("run_id", "page_id", "record_index", "key", json_type(F.col("value")).alias("type"))


def feed_field_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key found in feed records: records having it, records with JSON null, and value types."""
    _, members = record_members(spark, data_dir)
    return members.groupBy(F.col("key").alias("field")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("type") == "null").alias("n_null"),
        F.array_sort(F.collect_set(F.when(F.col("type") != "null", F.col("type")))).alias("json_types"),
    )


def schema_drift_by_run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch run: requested fields that never arrived, arrived only sometimes, and unrequested ones."""
    objects, members = record_members(spark, data_dir)
    n_records = objects.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_records"))
    key_counts = members.groupBy("run_id", "key").agg(F.count(F.lit(1)).alias("n"))
    # One entry per distinct key of a run: bounded by the record width, not by the data.
    present = key_counts.groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "n"))).alias("present")
    )
    runs = read_table(spark, data_dir, "ingest_runs").select(
        "run_id", F.array_distinct(F.split("fields", ",")).alias("requested")
    )
    joined = n_records.join(present, "run_id", "left").join(runs, "run_id")

    def count_of(k):
        return F.coalesce(F.col("present")[k], F.lit(0))

    return joined.select(
        "run_id",
        "n_records",
        F.array_sort(F.filter("requested", lambda k: count_of(k) == 0)).alias("missing_fields"),
        F.array_sort(
            F.filter("requested", lambda k: (count_of(k) > 0) & (count_of(k) < F.col("n_records")))
        ).alias("partial_fields"),
        F.array_sort(
            F.filter(F.coalesce(F.map_keys("present"), F.array()), lambda k: ~F.array_contains("requested", k))
        ).alias("extra_fields"),
    )


def records_infer_schema_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table of all feed records: columns are the union of their keys, types inferred from values.

    Record objects are written once as JSON lines to the job's work folder and
    read back with Spark's distributed JSON schema inference, which merges the
    types seen across all records (a field that is sometimes a number and
    sometimes text becomes text).
    """
    elements = page_elements(_pages(spark, data_dir))
    objects = elements.where(F.schema_of_variant("element").startswith("OBJECT"))
    path = new_work_dir(spark, "records-json")
    objects.select(F.to_json("element").alias("value")).write.text(path)
    return spark.read.json(path)


def distinct_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attempt log with repeated deliveries of an attempt removed, clustered by (run, page)."""
    log = read_table(spark, data_dir, "fetch_attempts")
    return log.repartition("run_id", "page").dropDuplicates(["run_id", "page", "attempt_id"])


def _is_retryable():
    return (F.col("status_code") == RETRYABLE_STATUS) | F.col("timed_out")


def _backoff_seconds():
    """Backoff before retrying an attempt: 2^(attempt-1) seconds."""
    return F.expr("shiftleft(CAST(1 AS BIGINT), attempt - 1)")


def page_outcomes(attempts: DataFrame) -> DataFrame:
    """Per (run, page): attempts, retries by cause, success, final status, backoff and time span."""
    return attempts.groupBy("run_id", "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status_code") == RETRYABLE_STATUS).alias("n_503"),
        F.count_if(F.col("timed_out")).alias("n_timeouts"),
        F.max(F.coalesce(F.col("status_code") == 200, F.lit(False))).alias("succeeded"),
        F.max_by("status_code", "attempt").alias("final_status"),
        F.coalesce(F.sum(F.when(_is_retryable(), _backoff_seconds())), F.lit(0)).cast("long").alias("wait_s"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )


def page_fetch_outcomes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_outcomes(distinct_attempts(spark, data_dir))


def http_status_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and HTTP outcome: distinct attempts and total time spent."""
    log = read_table(spark, data_dir, "fetch_attempts")
    outcome = F.when(F.col("timed_out"), F.lit("timeout")).otherwise(F.col("status_code").cast("string"))
    once = log.groupBy("attempt_id").agg(
        F.first("requested_at").alias("requested_at"),
        F.first(outcome).alias("outcome"),
        F.first("elapsed_ms").alias("elapsed_ms"),
    )
    return once.groupBy(utc_date(F.col("requested_at")).alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("elapsed_ms").cast("long").alias("total_elapsed_ms")
    )


def fetch_run_outcomes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch run: outcome under the retry rules, pages fetched, attempts, backoff and failed page."""
    attempts = distinct_attempts(spark, data_dir)
    per_page = attempts.groupBy("run_id", "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.coalesce(F.col("status_code") == 200, F.lit(False))).alias("ok"),
        F.count_if(_is_retryable()).alias("retryable"),
        F.max(
            F.coalesce((F.col("status_code") != 200) & (F.col("status_code") != RETRYABLE_STATUS), F.lit(False))
        ).alias("hard_error"),
        F.coalesce(F.sum(F.when(_is_retryable(), _backoff_seconds())), F.lit(0)).alias("wait_s"),
    )
    gave_up = (~F.col("ok")) & (F.col("retryable") >= MAX_ATTEMPTS)
    aborted = F.col("hard_error")
    per_run = per_page.groupBy("run_id").agg(
        F.count_if("ok").alias("pages_ok"),
        F.collect_set(F.when(F.col("ok"), F.col("page"))).alias("ok_pages"),
        F.sum("attempts").alias("attempts"),
        F.sum("wait_s").alias("retry_wait_s"),
        F.min(F.when(gave_up, F.col("page"))).alias("gave_up_page"),
        F.min(F.when(aborted, F.col("page"))).alias("aborted_page"),
    )
    runs = read_table(spark, data_dir, "ingest_runs").select("run_id", "n_pages")
    joined = runs.join(per_run, "run_id", "left")
    all_ok = F.forall(
        F.sequence(F.lit(1), F.greatest(F.col("n_pages"), F.lit(1))),
        lambda p: F.array_contains(F.coalesce(F.col("ok_pages"), F.array().cast("array<int>")), p),
    )
    outcome = (
        F.when(F.col("n_pages") == 0, F.lit("no_pages"))
        .when(all_ok, F.lit("succeeded"))
        .when(F.col("gave_up_page").isNotNull(), F.lit("gave_up"))
        .when(F.col("aborted_page").isNotNull(), F.lit("aborted"))
        .otherwise(F.lit("incomplete"))
    )
    failed = (
        F.when(outcome == "gave_up", F.col("gave_up_page"))
        .when(outcome == "aborted", F.col("aborted_page"))
    )
    return joined.select(
        "run_id",
        "n_pages",
        outcome.alias("outcome"),
        F.coalesce("pages_ok", F.lit(0)).cast("long").alias("pages_ok"),
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.coalesce("retry_wait_s", F.lit(0)).cast("long").alias("retry_wait_s"),
        failed.cast("int").alias("failed_page"),
    )


def first_delivery_per_page(classified: DataFrame) -> DataFrame:
    """Per (run, page), the received body with the smallest page_id (repeat deliveries ignored)."""
    return classified.groupBy("run_id", "page").agg(
        F.min_by(F.struct("page_id", "body_state", "n_records"), "page_id").alias("p")
    ).select("run_id", "page", "p.page_id", "p.body_state", "p.n_records")


def run_row_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch run: pages received, records fetched, bad pages and whether the batch would be written."""
    return run_row_counts(_pages(spark, data_dir), read_table(spark, data_dir, "ingest_runs"))


def run_row_counts(classified: DataFrame, runs: DataFrame) -> DataFrame:
    """The row counts of ``runs`` from their classified pages."""
    firsts = first_delivery_per_page(classified.select("page_id", "run_id", "page", "body_state", "n_records"))
    runs = runs.select("run_id", "n_pages")
    in_range = firsts.join(runs, "run_id").where((F.col("page") >= 1) & (F.col("page") <= F.col("n_pages")))
    per_run = in_range.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages_received"),
        F.sum(F.when(F.col("body_state").isin(OK, NO_PRODUCTS), F.col("n_records"))).alias("records_fetched"),
        F.count_if(~F.col("body_state").isin(OK, NO_PRODUCTS)).alias("bad_pages"),
    )
    out = runs.join(per_run, "run_id", "left").select(
        "run_id",
        "n_pages",
        F.coalesce("pages_received", F.lit(0)).cast("long").alias("pages_received"),
        F.coalesce("records_fetched", F.lit(0)).cast("long").alias("records_fetched"),
        F.coalesce("bad_pages", F.lit(0)).cast("long").alias("bad_pages"),
    )
    return out.withColumn(
        "writable",
        (F.col("pages_received") == F.col("n_pages")) & (F.col("bad_pages") == 0) & (F.col("records_fetched") > 0),
    )


def page_request_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and page after the first: time from finishing the previous page to requesting this one."""
    attempts = distinct_attempts(spark, data_dir)
    done_micros = F.unix_micros("requested_at") + F.col("elapsed_ms").cast("long") * 1000
    per_page = attempts.groupBy("run_id", "page").agg(
        F.min("requested_at").alias("next_at"),
        F.min_by(F.when(F.col("status_code") == 200, done_micros), F.when(F.col("status_code") == 200, F.col("attempt"))).alias("done_micros"),
    )
    # A run has at most a few pages, so the per-run window is small.
    prev = Window.partitionBy("run_id").orderBy("page")
    with_prev = per_page.select(
        "run_id",
        "page",
        "next_at",
        F.lag("page").over(prev).alias("prev_page"),
        F.lag("done_micros").over(prev).alias("prev_done"),
    )
    gaps = with_prev.where(
        (F.col("page") > 1) & (F.col("prev_page") == F.col("page") - 1) & F.col("prev_done").isNotNull()
    )
    gap_ms = floor_div(F.unix_micros("next_at") - F.col("prev_done"), 1000)
    return gaps.select("run_id", "page", gap_ms.alias("gap_ms"), (gap_ms < PAGE_PAUSE_MS).alias("below_pause"))
