"""Streaming jobs restart from their checkpoints without losing or repeating input."""

import tempfile

from pyspark.sql import functions as F

from larder.plans.lake import backfill_lake
from larder.plans.models import current_products, stg_products
from larder.plans.feed import page_outcomes, distinct_attempts
from larder.schema import RAW_COLUMNS, STG_COLUMNS
from larder.sources.tables import raw_products, read_table
from larder.streaming.jobs import stream_current_products, stream_fetch_monitor, stream_lake_into_table
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir


def test_lake_days_arriving_in_two_waves_load_exactly_once(spark):
    work = tempfile.mkdtemp(prefix="larder-stream-test-")
    raw = raw_products(spark, data_dir("odd"))
    stamped_day = F.substring("ingested_at", 1, 7)
    first, second = raw.where(stamped_day < "2026-01"), raw.where(stamped_day >= "2026-01")
    backfill_lake(second, f"{work}/lake")  # later days land first
    stream_lake_into_table(spark, f"{work}/lake", f"{work}/table", f"{work}/ckpt", max_files_per_trigger=2)
    backfill_lake(first, f"{work}/lake")  # earlier days land after the stop
    stream_lake_into_table(spark, f"{work}/lake", f"{work}/table", f"{work}/ckpt")
    out = stream_lake_into_table(spark, f"{work}/lake", f"{work}/table", f"{work}/ckpt")  # restart with nothing new
    assert_same_rows(spark_rows(out), spark_rows(raw.select(*RAW_COLUMNS)), "lake to table")


def test_current_products_do_not_depend_on_arrival_order(spark):
    work = tempfile.mkdtemp(prefix="larder-stream-test-")
    raw = raw_products(spark, data_dir("odd"))
    # Land the raw rows as three files, newest stamps first, and stream them one file per batch.
    month = F.substring("ingested_at", 1, 7)
    for i, part in enumerate([raw.where(month >= "2026-02"), raw.where((month >= "2025-12") & (month < "2026-02")), raw.where(month < "2025-12")]):
        part.coalesce(1).write.parquet(f"{work}/incoming/part={i}")
    stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/incoming").select(*RAW_COLUMNS)
    got = stream_current_products(spark, stream, f"{work}/current", f"{work}/ckpt")
    expected = current_products(stg_products(raw)).select(*STG_COLUMNS)
    assert_same_rows(spark_rows(got), spark_rows(expected), "current products")


def test_fetch_monitor_ignores_repeated_log_rows(spark):
    work = tempfile.mkdtemp(prefix="larder-stream-test-")
    log = read_table(spark, data_dir("odd"), "fetch_attempts")
    log.unionByName(log.limit(10)).write.parquet(f"{work}/log")
    stream = spark.readStream.schema(log.schema).parquet(f"{work}/log")
    got = stream_fetch_monitor(spark, stream, f"{work}/out", f"{work}/ckpt")
    expected = page_outcomes(distinct_attempts(spark, data_dir("odd")))
    assert_same_rows(spark_rows(got), spark_rows(expected.select(*got.columns)), "fetch monitor")


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    from larder.streaming.common import VersionedTable, run_until_caught_up, table_stream

    for name, parts in (("one", 1), ("many", 3)):
        spark.range(30).repartition(parts).write.parquet(f"{tmp_path}/{name}.parquet")
        stream = table_stream(spark, str(tmp_path), name)
        run_until_caught_up(stream.writeStream.option("path", f"{tmp_path}/out-{name}"), f"{tmp_path}/log-{name}")
        assert spark.read.parquet(f"{tmp_path}/out-{name}").count() == 30
    assert VersionedTable(f"{tmp_path}/none").latest_path(spark) is None


def test_an_unreadable_commit_log_is_an_error(spark, tmp_path):
    import pytest

    from larder.streaming.common import VersionedTable

    (tmp_path / "_log").mkdir()
    # Made up for the test: a log file that is not Parquet.
    (tmp_path / "_log" / "part-0.parquet").write_text("broken")
    with pytest.raises(Exception):
        VersionedTable(str(tmp_path)).latest_path(spark)


def test_the_live_catalog_does_not_depend_on_the_arrival_of_pages(spark, tmp_path):
    import json
    import uuid
    from datetime import datetime, timezone

    import pytest

    from larder.operators.quality import Rule
    from larder.plans.merging import ChecksFailed
    from larder.streaming.catalog import stream_feed_to_catalog

    # Made up for the test: page bodies with an outdated, a repairable and an unusable record, and one cut off.
    def page(number, *records):
        body = json.dumps({"products": [dict(zip(("id", "product_name", "nutriscore_grade", "last_modified_t"), r)) for r in records]})
        return number, 1, number, datetime(2026, 1, number, tzinfo=timezone.utc), body

    pages = [
        page(1, ("1", "old", "a", 5), ("2", "only", " B", 5)),
        page(2, ("1", "new", "a", 9), ("1", "newest, but without a grade", "?", 11), (None, "nameless", "a", 1)),
        page(3, ("3", "other", None, None)),
        (4, 1, 4, datetime(2026, 1, 4, tzinfo=timezone.utc), '{"products": [{"id": "4"'),
    ]
    schema = "page_id long, run_id long, page int, received_at timestamp, body string"
    rules = [
        Rule(1, "dim_products", "product_id", "unique", "error"),
        Rule(2, "dim_products", "nutriscore_grade", "accepted_values", "error", ("a", "b")),
    ]
    for name, order in (("forth", [0, 1, 2, 3]), ("back", [3, 2, 1, 0])):
        root, marts = f"{tmp_path}/{name}", f"marts_{uuid.uuid4().hex[:8]}"
        spark.sql(f"CREATE DATABASE {marts} LOCATION '{root}/marts.db'")

        def catch_up(rules=rules):
            arrived = spark.readStream.schema(schema).parquet(f"{root}/arrived")
            return stream_feed_to_catalog(spark, arrived, rules, f"{marts}.products", root, f"{root}/checkpoint")

        for i in order:
            spark.createDataFrame([pages[i]], schema).coalesce(1).write.mode("append").parquet(f"{root}/arrived")
            catch_up()
        rows = sorted((r.product_id, r.product_name, r.nutriscore_grade) for r in catch_up().collect())
        assert rows == [("1", "new", "a"), ("2", "only", "b"), ("3", "other", None)]
        bad = spark.read.parquet(f"{root}/rows").where("outcome <> 'clean'").collect()
        assert sorted((r.page_id, *r.reasons) for r in bad) == [(2, "grade not accepted"), (2, "missing id"), (4, "invalid")]

    # A batch that fails an error-level check leaves the published table as it was, and is taken in once it passes.
    spark.createDataFrame([page(5, ("5", None, "a", 1))], schema).write.mode("append").parquet(f"{root}/arrived")
    with pytest.raises(Exception, match=ChecksFailed.__name__):
        catch_up([*rules, Rule(3, "dim_products", "product_name", "not_null", "error")])
    assert spark.table(f"{marts}.products").count() == 3
    assert catch_up().count() == 4


def test_an_update_writes_only_the_buckets_it_touches(spark, tmp_path):
    from larder.streaming.common import BucketedTable

    newest = lambda rows: rows.groupBy("k").agg(F.max("v").alias("v"))
    schema = spark.createDataFrame([], "k long, v long").schema
    table = BucketedTable(f"{tmp_path}/table", schema, "k", buckets=8)
    assert table.read(spark).count() == 0
    table.update(spark.range(100).select(F.col("id").alias("k"), F.lit(1).cast("long").alias("v")), newest)
    table.update(spark.createDataFrame([(7, 5), (7, 3)], schema), newest)
    table.update(spark.createDataFrame([], schema), newest)
    assert {r.k: r.v for r in table.read(spark).collect()} == {k: 5 if k == 7 else 1 for k in range(100)}
    log = spark.read.parquet(f"{tmp_path}/table/_log").orderBy("version").collect()
    assert [len(r.buckets) for r in log] == [8, 1]
