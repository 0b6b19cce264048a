"""Extract, land, load and model jobs on small feeds built here (all content is made up)."""

import datetime as dt
import json
import os
import sys
import tempfile
import uuid

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from larder.jobs.extract import RunFailed, extract_and_load, fetch_and_load, ingest_run_to_lake
from larder.jobs import transform
from larder.jobs.transform import ModelNames, run_models
from larder.plans.lake import compact_lake
from larder.plans.models import dim_products
from larder.schema import RAW_SCHEMA
from larder.sources.feed import Answer, FeedSource
from larder.sinks.lake import compact_days, day_dir, read_lake, write_days
from larder.sinks.tables import SchemaMismatch, append_rows, publish_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UTC = dt.timezone.utc
RUNS_DDL = "run_id bigint, started_at timestamp, n_pages int, page_size int, fields string, target_table string, user_agent string"
PAGES_DDL = "page_id bigint, run_id bigint, page int, attempt_id bigint, received_at timestamp, body string"


def body(*records):
    return json.dumps({"count": len(records), "page": 1, "page_size": 100, "products": list(records)})


def product(pid, name=None, brand=None):
    return {"id": pid, "product_name": name or f"Product {pid}", "brands": brand or "Brand"}


def runs_df(spark, runs):
    rows = [(r, dt.datetime(2026, 1, 1), n, 100, "id,product_name,brands", "products", None) for r, n in runs]
    return spark.createDataFrame(rows, RUNS_DDL)


def pages_df(spark, pages):
    rows = [(i + 1, r, p, i + 1, dt.datetime(2026, 1, 1), b) for i, (r, p, b) in enumerate(pages)]
    return spark.createDataFrame(rows, PAGES_DDL)


def fresh_dir():
    return tempfile.mkdtemp(prefix="larder-job-test-")


def test_two_records_land_with_a_stamp(spark):
    root = fresh_dir() + "/lake"
    rows = spark.createDataFrame(
        [("1", "Hazelnut spread", "Alder"), ("2", "Oat drink", "Birch")], "id string, product_name string, brands string"
    )
    stamp = "2026-03-05T10:20:30+00:00"
    write_days(rows.withColumn("ingested_at", F.lit(stamp)).withColumn("year", F.lit("2026"))
               .withColumn("month", F.lit("03")).withColumn("day", F.lit("05")), root)
    landed = spark.read.parquet(day_dir(root, dt.date(2026, 3, 5)))
    assert landed.count() == 2 and "ingested_at" in landed.columns


def test_same_page_twice_gives_six_rows_in_one_day(spark):
    shelf = body(product("701", "Rye crackers"), product("702", "Lentil soup"), product("703", "Pear cider"))
    pages = pages_df(spark, [(1, 1, shelf), (1, 2, shelf)])
    root = fresh_dir() + "/lake"
    run_at = dt.datetime(2026, 3, 5, 10, 20, 30, tzinfo=UTC)
    report = ingest_run_to_lake(spark, pages, runs_df(spark, [(1, 2)]), 1, run_at, root)
    assert report.records_per_page == {1: 3, 2: 3} and report.written == 6
    lake = read_lake(spark, root)
    assert lake.count() == 6
    assert lake.select("year", "month", "day").distinct().collect()[0].asDict() == {"year": "2026", "month": "03", "day": "05"}
    assert {r.ingested_at for r in lake.collect()} == {"2026-03-05T10:20:30+00:00"}


def test_rerun_replaces_the_day_in_the_lake_but_appends_to_the_table(spark):
    runs = runs_df(spark, [(1, 1), (2, 1), (3, 1), (4, 1)])
    pages = pages_df(
        spark,
        [
            (1, 1, body(product("1"), product("2"))),
            (2, 1, body(product("1"), product("2"), product("3"))),
            (3, 1, body(product("4"))),
            (4, 1, json.dumps({"count": 0, "products": []})),
        ],
    )
    work = fresh_dir()
    namespace = f"raw_{uuid.uuid4().hex[:8]}"
    lake = f"{work}/lake"
    day1, day2 = dt.datetime(2026, 1, 5, 8, tzinfo=UTC), dt.datetime(2026, 1, 6, 8, tzinfo=UTC)
    expected = [(2, 2, 0), (3, 5, 2), (4, 6, 2), (4, 6, 2)]
    for (run_id, run_at), (lake_rows, table_rows, dup_keys) in zip(
        [(1, day1), (2, day1 + dt.timedelta(hours=1)), (3, day2), (4, day2 + dt.timedelta(hours=1))], expected
    ):
        extract_and_load(spark, pages, runs, run_id, run_at, lake, namespace, f"{work}/{namespace}.db")
        table = spark.table(f"{namespace}.products")
        assert read_lake(spark, lake).count() == lake_rows
        assert table.count() == table_rows
        assert table.groupBy("id").count().where("count > 1").count() == dup_keys


def test_empty_batch_writes_nothing(spark):
    runs = runs_df(spark, [(1, 2)])
    pages = pages_df(spark, [(1, 1, json.dumps({"count": 0})), (1, 2, json.dumps({"products": []}))])
    work = fresh_dir()
    report = extract_and_load(spark, pages, runs, 1, dt.datetime(2026, 1, 5, tzinfo=UTC), f"{work}/lake", "raw_empty_" + uuid.uuid4().hex[:6])
    assert report.written == 0 and report.loaded == 0
    assert not os.path.exists(f"{work}/lake")
    assert report.table is None and report.lake_day_dir is None


@pytest.mark.parametrize(
    "pages",
    [
        [(1, 1, body(product("1")))],  # page 2 never arrived
        [(1, 1, body(product("1"))), (1, 2, "<html>Bad Gateway</html>")],
        [(1, 1, body(product("1"))), (1, 2, '{"products": null}')],
        [(1, 1, body(product("1"))), (1, 2, '{"products": [{"id": "2"')],
    ],
)
def test_failed_run_writes_nothing(spark, pages):
    work = fresh_dir()
    with pytest.raises(RunFailed):
        extract_and_load(
            spark, pages_df(spark, pages), runs_df(spark, [(1, 2)]), 1, dt.datetime(2026, 1, 5, tzinfo=UTC),
            f"{work}/lake", "raw_failed_" + uuid.uuid4().hex[:6],
        )
    assert not os.path.exists(f"{work}/lake")


def raw_row(pid, stamp="2026-01-05T08:00:00+00:00", name="Name"):
    return (pid, name, "Brand", "Cat, Sub", "1 kg", "a", "b", ["en:france"], "Shop", 1, 2, stamp)


def test_failed_rebuild_keeps_the_previous_mart(spark, monkeypatch):
    work = fresh_dir()
    suffix = uuid.uuid4().hex[:8]
    raw_ns, names = f"raw_{suffix}", ModelNames(f"staging_{suffix}", f"marts_{suffix}")
    spark.sql(f"CREATE DATABASE {raw_ns} LOCATION '{work}/raw.db'")
    table = f"{raw_ns}.products"
    append_rows(spark, spark.createDataFrame([raw_row("1"), raw_row("2")], RAW_SCHEMA), table, RAW_SCHEMA)
    run_models(spark, table, names, f"{work}/staging.db", f"{work}/marts.db")
    assert spark.table(names.dim).count() == 2

    append_rows(spark, spark.createDataFrame([raw_row("3")], RAW_SCHEMA), table, RAW_SCHEMA)
    assert spark.table(names.stg).count() == 3  # the view shows the append at once
    assert spark.table(names.dim).count() == 2  # the table only after the next run

    # A made-up stamp that cannot be parsed is an error wherever the staged stamp is read.
    append_rows(spark, spark.createDataFrame([raw_row("4", stamp="not a time")], RAW_SCHEMA), table, RAW_SCHEMA)
    with pytest.raises(Exception):
        spark.table(names.stg).select("ingested_at").collect()

    # A rebuild that fails while its rows are written leaves the published mart as it was.
    def failing_dimension(stg):
        return dim_products(stg).withColumn("product_id", F.raise_error(F.lit("rebuild failed")).cast("string"))

    monkeypatch.setattr(transform, "dim_products", failing_dimension)
    with pytest.raises(Exception):
        run_models(spark, table, names)
    assert sorted(r.product_id for r in spark.table(names.dim).collect()) == ["1", "2"]


def test_append_fills_missing_columns_and_rejects_extra_or_lossy(spark):
    work = fresh_dir()
    ns = f"raw_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {ns} LOCATION '{work}/raw.db'")
    table = f"{ns}.products"
    partial = spark.createDataFrame([("1", "2026-01-05T08:00:00+00:00")], "id string, ingested_at string")
    assert append_rows(spark, partial, table, RAW_SCHEMA) == 1
    assert spark.table(table).where("product_name IS NULL").count() == 1
    with pytest.raises(SchemaMismatch):
        append_rows(spark, partial.withColumn("surprise", F.lit(1)), table, RAW_SCHEMA)
    with pytest.raises(SchemaMismatch):
        append_rows(spark, partial.withColumn("created_t", F.lit(1.7)), table, RAW_SCHEMA)
    assert append_rows(spark, partial.withColumn("created_t", F.lit(7).cast("int")), table, RAW_SCHEMA) == 1


def test_a_table_is_published_in_one_step(spark, monkeypatch):
    work, ns = fresh_dir(), f"marts_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {ns} LOCATION '{work}/marts.db'")
    name = f"{ns}.numbers"
    publish_table(spark, spark.range(2), name)
    assert spark.table(name).count() == 2

    def reject(rows):
        assert rows.count() == 5 and spark.table(name).count() == 2
        raise RuntimeError("rejected")

    with pytest.raises(RuntimeError, match="rejected"):
        publish_table(spark, spark.range(5), name, reject)
    with monkeypatch.context() as patch:

        def unreachable(self, query, *args, **kwargs):
            raise RuntimeError("catalog unreachable")

        patch.setattr(type(spark), "sql", unreachable)
        with pytest.raises(RuntimeError, match="unreachable"):
            publish_table(spark, spark.range(5), name)
    assert spark.table(name).count() == 2
    publish_table(spark, spark.range(5), name)
    assert spark.table(name).count() == 5
    assert [t.name for t in spark.catalog.listTables(ns)] == ["numbers"]


def test_compacted_days_keep_their_place(spark):
    root = fresh_dir() + "/lake"
    rows = [raw_row(str(i)) + ("2026", "01", f"{5 + i % 2:02d}") for i in range(40)]
    lake = spark.createDataFrame(rows, read_lake(spark, fresh_dir()).schema)
    lake.repartition(8).write.partitionBy("year", "month", "day").parquet(root)
    before = len(read_lake(spark, root).inputFiles())
    compacted = compact_lake(spark, root)
    assert len(compacted.inputFiles()) == 2 < before
    assert sorted(compacted.collect()) == sorted(lake.collect())
    # A compact lake stays as it is, and only days that have become fragmented are written again.
    files = set(read_lake(spark, root).inputFiles())
    assert set(compact_lake(spark, root).inputFiles()) == files
    lake.where("day = '06'").repartition(3).write.mode("append").partitionBy("year", "month", "day").parquet(root)
    again = compact_lake(spark, root)
    assert len(again.inputFiles()) == 2 and len(files & set(again.inputFiles())) == 1
    write_days(lake.where("day = '06'"), root)
    write_days(lake.where("day = '05'").limit(1), root)
    assert read_lake(spark, root).groupBy("day").count().orderBy("day").collect() == [("05", 1), ("06", 20)]


def test_compaction_gathers_rows_by_day_only_once(spark):
    root = fresh_dir() + "/lake"
    lake = spark.createDataFrame([raw_row(str(i)) + ("2026", "01", "05") for i in range(20)], read_lake(spark, fresh_dir()).schema)
    lake.repartition(4).write.partitionBy("year", "month", "day").parquet(root)
    copy = compact_days(spark, root)
    # The copy that guards against a broken-off job is not parted by day.
    assert not [name for name in os.listdir(copy.removeprefix("file:")) if name.startswith("year=")]
    assert sorted(spark.read.schema(lake.schema).parquet(copy).collect()) == sorted(read_lake(spark, root).collect()) == sorted(lake.collect())


class CountedFeed(FeedSource):
    """Serves three made-up products a page and notes every request in a file."""

    requests = tempfile.mkdtemp(prefix="larder-requests-") + "/log"

    @staticmethod
    def sleep(seconds):
        return None

    @classmethod
    def name(cls):
        return "counted_feed"


def noted(log, records):
    def transport(url, headers, timeout_s):
        with open(log, "a") as out:
            out.write(url + "\n")
        return Answer(200, records)

    return transport


def test_fetched_pages_are_landed_and_loaded(spark):
    CountedFeed.transport = staticmethod(noted(CountedFeed.requests, body(product("1"), product("2"), product("3"))))
    work, ns = fresh_dir(), f"raw_{uuid.uuid4().hex[:8]}"
    report = fetch_and_load(
        spark, "http://feed.invalid/search", 2, dt.datetime(2026, 1, 5, tzinfo=UTC), f"{work}/lake", f"{ns}.products",
        f"{work}/raw.db", CountedFeed,
    )
    assert (report.fetched, report.written, report.loaded) == (6, 6, 6)
    assert read_lake(spark, f"{work}/lake").count() == spark.table(f"{ns}.products").count() == 6
    assert len(open(CountedFeed.requests).readlines()) == 2
