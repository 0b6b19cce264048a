"""Tables kept current from streams do not depend on how their input arrives, and equal full recounts."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from larder.functions.text import country_set
from larder.plans import reference_sql, streams
from larder.schema import RAW_COLUMNS
from larder.sinks.tables import publish_table
from larder.sources.tables import raw_products, read_table
from larder.streaming.balance import stream_grade_balance
from larder.streaming.periods import LEVELS, distinct_products, summarize_days
from larder.streaming.refetch import stream_pages_to_refetch
from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import data_dir, duckdb_connection


def arrivals(rows, folder, parts):
    """Land a table as parts that arrive one after the other; gives the stream after each arrival."""
    for number, part in enumerate(parts):
        rows.where(part).coalesce(1).write.parquet(f"{folder}/part={number}")
        yield rows.sparkSession.readStream.schema(rows.schema).parquet(folder).select(*rows.columns)


def test_grade_balance_takes_in_late_batches(spark, tmp_path):
    raw, month = raw_products(spark, data_dir("odd")), F.substring("ingested_at", 1, 7)
    # The newest loads come first, then the oldest, then the ones between.
    parts = [month >= "2026-02", month < "2025-12", (month >= "2025-12") & (month < "2026-02")]
    for stream in arrivals(raw, f"{tmp_path}/raw", parts):
        live = stream_grade_balance(spark, stream.select(*RAW_COLUMNS), f"{tmp_path}/balance", f"{tmp_path}/checkpoint")
    expected = duckdb_rows(duckdb_connection(data_dir("odd")), reference_sql("grade_balance_by_day"))
    assert_same_rows(spark_rows(live), expected, "grade balance")


def exact_products(raw, period):
    rows = raw.where("id IS NOT NULL").select(
        "id",
        period.alias("period"),
        F.explode_outer(country_set(F.col("countries_tags"))).alias("country"),
        F.split("categories", ",")[0].alias("category"),
        F.col("nutriscore_grade").alias("grade"),
    )
    found = {}
    for chosen in range(8):
        names = [name for bit, name in enumerate(LEVELS) if chosen >> bit & 1]
        part = rows.where("country IS NOT NULL") if "country" in names else rows
        for row in part.groupBy("period", *names).agg(F.count_distinct("id").alias("n")).collect():
            found[row.period, ",".join(names), *(row[name] if name in names else None for name in LEVELS)] = row.n
    return found


def assert_close(frame, expected):
    found = {tuple(row)[:-1]: row.approx_products for row in frame.collect()}
    assert found.keys() == expected.keys()
    for group, n in expected.items():
        assert abs(found[group] - n) <= (0.05 * n if n >= 100 else 0), (group, n, found[group])


def test_distinct_products_of_any_period(spark, tmp_path):
    raw = raw_products(spark, data_dir("sf0.01"))
    month = F.substring("ingested_at", 1, 7)
    utc = raw.where("ingested_at LIKE '%+00:00'")
    assert_close(streams.distinct_products_any_period_query(spark, data_dir("odd")).where("period = 'all'"), exact_products(raw_products(spark, data_dir("odd")), F.lit("all")))
    for stream in arrivals(utc, f"{tmp_path}/raw", [month >= "2026-01", month < "2026-01"]):
        summarize_days(spark, stream, f"{tmp_path}/days", f"{tmp_path}/checkpoint")
    first, last = date(2025, 12, 20), date(2026, 1, 10)
    some = utc.where(F.substring("ingested_at", 1, 10).between(str(first), str(last)))
    assert_close(distinct_products(spark, f"{tmp_path}/days", F.lit("turn of the year"), first, last), exact_products(some, F.lit("turn of the year")))


def test_late_bodies_leave_the_refetch_list(spark, tmp_path):
    tables = {name: read_table(spark, data_dir("odd"), name) for name in ("ingest_runs", "fetch_attempts", "api_pages")}
    halves = [F.crc32(F.col("run_id").cast("string").cast("binary")) % 2 == half for half in (0, 1)]
    # Bodies of the first half arrive after everything else.
    order = {"ingest_runs": halves, "fetch_attempts": halves[::-1], "api_pages": [halves[1], halves[0]]}
    inputs = {name: arrivals(rows, f"{tmp_path}/{name}", order[name]) for name, rows in tables.items()}
    sizes = []
    for _ in range(2):
        found = stream_pages_to_refetch(spark, *(next(i) for i in inputs.values()), f"{tmp_path}/live", f"{tmp_path}/checkpoint")
        sizes.append(found.count())
    expected = duckdb_rows(duckdb_connection(data_dir("odd")), reference_sql("stream_pages_to_refetch"))
    assert_same_rows(spark_rows(found), expected, "pages to refetch")
    assert sizes[0] > sizes[1] > 0


def test_a_table_takes_other_columns_or_stays_as_it_was(spark, tmp_path, monkeypatch):
    spark.sql(f"CREATE DATABASE changing LOCATION '{tmp_path}/changing.db'")
    name = "changing.numbers"
    publish_table(spark, spark.range(2), name)
    wider = spark.range(3).select(F.col("id").cast("int"), F.lit("x").alias("text"))
    real = type(spark).sql

    def unreliable(self, query, *args, **kwargs):
        if query.endswith(f"RENAME TO {name}") and "until" not in query:
            raise RuntimeError("catalog unreachable")
        return real(self, query, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "sql", unreliable)
        with pytest.raises(RuntimeError, match="unreachable"):
            publish_table(spark, wider, name)
    assert spark.table(name).columns == ["id"] and spark.table(name).count() == 2
    for _ in range(2):
        publish_table(spark, wider, name)
        assert [tuple(row) for row in spark.table(name).orderBy("id").collect()] == [(0, "x"), (1, "x"), (2, "x")]
