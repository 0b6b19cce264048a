"""History versions, merges and the incremental cursor against brute-force versions on small rows."""

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from larder.operators.history import versions
from larder.plans.history import TRACKED, grade_changes, incremental_load, merge_into_current, product_history
from larder.plans.models import current_products, stg_products
from larder.schema import RAW_SCHEMA, STG_COLUMNS
from larder.sources.tables import raw_products
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

UTC = dt.timezone.utc


def test_merging_batches_one_by_one_equals_one_merge(spark):
    stg = stg_products(raw_products(spark, data_dir("odd")))
    stamps = sorted({r.ingested_at for r in stg.select("ingested_at").distinct().collect()})
    cut = stamps[len(stamps) // 2]
    current = current_products(stg.where(F.col("ingested_at") < F.lit(cut)))
    for s in stamps[len(stamps) // 2:]:
        current = merge_into_current(current, stg.where(F.col("ingested_at") == F.lit(s))).checkpoint()
    once = merge_into_current(
        current_products(stg.where(F.col("ingested_at") < F.lit(cut))), stg.where(F.col("ingested_at") >= F.lit(cut))
    )
    expected = current_products(stg)
    assert_same_rows(spark_rows(current.select(*STG_COLUMNS)), spark_rows(expected), "one by one")
    assert_same_rows(spark_rows(once.select(*STG_COLUMNS)), spark_rows(expected), "all at once")
    again = merge_into_current(once, stg.where(F.col("ingested_at") >= F.lit(cut)))
    assert_same_rows(spark_rows(again.select(*STG_COLUMNS)), spark_rows(expected), "rerun changes nothing")


def brute_versions(rows):
    """rows: (key, edit, order, tracked) tuples; a new version at each change of tracked values."""
    out = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        vs = []
        for r in rs:
            if not vs or vs[-1][1] != r[3]:
                vs.append((r[1], r[3]))
        for i, (start, t) in enumerate(vs):
            end = vs[i + 1][0] if i + 1 < len(vs) else None
            out.append((key, i + 1, t, start, end, end is None))
    return out


def test_versions_match_brute_force_with_interleaved_values(spark):
    rng = random.Random(7)
    rows = []
    for key in ["p1", "p2", "hot"]:
        n = 400 if key == "hot" else 30
        for i in range(n):
            edit = rng.choice([1, 1, 2, 3])  # many rows share an edit time
            order = rng.randint(0, 50)
            tracked = rng.choice(["a", "b"]) if key != "hot" else ("x" if i % 97 else "y")
            rows.append((key, edit, order, tracked))
    df = spark.createDataFrame(rows, "k string, e int, o int, t string")
    got = versions(df, "k", "e", [F.col("o")], ["t"])
    actual = [(r.k, r.version, r.t, r.valid_from, r.valid_to, r.is_current) for r in got.collect()]
    # Rows with equal (edit, order) and different values have no defined order; keep them apart.
    seen = {}
    for k, e, o, t in rows:
        seen.setdefault((k, e, o), set()).add(t)
    if all(len(v) == 1 for v in seen.values()):
        assert sorted(actual) == sorted(brute_versions(rows))
    else:
        rows = [r for r in rows if len(seen[(r[0], r[1], r[2])]) == 1]
        df = spark.createDataFrame(rows, "k string, e int, o int, t string")
        got = versions(df, "k", "e", [F.col("o")], ["t"])
        actual = [(r.k, r.version, r.t, r.valid_from, r.valid_to, r.is_current) for r in got.collect()]
        assert sorted(actual) == sorted(brute_versions(rows))


def test_versions_keep_ties_and_missing_order_fields_in_order(spark):
    rng = random.Random(3)
    rows = {(k, rng.choice([1, 2]), rng.choice([None, 1, 2]), rng.randint(0, 9)) for k in "abcdef" for _ in range(12)}
    rows = [(k, e, o, tie, rng.choice("xy")) for k, e, o, tie in rows]
    df = spark.createDataFrame(rows, "k string, e int, o int, tie int, t string")
    got = versions(df, "k", "e", [F.col("o"), F.col("tie")], ["t"])
    actual = [(r.k, r.version, r.t, r.valid_from, r.valid_to, r.is_current) for r in got.collect()]
    assert sorted(actual, key=str) == sorted(brute_versions([(k, e, (o or 0, tie), t) for k, e, o, tie, t in rows]), key=str)


def test_versions_read_rows_again_only_where_values_interleave(spark):
    rows = spark.range(1000).selectExpr("concat('p', id % 50) AS k", "id % 3 AS e", "id AS o", "string(id % 50) AS t")
    plan = versions(rows, "k", "e", [F.col("o")], ["t"])._jdf.queryExecution().executedPlan().toString()
    assert "Range (" not in plan and "SortAggregate" not in plan
    interleaved = rows.withColumn("t", F.when(F.col("k") == "p7", F.col("o").cast("string")).otherwise("t"))
    assert versions(interleaved, "k", "e", [F.lit(1), F.col("o")], ["t"]).where("k = 'p7'").count() == 20


def test_grade_changes_follow_versions(spark):
    history = product_history(stg_products(raw_products(spark, data_dir("odd"))))
    changes = grade_changes(history)
    by_version = {(r.product_id, r.version): r.nutriscore_grade for r in history.collect()}
    for r in changes.collect():
        assert by_version[(r.product_id, r.to_version - 1)] == r.from_grade
        assert by_version[(r.product_id, r.to_version)] == r.to_grade
        assert r.from_grade != r.to_grade


def test_incremental_load_stores_the_advanced_cursor(spark):
    rows = [
        ("1", None, None, None, None, None, None, None, None, 1, 100, "2026-01-01T00:00:00+00:00"),
        ("2", None, None, None, None, None, None, None, None, 1, 90, "2026-02-02T00:00:00+00:00"),
        ("3", None, None, None, None, None, None, None, None, 1, 150, "2026-02-03T00:00:00+00:00"),
        ("4", None, None, None, None, None, None, None, None, 1, None, "2026-02-03T00:00:00+00:00"),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    state = tempfile.mkdtemp(prefix="larder-cursor-") + "/state"
    out = incremental_load(spark, raw, dt.datetime(2026, 2, 1, tzinfo=UTC), state)
    assert [r.id for r in out.collect()] == ["3"]
    assert spark.read.parquet(state).collect()[0].cursor == 150


def test_tracked_columns_are_the_descriptive_attributes():
    assert set(TRACKED) == {"product_name", "brands", "categories", "nutriscore_grade", "ecoscore_grade", "countries_sold"}
