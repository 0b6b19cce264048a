"""Data checks on small rows built here, against counts worked out by hand."""

from larder.operators.quality import Rule, quality_report
from larder.plans.checks import write_quarantine
from larder.sources.tables import raw_products
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

ROWS = [
    ("1", "Soda", "a"),
    ("1", None, "A"),
    ("2", "", " b"),
    ("3", None, None),
    ("3", "Tea", "unknown"),
    ("3", "Tea", ""),
    ("", "Blank id", "e"),
    ("", "Blank id", "e"),
    (None, "No id", "x"),
]

ALLOWED = ("a", "b", "c", "d", "e", "unknown", "not-applicable")


def test_report_counts_values_rows_and_values(spark):
    df = spark.createDataFrame(ROWS, "product_id string, product_name string, nutriscore_grade string")
    rules = [
        Rule(1, "m", "product_id", "unique", "error"),
        Rule(2, "m", "product_id", "not_null", "error"),
        Rule(3, "m", "product_name", "not_null", "warn"),
        Rule(4, "m", "nutriscore_grade", "accepted_values", "error", ALLOWED),
        Rule(5, "other", "product_name", "not_null", "warn"),
    ]
    other = spark.createDataFrame([("1", "x")], "product_id string, product_name string")
    report = {
        (r.model, r.column_name, r.rule): (r.failures, r.status)
        for r in quality_report(spark, {"m": df, "other": other}, rules).collect()
    }
    assert len(report) == len(rules)
    assert report[("m", "product_id", "unique")] == (3, "fail")  # '1', '3' and '' repeat; NULL is not a value
    assert report[("m", "product_id", "not_null")] == (1, "fail")
    assert report[("m", "product_name", "not_null")] == (2, "warn")
    assert report[("m", "nutriscore_grade", "accepted_values")] == (4, "fail")  # 'A', ' b', '', 'x'
    assert report[("other", "product_name", "not_null")] == (0, "pass")


def test_clean_and_quarantined_rows_are_the_whole_input(spark, tmp_path):
    raw = raw_products(spark, data_dir("odd"))
    clean, quarantined = write_quarantine(raw, f"{tmp_path}/split")
    together = clean.unionByName(quarantined.drop("reasons"))
    assert_same_rows(spark_rows(together), spark_rows(raw), "clean and quarantined rows")
    assert quarantined.where("size(reasons) = 0").isEmpty() and clean.where("id IS NULL").isEmpty()
    assert spark.read.parquet(f"{tmp_path}/split/clean").columns == raw.columns
    assert spark.read.parquet(f"{tmp_path}/split/quarantined").columns == [*raw.columns, "reasons"]
    for rows in write_quarantine(raw.limit(0), f"{tmp_path}/none"):
        assert rows.isEmpty()
