"""Physical plan shape: what reaches the scan, where shuffles happen, what stays in the JVM."""

from larder.operators.similarity import near_duplicates
from larder.plans import jobs, models
from larder.plans.catalog import country_coverage_query
from tests.conftest import data_dir


def formatted(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_models_are_one_scan_and_projection(spark):
    for query in (models.stg_products_model, models.product_dimension, jobs.stg_products_query):
        text = formatted(query(spark, data_dir("sf0.01")))
        assert "Exchange" not in text
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
        assert "PushedFilters: [IsNotNull(id)]" in text


def test_dimension_reads_only_the_columns_it_needs(spark):
    text = formatted(models.product_dimension(spark, data_dir("sf0.01")))
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("quantity", "stores", "created_t", "last_modified_t", "ingested_at"):
        assert unused not in read_schema


def test_snapshot_combines_map_side_before_the_shuffle(spark):
    text = formatted(models.latest_product_snapshot_query(spark, data_dir("sf0.01")))
    assert "partial_min" in text and "partial_count" in text
    assert text.count("Exchange hashpartitioning(product_id") <= 1 or "hashpartitioning(id" in text


def test_reports_over_snapshot_stay_in_the_jvm(spark):
    text = formatted(country_coverage_query(spark, data_dir("sf0.01")))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_edit_distance_runs_only_after_the_gram_bound(spark):
    texts = spark.createDataFrame([("tarte aux pommes",), ("tarte aux poires",), ("eau minerale",)], "k string")
    optimized = near_duplicates(texts, "k", 0.85)._jdf.queryExecution().optimizedPlan().toString()
    lines = [line for line in optimized.splitlines() if "levenshtein" in line]
    assert lines and all("CASE WHEN" in line and "array_intersect" in line for line in lines)
