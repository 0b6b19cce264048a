"""Build the models over a raw catalog table, run the data checks, and the daily refresh.

Staging is published as a view over the raw table, so rows appended later show
through at once; the product dimension is published as a table that is rebuilt
in full on each run and swapped in only after the rebuild succeeded.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.extract import ExtractReport, extract_and_load, run_plan
from larder.operators.quality import load_rules, quality_report
from larder.plans.models import dim_products, stg_view_sql
from larder.sinks.tables import ensure_namespace, publish_table, publish_view

STG_NAME = "stg_products"
DIM_NAME = "dim_products"


@dataclass
class ModelNames:
    """Where the models are published."""

    staging: str
    marts: str

    @property
    def stg(self) -> str:
        return f"{self.staging}.{STG_NAME}"

    @property
    def dim(self) -> str:
        return f"{self.marts}.{DIM_NAME}"


def run_models(
    spark: SparkSession,
    raw_table: str,
    names: ModelNames,
    staging_location: str | None = None,
    marts_location: str | None = None,
) -> DataFrame:
    """Publish the staging view, then rebuild the dimension table from it; return the dimension."""
    ensure_namespace(spark, names.staging, staging_location)
    ensure_namespace(spark, names.marts, marts_location)
    publish_view(spark, names.stg, stg_view_sql(raw_table))
    publish_table(spark, dim_products(spark.table(names.stg)), names.dim)
    return spark.table(names.dim)


def test_published_models(spark: SparkSession, names: ModelNames, rules: DataFrame) -> DataFrame:
    """Evaluate the declared checks on the published staging view and dimension table."""
    models = {STG_NAME: spark.table(names.stg), DIM_NAME: spark.table(names.dim)}
    return quality_report(spark, models, load_rules(rules))


@dataclass
class RefreshResult:
    extract: ExtractReport
    report: DataFrame


def daily_refresh(
    spark: SparkSession,
    pages: DataFrame,
    runs: DataFrame,
    rules: DataFrame,
    run_id: int,
    run_at: datetime,
    lake_root: str,
    raw_namespace: str,
    names: ModelNames,
    locations: dict[str, str] | None = None,
) -> RefreshResult:
    """Extract and load one run, rebuild the models over the raw table, then test them.

    A failed run raises before the models are touched.
    """
    locations = locations or {}
    extract = extract_and_load(
        spark, pages, runs, run_id, run_at, lake_root, raw_namespace, locations.get(raw_namespace)
    )
    raw_table = f"{raw_namespace}.{run_plan(runs, run_id).target_table}"
    run_models(spark, raw_table, names, locations.get(names.staging), locations.get(names.marts))
    return RefreshResult(extract, test_published_models(spark, names, rules))
