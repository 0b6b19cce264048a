"""Shared fixtures: one local Spark session, the test-data folders and DuckDB views."""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

PROJECT_TABLES = ("raw_products", "ingest_runs", "fetch_attempts", "api_pages", "quality_rules", "verified_grades")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets (no default)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("larder-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="larder-warehouse-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="larder-ckpt-"))
    yield session
    session.stop()


def duckdb_connection(folder: str):
    """A DuckDB connection with one view per project table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
