"""Catalog tables and views: namespaces, schema-checked appends and safe republishing."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Type changes an append may make without losing information.
_WIDENINGS = {
    (T.ByteType, T.ShortType), (T.ByteType, T.IntegerType), (T.ByteType, T.LongType),
    (T.ShortType, T.IntegerType), (T.ShortType, T.LongType), (T.IntegerType, T.LongType),
    (T.FloatType, T.DoubleType),
}


class SchemaMismatch(ValueError):
    """An append would add columns or change values."""


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the namespace if it is missing (other errors surface)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fit rows to a table schema: missing columns become NULL; extra columns or lossy casts raise."""
    target = {f.name: f.dataType for f in schema.fields}
    extra = [c for c in df.columns if c not in target]
    if extra:
        raise SchemaMismatch(f"columns not in the table: {extra}")
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name, dtype in target.items():
        if name not in have:
            cols.append(F.lit(None).cast(dtype).alias(name))
            continue
        src = have[name]
        if src != dtype and not isinstance(src, T.NullType) and (type(src), type(dtype)) not in _WIDENINGS:
            raise SchemaMismatch(f"column {name}: {src.simpleString()} cannot be stored as {dtype.simpleString()}")
        cols.append(F.col(name).cast(dtype).alias(name))
    return df.select(*cols)


def append_rows(spark: SparkSession, df: DataFrame, table: str, schema: T.StructType) -> int:
    """Append rows to a table (created with ``schema`` when missing); never overwrites.

    Returns the number of rows loaded, measured on the write itself.
    """
    rows = conform(df, schema)
    if not table_exists(spark, table):
        spark.createDataFrame([], schema).write.format("parquet").saveAsTable(table)
    loaded = Observation(f"load_{uuid.uuid4().hex[:8]}")
    rows.observe(loaded, F.count(F.lit(1)).alias("rows")).write.mode("append").insertInto(table)
    return int(loaded.get.get("rows", 0))


def publish_view(spark: SparkSession, name: str, select_sql: str) -> None:
    """Create or replace a catalog view, so later appends to its sources show through."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")


def publish_table(
    spark: SparkSession, df: DataFrame, name: str, check: Callable[[DataFrame], None] | None = None
) -> str:
    """Rebuild a table in full; readers see the previous rows until the new ones are complete.

    The rows are written to a new folder in the namespace's location, and one catalog
    operation then points the table at it, so the table always exists and a failed
    rebuild leaves it as it was.  If the columns changed, a new table takes the name
    instead, and the earlier one stays under ``<name>_until_<suffix>``.  Earlier folders
    are kept for readers that still use them.  ``check`` sees the new rows before they are
    published and may raise.  Returns the new folder.
    """
    namespace, _, short = name.rpartition(".")
    home = spark.catalog.getDatabase(namespace or spark.catalog.currentDatabase()).locationUri
    suffix = uuid.uuid4().hex[:10]
    folder = f"{home.rstrip('/')}/{short}-{suffix}"
    df.write.parquet(folder)
    if check:
        check(spark.read.parquet(folder))
    columns = lambda rows: [(f.name, f.dataType) for f in rows.schema]
    if not table_exists(spark, name):
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{folder}'")
    elif columns(spark.table(name)) == columns(df):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    else:
        spark.sql(f"CREATE TABLE {name}_{suffix} USING parquet LOCATION '{folder}'")
        take_name(spark, f"{name}_{suffix}", name, f"{name}_until_{suffix}")
    return folder


def take_name(spark: SparkSession, new: str, name: str, earlier: str) -> None:
    """Give the table ``new`` the name of another one, which is kept as ``earlier``, or keeps its name if that fails."""
    spark.sql(f"ALTER TABLE {name} RENAME TO {earlier}")
    try:
        spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    except Exception:
        spark.sql(f"ALTER TABLE {earlier} RENAME TO {name}")
        raise
