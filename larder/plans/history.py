"""Product history, change events, incremental loads and merges into the current table."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.time import iso_to_ts, ts_literal
from larder.operators.history import versions
from larder.operators.latest import latest_per_key
from larder.plans.models import current_products, dim_products_current, stg_products
from larder.schema import DIM_COLUMNS, RAW_COLUMNS, STG_COLUMNS
from larder.sources.tables import raw_products
from larder.workspace import new_work_dir

# Default cutoff instant for the incremental and audit queries.
DEFAULT_CUTOFF = datetime(2026, 2, 1, tzinfo=timezone.utc)

# Attributes whose changes start a new version of a product.
TRACKED = ("product_name", "brands", "categories", "nutriscore_grade", "ecoscore_grade", "countries_sold")

# Order of a product's staged rows after the edit time: ingestion, then the other columns.
_ROW_ORDER = ("ingested_at",) + tuple(c for c in STG_COLUMNS[1:] if c not in ("last_modified_at", "ingested_at"))


def product_history(stg: DataFrame) -> DataFrame:
    """Per product, the successive versions of its tracked attributes with validity intervals."""
    edited = stg.where(F.col("last_modified_at").isNotNull())
    return versions(
        edited,
        "product_id",
        "last_modified_at",
        [F.col(c) for c in _ROW_ORDER],
        TRACKED,
    )


def product_history_scd2_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_history(stg_products(raw_products(spark, data_dir)))


def grade_changes(history: DataFrame) -> DataFrame:
    """Every change of nutrition grade between consecutive versions of a product."""
    # Versions per product grow with real edits, not with rows.
    w = Window.partitionBy("product_id").orderBy("version")
    prev = history.select(
        "product_id",
        "version",
        F.lag("nutriscore_grade").over(w).alias("from_grade"),
        F.col("nutriscore_grade").alias("to_grade"),
        F.col("valid_from").alias("changed_at"),
        F.lag("version").over(w).alias("_prev_version"),
    )
    changed = prev.where(F.col("_prev_version").isNotNull() & ~F.col("from_grade").eqNullSafe(F.col("to_grade")))
    return changed.select(F.col("product_id"), F.col("version").alias("to_version"), "from_grade", "to_grade", "changed_at")


def grade_change_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return grade_changes(product_history_scd2_query(spark, data_dir))


def merge_into_current(current: DataFrame, batch_stg: DataFrame) -> DataFrame:
    """Upsert staged rows into a current-products table.

    A product not present is inserted; a present one is replaced only when the
    incoming row wins the current-row order.  The winner of a set of rows does
    not depend on how they are split into batches or in which order batches
    arrive, so merging batches one by one, all at once, or again (a rerun)
    gives the same table.
    """
    both = current.select(*STG_COLUMNS).unionByName(batch_stg.select(*STG_COLUMNS))
    return latest_per_key(both, "product_id", STG_COLUMNS[1:])


def write_current_version(current: DataFrame, table_root: str, version: int) -> str:
    """Write a complete version of the current table; readers pick the newest complete version."""
    path = f"{table_root.rstrip('/')}/v{version:06d}"
    current.write.mode("errorifexists").parquet(path)
    return path


def merge_batches_into_current_query(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Start the current table from rows ingested before the cutoff, then merge the later batches into it."""
    stg = stg_products(raw_products(spark, data_dir))
    c = ts_literal(cutoff)
    root = new_work_dir(spark, "current")
    v0 = write_current_version(current_products(stg.where(F.col("ingested_at") < c)), root, 0)
    merged = merge_into_current(spark.read.parquet(v0), stg.where(F.col("ingested_at") >= c))
    v1 = write_current_version(merged, root, 1)
    return spark.read.parquet(v1).select(*STG_COLUMNS)


def incremental_load(spark: SparkSession, raw: DataFrame, cutoff: datetime, state_root: str) -> DataFrame:
    """Take the rows edited after the stored cursor, and store the advanced cursor.

    The cursor state is a one-row table written to ``state_root``.
    """
    ts = iso_to_ts(F.col("ingested_at"))
    c = ts_literal(cutoff)
    old = raw.where(ts < c).agg(F.max("last_modified_t").alias("cursor"))
    old_cursor = old.select("cursor").scalar()
    new_rows = raw.where(
        (ts >= c) & F.col("last_modified_t").isNotNull()
        & (old_cursor.isNull() | (F.col("last_modified_t") > old_cursor))
    ).select(*RAW_COLUMNS)
    loaded_max = new_rows.agg(F.max("last_modified_t").alias("m"))
    state = loaded_max.select(
        F.coalesce(F.col("m"), old_cursor).alias("cursor"), F.lit(cutoff.isoformat()).alias("cutoff")
    )
    state.write.mode("errorifexists").parquet(state_root)
    return new_rows


def incremental_load_cursor_query(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    return incremental_load(spark, raw_products(spark, data_dir), cutoff, new_work_dir(spark, "cursor"))


def dim_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Products added to, or changed in, a one-row-per-product dimension, with the changed columns."""
    b = before.select(*[F.col(c).alias(f"_b_{c}") for c in DIM_COLUMNS])
    joined = after.join(b, after["product_id"] == b["_b_product_id"], "left")
    compared = [c for c in DIM_COLUMNS if c != "product_id"]
    changed = F.array_sort(
        F.filter(
            F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_b_{c}")), F.lit(c)) for c in compared]),
            lambda x: x.isNotNull(),
        )
    )
    added = F.col("_b_product_id").isNull()
    out = joined.select(
        "product_id",
        F.when(added, F.lit("added")).when(F.size(changed) > 0, F.lit("changed")).alias("status"),
        F.when(added, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )
    return out.where(F.col("status").isNotNull())


def dim_change_audit_query(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Which current-dimension products the batches ingested at or after the cutoff added or changed."""
    stg = stg_products(raw_products(spark, data_dir))
    before = dim_products_current(stg.where(F.col("ingested_at") < ts_literal(cutoff)))
    return dim_changes(before, dim_products_current(stg))
