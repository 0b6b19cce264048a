"""Slowly changing history: successive versions of a product's tracked attributes.

Rows are ordered per product by an order key, and a new version starts at
every row whose tracked values differ from the previous row's.

A product the feed returns on almost every page has a huge number of rows, but
nearly all of them repeat the values of its other rows.  Rows are therefore
first collapsed into segments, one per (product, edit time, values), with the
lowest and highest first order field.  The values are grouping columns and the
bounds plain columns, so rows are combined in a hash table and never sorted.

A segment stands for a contiguous run of rows unless it meets another one of its
edit time.  Such edit times are rare; their rows are read again and kept
individually.  Only segments, whose number grows with a product's real edits
rather than with its rows, reach the per-product window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.workspace import new_work_dir


def versions(
    rows: DataFrame,
    key: str,
    edit_time: str,
    order_fields: Sequence[Column],
    tracked: Sequence[str],
) -> DataFrame:
    """One row per version: key, version (1-based), tracked columns, valid_from, valid_to, is_current.

    ``order_fields`` define the row order after ``edit_time`` (ascending, Spark
    ordering, NULL lowest).  ``valid_from`` is the edit time of a version's
    first row; ``valid_to`` is the next version's ``valid_from``.  The segments are
    written to the job's work folder.
    """
    spark = rows.sparkSession
    placed_by, *ties = order_fields
    base = rows.select(
        F.col(key),
        F.col(edit_time).alias("_e"),
        F.struct(*tracked).alias("_t"),
        placed_by.alias("_low"),
        F.struct(F.lit(0), *ties).alias("_ties"),
    )
    folder = new_work_dir(spark, "history")
    bounds = F.min("_low").alias("_low"), F.max("_low").alias("_high"), F.max(F.col("_low").isNull()).alias("_unplaced")
    base.groupBy(key, "_e", "_t").agg(*bounds).write.parquet(f"{folder}/segments")
    segments = spark.read.parquet(f"{folder}/segments")

    previous = Window.partitionBy(key, "_e").orderBy("_low")
    met = segments.select(
        key, "_e", "_unplaced", (F.lag("_high").over(previous) >= F.col("_low")).alias("_meets")
    ).groupBy(key, "_e").agg(F.count("*").alias("_n"), F.max("_meets").alias("_meets"), F.max("_unplaced").alias("_unplaced"))
    met.where("_n > 1 AND (_meets OR _unplaced)").select(key, "_e").write.parquet(f"{folder}/mixed")
    mixed = spark.read.parquet(f"{folder}/mixed")
    elements = segments.select(key, "_e", "_t", "_low", F.lit(None).cast(base.schema["_ties"].dataType).alias("_ties"))
    if not mixed.isEmpty():
        detailed = base.join(mixed, [key, "_e"], "left_semi").distinct()
        elements = elements.join(mixed, [key, "_e"], "left_anti").unionByName(detailed)

    per_key = Window.partitionBy(key).orderBy("_e", "_low", "_ties")
    starts = elements.withColumn(
        "_new", ~F.coalesce(F.col("_t").eqNullSafe(F.lag("_t").over(per_key)), F.lit(False))
    ).where("_new")
    numbered = starts.withColumn("version", F.row_number().over(per_key).cast("int"))
    out = numbered.withColumn("valid_to", F.lead("_e").over(per_key))
    return out.select(
        key,
        "version",
        *[F.col(f"_t.{c}").alias(c) for c in tracked],
        F.col("_e").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
