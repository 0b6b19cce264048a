"""Pick one winning row per key with a map-side combinable aggregate.

A window ``row_number()`` over the key would send every row of a hot key (one
product can hold a tenth of the table) to a single task.  ``min`` over a struct
whose fields encode the winning order is instead computed partially on every
map task, so at most one row per key and task crosses the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.schema import STG_COLUMNS


def newest_first_order(columns: Sequence[str]) -> list[Column]:
    """Sort fields putting the winning staged row first under ascending order.

    The greatest ``last_modified_at`` wins (NULL lowest), then the greatest
    ``ingested_at``; remaining ties go to the row whose other columns, in model
    order, are smallest, with NULL lowest, text by code point and lists element
    by element (Spark's own ordering of those types).
    """
    return [
        F.col("last_modified_at").isNull().alias("_lm_missing"),
        (-F.unix_micros("last_modified_at")).alias("_lm_desc"),
        (-F.unix_micros("ingested_at")).alias("_ing_desc"),
        *[F.col(c) for c in columns],
    ]


def latest_per_key(df: DataFrame, key: str, columns: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the row that sorts first under :func:`newest_first_order`."""
    aggs = [F.min(F.struct(*newest_first_order(columns))).alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"_w.{c}").alias(c) for c in columns]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def latest_staged_rows(stg: DataFrame, with_counts: bool = True) -> DataFrame:
    """The current row of every staged product, optionally with its number of staged rows."""
    return latest_per_key(stg, "product_id", STG_COLUMNS[1:], "n_rows" if with_counts else None)
