"""One-pass approximate aggregates with bounded memory per group.

Distinct counts use HyperLogLog sketches, which are exact (coupon mode) for
small groups; quantiles use Spark's Greenwald-Khanna summaries; heavy hitters
use a frequent-items sketch.  All of them combine partially on map tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# log2 of HyperLogLog buckets: about 0.8% relative standard error, exact below ~1,500 values.
HLL_LG_K = 14
# Quantile summaries keep the rank error under n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Frequent-items sketch size: its count error stays under 3.5 / (0.75 * size) of the total.
TOP_K_TRACKED = 16_384


def approx_distinct(col: Column) -> Column:
    """Approximate number of distinct non-NULL values (exact for small counts)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))


def approx_quantiles(col: Column, qs: list[float]) -> Column:
    """Approximate quantiles of a numeric column; each result is a value of the column."""
    return F.percentile_approx(col, F.array(*[F.lit(q) for q in qs]), QUANTILE_ACCURACY)


def approx_top(df: DataFrame, key: str, k: int, tracked: int = TOP_K_TRACKED, margin: int = 5) -> DataFrame:
    """The ``k`` heaviest values of ``key`` with estimated counts, ranked 1..k.

    The sketch reports ``k * margin`` candidates so that ties at the cut are
    ranked by value rather than by the sketch's own order.
    """
    wanted = min(k * margin, tracked)
    top = df.select(F.expr(f"approx_top_k(`{key}`, {wanted}, {tracked})").alias("top"))
    items = top.select(F.inline("top")).select(
        F.col("item").alias(key), F.col("count").cast("long").alias("est_rows")
    )
    # At most k * margin rows reach this window, so one partition is fine.
    order = Window.orderBy(F.col("est_rows").desc(), F.col(key).asc())
    return items.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "rank", key, "est_rows"
    )
