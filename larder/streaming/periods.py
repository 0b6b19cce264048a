"""Approximate distinct products by country, category and grade, for any period, from summaries of single days.

Each batch of loads adds sketches of the product ids per UTC day and finest group.
Sketches of any days and groups can be merged, and a product counts once however many
of them hold it, so old rows are never read again.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import country_set, first_piece
from larder.functions.time import iso_to_ts, utc_date
from larder.operators.sketches import HLL_LG_K
from larder.streaming.common import run_until_caught_up

LEVELS = ("country", "category", "grade")
SUMMARIES = "country string, listed boolean, category string, grade string, products binary, day date"


def daily_sketches(raw: DataFrame) -> DataFrame:
    """Sketches of the ids per day, country, category and grade; ``listed`` is false for rows without any country."""
    countries = country_set(F.col("countries_tags"))
    rows = raw.where("id IS NOT NULL").select(
        "id",
        utc_date(iso_to_ts(F.col("ingested_at"))).alias("day"),
        F.explode_outer(countries).alias("country"),
        first_piece(F.col("categories")).alias("category"),
        F.col("nutriscore_grade").alias("grade"),
    )
    groups = rows.groupBy("day", "country", F.col("country").isNotNull().alias("listed"), "category", "grade")
    return groups.agg(F.hll_sketch_agg("id", HLL_LG_K).alias("products"))


def summarize_days(spark: SparkSession, raw: DataFrame, root: str, checkpoint: str) -> None:
    """Take in streamed raw rows: store what each batch adds to the summaries of its days."""
    daily_sketches(spark.createDataFrame([], raw.schema)).drop("day").write.mode("ignore").parquet(f"{root}/day=0001-01-01")

    def add(batch: DataFrame, batch_id: int) -> None:
        # A batch that runs again adds the same ids to the same days, which changes no count.
        daily_sketches(batch).write.mode("append").partitionBy("day").parquet(root)

    run_until_caught_up(raw.writeStream.foreachBatch(add), checkpoint)


def distinct_products(
    spark: SparkSession, root: str, period: Column, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Estimated distinct products per ``period`` (of ``day``) at all eight levels, from the days between two dates."""
    days = spark.read.schema(SUMMARIES).parquet(root)
    if first:
        days = days.where(F.col("day") >= F.lit(first))
    if last:
        days = days.where(F.col("day") <= F.lit(last))
    merged = F.hll_union_agg("products").alias("products")
    groups = days.groupBy(period.alias("period"), "listed", *LEVELS).agg(merged)
    subsets = [[name for bit, name in enumerate(LEVELS) if chosen >> bit & 1] for chosen in range(8)]
    # Rows without a country count only where countries are not told apart.
    sets = [["period", *(["listed"] if "country" in subset else []), *subset] for subset in subsets]
    present = [F.grouping(name) == 0 for name in LEVELS]
    level = F.concat_ws(",", *(F.when(on, F.lit(name)) for on, name in zip(present, LEVELS, strict=True)))
    rolled = groups.groupingSets([[F.col(c) for c in s] for s in sets], "period", "listed", *LEVELS).agg(
        F.hll_sketch_estimate(F.hll_union_agg("products")).alias("approx_products"), level.alias("level")
    )
    return rolled.where("listed IS NULL OR listed").select("period", "level", *LEVELS, "approx_products")
