"""Products per category and grade for every day of loads, kept current as batches arrive late or on time.

For each product and UTC day, the table keeps the row that would win the day; a product's
current row at the end of a day is the best of its days so far.  When a batch arrives, only
the products in it are looked at again: what they added to and took from each group before
is taken back, and what they do now is put in its place.  Both are small signed rows, and
the balance of a group is their sum.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.text import first_piece
from larder.functions.time import utc_date
from larder.operators.latest import newest_first_order
from larder.plans.models import stg_products
from larder.schema import STG_COLUMNS
from larder.streaming.common import run_until_caught_up

MOVES = "day date, primary_category string, nutriscore_grade string, gained long, lost long, batch long"


def best_of_days(staged: DataFrame) -> DataFrame:
    """Per product and UTC day of its load, the winning row as a struct that sorts first."""
    best = F.min(F.struct(*newest_first_order(STG_COLUMNS[1:]))).alias("best")
    return staged.withColumn("day", utc_date(F.col("ingested_at"))).groupBy("product_id", "day").agg(best)


def moves_of(days: DataFrame) -> DataFrame:
    """What products add to and take from each group, by day."""
    by_day = Window.partitionBy("product_id").orderBy("day")
    days = days.groupBy("product_id", "day").agg(F.min("best").alias("best"))
    now = F.min("best").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    group = F.struct(first_piece(F.col("now.categories")).alias("primary_category"), "now.nutriscore_grade")
    placed = days.withColumn("now", now).select("product_id", "day", group.alias("group"))
    placed = placed.withColumn("earlier", F.lag("group").over(by_day))
    moved = placed.where("earlier IS NULL OR NOT (group <=> earlier)")
    step = lambda which, gained: F.struct(
        F.col(which).alias("group"), F.lit(gained).alias("gained"), F.lit(1 - gained).alias("lost")
    )
    steps = F.filter(F.array(step("group", 1), step("earlier", 0)), lambda s: s["group"].isNotNull())
    moves = moved.select("day", F.inline(steps)).groupBy("day", "group")
    return moves.agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost")).select("day", "group.*", "gained", "lost")


def stream_grade_balance(spark: SparkSession, raw: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Take in streamed raw rows and return each day's gains, losses and number of products per group."""
    empty = best_of_days(stg_products(spark.createDataFrame([], raw.schema)))
    empty.write.mode("ignore").parquet(f"{root}/days/batch=-1")
    spark.createDataFrame([], MOVES).drop("batch").write.mode("ignore").parquet(f"{root}/moves/batch=-1")

    def take_in(batch: DataFrame, batch_id: int) -> None:
        own = f"{root}/days/batch={batch_id}"
        best_of_days(stg_products(batch)).write.mode("overwrite").parquet(own)
        new = spark.read.schema(empty.schema).parquet(own)
        kept = spark.read.schema(f"{empty.schema.toDDL()}, batch long").parquet(f"{root}/days").where(F.col("batch") < batch_id)
        known = kept.drop("batch").join(new.select("product_id").distinct(), "product_id", "left_semi")
        undone = moves_of(known).withColumns({"gained": -F.col("gained"), "lost": -F.col("lost")})
        moves = moves_of(known.unionByName(new)).unionByName(undone)
        net = moves.groupBy("day", "primary_category", "nutriscore_grade").agg(
            F.sum("gained").alias("gained"), F.sum("lost").alias("lost")
        )
        net.where("gained <> 0 OR lost <> 0").write.mode("overwrite").parquet(f"{root}/moves/batch={batch_id}")

    run_until_caught_up(raw.writeStream.foreachBatch(take_in), checkpoint)
    moves = spark.read.schema(MOVES).parquet(f"{root}/moves").groupBy("day", "primary_category", "nutriscore_grade")
    daily = moves.agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost")).where("gained > 0 OR lost > 0")
    so_far = Window.partitionBy("primary_category", "nutriscore_grade").orderBy("day")
    return daily.withColumn("n_products", F.sum(F.col("gained") - F.col("lost")).over(so_far))
