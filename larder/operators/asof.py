"""As-of join: for each row, the latest record of its key that was known at the row's time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.time import utc_date


def as_of_join(rows: DataFrame, records: DataFrame, key: str, time: str, order: list[str]) -> DataFrame:
    """Add ``known``, the greatest record by ``order`` with the row's key and a time not after the row's.

    ``records`` has the column ``key``; the first column of ``order`` is its time, and the
    others decide between records of the same time.  ``known`` is a struct of all its other
    columns, NULL where there is none or where the row's key or time is NULL.

    Rows and records meet by key and UTC day, so a key that fills much of the table is
    spread over as many tasks as it has days.  Each key's day starts with what its earlier
    days left behind.
    """
    parts = [*order, *(c for c in records.columns if c != key and c not in order)]
    known = records.where(F.col(key).isNotNull() & F.col(order[0]).isNotNull()).select(
        F.col(key).alias("_key"), utc_date(F.col(order[0])).alias("_day"), F.struct(*parts).alias("known")
    )
    placed = rows.select(
        F.col(key).alias("_key"),
        utc_date(F.col(time)).alias("_day"),
        F.col(time).alias("_time"),
        F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("_row"),
    )
    findable = F.col("_key").isNotNull() & F.col("_time").isNotNull()
    nothing = F.lit(None).cast(known.schema["known"].dataType)
    asked = placed.where(findable)
    days = known.groupBy("_key", "_day").agg(F.max("known").alias("known"), F.lit(False).alias("asked"))
    days = days.unionByName(asked.select("_key", "_day", nothing.alias("known"), F.lit(True).alias("asked")).distinct())
    days = days.groupBy("_key", "_day").agg(F.max("known").alias("known"), F.max("asked").alias("asked"))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    left_behind = days.withColumn("known", F.max("known").over(earlier)).where("asked AND known IS NOT NULL")
    events = (
        asked.withColumn("known", nothing)
        .unionByName(known.withColumn("_time", F.col("known")[order[0]]), allowMissingColumns=True)
        .unionByName(left_behind.drop("asked"), allowMissingColumns=True)
    )
    # What earlier days left has no time and comes first; a record comes before the rows of its own instant.
    so_far = Window.partitionBy("_key", "_day").orderBy(F.col("_time").asc_nulls_first(), F.col("_row").isNotNull())
    found = events.withColumn("known", F.max("known").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    found = found.where("_row IS NOT NULL").select("_row.*", "known")
    return found.unionByName(placed.where(~findable).select("_row.*", nothing.alias("known")))
