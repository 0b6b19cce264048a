"""Neighbours and spans in the time order of a whole table, without putting it into one task.

Rows are ordered within each hour by themselves; what an hour needs to know of the others
is one summary row per hour, and the calendar bounds their number.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.time import MICROS_PER_SECOND, floor_div

HOUR = 3600 * MICROS_PER_SECOND


def with_neighbours(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``position`` from 1 in ascending ``order``, and the rows ``before`` and ``after`` it as structs.

    ``order`` starts with a timestamp and decides between all rows.
    """
    row = F.struct(*order, *(c for c in rows.columns if c not in order))
    placed = rows.withColumn("_hour", floor_div(F.unix_micros(order[0]), HOUR))
    hours = placed.groupBy("_hour").agg(F.count("*").alias("_n"), F.min(row).alias("_first"), F.max(row).alias("_last"))
    everywhere = Window.orderBy("_hour")
    earlier = everywhere.rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(
        "_hour",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_passed"),
        F.lag("_last").over(everywhere).alias("_last"),
        F.lead("_first").over(everywhere).alias("_next"),
    )
    within = Window.partitionBy("_hour").orderBy(*order)
    placed = placed.withColumns(
        {"position": F.row_number().over(within), "before": F.lag(row).over(within), "after": F.lead(row).over(within)}
    )
    joined = placed.join(F.broadcast(hours), "_hour")
    return joined.select(
        *rows.columns,
        (F.col("position") + F.col("_passed")).alias("position"),
        F.coalesce("before", "_last").alias("before"),
        F.coalesce("after", "_next").alias("after"),
    )


def with_latest(rows: DataFrame, time: str, mark: Column) -> DataFrame:
    """Add ``latest``: the greatest ``mark`` (NULL where a row has none) among the rows up to and with this one.

    Marks must grow with ``time`` and then ``position``.
    """
    placed = rows.withColumn("_hour", floor_div(F.unix_micros(time), HOUR)).withColumn("_mark", mark)
    hours = placed.groupBy("_hour").agg(F.max("_mark").alias("_carried"))
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("_carried", F.max("_carried").over(earlier))
    within = Window.partitionBy("_hour").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    joined = placed.withColumn("_mark", F.max("_mark").over(within)).join(F.broadcast(hours), "_hour")
    return joined.select(*rows.columns, F.coalesce("_mark", "_carried").alias("latest"))
