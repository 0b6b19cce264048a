"""The Parquet product lake: ``<root>/year=YYYY/month=MM/day=DD/`` with any number of files per day.

Writes use dynamic partition overwrite, so a write replaces exactly the days it
contains and leaves every other day alone (a rerun of a day replaces it, an
empty write changes nothing).  Before writing, rows are rebalanced by day:
adaptive execution splits a heavy day over several tasks and merges light days,
so neither one huge task nor thousands of tiny files result.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.time import date_parts, iso_to_ts, utc_date
from larder.schema import LAKE_PARTITION_COLUMNS, RAW_SCHEMA
from larder.workspace import new_work_dir

#: Days whose files are smaller than this on average are worth rewriting.
SMALL_FILE_BYTES = 32 << 20


def with_day_parts(df: DataFrame, day: Column) -> DataFrame:
    """Add the zero-padded ``year``, ``month`` and ``day`` text of a date column."""
    year, month, dom = date_parts(day)
    return df.withColumn("year", year).withColumn("month", month).withColumn("day", dom)


def with_stamp_day_parts(raw: DataFrame) -> DataFrame:
    """Add the lake partition of each raw row: the UTC date of its ``ingested_at`` instant."""
    return with_day_parts(raw, utc_date(iso_to_ts(F.col("ingested_at"))))


def day_dir(root: str, day: date) -> str:
    """Folder of one lake day."""
    return f"{root.rstrip('/')}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def write_days(df: DataFrame, root: str) -> None:
    """Write rows (with year/month/day columns) into the lake, replacing only the days present."""
    (
        df.hint("rebalance", *LAKE_PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*LAKE_PARTITION_COLUMNS)
        .parquet(root)
    )


def lake_schema(partition_type: T.DataType = T.StringType()) -> T.StructType:
    """Raw columns plus the three partition columns of the given type."""
    return T.StructType(
        list(RAW_SCHEMA.fields) + [T.StructField(c, partition_type, True) for c in LAKE_PARTITION_COLUMNS]
    )


def read_lake(spark: SparkSession, root: str, partition_type: T.DataType = T.StringType()) -> DataFrame:
    """Read the whole lake; partition values come from the paths, typed as requested.

    As text, the values keep their zero padding ('03'); as integers they are numbers.
    """
    return spark.read.schema(lake_schema(partition_type)).option("basePath", root).parquet(root)


def read_day_range(spark: SparkSession, root: str, first: date, last: date) -> DataFrame:
    """Lake rows whose partition date lies in [first, last], with integer partition columns.

    The range predicate refers only to partition columns, so Spark prunes the
    listing to those days' folders before reading any file.
    """
    lake = read_lake(spark, root, T.IntegerType())
    partition_date = F.make_date("year", "month", "day")
    return lake.where(partition_date.between(F.lit(first), F.lit(last)))


def fragmented_days(spark: SparkSession, root: str, small_bytes: int) -> DataFrame:
    """The days that lie in several files of less than ``small_bytes`` on average."""
    parts = list(LAKE_PARTITION_COLUMNS)
    file = F.struct("_metadata.file_path", "_metadata.file_size").alias("file")
    files = read_lake(spark, root).select(*parts, file).distinct().groupBy(*parts)
    found = files.agg(F.count("*").alias("n"), F.avg("file.file_size").alias("size"))
    return found.where((F.col("n") > 1) & (F.col("size") < small_bytes)).select(*parts)


def compact_days(spark: SparkSession, root: str, small_bytes: int = SMALL_FILE_BYTES) -> str | None:
    """Rewrite the days that lie in many small files into fewer, larger ones, in their own folders.

    These days are first copied as they are to a work folder, so no row is lost if the job
    ends while it replaces them; rows are gathered by day only on their way back.  Each
    day's folder is replaced as a whole, by complete files.  Other days are not touched.  Returns the copy's folder, which may be deleted
    afterwards, or None if no day needed it.
    """
    schema = [field for field in lake_schema() if field.name in LAKE_PARTITION_COLUMNS]
    # One row per day at most, so the calendar bounds what is held and sent here.
    days = spark.createDataFrame(fragmented_days(spark, root, small_bytes).collect(), T.StructType(schema))
    if days.isEmpty():
        return None
    copy = new_work_dir(spark, "lake-copy")
    read_lake(spark, root).join(F.broadcast(days), list(LAKE_PARTITION_COLUMNS), "left_semi").write.parquet(copy)
    write_days(spark.read.schema(lake_schema()).parquet(copy), root)
    return copy
