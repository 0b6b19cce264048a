"""Stream sources, run helpers and a versioned table for stateful results."""

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter


def table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, one file or a folder of part files, as a stream of files."""
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Streams take a single file only through a pattern; this one matches the table's own name alone.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def folder_stream(
    spark: SparkSession, root: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read every Parquet file under ``root`` (partition folders included) as a file stream."""
    reader = spark.readStream.schema(schema).option("basePath", root)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(root)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all available input from the checkpointed position, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """A table's commit log, or None before the first commit."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class VersionedTable:
    """A table written as complete versions plus an append-only commit log.

    Each micro-batch writes a new version folder under a unique name and then
    appends one row to the log; readers take the newest logged version.  A
    re-executed batch writes another folder and logs it again, so readers never
    see a partly written version and nothing is ever deleted.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_log"

    def commit(self, df: DataFrame, batch_id: int) -> str:
        path = f"{self.root}/v{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        spark = df.sparkSession
        spark.createDataFrame([(int(batch_id), path)], "batch_id long, path string").write.mode("append").parquet(self.log)
        return path

    def latest_path(self, spark: SparkSession, before: int | None = None) -> str | None:
        """The newest version's folder, or the newest of batches before a given one."""
        log = read_log(spark, self.log)
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("batch_id") < before)
        row = log.orderBy(F.col("batch_id").desc()).select("path").first()
        return row.path if row else None

    def read(self, spark: SparkSession, schema: T.StructType | str, before: int | None = None) -> DataFrame:
        path = self.latest_path(spark, before)
        if path is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)


class BucketedTable:
    """A table in hash buckets of its key; an update rewrites only the buckets that it touches.

    An update writes its buckets to a new folder and then adds one row to the log, which
    names the folder and its buckets; readers take the newest folder of each bucket.  So
    they never see half an update, and nothing is deleted.  One writer at a time.
    """

    def __init__(self, root: str, schema: T.StructType, key: str, buckets: int = 64):
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_log"
        self.schema = schema
        self.bucket = F.pmod(F.hash(key), F.lit(buckets)).alias("bucket")

    def read(self, spark: SparkSession, among: list[int] | None = None) -> DataFrame:
        """The rows of all buckets, or of some."""
        log = read_log(spark, self.log)
        if log is None:
            return spark.createDataFrame([], self.schema)
        newest = log.select("version", "path", F.explode("buckets").alias("bucket"))
        newest = newest.groupBy("bucket").agg(F.max_by("path", "version").alias("path")).collect()
        folders = [f"{r.path}/bucket={r.bucket}" for r in newest if among is None or r.bucket in among]
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def update(self, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the buckets of the new rows with ``merge`` of their earlier and new rows together."""
        spark = rows.sparkSession
        touched = [r.bucket for r in rows.select(self.bucket).distinct().collect()]
        if not touched:
            return
        log = read_log(spark, self.log)
        version = 0 if log is None else log.agg(F.max("version")).first()[0] + 1
        merged = merge(self.read(spark, touched).unionByName(rows)).select("*", self.bucket)
        path = f"{self.root}/v{version:010d}-{uuid.uuid4().hex[:8]}"
        # Evens out the files: small buckets share a task, a large one is split.
        merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        entry = spark.createDataFrame([(version, path, touched)], "version long, path string, buckets array<int>")
        entry.write.mode("append").parquet(self.log)
