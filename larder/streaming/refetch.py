"""Requested pages that brought no usable records, found from three streams in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.feed import USABLE_STATES
from larder.sources.pages import classify_pages
from larder.streaming.common import run_until_caught_up

FACTS = ("requested", "answered", "received", "usable")
CHANGES = "run_id long, page int, requested boolean, answered boolean, received boolean, usable boolean, attempts long, batch long"


def stream_pages_to_refetch(
    spark: SparkSession, runs: DataFrame, attempts: DataFrame, pages: DataFrame, root: str, checkpoint: str
) -> DataFrame:
    """Keep the list of pages to request again current; returns it once the streams are caught up.

    Each stream adds facts about a run's page, and what is known of a page is one small
    row of checkpointed state.  Each batch appends the pages it changed; the latest entry
    of a page holds, so a usable body that comes late takes its page off the list.
    """

    def facts(rows: DataFrame, **known) -> DataFrame:
        columns = [F.coalesce(known.get(name, F.lit(False)), F.lit(False)).alias(name) for name in FACTS]
        return rows.select("run_id", "page", *columns, F.lit(1 if "answered" in known else 0).cast("long").alias("attempts"))

    wanted = runs.where("n_pages > 0").select("run_id", F.explode(F.sequence(F.lit(1), "n_pages")).alias("page"))
    tried = attempts.select("run_id", "page", "attempt_id", "status_code").dropDuplicates(["attempt_id"])
    state = F.col("body_state").isin(list(USABLE_STATES))
    known = (
        facts(wanted, requested=F.lit(True))
        .unionByName(facts(tried, answered=F.col("status_code") == 200))
        .unionByName(facts(classify_pages(pages), received=F.lit(True), usable=state))
    )
    summed = known.groupBy("run_id", "page").agg(*(F.max(name).alias(name) for name in FACTS), F.sum("attempts").alias("attempts"))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")

    spark.createDataFrame([], CHANGES).drop("batch").write.mode("ignore").parquet(f"{root}/changes/batch=-1")
    run_until_caught_up(summed.writeStream.outputMode("update").foreachBatch(append), checkpoint)
    changes = spark.read.schema(CHANGES).option("basePath", f"{root}/changes").parquet(f"{root}/changes")
    latest = changes.groupBy("run_id", "page").agg(F.max(F.struct("batch", *FACTS, "attempts")).alias("now"))
    reason = (
        F.when(F.col("now.received"), "bad_body")
        .when(F.col("now.answered"), "no_body")
        .when(F.col("now.attempts") > 0, "no_answer")
        .otherwise("not_requested")
    )
    return latest.where("now.requested AND NOT now.usable").select("run_id", "page", reason.alias("reason"), "now.attempts")
