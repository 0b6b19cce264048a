"""Mix the sources of a corpus to target weights by repeating and thinning documents.

The words of every source are added up; each source gets a target size by its
weight and from it a repetition rate.  A document is taken floor(rate) times, and
once more with the rate's fraction as probability.  That draw depends only on the
seed and the document's id and text, so reruns agree and copies of a document
share its fate.

Results: a null or empty text has no words, and a source without words has rate 0.
A null source is a source like any other.  All columns of the documents are kept
as they are, whatever their names.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.workspace import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words parted by ASCII white space; none in a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_sizes(docs: DataFrame, text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``source`` and ``source_size``, its number of words."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(word_count(F.col(text_col))).alias("source_size"))


def target_sizes(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: ``share`` times all words, dealt by ``weight``, at most ``most`` times a source's own words.

    What a source cannot take goes to the others by their weights.  Taken in the order
    of how much weight their words can bear, the first sources are full and the
    others share what is left, so one pass over the ordered sources settles it.
    """
    limit = F.col("source_size") * F.lit(most)
    every = Window.partitionBy()
    order = Window.orderBy(limit / F.col("weight"), "source")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * F.lit(share) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    level = sources.withColumn("level", left / F.sum("weight").over(later))
    full = limit <= F.col("weight") * F.col("level")
    level = level.withColumn("settled", F.max(F.when(~full, F.struct(-limit / F.col("weight"), "level"))).over(every))
    target = F.when(full, limit).otherwise(F.col("weight") * F.col("settled.level"))
    return level.withColumn("target", target.cast("double")).drop("level", "settled")


def with_copies(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Say how often the mix takes each document.

    ``weights`` has ``source``, ``source_size`` and ``weight``, one row per source.
    Returns ``doc`` (the document's columns as a struct), ``size``, ``source_size``,
    ``target`` (its source's) and ``copies``.
    """
    spark = docs.sparkSession
    # Written first: Spark then knows the table's size and broadcasts it only if it is small.
    folder = new_work_dir(spark, "source-targets")
    target_sizes(weights, share, most).write.parquet(folder)
    rates = spark.read.parquet(folder).withColumnRenamed("source", "of_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # The upper 53 bits of the hash as a number from 0 to 1.
    draw = F.shiftrightunsigned(F.col("hash"), 11) / F.lit(float(1 << 53))
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
        F.col(source_col).alias("own_source"),
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("hash"),
    )
    joined = rows.join(rates, F.col("own_source").eqNullSafe(F.col("of_source")))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return joined.select("doc", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, weights: DataFrame, **settings) -> DataFrame:
    """The documents of the mix with their own columns, each as often as it is taken."""
    taken = with_copies(docs, weights, **settings).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")


def cyclic_weights(sizes: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Give the sources in the order of their names, null last, the weights of a repeating cycle."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(x)) for x in cycle)), (place % len(cycle) + 1).cast("int"))
    return sizes.withColumn("weight", weight)
