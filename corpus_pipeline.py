"""Turn a table of documents into token ids: filter, clean, remove near-duplicates, mix, encode.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes every
result under the session's checkpoint folder and reads it back as the next stage's
documents, so a lost executor costs at most the current stage.  All stages but the
last return the columns they were given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import bpe, language, mixing, quality, shingle_join
from larder.llm.queries import tokenizer_file
from larder.sources.tables import read_table
from larder.workspace import new_work_dir


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that have letters and that the languages learned from the labelled ones explain, alone or together.

    Documents without text go.  If none is labelled, there is nothing to compare with and all with letters stay.
    """
    found = language.language_of(language.train_language_model(docs), F.col("text"))
    return docs.where(found["explained"])


def of_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and the failing lines of the others.

    The verdicts are written before they are used: as a filter in the same plan, Spark
    would compute the measures again for every column that they build on.
    """
    rated = quality.rate_quality(docs)
    cleaned = {"text": F.when(F.col("quality.lost_share") > 0, F.col("quality.clean_text")).otherwise(F.col("doc.text"))}
    if "n_chars" in docs.columns:
        cleaned["n_chars"] = F.length(cleaned["text"]).cast(docs.schema["n_chars"].dataType)
    columns = [cleaned.get(c, F.col("doc")[c]).alias(c) for c in docs.columns]
    folder = new_work_dir(spark, "rated")
    rated.select(F.struct(*columns).alias("doc"), "quality.kept").write.parquet(folder)
    return spark.read.parquet(folder).where("kept").select("doc.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates: the one with the smallest id.

    Rows that repeat an id with its text are one document.  Texts without words are
    no duplicates of other documents.
    """
    folder = new_work_dir(spark, "classes")
    shingle_join.similar_classes(docs).write.parquet(folder)
    classes = spark.read.parquet(folder)
    row = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    first = classes.groupBy("component").agg(F.min(row).alias("first"))
    others = classes.join(first, "component").where(row != F.col("first")).select("id", "text_hash").distinct()
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
        F.col("doc_id").alias("own_id"),
        F.xxhash64("text").alias("own_hash"),
    )
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash"))
    kept = rows.join(others, same, "left_anti")
    if not classes.groupBy("id", "text_hash").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["own_id", "own_hash"])
    return kept.select("doc.*")


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin the documents so that the sources reach their target sizes."""
    return mixing.mixed_documents(docs, mixing.cyclic_weights(mixing.source_sizes(docs)))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document: ``doc_id`` and ``ids``."""
    return bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", in_known_language),
    ("quality", of_good_quality),
    ("near duplicates", without_near_duplicates),
    ("mix", mixed_to_weights),
    ("encode", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
