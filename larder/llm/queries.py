"""Each corpus operation applied to a folder of tables, with one digest row per document.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang, source),
``embeddings.parquet`` (vec_id, embedding, label) and ``benchmark.parquet`` (item_id, text).
Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

import os
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm import (
    bpe,
    centroids,
    contamination,
    language,
    licenses,
    mixing,
    neighbours,
    ngram_model,
    quality,
    shingle_join,
    token_counts,
    token_files,
    vector_codes,
)
from larder.sources.tables import read_table
from larder.workspace import new_work_dir

END_ID = 2
CONTEXT_TOKENS = 4096
#: Labels whose sums are sent to all workers instead of being joined by a shuffle.
SENT_LABELS = 1_000_000


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_share(parts: int, column: str = "doc_id") -> Column:
    """A fixed part number from 0 for every document, by the checksum of its id as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def license_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents name or carry licences."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    starts, phrase_labels = F.col("phrases.first_word"), F.col("phrases.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    covered = F.coalesce(F.array_max("spans.coverage"), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(phrase_labels).alias("base_labels"),
        joined(F.concat(phrase_labels, F.col("spans.label"))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.least(covered, F.lit(1.0))).alias("score"),
        "spans",
    )


def byte_bpe_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return bpe.round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def token_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and return each document's place and checksum."""
    docs = read_table(spark, data_dir, "documents")
    files = token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), END_ID)
    checksum = T.StructField("ids_crc32", T.LongType())
    read = token_files.decode_frames(
        token_files.read_blocks(spark, files), files, lambda ids: (zlib.crc32(ids.astype(np.dtype("<u4"))),), [checksum]
    )
    return read.withColumnRenamed("id", "doc_id")


def source_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    docs = read_table(spark, data_dir, "documents")
    weights = mixing.cyclic_weights(mixing.source_sizes(docs))
    taken = mixing.with_copies(docs.select("doc_id", "text", "source"), weights)
    words = (F.col("size") * F.col("copies")).alias("taken")
    return taken.select("doc.doc_id", "size", "source_size", "target", words, "copies")


def nearest_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def ngram_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_share(5) == 1
    folder = ngram_model.train(docs.where(~held_out))
    return ngram_model.score(docs, folder).withColumn("held_out", held_out)


def quality_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    rated = quality.rate_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return rated.select("doc.doc_id", "quality.*").drop("clean_text")


def language_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model that learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_share(4) == 2
    model = language.train_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(model, F.col("text")).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score"), "found.languages"
    )


def similar_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    classes = shingle_join.similar_classes(read_table(spark, data_dir, "documents"))
    return classes.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def token_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, and whether it is longer than a context."""
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def vector_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components, with the tightness of the clusters."""
    found = centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"), size=64)
    clusters = [(i, n, centroids.digest(c)) for i, (n, c) in enumerate(zip(found.inertia, found.centroids, strict=True))]
    each = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, centroid_sha256 string")
    joined = found.rows.join(F.broadcast(each), "cluster").withColumn("inertia", F.lit(sum(found.inertia)).cast("long"))
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_codes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every vector and what coding loses, for the vector and for its label."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    coded = vector_codes.compress_vectors(vectors)
    rows = coded.rows.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error")
    folder = new_work_dir(spark, "label-errors")
    rows.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error")).write.parquet(folder)
    labels = spark.read.parquet(folder)
    if labels.count() <= SENT_LABELS:
        labels = F.broadcast(labels)
    joined = rows.join(labels, F.col("label").eqNullSafe(F.col("own")))
    digest = F.lit(centroids.digest(coded.codebooks)).alias("codebooks_sha256")
    return joined.select("vec_id", "code", "error", "label_error", digest)


def contamination_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = contamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda total, run: total + run["n_words"])
    names = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        "passages",
    )
