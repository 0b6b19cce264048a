"""Exact near-duplicate text search: every pair of texts within an edit-similarity threshold.

Similarity is ``1 - levenshtein(a, b) / length of the longer text``.  Candidates are
found by pieces that the edits must leave whole, which never misses a qualifying pair:

- The longer text, which may take ``k`` edits, is cut into at least ``k + 1`` pieces of
  equal size.  An edit spoils one piece at most, so all but ``k`` of them occur in the
  shorter text, moved by at most ``k`` places.
- Pieces are numbered from 0.  For some whole piece ``i`` up to ``k``, at most ``i`` edits
  come before it and at most ``k - i`` after it, which bounds how far it has moved.
- Candidates must also share enough character q-grams: an edit removes at most q distinct
  ones.  What is left is verified with Spark's bounded Levenshtein distance.

A text has no more pieces and windows than a few times its length, and the texts
themselves are only joined to the candidates, so long texts stay cheap.  Identical texts
are expected to be merged by the caller, so a text repeated on many rows is one row here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.workspace import checkpoint_root

GRAM = 2
# Guards the floor() of the length and edit bounds against floating-point rounding; larger bounds are always safe.
_EPS = 1e-9


def longest_partner(length: Column, min_similarity: float) -> Column:
    """Longest text that can still reach ``min_similarity`` with a text of ``length``."""
    return F.floor(length / F.lit(min_similarity) + F.lit(_EPS)).cast("int")


def edit_budget(longer_length: Column, min_similarity: float) -> Column:
    """Most edits allowed between two texts, given the longer one's length."""
    return F.floor(longer_length * F.lit(1.0 - min_similarity) + F.lit(_EPS)).cast("int")


def gram_tokens(text: Column, q: int = GRAM) -> Column:
    """The text's distinct q-grams (the whole text when shorter than q)."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - q + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, q)))


def piece_size(length: Column, min_similarity: float) -> Column:
    """Size of the pieces of a text of ``length``: the largest that gives one more than its edits."""
    return F.floor(length / (edit_budget(length, min_similarity) + 1)).cast("int")


def _pieces(texts: DataFrame, min_similarity: float) -> DataFrame:
    """The pieces of every text that may take an edit, and how many of them a partner must hold."""
    sized = texts.select(
        "id", "text", "length",
        edit_budget(F.col("length"), min_similarity).alias("budget"),
        piece_size(F.col("length"), min_similarity).alias("size"),
    ).where("budget > 0")
    starts = F.sequence(F.lit(0), F.floor(F.col("length") / F.col("size")).cast("int") - 1)
    cut = F.transform(starts, lambda i: F.substring(F.col("text"), i * F.col("size") + 1, F.col("size")))
    return sized.select(
        F.col("id").alias("id_a"),
        F.col("length").alias("length_a"),
        "budget",
        "size",
        (F.size(starts) - F.col("budget")).alias("needed"),
        F.posexplode(cut).alias("number", "piece"),
    )


def _windows(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Every part of a text that has the size of the pieces of a partner at least as long."""
    longest = F.greatest("length", longest_partner(F.col("length"), min_similarity))
    partners = F.filter(F.sequence("length", longest), lambda n: edit_budget(n, min_similarity) > 0)
    sizes = F.array_distinct(F.transform(partners, lambda n: piece_size(n, min_similarity)))
    sized = texts.select("id", "text", "length", F.explode(sizes).alias("size"))
    starts = F.sequence(F.lit(1), F.greatest(F.col("length") - F.col("size") + 1, F.lit(1)))
    parts = F.transform(starts, lambda i: F.substring(F.col("text"), i, F.col("size")))
    return sized.select(
        F.col("id").alias("id_b"), F.col("length").alias("length_b"), F.posexplode(parts).alias("at", "piece")
    )


def candidate_pairs(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Distinct (id_a, id_b) of texts (``id``, ``text``, ``length``) that share enough pieces; a is the longer one."""
    moved = F.col("at") - F.col("number") * F.col("size")
    longer_by = F.col("length_a") - F.col("length_b")
    in_place = (
        (F.col("number") <= F.col("budget"))
        & (F.abs(moved) <= F.col("number"))
        & (F.abs(moved + longer_by) <= F.col("budget") - F.col("number"))
    )
    once = (longer_by > 0) | ((longer_by == 0) & (F.col("id_a") > F.col("id_b")))
    held = _pieces(texts, min_similarity).join(_windows(texts, min_similarity), "piece").where(
        once & (longer_by <= F.col("budget")) & (F.abs(moved) <= F.col("budget")) & (in_place | (F.col("needed") > 1))
    )
    pairs = held.groupBy("id_a", "id_b").agg(
        F.count("*").alias("held"), F.max("needed").alias("needed"), F.max(in_place).alias("in_place")
    )
    return pairs.where("in_place AND held >= needed").select("id_a", "id_b")


def near_duplicates(texts: DataFrame, key: str, min_similarity: float, q: int = GRAM) -> DataFrame:
    """All pairs (key_a < key_b) of distinct texts with similarity at least ``min_similarity``.

    Candidates first pass the gram-count bound (sharing at least ``distinct grams - q * k``
    grams, on both sides), which is cheap next to the edit distance that decides.
    """
    if not 0.0 < min_similarity <= 1.0:
        raise ValueError("min_similarity must be in (0, 1]")
    spark = texts.sparkSession
    checkpoint_root(spark)
    # Few bytes of text give many pieces, so the texts are dealt to all tasks, however small they are.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = texts.select(F.col(key).alias("text")).where(F.length(key) > 0).distinct().repartition(tasks, "text")
    # The numbers stand for the texts in several joins, so they are fixed once.
    numbered = distinct.select(F.monotonically_increasing_id().alias("id"), "text", F.length("text").alias("length"))
    numbered = numbered.checkpoint(eager=True)
    grams = numbered.select("id", "text", gram_tokens(F.col("text"), q).alias("grams"))
    a, b = (grams.withColumnsRenamed({c: f"{c}_{x}" for c in grams.columns}) for x in "ab")
    pairs = candidate_pairs(numbered, min_similarity).join(a, "id_a").join(b, "id_b")
    longest = F.length("text_a")
    budget = edit_budget(longest, min_similarity)
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    needed = F.greatest(F.size("grams_a"), F.size("grams_b")) - budget * q
    # The distance is only computed where the gram bound holds (-1 otherwise, as when it exceeds the budget).
    distance = F.when(shared >= needed, F.call_function("levenshtein", F.col("text_a"), F.col("text_b"), budget))
    verified = pairs.withColumn("distance", F.coalesce(distance, F.lit(-1))).where(F.col("distance") >= 0)
    similarity = F.lit(1.0) - F.col("distance") / longest
    return verified.select(
        F.least("text_a", "text_b").alias("key_a"),
        F.greatest("text_a", "text_b").alias("key_b"),
        similarity.alias("similarity"),
    ).where(F.col("similarity") >= min_similarity)
