"""Catalog reports: countries, categories, brands, grades, stores and cohorts.

Most reports read the current snapshot (one row per product, see
``models.current_products``), so each product counts once.  List columns are
expanded with ``inline``/``explode`` per product and counted with map-side
combined aggregates.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.text import (
    alias_key,
    brand_keys,
    country_set,
    kept_pieces,
)
from larder.functions.time import iso_to_ts, utc_date, utc_month, whole_days_between
from larder.operators.sketches import approx_distinct, approx_quantiles, approx_top
from larder.plans.models import current_dim, snapshot
from larder.schema import LETTER_GRADES
from larder.sources.tables import raw_products


def _with_share(counts: DataFrame, count_col: str = "n_products") -> DataFrame:
    """Add ``share``: the group's count over the sum of all groups' counts."""
    total = counts.select(F.sum(count_col)).scalar()
    return counts.withColumn("share", F.col(count_col) / total)


def products_by_primary_country_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products per primary country and their share of all current products."""
    counts = current_dim(spark, data_dir).groupBy("primary_country").agg(F.count(F.lit(1)).alias("n_products"))
    return _with_share(counts)


def country_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned country tag, the current products sold there (every listed country counts)."""
    per_product = snapshot(spark, data_dir).select(F.explode(country_set(F.col("countries_sold"))).alias("country"))
    return per_product.groupBy("country").agg(F.count(F.lit(1)).alias("n_products"))


def category_product_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products per primary category (exact text; NULL and '' are groups)."""
    return current_dim(spark, data_dir).groupBy("primary_category").agg(F.count(F.lit(1)).alias("n_products"))


def category_pieces(products: DataFrame) -> DataFrame:
    """(product_id, category, level) for every kept category piece of every product."""
    return products.select(
        "product_id", F.posexplode(kept_pieces(F.col("categories"))).alias("pos", "category")
    ).select("product_id", "category", (F.col("pos") + 1).alias("level"))


def category_piece_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category name at any level: current products carrying it and its shallowest level."""
    pieces = category_pieces(snapshot(spark, data_dir))
    return pieces.groupBy("category").agg(
        F.count_distinct("product_id").alias("n_products"),
        F.min("level").cast("int").alias("min_level"),
    )


def brand_product_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case-insensitive brand: current products having it and the spellings seen."""
    pieces = snapshot(spark, data_dir).select(
        "product_id", F.explode(F.array_distinct(kept_pieces(F.col("brands")))).alias("spelling")
    ).withColumn("brand_key", F.lower("spelling"))
    return pieces.groupBy("brand_key").agg(
        F.count_distinct("product_id").alias("n_products"),
        F.array_sort(F.collect_set("spelling")).alias("spellings"),
    )


def nutriscore_distribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products per nutrition grade as stored, and their share."""
    counts = snapshot(spark, data_dir).groupBy("nutriscore_grade").agg(F.count(F.lit(1)).alias("n_products"))
    return _with_share(counts)


def nutriscore_by_country_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and letter grade, current products sold there."""
    graded = snapshot(spark, data_dir).where(F.col("nutriscore_grade").isin(list(LETTER_GRADES)))
    pairs = graded.select("nutriscore_grade", F.explode(country_set(F.col("countries_sold"))).alias("country"))
    return pairs.groupBy("country", "nutriscore_grade").agg(F.count(F.lit(1)).alias("n_products"))


def nutriscore_by_category_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per primary category: current products, how many are graded a-e, and the share graded a or b."""
    dim = current_dim(spark, data_dir).where(F.col("primary_category").isNotNull())
    grade = F.col("nutriscore_grade")
    out = dim.groupBy("primary_category").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count_if(grade.isin(list(LETTER_GRADES))).alias("n_graded"),
        F.count_if(grade.isin("a", "b")).alias("n_ab"),
    )
    return out.withColumn(
        "share_ab", F.when(F.col("n_graded") > 0, F.col("n_ab") / F.col("n_graded")).cast("double")
    )


def eco_vs_nutri_crosstab_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products per (nutrition grade, environmental grade) pair as stored."""
    return snapshot(spark, data_dir).groupBy("nutriscore_grade", "ecoscore_grade").agg(
        F.count(F.lit(1)).alias("n_products")
    )


def top_brands_per_country_query(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Per country, the brands with the most current products sold there, ranked 1..top_n."""
    products = snapshot(spark, data_dir).select(
        F.explode(country_set(F.col("countries_sold"))).alias("country"),
        F.array_distinct(brand_keys(F.col("brands"))).alias("keys"),
    )
    pairs = products.select("country", F.explode("keys").alias("brand_key"))
    counts = pairs.groupBy("country", "brand_key").agg(F.count(F.lit(1)).alias("n_products"))
    # Rows per country are bounded by the number of brands, not by rows of the feed.
    order = Window.partitionBy("country").orderBy(F.col("n_products").desc(), F.col("brand_key").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top_n)
        .select("country", "rank", "brand_key", "n_products")
    )


def country_pair_cooccurrence_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unordered pair of countries, current products listing both."""
    countries = snapshot(spark, data_dir).select(F.array_sort(country_set(F.col("countries_sold"))).alias("cs"))
    # Pairs come from one product's own (short) country list, never across products.
    pairs = F.filter(
        F.flatten(F.transform("cs", lambda a: F.transform("cs", lambda b: F.struct(a.alias("country_a"), b.alias("country_b"))))),
        lambda p: p["country_a"] < p["country_b"],
    )
    return countries.select(F.inline(pairs)).groupBy("country_a", "country_b").agg(
        F.count(F.lit(1)).alias("n_products")
    )


def store_product_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products listed per store (trimmed, non-empty pieces, case kept)."""
    stores = snapshot(spark, data_dir).select(F.explode(F.array_distinct(kept_pieces(F.col("stores")))).alias("store"))
    return stores.groupBy("store").agg(F.count(F.lit(1)).alias("n_products"))


def creation_cohorts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products per UTC month of creation."""
    created = snapshot(spark, data_dir).where(F.col("creation_at").isNotNull())
    return created.groupBy(utc_month(F.col("creation_at")).alias("month")).agg(F.count(F.lit(1)).alias("n_products"))


def product_staleness_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current product, whole days between its latest edit and its last ingestion."""
    snap = snapshot(spark, data_dir)
    return snap.select(
        "product_id",
        "last_modified_at",
        "ingested_at",
        whole_days_between(F.col("last_modified_at"), F.col("ingested_at")).alias("days_stale"),
    )


def brand_alias_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand spellings differing only in case, spacing or punctuation, grouped by alias key."""
    raw = raw_products(spark, data_dir).select(kept_pieces(F.col("brands")).alias("pieces"))
    # Per row, each (key, spelling) once; is_first marks one spelling per key so the row counts once.
    entries = F.array_distinct(
        F.transform("pieces", lambda p: F.struct(alias_key(p).alias("alias_key"), p.alias("spelling")))
    )
    exploded = raw.select("pieces", F.explode(entries).alias("e")).select(
        F.col("e.alias_key").alias("alias_key"),
        F.col("e.spelling").alias("spelling"),
        (
            F.get(F.filter("pieces", lambda q: alias_key(q) == F.col("e.alias_key")), 0) == F.col("e.spelling")
        ).alias("is_first"),
    ).where(F.length("alias_key") > 0)
    groups = exploded.groupBy("alias_key").agg(
        F.array_sort(F.collect_set("spelling")).alias("spellings"),
        F.count_if("is_first").alias("n_rows"),
    )
    return groups.where(F.size("spellings") >= 2)


def approx_distinct_products_per_country_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned country tag over all loads: approximate distinct products and exact row count."""
    raw = raw_products(spark, data_dir).where(F.col("id").isNotNull())
    listed = raw.select("id", F.explode(country_set(F.col("countries_tags"))).alias("country"))
    return listed.groupBy("country").agg(
        approx_distinct(F.col("id")).cast("long").alias("approx_products"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def approx_freshness_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC ingestion day, approximate median and tail of edit age at arrival, in hours."""
    raw = raw_products(spark, data_dir).where(F.col("last_modified_t").isNotNull())
    ts = iso_to_ts(F.col("ingested_at"))
    lag_hours = (F.unix_micros(ts) - F.col("last_modified_t") * F.lit(1_000_000)) / F.lit(3_600_000_000.0)
    per_day = raw.select(utc_date(ts).alias("day"), lag_hours.alias("lag")).groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), approx_quantiles(F.col("lag"), [0.5, 0.9, 0.99]).alias("q")
    )
    return per_day.select(
        "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_top_brands_query(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """The heaviest brands by raw rows (each row counts once per distinct brand key), approximately."""
    keys = raw_products(spark, data_dir).select(
        F.explode(F.array_distinct(brand_keys(F.col("brands")))).alias("brand_key")
    )
    return approx_top(keys, "brand_key", top_n).select(
        F.col("rank").cast("int"), "brand_key", "est_rows"
    )
