"""Catalog products built from several rows or products: merged entries, checked publication, alternatives."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.text import country_set, kept_pieces, strip_edges
from larder.operators.quality import ACCEPTED_VALUES, Rule, load_rules, quality_report
from larder.plans.graphs import product_identity_clusters_query
from larder.plans.models import dim_products_current, snapshot, stg_products
from larder.schema import RAW_COLUMNS
from larder.sinks.tables import ensure_namespace, publish_table
from larder.sources.tables import raw_products, read_table
from larder.workspace import new_database_name, new_work_dir

FILLED_COLUMNS = ("product_name", "brands", "categories", "quantity", "nutriscore_grade", "ecoscore_grade", "stores")
#: Nutrition grades, best first.
GRADES = ("a", "b", "c", "d", "e")
DIM_MODEL = "dim_products"


class ChecksFailed(RuntimeError):
    """A rebuilt table does not pass its error-level checks."""


def merged_products(products: DataFrame, clusters: DataFrame) -> DataFrame:
    """One record per cluster, each column filled from the newest member that has a value.

    ``products`` are current staged rows and ``clusters`` gives each ``product_id`` its
    ``cluster_id``.  Values are picked by map-side combined minima, so a large cluster
    never meets in one task.
    """
    members = products.join(clusters.select("product_id", "cluster_id"), "product_id")
    order = [
        F.col("last_modified_at").isNull().alias("undated"),
        (-F.unix_micros("last_modified_at")).alias("modified"),
        (-F.unix_micros("ingested_at")).alias("ingested"),
        F.col("product_id"),
    ]
    filled = [
        F.min(F.when(F.length(strip_edges(F.col(c))) > 0, F.struct(*order, F.col(c).alias("value"))))["value"].alias(c)
        for c in FILLED_COLUMNS
    ]
    merged = members.groupBy("cluster_id").agg(*filled, F.count("*").alias("n_members"))
    countries = members.select("cluster_id", F.explode("countries_sold").alias("country")).groupBy("cluster_id")
    countries = countries.agg(F.array_sort(F.collect_set("country")).alias("countries_sold"))
    none = F.array().cast("array<string>")
    return merged.join(countries, "cluster_id", "left").select(
        F.col("cluster_id").alias("product_id"),
        *FILLED_COLUMNS[:-1],
        F.coalesce("countries_sold", none).alias("countries_sold"),
        "stores",
        "n_members",
    )


def merged_catalog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One combined record for all barcodes that stand for the same product.

    The cluster of every product is written to the job's work folder, to resolve old ids.
    """
    folder = new_work_dir(spark, "merged-ids")
    product_identity_clusters_query(spark, data_dir).select("product_id", "cluster_id").write.parquet(folder)
    return merged_products(snapshot(spark, data_dir), spark.read.parquet(folder))


def better_alternatives(products: DataFrame, most: int = 5) -> DataFrame:
    """For every graded product, the best products of its category that share a country and have a better grade.

    Only the first ``most`` products of each category, country and grade can be among a
    product's first ``most``, so products are compared with these short lists, not
    with each other.
    """
    listed = products.where(F.col("nutriscore_grade").isin(*GRADES)).select(
        "product_id",
        F.col("nutriscore_grade").alias("grade"),
        F.try_element_at(kept_pieces(F.col("categories")), F.lit(-1)).alias("category"),
        F.explode(country_set(F.col("countries_sold"))).alias("country"),
        F.struct(
            F.col("nutriscore_grade").alias("grade"),
            F.col("last_modified_at").isNull().alias("undated"),
            (-F.unix_micros("last_modified_at")).alias("modified"),
            F.col("product_id"),
        ).alias("offer"),
    ).where(F.col("category").isNotNull())
    best = Window.partitionBy("category", "country", "grade").orderBy("offer")
    offers = listed.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most)
    offers = offers.groupBy("category", "country").agg(F.array_sort(F.collect_list("offer")).alias("offers"))
    better = F.slice(F.filter("offers", lambda o: o["grade"] < F.col("grade")), 1, most)
    found = listed.join(offers, ["category", "country"]).select("product_id", "grade", better.alias("offers"))
    found = found.groupBy("product_id", "grade").agg(F.flatten(F.collect_list("offers")).alias("offers"))
    first = F.slice(F.array_sort(F.array_distinct("offers")), 1, most)
    return found.select("product_id", "grade", F.posexplode(first).alias("place", "offer")).select(
        "product_id",
        (F.col("place") + 1).alias("rank"),
        F.col("grade").alias("nutriscore_grade"),
        F.col("offer.product_id").alias("alternative_id"),
        F.col("offer.grade").alias("alternative_grade"),
    )


def better_graded_alternatives_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best alternatives to every graded product."""
    folder = new_work_dir(spark, "current-products")
    columns = ["product_id", "nutriscore_grade", "categories", "countries_sold", "last_modified_at"]
    snapshot(spark, data_dir).select(*columns).write.parquet(folder)
    return better_alternatives(spark.read.parquet(folder))


def repaired_rows(raw: DataFrame, rules: list[Rule]) -> DataFrame:
    """Raw rows with the ``reasons`` for which they cannot enter the product dimension.

    A grade outside the accepted ones is trimmed and lower-cased if that makes it
    accepted.  Rows without an id, and those whose grade stays unaccepted, have reasons and
    are unchanged.
    """
    accepted = {
        v
        for r in rules
        if (r.model, r.rule, r.column_name) == (DIM_MODEL, ACCEPTED_VALUES, "nutriscore_grade")
        for v in r.accepted_values
    }
    grade = F.col("nutriscore_grade")
    tidy = F.lower(strip_edges(grade))
    repaired = F.when(~grade.isin(*accepted) & tidy.isin(*accepted), tidy).otherwise(grade)
    reasons = F.array_compact(
        F.array(
            F.when(F.col("id").isNull(), F.lit("missing id")),
            F.when(~repaired.isin(*accepted), F.lit("grade not accepted")),
        )
    )
    judged = raw.withColumn("reasons", reasons)
    return judged.withColumn("nutriscore_grade", F.when(F.size("reasons") == 0, repaired).otherwise(grade))


def publish_if_it_passes(spark: SparkSession, dimension: DataFrame, rules: list[Rule], table: str) -> None:
    """Publish a product dimension, or leave the table as it was and raise if an error-level check fails."""
    rules = [r for r in rules if r.model == DIM_MODEL]

    def check(rows: DataFrame) -> None:
        failed = quality_report(spark, {DIM_MODEL: rows}, rules).where("status = 'fail'").collect()
        if failed:
            raise ChecksFailed(f"{table} not published: {[(r.column_name, r.rule, r.failures) for r in failed]}")

    publish_table(spark, dimension, table, check)


def publish_checked_catalog(spark: SparkSession, raw: DataFrame, rules: list[Rule], table: str, quarantine: str) -> None:
    """Publish the product dimension of repaired raw rows if it passes its error-level checks.

    Rows that cannot be repaired are written unchanged to the ``quarantine`` folder with
    their ``reasons``; an older row may then stand in for a product.
    """
    judged = repaired_rows(raw.select(*RAW_COLUMNS), rules)
    judged.where(F.size("reasons") > 0).write.parquet(quarantine)
    clean = judged.where(F.size("reasons") == 0)
    publish_if_it_passes(spark, dim_products_current(stg_products(clean)), rules, table)


def publish_checked_catalog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the checked product dimension in a new namespace and read it."""
    work = new_work_dir(spark, "checked-catalog")
    marts = new_database_name("marts")
    ensure_namespace(spark, marts, f"{work}/{marts}.db")
    rules = load_rules(read_table(spark, data_dir, "quality_rules"))
    publish_checked_catalog(spark, raw_products(spark, data_dir), rules, f"{marts}.{DIM_MODEL}", f"{work}/quarantine")
    return spark.table(f"{marts}.{DIM_MODEL}")
