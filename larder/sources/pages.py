"""Turn received feed page bodies into typed product records.

Each body is parsed once to VARIANT.  Pages whose body is a JSON object with a
``products`` array yield one record per element; an object without
``products`` yields none; empty, non-JSON, cut-off bodies and ``products: null``
are quarantined with their reason.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.feed import (
    NO_PRODUCTS,
    OK,
    USABLE_STATES,
    body_state,
    is_blank,
    parse_body,
    product_elements,
    record_array,
    typed_fields,
)


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add ``doc`` (body as VARIANT), ``records`` (typed products array), ``body_state`` and ``n_records``.

    A key that an object repeats has its last value.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = pages.withColumn("doc", parse_body(F.col("body"))).withColumn(
        "records", F.when(~is_blank(F.col("body")), record_array(F.col("body")))
    )
    parsed = parsed.withColumn("body_state", body_state(F.col("body"), F.col("doc"), F.col("records")))
    n = (
        F.when(F.col("body_state") == OK, F.array_size("records").cast("long"))
        .when(F.col("body_state") == NO_PRODUCTS, F.lit(0).cast("long"))
    )
    return parsed.withColumn("n_records", n)


def page_elements(classified: DataFrame, *keep: str) -> DataFrame:
    """One row per products-array element of usable pages: ``keep`` columns, ``record_index``, ``element`` (VARIANT)."""
    ok = classified.where(F.col("body_state") == OK)
    return ok.select(
        *keep, F.posexplode(product_elements(F.col("doc"))).alias("record_index", "element")
    ).withColumn("record_index", F.col("record_index").cast("int"))


def unnest_records(classified: DataFrame, *keep: str) -> DataFrame:
    """Typed record rows (the eleven feed fields) of every usable page, with ``keep`` columns."""
    ok = classified.where(F.col("body_state") == OK)
    elements = ok.select(*keep, F.posexplode("records").alias("record_index", "record"))
    return elements.select(*keep, F.col("record_index").cast("int").alias("record_index"), *typed_fields(F.col("record")))


def records_and_rejects(classified: DataFrame, *keep: str) -> DataFrame:
    """The rows of :func:`unnest_records`, and one for each page that cannot be used, with its ``reason`` and no record."""
    unusable = ~F.col("body_state").isin(list(USABLE_STATES))
    no_record = F.lit(None).cast(classified.schema["records"].dataType.elementType)
    rows = classified.select(
        *keep,
        F.when(unusable, F.col("body_state")).alias("reason"),
        F.posexplode(F.when(unusable, F.array(no_record)).otherwise(F.col("records"))).alias("place", "record"),
    )
    place = F.when(F.col("reason").isNull(), F.col("place")).cast("int")
    return rows.select(*keep, place.alias("record_index"), *typed_fields(F.col("record")), "reason")


def quarantined_pages(classified: DataFrame) -> DataFrame:
    """Pages whose body cannot be used, with the reason (their body state)."""
    return classified.where(~F.col("body_state").isin(list(USABLE_STATES))).select(
        "page_id", "run_id", "page", F.col("body_state").alias("reason")
    )
