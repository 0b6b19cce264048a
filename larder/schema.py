"""Column names, types and fixed value lists of the product catalog."""

from pyspark.sql import types as T

# The eleven fields requested from the feed for every product, in request order.
RECORD_FIELDS = (
    "id",
    "product_name",
    "brands",
    "categories",
    "quantity",
    "nutriscore_grade",
    "ecoscore_grade",
    "countries_tags",
    "stores",
    "created_t",
    "last_modified_t",
)

# Columns of the raw product table: the record fields plus the batch stamp.
RAW_COLUMNS = RECORD_FIELDS + ("ingested_at",)

RECORD_TYPES = {
    "id": T.StringType(),
    "product_name": T.StringType(),
    "brands": T.StringType(),
    "categories": T.StringType(),
    "quantity": T.StringType(),
    "nutriscore_grade": T.StringType(),
    "ecoscore_grade": T.StringType(),
    "countries_tags": T.ArrayType(T.StringType()),
    "stores": T.StringType(),
    "created_t": T.LongType(),
    "last_modified_t": T.LongType(),
}

RECORD_SCHEMA = T.StructType([T.StructField(c, RECORD_TYPES[c], True) for c in RECORD_FIELDS])

RAW_SCHEMA = T.StructType(
    list(RECORD_SCHEMA.fields) + [T.StructField("ingested_at", T.StringType(), True)]
)

# Lake partition columns, written and read back as zero-padded text.
LAKE_PARTITION_COLUMNS = ("year", "month", "day")

LAKE_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields) + [T.StructField(c, T.StringType(), True) for c in LAKE_PARTITION_COLUMNS]
)

# Columns of the staging model, in model order.
STG_COLUMNS = (
    "product_id",
    "product_name",
    "brands",
    "categories",
    "quantity",
    "nutriscore_grade",
    "ecoscore_grade",
    "countries_sold",
    "stores",
    "creation_at",
    "last_modified_at",
    "ingested_at",
)

# Columns of the product dimension, in model order.
DIM_COLUMNS = (
    "product_id",
    "product_name",
    "brands",
    "primary_category",
    "nutriscore_grade",
    "ecoscore_grade",
    "primary_country",
    "nb_countries",
)

# Nutrition grades the accepted-values check allows, exactly as stored.
ACCEPTED_GRADES = ("a", "b", "c", "d", "e", "unknown", "not-applicable")

# Nutrition grades that count as a real grade (not unknown or not applicable).
LETTER_GRADES = ("a", "b", "c", "d", "e")

# HTTP handling of the feed: statuses that are retried, and the attempt limit per page.
RETRYABLE_STATUS = 503
MAX_ATTEMPTS = 5
# Pause the extractor keeps between pages, in milliseconds.
PAGE_PAUSE_MS = 2000
