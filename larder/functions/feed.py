"""Expressions over raw feed page bodies (JSON text).

A body is parsed into Spark's VARIANT type to classify it: VARIANT keeps the
JSON types (string, number, boolean, array, object, null), so a missing
``products`` key, a JSON null and a non-array value can be told apart, and
invalid or cut-off text parses to NULL.  Records of usable pages are then read
with ``from_json`` and a declared schema, which is much faster than extracting
each field from VARIANT.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.schema import RECORD_FIELDS, RECORD_TYPES

# White space characters a blank body may consist of.
_BLANK = " \t\n\r\f\u000b\u00a0"

# Each record field read as JSON text: numbers keep their decimal text, strings are unescaped.
_RECORD_TEXT_SCHEMA = T.StructType(
    [
        T.StructField(f, T.ArrayType(T.StringType()) if isinstance(RECORD_TYPES[f], T.ArrayType) else T.StringType())
        for f in RECORD_FIELDS
    ]
)

# Page body states.
EMPTY = "empty"
OK = "ok"
NO_PRODUCTS = "no_products"
PRODUCTS_NULL = "products_null"
INVALID = "invalid"

# Body states that hold a usable (possibly zero-length) list of records.
USABLE_STATES = (OK, NO_PRODUCTS)


def is_blank(body: Column) -> Column:
    """True for a NULL body, a zero-length body or one of only white space."""
    return body.isNull() | (F.length(F.btrim(body, F.lit(_BLANK))) == 0)


def parse_body(body: Column) -> Column:
    """Body text as VARIANT; NULL when blank or not one whole JSON value (HTML, cut off, followed by other text).

    The parser stops after the first value of a text.  So the body is read as the
    first item of a list whose second item is the body's length: text after
    the value makes the list invalid or puts something else in second place.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), F.length(body).cast("string"), F.lit("]")))
    alone = F.try_variant_get(listed, "$[1]", "bigint") == F.length(body)
    return F.when(~is_blank(body) & alone, F.try_variant_get(listed, "$[0]", "variant"))


def products_value(doc: Column) -> Column:
    """The ``products`` member of a parsed body as VARIANT; SQL NULL when missing."""
    return F.try_variant_get(doc, "$.products", "variant")


def is_object_text(body: Column) -> Column:
    """For valid JSON text: true when it is an object (its first non-blank character is '{')."""
    return F.ltrim(body, F.lit(_BLANK)).startswith("{")


def record_array(body: Column) -> Column:
    """The ``products`` array of a body as typed records; NULL unless ``products`` is an array.

    The whole body is read with one declared schema.  If that fails because some
    element is not an object, the elements are read one by one instead, and a
    non-object element gives a record of NULL fields.
    """
    typed = F.from_json(body, T.StructType([T.StructField("products", T.ArrayType(_RECORD_TEXT_SCHEMA))]))
    one_by_one = F.transform(product_texts(body), lambda e: F.from_json(e, _RECORD_TEXT_SCHEMA))
    return F.coalesce(typed["products"], one_by_one)


def body_state(body: Column, doc: Column, records: Column) -> Column:
    """Classify a page body as empty, ok, no_products, products_null or invalid.

    ``doc`` is the body parsed to VARIANT and ``records`` its :func:`record_array`.
    """
    products = products_value(doc)
    is_object = doc.isNotNull() & is_object_text(body)
    return (
        F.when(is_blank(body), F.lit(EMPTY))
        .when(~is_object, F.lit(INVALID))
        .when(products.isNull(), F.lit(NO_PRODUCTS))
        .when(F.is_variant_null(products), F.lit(PRODUCTS_NULL))
        .when(records.isNotNull(), F.lit(OK))
        .otherwise(F.lit(INVALID))
    )


def typed_fields(record: Column) -> list[Column]:
    """The eleven record fields of a parsed record, numbers read from their JSON text, in request order."""
    cols = []
    for f in RECORD_FIELDS:
        value = record[f]
        if isinstance(RECORD_TYPES[f], T.LongType):
            # Through a decimal, so that 1700000000.0 and 1.7e9 are numbers too.
            value = value.try_cast("decimal(38,6)").try_cast("bigint")
        cols.append(value.alias(f))
    return cols


def product_elements(doc: Column) -> Column:
    """The ``products`` array of a parsed body as ``array<variant>`` (NULL unless an array)."""
    return F.try_variant_get(doc, "$.products", "array<variant>")


def record_field(element: Column, field: str) -> Column:
    """One typed record field of a product element held as VARIANT.

    A missing key or a JSON null gives NULL; a number given for a text field
    becomes its decimal text, and numeric text for a number field becomes the
    number.
    """
    return F.try_variant_get(element, f"$.{field}", RECORD_TYPES[field].simpleString())


def record_columns(element: Column) -> list[Column]:
    """The eleven typed record fields of a product element held as VARIANT, in request order."""
    return [record_field(element, f).alias(f) for f in RECORD_FIELDS]


def product_texts(body: Column) -> Column:
    """The elements of a body's ``products`` array as JSON text (``array<string>``)."""
    return F.from_json(body, "struct<products: array<string>>")["products"]


def element_members(element: Column) -> Column:
    """Members of a record object as ``map<string, variant>``; NULL for non-objects."""
    return F.when(
        F.schema_of_variant(element).startswith("OBJECT"),
        F.try_variant_get(element, "$", "map<string,variant>"),
    )


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT value: null, string, boolean, array, object or number."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "VOID", F.lit("null"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )
