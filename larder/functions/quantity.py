"""Parse free-text pack quantities ('500 g', '6 x 33 cl', '1,5 kg', '12 pièces') with JVM regexes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Optional pack count ("6 x"), an amount with a decimal point or comma, then a unit.
MEASURE_PATTERN = r"(?i)^\s*(?:(\d+)\s*[x×*]\s*)?(\d+(?:[.,]\d+)?)\s*(kg|mg|g|cl|dl|ml|l|oz|lb)\b"
# A count of pieces.
PIECES_PATTERN = r"(?i)^\s*(\d+)\s*(pi[eè]ces?|pcs?|pieces?|units?|unités?)\b"

# Size of one unit in grams or millilitres, and which of the two it measures.
UNIT_FACTORS = {
    "mg": (0.001, "g"),
    "g": (1.0, "g"),
    "kg": (1000.0, "g"),
    "oz": (28.349523125, "g"),
    "lb": (453.59237, "g"),
    "ml": (1.0, "ml"),
    "cl": (10.0, "ml"),
    "dl": (100.0, "ml"),
    "l": (1000.0, "ml"),
}


def with_parsed_quantity(df: DataFrame, text: str) -> DataFrame:
    """Add pack_count, unit_amount, unit, total_amount and base_unit ('g', 'ml' or 'piece') parsed from ``text``.

    Each pattern is matched once per row; the fields are NULL when the text is
    not a recognised quantity.
    """
    factors = F.create_map(*[x for k, (f, _) in UNIT_FACTORS.items() for x in (F.lit(k), F.lit(f))])
    bases = F.create_map(*[x for k, (_, b) in UNIT_FACTORS.items() for x in (F.lit(k), F.lit(b))])
    m = df.select(
        "*",
        F.lower(F.regexp_extract(F.col(text), MEASURE_PATTERN, 3)).alias("_unit"),
        F.regexp_extract(F.col(text), MEASURE_PATTERN, 1).alias("_count"),
        F.regexp_replace(F.regexp_extract(F.col(text), MEASURE_PATTERN, 2), ",", ".").alias("_amount"),
        F.regexp_extract(F.col(text), PIECES_PATTERN, 1).alias("_pieces"),
    )
    measured = F.col("_unit") != ""
    counted = (~measured) & (F.col("_pieces") != "")
    count = F.when(F.col("_count") != "", F.col("_count").try_cast("int")).otherwise(F.lit(1))
    amount = F.col("_amount").try_cast("double")
    out = m.select(
        *df.columns,
        F.when(measured, count).when(counted, F.col("_pieces").try_cast("int")).alias("pack_count"),
        F.when(measured, amount).alias("unit_amount"),
        F.when(measured, F.col("_unit")).when(counted, F.lit("piece")).alias("unit"),
        F.when(measured, count * amount * factors[F.col("_unit")])
        .when(counted, F.col("_pieces").try_cast("double"))
        .alias("total_amount"),
        F.when(measured, bases[F.col("_unit")]).when(counted, F.lit("piece")).alias("base_unit"),
    )
    return out
