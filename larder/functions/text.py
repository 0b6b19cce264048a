"""Text and list expressions for the catalog's free-text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Any character that is not a Unicode letter or digit.
_NOT_ALNUM = r"[^\p{L}\p{N}]"


def strip_edges(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def first_piece(col: Column, sep: str = ",") -> Column:
    """Text before the first separator, untrimmed; the whole text when there is none.

    NULL stays NULL and an empty text or a leading separator gives ''.
    """
    return F.get(F.split(col, _literal_pattern(sep)), 0)


def kept_pieces(col: Column, sep: str = ",") -> Column:
    """Separator pieces with edge white space removed and empty pieces dropped.

    NULL gives NULL; the result keeps the pieces' order and repeats.
    """
    return F.filter(
        F.transform(F.split(col, _literal_pattern(sep)), strip_edges),
        lambda p: F.length(p) > 0,
    )


def clean_country(tag: Column) -> Column:
    """Remove every 'en:' from a country tag, case-sensitively and anywhere in it."""
    return F.regexp_replace(tag, "en:", "")


def first_country(countries: Column) -> Column:
    """Cleaned first list element, or 'unknown' for a NULL list, an empty list or a NULL first element."""
    return F.coalesce(clean_country(F.get(countries, 0)), F.lit("unknown"))


def country_set(countries: Column) -> Column:
    """Distinct cleaned values of the non-NULL list elements."""
    return F.array_distinct(
        F.transform(F.filter(countries, lambda c: c.isNotNull()), clean_country)
    )


def list_length(countries: Column) -> Column:
    """Number of list elements counting repeats and NULL entries; NULL for a NULL list."""
    return F.array_size(countries).cast("long")


def brand_keys(brands: Column) -> Column:
    """Lower-cased, trimmed, non-empty comma pieces of a brand list."""
    return F.transform(kept_pieces(brands), F.lower)


def first_brand_key(brands: Column) -> Column:
    """First comma piece of a brand list, trimmed and lower-cased."""
    return F.lower(strip_edges(first_piece(brands)))


def alias_key(piece: Column) -> Column:
    """A spelling key: lower-cased, keeping only Unicode letters and digits."""
    return F.regexp_replace(F.lower(piece), _NOT_ALNUM, "")


def _literal_pattern(sep: str) -> str:
    """Regex pattern matching a literal separator (``split`` takes a regex)."""
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in sep)
