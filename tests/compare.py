"""Order-insensitive comparison of Spark and DuckDB results."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def normalize(value):
    """A hashable, engine-independent form of one result value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def spark_rows(df):
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def duckdb_rows(con, sql):
    return [tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected, context=""):
    a, e = Counter(actual), Counter(expected)
    if a == e:
        return
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    raise AssertionError(
        f"{context}: {len(actual)} rows vs {len(expected)} expected;\n missing e.g. {missing}\n unexpected e.g. {extra}"
    )
