"""Small per-value Python helpers for what Spark's built-ins cannot express.

They are Arrow-batched pandas UDFs and are applied to distinct values only.
"""

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship these helpers to executors by value, so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _name_key(text: str | None) -> str | None:
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).lower().split())


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Unicode NFC, lower-cased, edge white space removed, inner white-space runs made one space."""
    return names.map(_name_key)
