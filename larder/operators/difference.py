"""The difference of two large tables that are mostly equal.

Both tables are first digested: each part (a day, say) is cut into leaves by a hash of its
rows, and a leaf is summed up in three numbers.  Only leaves whose numbers differ are
compared row by row, and only parts that have such leaves are read again.  So two
versions of a lake with few changes cost one scan and the shuffle of a small table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.workspace import new_work_dir

#: Writes every value in full: NULLs, and times to the microsecond.
EXACT_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def placed_rows(rows: DataFrame, part: Column, columns: list[str], leaves: int) -> DataFrame:
    """Every ``row`` as a struct, with its ``digest`` and its place: ``part`` and ``leaf``."""
    row = F.struct(*(F.col(f"`{c}`") for c in columns))
    digest = F.xxhash64(F.to_json(row, EXACT_JSON))
    return rows.select(
        row.alias("row"),
        digest.alias("digest"),
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        F.pmod(digest, F.lit(leaves)).alias("leaf"),
    )


def unequal_leaves(left: DataFrame, right: DataFrame) -> DataFrame:
    """The places whose rows are not the same on both sides, from rows of :func:`placed_rows`.

    The halves of the digests are added up for one side and taken off for the other.  That
    different rows cancel out has a chance of about 1 in 2^64 for each leaf.
    """
    signed = left.withColumn("sign", F.lit(1).cast("long")).unionByName(right.withColumn("sign", F.lit(-1).cast("long")))
    low, high = F.col("digest").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("digest", 32)
    sums = signed.select("part", "leaf", "sign", low.alias("low"), high.alias("high")).groupBy("part", "leaf").agg(
        F.sum("sign").alias("n"),
        F.sum(F.col("sign") * F.col("low")).alias("low"),
        F.sum(F.col("sign") * F.col("high")).alias("high"),
    )
    return sums.where("n <> 0 OR low <> 0 OR high <> 0").select("part", "leaf")


def table_difference(left: DataFrame, right: DataFrame, part: Column, leaves: int = 256) -> DataFrame:
    """The rows that one table holds more often than the other: ``row``, ``n_left`` and ``n_right``.

    NULLs equal each other, and repeated rows are counted.  ``part`` is an expression over
    columns of both tables with few values, such as a day; over partition columns, equal parts
    are not read again.  The tables have the same columns, in any order, none of them a map.
    """
    if sorted(left.dtypes) != sorted(right.dtypes):
        raise ValueError(f"the tables have different columns: {sorted(set(left.dtypes) ^ set(right.dtypes))}")
    placed = [placed_rows(rows, part, left.columns, leaves) for rows in (left, right)]
    folder = new_work_dir(left.sparkSession, "unequal-leaves")
    unequal_leaves(*placed).write.parquet(folder)
    unequal = left.sparkSession.read.parquet(folder)
    parts = [r.part for r in unequal.select("part").distinct().collect()]
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    sides = [
        rows.where(F.col("part").isin(parts)).join(unequal, ["part", "leaf"], "left_semi").select(
            "row", n_left.alias("n_left"), n_right.alias("n_right")
        )
        for rows, n_left, n_right in zip(placed, (one, none), (none, one))
    ]
    counts = sides[0].unionByName(sides[1]).groupBy("row")
    return counts.agg(F.sum("n_left").alias("n_left"), F.sum("n_right").alias("n_right")).where("n_left <> n_right")
