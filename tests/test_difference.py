"""Differences of tables, against counting all rows."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from larder.operators.difference import placed_rows, table_difference, unequal_leaves

SCHEMA = "day string, row string, tags array<string>, at timestamp"


def test_difference_equals_counting_all_rows(spark):
    draw = random.Random(5)
    start = datetime(2026, 1, 1)
    # Made up for the test: rows that differ only in where a NULL stands, in list items or in a microsecond.
    some = lambda: (
        draw.choice(["1", "2", "3", "", None]),
        draw.choice(["a", "b", "", None]),
        draw.choice([None, [], [None], ["a", None], [None, "a"], ["a, b"], ["a", "b"]]),
        start + timedelta(microseconds=draw.choice([0, 1])),
    )
    common = [some() for _ in range(300)]
    left, right = common + [some() for _ in range(12)], common[::-1] + [some() for _ in range(9)] + common[:2]
    key = lambda r: (r[0], r[1], None if r[2] is None else tuple(r[2]), r[3])
    n_left, n_right = Counter(map(key, left)), Counter(map(key, right))
    expected = {k: (n_left[k], n_right[k]) for k in n_left | n_right if n_left[k] != n_right[k]}
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (left, right)]
    got = table_difference(frames[0], frames[1].select("at", "tags", "row", "day"), F.col("day"), leaves=4).collect()
    assert len(got) == len(expected) and {key(r.row): (r.n_left, r.n_right) for r in got} == expected
    assert table_difference(frames[0], frames[0], F.col("day")).isEmpty()
    assert table_difference(frames[0].limit(0), frames[0].limit(0), F.col("day")).isEmpty()
    with pytest.raises(ValueError):
        table_difference(frames[0], frames[1].drop("at"), F.col("day"))


def test_only_parts_that_differ_are_compared(spark, tmp_path):
    rows = spark.range(1000).select((F.col("id") % 10).alias("day"), F.col("id").alias("v"))
    rows.write.partitionBy("day").parquet(f"{tmp_path}/old")
    rows.where("v <> 503").write.partitionBy("day").parquet(f"{tmp_path}/new")
    old, new = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("old", "new"))
    sides = [placed_rows(side, F.col("day"), old.columns, 16) for side in (old, new)]
    assert [r.part for r in unequal_leaves(*sides).collect()] == ["3"]
    gone = table_difference(old, new, F.col("day"))
    assert [(r.row.v, r.n_left, r.n_right) for r in gone.collect()] == [(503, 1, 0)]
    plan = gone._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(coalesce(cast(day" in plan
