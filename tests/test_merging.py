"""Merged entries, alternatives and checked publishing, against plain Python on made-up products."""

import datetime as dt
import random
import tempfile
import uuid

import pytest

from larder.operators.quality import Rule
from larder.plans.merging import ChecksFailed, better_alternatives, merged_products, publish_checked_catalog
from larder.schema import RAW_SCHEMA

PRODUCTS = (
    "product_id string, product_name string, brands string, categories string, quantity string, nutriscore_grade string, "
    "ecoscore_grade string, countries_sold array<string>, stores string, last_modified_at timestamp, ingested_at timestamp"
)


def moment(day):
    return None if day is None else dt.datetime(2026, 1, day)


def product(pid, name=None, grade=None, categories=None, countries=None, modified=1, ingested=1):
    return (pid, name, None, categories, None, grade, None, countries, None, moment(modified), moment(ingested))


def test_members_fill_each_column_newest_first(spark):
    rows = [
        product("1", "old name", "a", countries=["en:spain", None]),
        product("2", " ", "b", countries=["en:france", "en:spain"], modified=3),
        product("3", "undated", "c", modified=None, ingested=9),
        product("4", None),
    ]
    clusters = spark.createDataFrame([("1", "1"), ("2", "1"), ("3", "1"), ("4", "4")], "product_id string, cluster_id string")
    merged = {r.product_id: r for r in merged_products(spark.createDataFrame(rows, PRODUCTS), clusters).collect()}
    first = merged["1"]
    assert (first.product_name, first.nutriscore_grade, first.n_members) == ("old name", "b", 3)
    assert first.countries_sold == ["en:france", "en:spain"]
    assert merged["4"].product_name is None and merged["4"].countries_sold == []


def test_alternatives_equal_a_comparison_of_all_products(spark):
    draw = random.Random(3)
    rows = [
        product(
            f"{i:03}",
            grade=draw.choice(["a", "b", "c", "d", "e", "A", None]),
            categories=draw.choice(["x, y", "y", "z", "", None]),
            countries=draw.choice([None, [], ["en:a"], ["en:a", "en:b"], ["en:b", "c", None, "c"]]),
            modified=draw.choice([None, 1, 2, 3]),
        )
        for i in range(150)
    ]
    facts = {
        r[0]: (r[5], r[3].split(",")[-1].strip(), {c.replace("en:", "") for c in r[7] or [] if c}, r[9])
        for r in rows
        if r[5] in list("abcde") and r[3]
    }
    expected = set()
    for pid, (grade, category, countries, _) in facts.items():
        better = [
            (g, when is None, -when.timestamp() if when else 0, other)
            for other, (g, c, sold, when) in facts.items()
            if g < grade and c == category and sold & countries
        ]
        expected |= {(pid, k, grade, o[3], o[0]) for k, o in enumerate(sorted(better)[:5], 1)}
    got = [tuple(r) for r in better_alternatives(spark.createDataFrame(rows, PRODUCTS)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def raw(pid, grade, modified):
    return (pid, "name", None, None, None, grade, None, None, None, 1, modified, "2026-01-05T08:00:00+00:00")


def test_only_a_catalog_that_passes_is_published(spark):
    work, ns = tempfile.mkdtemp(prefix="larder-merging-test-"), f"marts_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {ns} LOCATION '{work}/marts.db'")
    rules = [
        Rule(1, "dim_products", "product_id", "unique", "error"),
        Rule(2, "dim_products", "nutriscore_grade", "accepted_values", "error", ("a", "b", "unknown")),
        Rule(3, "dim_products", "brands", "not_null", "warn"),
    ]
    rows = [raw("1", " A", 1), raw("1", "zz", 2), raw("2", None, 1), raw("3", "zz", 1), raw(None, "a", 1)]
    frame = spark.createDataFrame(rows, RAW_SCHEMA)
    publish_checked_catalog(spark, frame, rules, f"{ns}.products", f"{work}/bad-1")
    published = sorted((r.product_id, r.nutriscore_grade) for r in spark.table(f"{ns}.products").collect())
    assert published == [("1", "a"), ("2", None)]
    bad = spark.read.parquet(f"{work}/bad-1").collect()
    assert sorted((r.id or "", r.nutriscore_grade, *r.reasons) for r in bad) == [
        ("", "a", "missing id"), ("1", "zz", "grade not accepted"), ("3", "zz", "grade not accepted"),
    ]
    strict = [*rules, Rule(4, "dim_products", "brands", "not_null", "error")]
    with pytest.raises(ChecksFailed):
        publish_checked_catalog(spark, frame.where("id = '2'"), strict, f"{ns}.products", f"{work}/bad-2")
    assert spark.table(f"{ns}.products").count() == 2
