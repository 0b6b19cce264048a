"""Approximate monitors stay within their stated error of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from larder.functions.text import brand_keys, country_set
from larder.functions.time import iso_to_ts, utc_date
from larder.plans import catalog
from larder.sources.tables import raw_products
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_products_per_country_within_five_percent(spark, folder):
    path = data_dir(folder)
    approx = {r.country: (r.approx_products, r.exact_rows) for r in catalog.approx_distinct_products_per_country_query(spark, path).collect()}
    raw = raw_products(spark, path).where(F.col("id").isNotNull())
    listed = raw.select("id", F.explode(country_set(F.col("countries_tags"))).alias("country"))
    exact = {r.country: (r.d, r.n) for r in listed.groupBy("country").agg(F.count_distinct("id").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for country, (d, n) in exact.items():
        a, rows = approx[country]
        assert rows == n
        if d < 100:
            assert a == d
        else:
            assert abs(a - d) <= 0.05 * d


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_freshness_quantiles_have_allowed_ranks(spark, folder):
    path = data_dir(folder)
    got = {r.day: r for r in catalog.approx_freshness_quantiles_query(spark, path).collect()}
    raw = raw_products(spark, path).where(F.col("last_modified_t").isNotNull())
    ts = iso_to_ts(F.col("ingested_at"))
    lags = raw.select(utc_date(ts).alias("day"), ((F.unix_micros(ts) - F.col("last_modified_t") * 1_000_000) / 3_600_000_000.0).alias("lag"))
    per_day = {}
    for r in lags.collect():
        per_day.setdefault(r.day, []).append(r.lag)
    assert got.keys() == per_day.keys()
    for day, values in per_day.items():
        values.sort()
        n = len(values)
        row = got[day]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not a lag of {day}"
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_brands_estimates_and_coverage(spark, folder):
    path = data_dir(folder)
    got = catalog.approx_top_brands_query(spark, path).collect()
    keys = raw_products(spark, path).select(F.explode(F.array_distinct(brand_keys(F.col("brands")))).alias("k"))
    exact = {r.k: r.n for r in keys.groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    assert len(got) == min(20, len(exact))
    for r in got:
        assert abs(r.est_rows - exact[r.brand_key]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    reported = {r.brand_key for r in got}
    for k, n in exact.items():
        if n > twentieth + 0.002 * total:
            assert k in reported
