"""The paged feed source: paging, retries, backoff and failures, through an injected transport.

The pages below are made up for the tests; no socket or server is used.
"""

import json
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from larder.sources.feed import Answer, FeedReader, FeedSource, FeedUnavailable, fetch_with_retry, page_url, read_feed_pages
from larder.sources.pages import classify_pages, quarantined_pages, unnest_records

cloudpickle.register_pickle_by_value(sys.modules[__name__])

THREE_PRODUCTS = json.dumps(
    {
        "count": 3,
        "page": 1,
        "page_size": 100,
        "products": [
            {"id": "1", "product_name": "Hazelnut spread", "brands": "Alder"},
            {"id": "2", "product_name": "Oat drink", "brands": "Birch"},
            {"id": "3", "product_name": "Plum jam", "brands": "Cedar"},
        ],
    }
)


class SamePageTwice(FeedSource):
    """Serves the same three-product page for every page, with no pause."""

    @staticmethod
    def transport(url, headers, timeout_s):
        return Answer(200, THREE_PRODUCTS)

    @staticmethod
    def sleep(seconds):
        return None

    @classmethod
    def name(cls):
        return "same_page_feed"


def scripted(answers):
    calls = []
    it = iter(answers)

    def get():
        calls.append(1)
        return next(it)

    return get, calls


def test_two_pages_of_three_products_give_six_rows(spark):
    pages = read_feed_pages(spark, "http://feed.invalid/search", 2, SamePageTwice, pause_s=0)
    records = unnest_records(classify_pages(pages.withColumn("page_id", F.col("page").cast("long")).withColumn("run_id", F.lit(1))), "page")
    rows = records.select("id", "product_name", "brands").collect()
    assert len(rows) == 6
    assert sorted(r.id for r in rows) == ["1", "1", "2", "2", "3", "3"]


def test_zero_pages_read_nothing(spark):
    assert read_feed_pages(spark, "http://feed.invalid/search", 0, SamePageTwice).count() == 0


def test_pages_split_into_ranges(spark):
    pages = read_feed_pages(spark, "http://feed.invalid/search", 5, SamePageTwice, partitions=2)
    assert pages.rdd.getNumPartitions() == 2
    assert sorted(r.page for r in pages.collect()) == [1, 2, 3, 4, 5]


def test_503_then_success_waits_one_then_two_seconds():
    waits = []
    get, calls = scripted([Answer(503, ""), Answer(503, ""), Answer(200, "{}")])
    answer, attempts = fetch_with_retry(get, 5, waits.append)
    assert answer.status == 200 and attempts == 3 and waits == [1, 2]


def test_timeout_then_success_waits_one_second():
    waits = []
    get, _ = scripted([Answer(None, "", timed_out=True), Answer(200, "{}")])
    assert fetch_with_retry(get, 5, waits.append)[1] == 2 and waits == [1]


def test_five_503s_give_up_after_five_requests():
    get, calls = scripted([Answer(503, "")] * 5)
    with pytest.raises(FeedUnavailable):
        fetch_with_retry(get, 5, lambda s: None)
    assert len(calls) == 5


@pytest.mark.parametrize("status", [404, 429, 500])
def test_other_errors_fail_after_one_request(status):
    get, calls = scripted([Answer(status, "")])
    with pytest.raises(FeedUnavailable):
        fetch_with_retry(get, 5, lambda s: None)
    assert len(calls) == 1


def test_page_url_asks_for_page_size_and_fields():
    url = page_url("http://feed.invalid/search", 3, 100, "id,product_name")
    assert "page=3" in url and "page_size=100" in url and "fields=id,product_name" in url


@pytest.mark.parametrize(
    "body, state, created",
    [
        # Made-up page bodies, some damaged on purpose.
        ('{"products": [{"id": "1", "created_t": 1700000000.0}]}', "ok", 1_700_000_000),
        ('{"products": [{"id": "1", "created_t": 1.7e9}]} \n', "ok", 1_700_000_000),
        ('{"products": [{"id": "0", "id": "1", "created_t": "17"}]}', "ok", 17),
        ('{"products": [{"id": "1"}]} trailing', "invalid", None),
        ('{"products": [{"id": "1"}]}, {}', "invalid", None),
        ('{"products": [{"id": "1"}]}]', "invalid", None),
    ],
)
def test_body_forms(spark, body, state, created):
    pages = spark.createDataFrame([(1, 1, 1, body)], "page_id bigint, run_id bigint, page int, body string")
    classified = classify_pages(pages)
    assert classified.first().body_state == state
    assert [(r.id, r.created_t) for r in unnest_records(classified).collect()] == ([("1", created)] if state == "ok" else [])
    assert [r.reason for r in quarantined_pages(classified).collect()] == ([] if state == "ok" else [state])


def test_every_request_names_its_sender():
    seen = []

    def transport(url, headers, timeout_s):
        seen.append(headers["User-Agent"])
        return Answer(200, THREE_PRODUCTS)

    for options in ({}, {"user_agent": "nightly"}):
        reader = FeedReader({"url": "http://feed.invalid", "n_pages": "1"} | options, transport, lambda seconds: None)
        assert len(list(reader.read(reader.partitions()[0]))) == 1
    assert seen[0] and seen[1] == "nightly"
