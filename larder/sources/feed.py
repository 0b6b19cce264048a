"""A Spark data source that reads pages of the product search feed over HTTP.

Each input partition fetches a contiguous range of pages, one request at a
time, pausing between pages to respect the feed's rate limit.  A 503 answer or
a timeout is retried after 1, 2, 4, ... seconds, up to ``max_attempts``
attempts per page; any other non-200 answer fails the read at once.  The
source returns raw page bodies; parsing them into records is ordinary Spark
work (see ``larder.sources.pages``).

Every Spark action re-reads a data source, so callers persist or write the
pages before using them twice.  More partitions multiply the request rate;
the default of one partition keeps a live endpoint's rate limit.
"""

import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from larder.schema import MAX_ATTEMPTS, RECORD_FIELDS, RETRYABLE_STATUS

# Ship this module to executors by value, so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCE_NAME = "product_feed"
#: Sent when the caller names none: the feed answers 503 to requests without a User-Agent.
USER_AGENT = "larder/1.0 (product catalog loader)"
PAGE_SCHEMA = "page INT, status INT, attempts INT, body STRING"


class FeedUnavailable(RuntimeError):
    """A page could not be fetched under the retry rules."""


@dataclass(frozen=True)
class Answer:
    """One HTTP answer: status code and body text (``timed_out`` when no answer came).

    ``received_at`` is set for answers that were recorded earlier; others arrive now.
    """

    status: int | None
    body: str
    timed_out: bool = False
    received_at: datetime | None = None


def http_get(url: str, headers: dict[str, str], timeout_s: float) -> Answer:
    """Fetch a URL with urllib; a timeout becomes ``Answer(timed_out=True)``."""
    request = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout_s) as response:
            return Answer(response.status, response.read().decode("utf-8"))
    except urllib.error.HTTPError as err:
        return Answer(err.code, err.read().decode("utf-8", errors="replace"))
    except TimeoutError:
        return Answer(None, "", timed_out=True)
    except urllib.error.URLError as err:
        if isinstance(err.reason, TimeoutError):
            return Answer(None, "", timed_out=True)
        raise


def page_url(base: str, page: int, page_size: int, fields: str) -> str:
    """The search URL for one page with the requested fields."""
    query = urllib.parse.urlencode(
        {"action": "process", "json": 1, "page": page, "page_size": page_size, "fields": fields}, safe=","
    )
    return f"{base}?{query}"


def fetch_with_retry(
    get: Callable[[], Answer], max_attempts: int, sleep: Callable[[float], None]
) -> tuple[Answer, int]:
    """Call ``get`` until it answers 200; retry 503s and timeouts with exponential backoff."""
    for attempt in range(max_attempts):
        answer = get()
        if answer.status == 200:
            return answer, attempt + 1
        if answer.timed_out or answer.status == RETRYABLE_STATUS:
            if attempt + 1 < max_attempts:
                sleep(2**attempt)
            continue
        raise FeedUnavailable(f"feed answered {answer.status}")
    raise FeedUnavailable(f"feed unavailable after {max_attempts} attempts")


@dataclass(frozen=True)
class Requests:
    """How pages are requested: address, page size, fields, sender, time limits, and what sends and waits."""

    base: str
    page_size: int = 100
    fields: str = ",".join(RECORD_FIELDS)
    user_agent: str | None = None
    timeout_s: float = 30.0
    max_attempts: int = MAX_ATTEMPTS
    pause_s: float = 2.0
    transport: Callable[[str, dict[str, str], float], Answer] = http_get
    sleep: Callable[[float], None] = time.sleep

    def pages(self, first: int, last: int) -> Iterator[tuple[int, Answer, int]]:
        """Request pages one after the other: each page's number, answer and attempts."""
        headers = {"User-Agent": self.user_agent or USER_AGENT}
        for page in range(first, last + 1):
            url = page_url(self.base, page, self.page_size, self.fields)
            get = lambda: self.transport(url, headers, self.timeout_s)
            yield page, *fetch_with_retry(get, self.max_attempts, self.sleep)
            if page < last:
                self.sleep(self.pause_s)


@dataclass(frozen=True)
class PageRange(InputPartition):
    first: int
    last: int


class FeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str], transport, sleep):
        self.n_pages = int(options.get("n_pages", "5"))
        self.n_partitions = max(1, int(options.get("partitions", "1")))
        kinds = {"page_size": int, "fields": str, "user_agent": str, "timeout_s": float, "max_attempts": int, "pause_s": float}
        given = {name: kind(options[name]) for name, kind in kinds.items() if name in options}
        self.requests = Requests(options["url"], transport=transport, sleep=sleep, **given)

    def partitions(self) -> list[PageRange]:
        if self.n_pages <= 0:
            return [PageRange(1, 0)]
        n = min(self.n_partitions, self.n_pages)
        size = -(-self.n_pages // n)
        return [PageRange(p, min(p + size - 1, self.n_pages)) for p in range(1, self.n_pages + 1, size)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        for page, answer, attempts in self.requests.pages(partition.first, partition.last):
            yield (page, answer.status, attempts, answer.body)


class FeedSource(DataSource):
    """``spark.read.format("product_feed")``: raw pages of the product search feed.

    Options: url, n_pages, page_size, fields, user_agent, timeout_s,
    max_attempts, pause_s, partitions.  Subclasses may replace ``transport``
    (a function of url, headers and timeout returning an Answer) and ``sleep``.
    """

    transport = staticmethod(http_get)
    sleep = staticmethod(time.sleep)

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return FeedReader(self.options, type(self).transport, type(self).sleep)


def read_feed_pages(spark: SparkSession, url: str, n_pages: int, source: type[FeedSource] = FeedSource, **options) -> DataFrame:
    """Register the feed source and read ``n_pages`` raw pages from ``url``."""
    spark.dataSource.register(source)
    reader = spark.read.format(source.name()).option("url", url).option("n_pages", n_pages)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
