"""Many fetch runs over a feed made up for the test; no socket or server is used."""

import json
import sys
from datetime import datetime, timezone

from pyspark import cloudpickle

from larder.jobs import fetch
from larder.jobs.fetch import fetch_land_load, fetch_runs, loaded_rows
from larder.sinks.lake import read_lake, write_days
from larder.sources.feed import Answer, Requests

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUNS = "run_id long, n_pages int, page_size int, fields string, user_agent string, target_table string"
DAYS = {1: 3, 2: 3, 3: 3, 4: 4, 5: 4, 6: 5, 7: 6}


def body(run, page):
    products = [] if run == 3 else [{"id": f"{run}-{page}-{i}", "created_t": "17"} for i in range(run)]
    return "<html>busy</html>" if (run, page) == (6, 2) else json.dumps({"products": products})


def requests_of(run):
    """Run 4 is refused at its second page; every first try is answered by a 503."""
    tried, waits = [], []

    def transport(url, headers, timeout_s):
        page = int(url.split("page=")[1].split("&")[0])
        tried.append(page)
        assert headers["User-Agent"] and tried.count(page) <= 2
        if tried.count(page) == 1:
            return Answer(503, "")
        assert waits[-1] == 1
        at = datetime(2026, 1, DAYS[run["run_id"]], 10, run["run_id"], page, 500 * (page - 1), tzinfo=timezone.utc)
        return Answer(404 if (run["run_id"], page) == (4, 2) else 200, body(run["run_id"], page), received_at=at)

    return Requests("http://feed.invalid", run["page_size"], run["fields"], run["user_agent"], transport=transport, sleep=waits.append)


def test_each_run_succeeds_or_fails_alone(spark, tmp_path):
    tables = {2: "others"}
    runs = spark.createDataFrame(
        [(run, 0 if run == 7 else 2, 100, "id", None, tables.get(run, "products")) for run in DAYS], RUNS
    )
    report = fetch_land_load(spark, runs, requests_of, f"{tmp_path}/lake", "fetched_raw", f"{tmp_path}/raw.db", tasks=2)
    found = {r.run_id: r for r in report.collect()}
    counts = {run: (r.fetched, r.written, r.loaded) for run, r in found.items()}
    assert counts == {1: (2, 2, 2), 2: (4, 4, 4), 3: (0, 0, 0), 4: (4, 0, 0), 5: (10, 10, 10), 6: (6, 0, 0), 7: (0, 0, 0)}
    assert found[4].failure == "feed answered 404" and found[6].failure == "body of page 2 is invalid"
    assert {run for run, r in found.items() if r.failure} == {4, 6}
    rows = loaded_rows(spark, "fetched_raw", ["products", "others"]).collect()
    assert sorted({(r.run_id, r.ingested_at) for r in rows}) == [
        (1, "2026-01-03T10:01:02.000500+00:00"),
        (2, "2026-01-03T10:02:02.000500+00:00"),
        (5, "2026-01-04T10:05:02.000500+00:00"),
    ]
    assert {r.run_id for r in spark.table("fetched_raw.others").collect()} == {2}
    # The later batch of a day replaced the earlier one in the lake.
    assert {r.id.split("-")[0] for r in read_lake(spark, f"{tmp_path}/lake").collect()} == {"2", "5"}


def test_many_batches_of_one_day_take_no_more_steps_than_few(spark, tmp_path, monkeypatch):
    """The runs are made up for the test; every write to the lake is counted."""
    writes = []
    monkeypatch.setattr(fetch, "write_days", lambda rows, root: (writes.append(root), write_days(rows, root)))

    def requests_of_one_day(run):
        at = datetime(2026, 1, 3, 10, run["run_id"], tzinfo=timezone.utc)
        answer = lambda url, headers, timeout_s: Answer(200, body(run["run_id"], 1), received_at=at)
        return Requests("http://feed.invalid", transport=answer, sleep=lambda s: None)

    runs = spark.createDataFrame([(run, 1, 100, "id", None, "products") for run in (1, 2, 5, 8, 9)], RUNS)
    lake = f"{tmp_path}/lake"
    report = fetch_land_load(spark, runs, requests_of_one_day, lake, "busy_day_raw", f"{tmp_path}/raw.db").collect()
    assert all(r.failure is None and r.fetched == r.written == r.loaded > 0 for r in report) and len(report) == 5
    assert {r.id.split("-")[0] for r in read_lake(spark, lake).collect()} == {"9"}
    assert len(writes) == 2


def test_pages_of_a_run_come_with_their_attempts(spark):
    runs = spark.createDataFrame([(1, 2, 100, "id", "nightly", "products"), (4, 2, 100, "id", None, "products")], RUNS)
    rows = [(r.run_id, r.page, r.attempts, r.failure) for r in fetch_runs(runs, requests_of).collect()]
    assert rows == [(1, 1, 2, None), (1, 2, 2, None), (4, 1, 2, None), (4, None, None, "feed answered 404")]
