"""Sessions and outages of a feed whose attempts arrive late, twice and out of order, against a plain walk in time order."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from larder.operators.asof import as_of_join
from larder.operators.timeline import with_neighbours
from larder.streaming.feed_load import stream_feed_outages, stream_feed_sessions

LOG = "attempt_id long, run_id long, requested_at timestamp, status_code int, timed_out boolean"
START = datetime(2026, 1, 5, 22, 30, tzinfo=timezone.utc)


def made_up_log(seed, count=400):
    """Attempts made up for the test: bursts, pauses of exactly a minute or an hour, equal instants, many failures."""
    draw = random.Random(seed)
    at, rows = START, []
    for i in range(count):
        at += timedelta(seconds=draw.choice([0, 1, 20, 59, 60, 60, 61, 300, 3600, 3601]))
        status, timed_out = draw.choice([(200, False), (404, False), (503, False), (503, False), (503, False), (None, True)])
        rows.append((i, draw.randrange(6), at, status, timed_out))
    return rows


def plain(ts):
    return ts.astimezone(timezone.utc).replace(tzinfo=None)


def sessions_by_hand(log):
    spans = []
    for i, run, at, status, timed_out in sorted(log, key=lambda r: (r[2], r[0])):
        if not spans or at - spans[-1][-1][0] > timedelta(seconds=60):
            spans.append([])
        spans[-1].append((at, run, timed_out or status == 503))
    return {(plain(s[0][0]), plain(s[-1][0]), len(s), len({r for _, r, _ in s}), sum(f for *_, f in s)) for s in spans}


def outages_by_hand(log):
    ordered = sorted(log, key=lambda r: (r[2], r[0]))
    hour, found, series = timedelta(hours=1), set(), []
    for row in [*ordered, None]:
        failed = row is not None and (row[4] or row[3] == 503)
        if series and not (failed and row[2] - series[-1][2] <= hour):
            if len(series) >= 5:
                answered = row is not None and not failed and row[2] - series[-1][2] <= hour
                closed = row[2] if answered else series[-1][2] + hour
                found.add((series[0][0], plain(series[4][2]), plain(closed), len(series), len({r[1] for r in series})))
            series = []
        if failed:
            series.append(row)
    return found


@pytest.mark.parametrize("stream, by_hand", [(stream_feed_sessions, sessions_by_hand), (stream_feed_outages, outages_by_hand)])
def test_spans_do_not_depend_on_arrival_and_restarts(spark, tmp_path, stream, by_hand):
    log = made_up_log(3)
    # On time, then late ones, then one attempt that was missing in the middle and some copies.
    parts = [log[:150], log[200:330], log[160:200] + log[330:], log[150:160] + log[20:25]]
    seen, live = [], None
    for number, part in enumerate(parts):
        spark.createDataFrame(part, LOG).coalesce(1).write.parquet(f"{tmp_path}/log/part={number}")
        arriving = spark.readStream.schema(LOG).parquet(f"{tmp_path}/log")
        live = stream(spark, arriving, f"{tmp_path}/live", f"{tmp_path}/checkpoint")
        seen = list({row[0]: row for row in [*seen, *part]}.values())
        assert {tuple(row) for row in live.collect()} == by_hand(seen)
    assert live.count() > 10


def test_neighbours_across_hours(spark):
    log = made_up_log(4, 200)
    ordered = sorted((row[2], row[0]) for row in log)
    rows = with_neighbours(spark.createDataFrame(log, LOG).select("requested_at", "attempt_id"), ["requested_at", "attempt_id"]).collect()
    for row in rows:
        place = row.position - 1
        assert row.attempt_id == ordered[place][1]
        assert (row.before and row.before.attempt_id) == (ordered[place - 1][1] if place else None)
        assert (row.after and row.after.attempt_id) == (ordered[place + 1][1] if place + 1 < len(ordered) else None)


def test_as_of_join_equals_brute_force(spark):
    """Made-up loads and lab results: one key has most rows, and instants coincide."""
    draw = random.Random(6)
    instant = lambda: START + timedelta(hours=6 * draw.randrange(60))
    keys = ["hot"] * 8 + ["a", "b", "c ", None]
    rows = [(draw.choice(keys), instant() if draw.random() < 0.97 else None, i) for i in range(600)]
    records = [(draw.choice(keys), instant(), i, draw.choice("abcde")) for i in range(80)]
    left = spark.createDataFrame(rows, "key string, at timestamp, known long")
    right = spark.createDataFrame(records, "key string, checked timestamp, number long, grade string")
    found = as_of_join(left.withColumnRenamed("known", "row"), right, "key", "at", ["checked", "number"]).collect()
    assert len(found) == len(rows)
    for row in found:
        key, at, _ = rows[row.row]
        fitting = [(t, n, g) for k, t, n, g in records if key is not None and k == key and at is not None and t <= at]
        expected = max(fitting, default=None)
        assert (row.known and (row.known.number, row.known.grade)) == (expected and expected[1:])
    spread = left.where("key = 'hot'").select(F.to_date("at")).distinct().count()
    assert spread > 10
