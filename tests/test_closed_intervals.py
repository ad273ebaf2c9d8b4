"""Intervals that a stream reports once, on records made up for the tests."""

import datetime as dt
import json

import pytest

from helpers import bag
from tidelog.sources.logs import ENVELOPE, read_log
from tidelog.streaming.closed import start_closed_activity_report, start_closed_hourly_users

T0 = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture()
def send(spark, tmp_path):
    """Appends (offset, seconds, event type, user) records to a log folder."""
    def write(*rows):
        records = [(b"k", json.dumps({"event_type": e, "user_id": u}).encode(), "activity", 0, o, at(s)) for o, s, e, u in rows]
        spark.createDataFrame(records, ENVELOPE).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
    return write


def test_each_interval_is_reported_once_after_it_closes(spark, tmp_path, send):
    log, out, ck = (str(tmp_path / n) for n in ("log", "out", "ck"))

    def report():
        q = start_closed_activity_report(spark, log, out, ck, lateness="5 seconds", trigger={"availableNow": True})
        q.awaitTermination()
        assert q.exception() is None
        return bag(spark.read.parquet(out).collect())

    row = lambda s, *counts: (at(s), at(s + 3), *counts)
    send((1, 0, "click", 1), (2, 1, "click", 1), (2, 1, "click", 1), (3, 2.5, "page_view", 2), (4, 4, "other", 3))
    assert report() == bag([])
    send((5, 2, "purchase", 7), (6, 13, "click", 1))  # the first is late, but its interval is still open
    first = [row(0, 1, 2, 1, 3), row(3, 0, 0, 0, 1)]
    assert report() == bag(first)
    send((7, 1, "click", 9), (8, 22, "click", 4))  # the first comes after its interval has closed
    second = [*first, row(6, 0, 0, 0, 0), row(9, 0, 0, 0, 0), row(12, 0, 1, 0, 1)]
    assert report() == bag(second)
    send((9, 200, "click", 4))
    last = [*second, row(15, 0, 0, 0, 0), row(18, 0, 0, 0, 0), row(21, 0, 1, 0, 1), *[row(s, 0, 0, 0, 0) for s in range(24, 195, 3)]]
    assert report() == bag(last)
    assert read_log(spark, log).count() == 10


def test_each_hour_of_users_is_reported_once(spark, tmp_path, send):
    log, out, ck = (str(tmp_path / n) for n in ("log", "out", "ck"))
    seen = []
    for rows in ([(i, i, "click", i % 50) for i in range(100)], [(200, 3700, "click", 1), (201, 5, "click", 99)], [(300, 9000, "click", 1)]):
        send(*rows)
        start_closed_hourly_users(spark, log, out, ck, lateness="10 minutes", trigger={"availableNow": True}).awaitTermination()
        seen.append(bag(spark.read.parquet(out).collect()))
    assert seen == [bag([]), bag([]), bag([(at(0), 51), (at(3600), 1)])]
