"""Purchases credited to clicks, against plain Python and on records made up for the tests."""

import datetime as dt
import json

import pytest

import brute
from helpers import bag
from tidelog.plans import replays
from tidelog.plans.common import log
from tidelog.sources.logs import ENVELOPE
from tidelog.sources.versioned import merge_into, read_latest_table, read_version
from tidelog.streaming import credited as stream
from tidelog.streaming.credited import start_credited_purchases

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


def credited(records, reach):
    """Expected rows from (partition, offset, key, value, timestamp) records."""
    first = {}
    for p, o, k, v, t in records:
        first[p, k, v, t] = min(o, first.get((p, k, v, t), o))
    sent = [(p, o, t, brute.strict(v)) for (p, _, v, t), o in first.items()]
    events = [(p, o, t, e[1]) for p, o, t, e in sent if e[0] == "ok"]
    clicks = {}
    for _, _, t, e in events:
        if e[0] == "click":
            clicks.setdefault(e[1:3], []).append(t)
    rows = []
    for p, o, t, e in events:
        if e[0] == "purchase":
            led = [c for c in clicks.get(e[1:3], []) if t - reach <= c <= t]
            rows.append((p, o, *e[1:3], t, len(led), max(led, default=None)))
    return bag(rows)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_job_equals_plain_python(spark, request, folder):
    folder = request.getfixturevalue(folder)
    raw = lambda b: None if b is None else bytes(b)
    records = [(r.partition, r.offset, raw(r.key), raw(r.value), r.timestamp) for r in log(spark, folder, "event_log").collect()]
    assert bag(replays.purchases_with_click(spark, folder).collect()) == credited(records, DAY)


def test_late_clicks_and_resends_correct_purchases(spark, tmp_path):
    path, tables, ck = (str(tmp_path / n) for n in ("log", "tables", "ck"))
    event = lambda kind, user, item: json.dumps({"event_type": kind, "user_id": user, "item_id": item, "timestamp": 1}).encode()
    micro = dt.timedelta(microseconds=1)
    sent = []

    def send(*rows):
        new = [(o % 2, o, None, event(*e), T0 + t) for o, t, *e in rows]
        spark.createDataFrame([(k, v, "t", p, o, t) for p, o, k, v, t in new], ENVELOPE).coalesce(1).write.mode("append").parquet(path)
        sent.extend(new)
        q = start_credited_purchases(spark, path, tables, ck, trigger={"availableNow": True})
        q.awaitTermination()
        assert q.exception() is None
        got = read_latest_table(spark, f"{tables}/purchases").select(
            "partition", "offset", "user_id", "item_id", "purchase_time", "clicks", "click_time").collect()
        assert bag(got) == credited(sent, DAY)
        return {r.offset: r.clicks for r in got}

    assert send((10, DAY, "purchase", 1, 7), (11, DAY, "purchase", 2, 7), (12, DAY, "click", 1, 8)) == {10: 0, 11: 0}
    assert send((13, 0 * DAY, "click", 1, 7), (14, -micro, "click", 1, 7), (15, DAY, "click", 1, 7)) == {10: 2, 11: 0}
    assert send((16, DAY + micro, "click", 1, 7), (17, DAY, "click", 1, 7), (8, DAY, "purchase", 1, 7)) == {8: 2, 11: 0}
    assert send((20, 2 * DAY, "purchase", 1, 7)) == {8: 2, 11: 0, 20: 2}


def test_only_purchases_and_clicks_are_decoded(spark, monkeypatch):
    # Payloads made up for the test.
    values = [b'["%s",1,2,3.0]' % t for t in (b"page_view", b"purchase", b"pur\\u0063hase", b"click", b"clicks")] + [None]
    log = spark.createDataFrame([(None, v, "t", 0, o, T0) for o, v in enumerate(values)], ENVELOPE)
    decoded = []
    classify = stream.classify_strict
    monkeypatch.setattr(stream, "classify_strict", lambda records: decoded.append(records) or classify(records))
    assert {(r.offset, r.event_type) for r in stream._messages(log).collect()} == {(1, "purchase"), (2, "purchase"), (3, "click")}
    assert {r.offset for r in decoded[0].collect()} == {1, 2, 3, 4}


def test_only_buckets_near_the_asked_values_are_read(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.range(200).selectExpr("id as key", "id % 20 as owner", "'x' as value", "id as offset")
    merge_into(spark, table, rows, carry=("owner", "value", "offset"), order=("offset",), place=("owner",))
    near = read_version(spark, table, 0, near=spark.createDataFrame([(3,)], "owner long"))
    assert near.filter("owner = 3").count() == 10
    assert near.count() < read_latest_table(spark, table).count() == 200
