"""Activity-log jobs against plain-Python versions of the same rules."""

import json
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import brute
from helpers import bag
from tidelog.plans import activity
from tidelog.plans.tagged import LOOKUP_SNAPSHOT_SQL

REPORTED = ("page_view", "click", "purchase")


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def records(spark, folder):
    """One (partition, offset) -> row dict per record of the activity log."""
    rows = spark.read.parquet(f"{folder}/event_log.parquet").collect()
    out = {}
    for r in rows:
        out[(r.partition, r.offset)] = r
    return out


def _utf8(b):
    return brute.utf8(b)


def test_lenient(spark, folder, records):
    want = [(p, o, *brute.lenient(bytes(r.value))) for (p, o), r in records.items() if r.value is not None]
    got = activity.events_ingest_lenient(spark, folder).collect()
    assert bag(got) == bag(want)


def test_strict_and_rejects_partition_the_log(spark, folder, records):
    acc, rej = [], []
    for (p, o), r in records.items():
        v = None if r.value is None else bytes(r.value)
        reason, fields = brute.strict(v)
        if reason == "ok":
            k = None if r.key is None else bytes(r.key).decode("utf-8", "replace")
            acc.append((p, o, k, *fields))
        else:
            rej.append((p, o, reason, v))
    got_acc = activity.events_ingest_strict(spark, folder).collect()
    got_rej = activity.event_rejects(spark, folder).collect()
    assert bag(got_acc) == bag(acc)
    assert bag(got_rej) == bag(rej)
    counts = Counter(x[2] for x in rej)
    assert bag(activity.event_reject_reason_counts(spark, folder).collect()) == bag(counts.items())


def test_type_totals_ignored_and_users(spark, folder, records):
    decoded = [brute.lenient(bytes(r.value)) for r in records.values() if r.value is not None]
    types = Counter(t for t, _ in decoded)
    assert bag(activity.event_type_totals(spark, folder).collect()) == bag((t, types.get(t, 0)) for t in REPORTED)
    assert bag(activity.ignored_event_types(spark, folder).collect()) == bag(
        (t, n) for t, n in types.items() if t not in REPORTED)
    assert activity.distinct_users_total(spark, folder).collect()[0][0] == len({u for _, u in decoded if u is not None})


def test_stage_counts(spark, folder, records):
    n_null = sum(1 for r in records.values() if r.value is None)
    nn = [bytes(r.value) for r in records.values() if r.value is not None]
    want = {
        "read": len(records),
        "null_payload": n_null,
        "unreadable": sum(1 for v in nn if not brute.load(v)[0]),
        "reported_type": sum(1 for v in nn if brute.lenient(v)[0] in REPORTED),
        "with_user": sum(1 for v in nn if brute.lenient(v)[1] is not None),
    }
    assert dict(activity.report_stage_counts(spark, folder).collect()) == want


def test_payload_key_mismatch(spark, folder, records):
    want = []
    for (p, o), r in records.items():
        if r.value is None:
            continue
        _, uid = brute.lenient(bytes(r.value))
        if uid is None:
            continue
        k = None if r.key is None else _utf8(bytes(r.key))
        if k != str(uid):
            want.append((p, o, k, uid))
    assert bag(activity.payload_key_mismatch(spark, folder).collect()) == bag(want)


def _report(items, width):
    """items: (interval index, event_type, user_id); every index from first to last."""
    per = defaultdict(lambda: [Counter(), set()])
    for k, t, u in items:
        per[k][0][t] += 1
        if u is not None:
            per[k][1].add(u)
    out = []
    if not per:
        return out
    for k in range(min(per), max(per) + 1):
        c, users = per.get(k, (Counter(), set()))
        out.append((k * width, *(c.get(t, 0) for t in REPORTED), len(users)))
    return out


def test_interval_report(spark, folder, records):
    items = []
    for r in records.values():
        if r.value is None:
            continue
        t, u = brute.lenient(bytes(r.value))
        us = (r.timestamp.timestamp() * 1_000_000)
        items.append((math.floor(round(us) / 3_000_000), t, u))
    want = _report(items, 3)
    got = [(int(r.window_start.timestamp()), r.page_view, r.click, r.purchase, r.distinct_users)
           for r in activity.activity_interval_report(spark, folder).collect()]
    assert sorted(got) == sorted(want)


def _payload_second(b):
    s = brute.utf8(b)
    if s is None:
        return None
    try:
        v = json.loads(s, parse_float=Decimal, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, RecursionError):
        return None
    if not isinstance(v, dict):
        return None
    ts = v.get("timestamp")
    if isinstance(ts, bool) or not isinstance(ts, (int, Decimal)):
        return None
    return math.floor(ts)


def test_payload_time_report(spark, folder, records):
    items = []
    for r in records.values():
        if r.value is None:
            continue
        sec = _payload_second(bytes(r.value))
        if sec is None:
            continue
        t, u = brute.lenient(bytes(r.value))
        items.append((sec // 3, t, u))
    want = _report(items, 3)
    got = [(int(r.window_start.timestamp()), r.page_view, r.click, r.purchase, r.distinct_users)
           for r in activity.activity_report_payload_time(spark, folder).collect()]
    assert sorted(got) == sorted(want)


def test_hourly_approx_within_ten_percent(spark, folder, records):
    exact = defaultdict(set)
    for r in records.values():
        if r.value is None:
            continue
        _, u = brute.lenient(bytes(r.value))
        if u is not None:
            exact[int(r.timestamp.timestamp()) // 3600 * 3600].add(u)
    got = {int(r.window_start.timestamp()): r.approx_users
           for r in activity.hourly_distinct_users_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for h, users in exact.items():
        assert abs(got[h] - len(users)) <= 0.1 * len(users)


def test_named_items(spark, folder, records):
    import duckdb
    con = duckdb.connect()
    con.sql(f"CREATE VIEW lookup_log AS SELECT * FROM '{folder}/lookup_log.parquet'")
    names = dict(con.sql(LOOKUP_SNAPSHOT_SQL).fetchall())
    want = []
    for (p, o), r in records.items():
        reason, f = brute.strict(None if r.value is None else bytes(r.value))
        if reason == "ok" and f[2] in names:
            want.append((p, o, f[1], f[0], f[2], names[f[2]]))
    assert bag(activity.events_named_items(spark, folder).collect()) == bag(want)
