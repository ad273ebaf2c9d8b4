"""Estimates from sketches, exact users from bitmaps, and the item funnel, against direct computations."""

from collections import Counter, defaultdict

import pytest

import brute
from helpers import bag
from tidelog.plans import activity, logs, replays
from tidelog.sources.logs import read_log


def unique(spark, folder, *names):
    return {(r.topic, r.partition, r.offset): r for n in names for r in read_log(spark, f"{folder}/{n}.parquet").collect()}.values()


@pytest.fixture(params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def test_grace_periods_hold_the_stated_share(spark, folder):
    late, newest = defaultdict(list), {}
    for r in sorted(unique(spark, folder, "event_log", "tagged_log"), key=lambda r: r.offset):
        at = r.topic, r.partition
        lag = newest.get(at, r.timestamp) - r.timestamp
        late[at].append(max(0, (lag.days * 86400 + lag.seconds) * 10**6 + lag.microseconds))
        newest[at] = max(r.timestamp, newest.get(at, r.timestamp))
    got = logs.grace_period_needed(spark, folder).collect()
    assert bag((r.topic, r.partition, r.percent) for r in got) == bag((*at, p) for at in late for p in (90, 95, 99))
    for r in got:
        own = late[r.topic, r.partition]
        assert sum(x <= r.grace_us for x in own) >= (r.percent - 0.1) / 100 * len(own)
        assert sum(x < r.grace_us for x in own) <= (r.percent + 0.1) / 100 * len(own)


def test_no_hot_key_is_missed(spark, folder):
    held, total = Counter(), Counter()
    for r in unique(spark, folder, "event_log", "tagged_log"):
        if r.key is not None:
            held[r.topic, hour(r.timestamp), bytes(r.key)] += 1
            total[r.topic, hour(r.timestamp)] += 1
    got = {(r.topic, r.hour_start, bytes(r.key)): r.records for r in logs.hot_keys_hourly(spark, folder).collect()}
    assert {k for k, n in held.items() if n >= 0.01 * total[k[:2]]} <= got.keys()
    for k, n in got.items():
        assert held[k] >= 0.005 * total[k[:2]] and abs(n - held[k]) <= 0.005 * total[k[:2]]


def test_active_users_are_exact(spark, folder):
    users = defaultdict(set)
    for r in unique(spark, folder, "event_log"):
        user = None if r.value is None else brute.lenient(r.value)[1]
        if user is not None:
            users[int(hour(r.timestamp).timestamp()) // 3600].add(user)
    got = {int(r.hour_start.timestamp()) // 3600: (r.users_hour, r.users_day) for r in replays.active_users_trailing_day(spark, folder).collect()}
    want = {h: (len(users.get(h, ())), len(set().union(*(users.get(h - k, ()) for k in range(24))))) for h in range(min(users), max(users) + 1)}
    assert got == want


def test_item_funnel(spark, folder):
    pairs = defaultdict(list)
    for r in unique(spark, folder, "event_log"):
        reason, event = brute.strict(r.value)
        if reason == "ok":
            pairs[event[2], event[1]].append((r.timestamp, event[0]))
    want = defaultdict(lambda: [0, 0, 0])
    for (item, _), events in pairs.items():
        viewed = min((t for t, e in events if e == "page_view"), default=None)
        if viewed is None:
            continue
        clicked = min((t for t, e in events if e == "click" and t >= viewed), default=None)
        steps = [True, clicked is not None, clicked is not None and any(e == "purchase" and t >= clicked for t, e in events)]
        want[item] = [n + s for n, s in zip(want[item], steps, strict=True)]
    assert bag(activity.item_conversion_funnel(spark, folder).collect()) == bag((i, *n) for i, n in want.items())
