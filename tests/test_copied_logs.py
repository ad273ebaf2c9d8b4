"""Copies of logs, positions in them, and erased users, on small inputs made up for the tests."""

import datetime as dt
import json

import pytest

from helpers import bag
from tidelog.operators.erasure import erasure_requests, without_users
from tidelog.plans import written
from tidelog.plans.common import all_logs
from tidelog.sources.logs import ENVELOPE, read_log
from tidelog.sources.mirror import copied_ends, copied_positions, copy_logs, not_copied, read_copy
from tidelog.sources.positions import GROUP_OFFSETS

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def log_of(spark, *rows):
    """Records of (topic, partition, offset, key, value)."""
    return spark.createDataFrame([(k, v, t, p, o, T0) for t, p, o, k, v in rows], ENVELOPE)


FIRST = [("a", 0, 200, b"k", b"3"), ("a", 0, 5, b"", None), ("a", 0, 5, b"", None), ("a", 0, 100, None, b"\xff"), ("b", 0, 7, b"k", b"")]
LATER = [("a", 0, 201, b"k", b"4"), ("a", 1, 9, b"k", b"5"), ("a", 0, 900, b"k", b"6")]
WHOLE = [("a", 0, 0, 5, b"", None), ("a", 0, 1, 100, None, b"\xff"), ("a", 0, 2, 200, b"k", b"3"), ("b", 0, 0, 7, b"k", b""),
         ("a", 0, 3, 201, b"k", b"4"), ("a", 0, 4, 900, b"k", b"6"), ("a", 1, 0, 9, b"k", b"5")]


def held(spark, site):
    return bag(read_copy(spark, site).select("topic", "partition", "offset", "source_offset", "key", "value").collect())


def test_later_records_go_behind_those_already_copied(spark, tmp_path):
    site = str(tmp_path / "site")
    copy_logs(log_of(spark, *FIRST), site)
    assert held(spark, site) == bag(WHOLE[:4])
    copy_logs(log_of(spark, *FIRST, *LATER), site)
    copy_logs(log_of(spark, *FIRST, *LATER), site)
    assert held(spark, site) == bag(WHOLE)
    assert read_log(spark, site).count() == len(WHOLE)


@pytest.mark.parametrize("left", [0, 1, 2])
def test_a_failed_copy_is_completed_with_each_record_once(spark, tmp_path, left):
    site = str(tmp_path / "site")
    copy_logs(log_of(spark, *FIRST), site)
    # What a run leaves that failed before it saved its ends: some of its records.
    some = spark.createDataFrame([(k, v, t, p, o, T0, s) for t, p, o, s, k, v in WHOLE[4 + left:]],
                                 read_copy(spark, site).schema)
    some.selectExpr("*", "topic as table", "1 as run").write.mode("append").partitionBy("table", "run").parquet(site)
    copy_logs(log_of(spark, *FIRST, *LATER), site)
    assert held(spark, site) == bag(WHOLE)


def test_records_are_not_shuffled_to_find_what_is_copied(spark, tmp_path):
    site = str(tmp_path / "site")
    logs = log_of(spark, *FIRST, *LATER)
    for left in (8, 3):
        new = not_copied(logs, copied_ends(spark, site))
        assert new.count() == left
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        copy_logs(log_of(spark, *FIRST), site)


def test_positions_lead_to_the_same_next_record(spark, tmp_path):
    site = str(tmp_path / "site")
    copy_logs(log_of(spark, *[("t", 0, o, b"k", b"v") for o in (0, 100, 200)]), site)
    asked = {"a": 0, "b": 100, "c": 150, "d": 900, "e": 100}
    rows = [(g, "t", 0, o, T0, None) for g, o in asked.items()] + [("a", "none", 3, 50, T0, "m")]
    got = copied_positions(spark.createDataFrame(rows, GROUP_OFFSETS), site)
    assert got.columns == GROUP_OFFSETS.fieldNames()
    assert {(r.group_id, r.topic): r.committed_offset for r in got.collect()} == {
        ("a", "t"): 0, ("b", "t"): 1, ("c", "t"): 2, ("d", "t"): 3, ("e", "t"): 1, ("a", "none"): 0}


def test_everything_about_forgotten_users_goes(spark):
    by = lambda user: json.dumps({"user_id": user}).encode()
    rows = [(b"7", None), (b"7", b"{}"), (b"8", by(7)), (None, by(7)), (None, by(-3)), (b"-3", None), (b"", None), (b"", b"x")]
    stay = [(b"07", by(8)), (None, None), (None, b"7"), (b"8", by("7")), (b"8", b'{"user_id":7.0}')]
    log = log_of(spark, *[("t", i % 3, i, k, v) for i, (k, v) in enumerate(rows + stay + stay[:1])])
    left = without_users(log.union(log), erasure_requests(log))
    assert bag(left.select("key", "value").collect()) == bag(stay + stay[:1])
    assert without_users(left, erasure_requests(left)).count() == left.count()


def test_erased_log_equals_a_plain_filter(spark, odd_dir):
    from brute import lenient
    log = {(r.partition, r.offset): r for r in all_logs(spark, odd_dir).filter("topic = 'activity'").collect()}
    forgotten = {bytes(r.key) for r in log.values() if r.key is not None and r.value is None}
    about = lambda r: {None if r.key is None else bytes(r.key), str(lenient(r.value)[1]).encode() if r.value is not None else None}
    want = bag([(p, o, r.key, r.value, r.timestamp) for (p, o), r in log.items() if not about(r) & forgotten])
    assert forgotten and bag(written.activity_log_erasure(spark, odd_dir).collect()) == want
