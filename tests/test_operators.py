"""Operators on small frames built here, including odd rows."""

import datetime as dt
import json

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from helpers import bag
from tidelog.functions import long_from_be8, long_to_be8, parse_long_strict, text_after_first_dash
from tidelog.operators.tables import merge_latest, table_filter, table_latest, table_map_values
from tidelog.operators.tagged import classify_tagged, extract_suffix_long
from tidelog.operators.windows import grace_verdicts, hopping_count, tumbling_count, window_label
from tidelog.operators.aggregates import running_count, running_max, count_by_category
from tidelog.sources.logs import ENVELOPE
from tidelog.sources.publish import events_publish, json_string, shortest_decimal

UTC = dt.timezone.utc


def ts(sec):
    return dt.datetime.fromtimestamp(sec, UTC)


def env(spark, rows):
    """Rows (key, value, partition, offset, seconds) as a log frame."""
    data = [(None if k is None else k.encode(), None if v is None else (v if isinstance(v, bytes) else v.encode()),
             "t", p, o, ts(s)) for k, v, p, o, s in rows]
    return spark.createDataFrame(data, ENVELOPE)


# tagged values made up for the test, odd ones included
@pytest.mark.parametrize("text,expected", [
    ("good-+5", 5), ("good-005", 5), ("good--5", -5), ("xgood-0", 0), ("good-", None), ("good-1.5", None),
    ("good- 5", None), ("not-good-5", None), ("good-9223372036854775808", None),
    ("good--9223372036854775808", -9223372036854775808), ("good-5\n", None), ("good-5 ", None),
    ("good-٥", None), ("good-12345678901234567890123", None),
])
def test_number_after_first_dash(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(
        parse_long_strict(text_after_first_dash(F.col("t")))).collect()[0][0]
    assert got == expected


def test_extract_suffix_long_modes(spark):
    df = spark.createDataFrame([("good-1",), ("good-x",)], "text string")
    assert [r.number for r in extract_suffix_long(df, on_error="drop").collect()] == [1]
    assert sorted(r.number is None for r in extract_suffix_long(df, on_error="null").collect()) == [False, True]
    with pytest.raises(Exception):
        extract_suffix_long(df, on_error="fail").collect()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1), min_size=1, max_size=20))
def test_be8_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    out = df.select(long_to_be8("n").alias("b")).select("b", long_from_be8("b").alias("n")).collect()
    assert [r.n for r in out] == values
    assert [bytes(r.b) for r in out] == [v.to_bytes(8, "big", signed=True) for v in values]


def test_be8_rejects_other_lengths(spark):
    df = spark.createDataFrame([(b"\x00\x00\x00\x01",), (None,), (b"",)], "b binary")
    assert [r[0] for r in df.select(long_from_be8("b")).collect()] == [None, None, None]


def test_one_log_through_the_table_jobs(spark):
    # a log made up for the test: offsets 0..7 of one partition
    log = env(spark, [("key1", "good-7", 0, 0, 1), ("key2", "bad-3", 0, 1, 2), ("key1", "good-99", 0, 2, 3),
                      ("key2", "good-100", 0, 3, 4), ("key1", "bad-5", 0, 4, 5), ("key3", "xgood-0", 0, 5, 6),
                      ("key3", "good--5", 0, 6, 7), (None, "good-69", 0, 7, 8)])
    c = classify_tagged(log).select(F.col("key_text").alias("key"), F.col("text").alias("value"), "partition", "offset")
    cl = table_map_values(table_filter(c.filter(F.col("key").isNotNull()), F.col("value").contains("good-")),
                          text_after_first_dash)
    assert [(r.key, r.value) for r in cl.orderBy("offset").collect()] == [
        ("key1", "7"), ("key2", None), ("key1", "99"), ("key2", "100"), ("key1", None), ("key3", "0"), ("key3", "-5")]
    snap = table_latest(cl, carry=("value", "offset"))
    assert bag(snap.select("key", "value").collect()) == bag([("key2", "100"), ("key3", "-5")])


def test_table_latest_ties_and_deletes(spark):
    # records made up for the test: a tie on offset across partitions, a delete, a re-add, a null key
    log = env(spark, [("a", "1", 0, 5, 9), ("a", "2", 1, 5, 1), ("b", "x", 0, 1, 1), ("b", None, 0, 2, 1),
                      ("c", None, 0, 1, 1), ("c", "back", 0, 3, 1), (None, "n", 0, 9, 1)])
    got = table_latest(log).select("key", "value").collect()
    assert bag(got) == bag([(b"a", b"2"), (b"c", b"back")])


def test_merge_is_idempotent_and_cut_independent(spark):
    # records made up for the test
    log = env(spark, [("a", "1", 0, 1, 1), ("a", "2", 0, 4, 1), ("b", "x", 1, 2, 1), ("b", None, 1, 6, 1),
                      ("c", "z", 0, 7, 1)])
    full = bag(table_latest(log).collect())
    for cut in range(0, 9):
        snap = table_latest(log.filter(F.col("offset") < cut))
        changes = log.filter(F.col("offset") >= cut)
        once = merge_latest(snap, changes)
        assert bag(once.collect()) == full
        assert bag(merge_latest(once, changes).collect()) == full


def test_grace_rule_example(spark):
    # one partition, key@second in offset order
    recs = [("a", 101), ("a", 110), ("a", 102), ("a", 103), ("b", 111), ("a", 104), ("b", 112)]
    df = spark.createDataFrame([(k, 0, i, ts(s)) for i, (k, s) in enumerate(recs)],
                               "key string, partition int, offset bigint, timestamp timestamp")
    v = grace_verdicts(df, 5, 1, range_size=2)
    kept = v.filter(~F.col("dropped")).groupBy("key", "window_start").count().collect()
    assert bag((r.key, int(r.window_start.timestamp()), r["count"]) for r in kept) == bag(
        [("a", 100, 1), ("a", 110, 1), ("b", 110, 2)])


def test_hopping_and_tumbling(spark):
    df = spark.createDataFrame([("k", ts(104)), ("k", ts(205)), ("k", ts(1))], "key string, timestamp timestamp")
    hop = hopping_count(df, "key").collect()
    starts = sorted(int(r.window_start.timestamp()) for r in hop)
    assert starts == [0, 100, 102, 104, 202, 204]
    tum = tumbling_count(df, "key").collect()
    assert sorted(int(r.window_start.timestamp()) for r in tum) == [0, 100, 205]


@pytest.mark.parametrize("range_size", [1, 2, 3, 1 << 20])
def test_running_scans_match_a_plain_window(spark, range_size):
    rows = [("k%d" % (i % 3), i % 2, i, ts(1000 + ((i * 7919) % 50))) for i in range(40)]
    df = spark.createDataFrame(rows, "key string, partition int, offset bigint, timestamp timestamp")
    rc = running_count(df, "key", range_size=range_size).collect()
    want = {}
    seen = {}
    for k, p, o, t in sorted(rows, key=lambda r: (r[2], r[1])):
        seen[k] = seen.get(k, 0) + 1
        want[(p, o)] = seen[k]
    assert {(r.partition, r.offset): r.running_count for r in rc} == want
    df2 = df.withColumn("us", F.unix_micros("timestamp"))
    rm = running_max(df2, ["partition"], "us", range_size=range_size, inclusive=False, out="m").collect()
    exp = {}
    for p in (0, 1):
        best = None
        for k, pp, o, t in sorted([r for r in rows if r[1] == p], key=lambda r: r[2]):
            exp[(pp, o)] = best
            us = int(t.timestamp() * 1_000_000)
            best = us if best is None else max(best, us)
    assert {(r.partition, r.offset): r.m for r in rm} == exp


def test_window_label_is_utc_time_of_day(spark):
    df = spark.createDataFrame([("key7", dt.datetime(2026, 3, 2, 13, 5, 10, tzinfo=UTC)),
                                ("key7", dt.datetime(2026, 3, 3, 0, 0, 0, tzinfo=UTC))], "k string, e timestamp")
    assert [r[0] for r in df.select(window_label(F.col("k"), F.col("e"))).collect()] == ["key7:13:05:10", "key7:00:00:00"]


def test_count_by_category_reports_zeros(spark):
    df = spark.createDataFrame([("click",), ("Click",), ("click ",)], "event_type string")
    got = count_by_category(df, "event_type", ["page_view", "click", "purchase"]).collect()
    assert bag(got) == bag([("page_view", 0), ("click", 1), ("purchase", 0)])


# event types with quotes, backslashes and control characters, made up for the test
ODD_TYPES = ['plain', 'quo"te', 'back\\slash', 'new\nline', 'tab\t', 'nul\x00', 'bell\x07', 'esc\x1b', 'ünï', '\x7f']


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(ODD_TYPES), st.integers(-2 ** 31, 2 ** 31 - 1),
                          st.integers(-2 ** 31, 2 ** 31 - 1),
                          st.floats(allow_nan=False, allow_infinity=False)),
                min_size=1, max_size=15))
def test_publish_format_round_trips(spark, rows):
    df = spark.createDataFrame(rows, "event_type string, user_id int, item_id int, timestamp double")
    pub, rej = events_publish(df)
    got = pub.collect()
    assert rej.count() == 0
    for (et, uid, iid, t), r in zip(rows, got):
        assert r.key == str(uid)
        assert json.loads(r.value) == {"event_type": et, "user_id": uid, "item_id": iid, "timestamp": t}
        assert r.value == json.dumps({"event_type": et, "user_id": uid, "item_id": iid}, ensure_ascii=False,
                                     separators=(",", ":"))[:-1] + "," + \
            '"timestamp":' + _plain(t) + "}"


def _plain(t):
    from decimal import Decimal
    s = format(Decimal(repr(t)), "f")
    return s if "." in s else s + ".0"


def test_publish_sets_aside_nulls_and_non_finite(spark):
    df = spark.createDataFrame([("a", 1, 2, 1.5), (None, 1, 2, 1.0), ("b", None, 2, 1.0), ("c", 1, 2, float("nan")),
                                ("d", 1, 2, float("inf")), ("e", 1, None, 1.0), ("f", 1, 2, None)],
                               "event_type string, user_id int, item_id int, timestamp double")
    pub, rej = events_publish(df)
    assert [r.value for r in pub.collect()] == ['{"event_type":"a","user_id":1,"item_id":2,"timestamp":1.5}']
    assert rej.count() == 6


def test_shortest_decimal_examples(spark):
    vals = [1772409600.5, 1772409600.0, 0.1, 1772409601.311, 1e-7, 123456789.123456, -2.5, 1e20,
            1.3069777535346762e-191, 1.7976931348623157e308, -0.0, 5e-324, 1.2345678901234567e-5]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(shortest_decimal(F.col("x"))).collect()]
    assert got == [_plain(v) for v in vals]


def test_json_string_escapes(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TYPES], "s string")
    got = [r[0] for r in df.select(json_string(F.col("s"))).collect()]
    assert got == [json.dumps(t, ensure_ascii=False) for t in ODD_TYPES]


def test_decode_log_text_and_long(spark):
    from tidelog.sources.decode import decode_log
    # keys and values made up for the test: valid, invalid UTF-8, wrong lengths
    rows = [(b"k1", b"v", 0, 1, 1), (b"", b"\xff\xfe", 0, 2, 1), (None, None, 0, 3, 1),
            (b"\x00" * 7 + b"\x05", b"\x80" + b"\x00" * 7, 0, 4, 1), (b"\x01\x02", b"x", 0, 5, 1)]
    log = spark.createDataFrame([(k, v, "t", p, o, ts(s)) for k, v, p, o, s in rows], ENVELOPE)
    t = {r.offset: r for r in decode_log(log).collect()}
    assert (t[1].key, t[1].value, t[1].raw_value) == ("k1", "v", None)
    assert (t[2].key, t[2].value, bytes(t[2].raw_value)) == (None, None, b"\xff\xfe")
    assert (t[3].key, t[3].value, t[3].raw_value) == (None, None, None)
    n = {r.offset: r for r in decode_log(log, key_as="long", value_as="long").collect()}
    assert (n[4].key, n[4].value) == (5, -(2 ** 63))
    assert (n[5].key, bytes(n[5].raw_key), n[5].value, bytes(n[5].raw_value)) == (None, b"\x01\x02", None, b"x")


def test_lookup_as_of_follows_renames_and_deletes(spark):
    from tidelog.operators.lookup import lookup_as_of
    def be(n):
        return n.to_bytes(8, "big", signed=True)
    # lookup changes made up for the test: id 1 named a, renamed b, deleted, re-added as c
    lk = spark.createDataFrame([(be(1), b"a", "item-names", 0, 0, ts(10)), (be(1), b"b", "item-names", 0, 1, ts(20)),
                                (be(1), None, "item-names", 0, 2, ts(30)), (be(1), b"c", "item-names", 0, 3, ts(40)),
                                (be(2), b"z", "item-names", 0, 4, ts(1))], ENVELOPE)
    recs = spark.createDataFrame([(1, t, t) for t in (5, 15, 25, 35, 45)] + [(2, 50, 50), (3, 50, 51)],
                                 "item_id long, sec long, offset long").withColumn("timestamp", F.timestamp_seconds("sec"))
    got = {(r.item_id, r.sec): r.name for r in lookup_as_of(recs, lk, "item_id").collect()}
    assert got == {(1, 15): "a", (1, 25): "b", (1, 45): "c", (2, 50): "z"}


def test_coalesce_changes_keeps_last_change_per_interval(spark):
    from tidelog.operators.tables import coalesce_changes
    rows = [("k", "1", 0, 0, 0.1), ("k", "2", 0, 1, 0.2), ("k", None, 0, 2, 3.0), ("j", "x", 1, 0, 0.3)]
    df = spark.createDataFrame([(k, v, p, o, ts(s)) for k, v, p, o, s in rows],
                               "key string, value string, partition int, offset long, timestamp timestamp")
    got = bag((r.key, r.value, r.offset) for r in coalesce_changes(df).collect())
    assert got == bag([("k", "2", 1), ("k", None, 2), ("j", "x", 0)])


def test_stream_tap_counts_without_changing_rows(spark):
    from tidelog.operators.tap import stream_tap
    df = spark.createDataFrame([("good-1",), ("bad-2",), (None,), ("good-x",)], "text string")
    tapped, obs = stream_tap(df, "tap", [("read", F.lit(True)), ("good", F.col("text").contains("good-"))])
    assert bag(tapped.collect()) == bag(df.collect())
    assert obs.get == {"read": 4, "good": 2}


def test_filter_contains_is_anywhere_and_case_sensitive(spark):
    from tidelog.operators.tagged import filter_contains, filter_below
    df = spark.createDataFrame([("good-1",), ("xgood-2",), ("GOOD-3",), (None,), ("bad-4",), ("a good-5 b",)], "text string")
    assert sorted(r.text for r in filter_contains(df).collect()) == ["a good-5 b", "good-1", "xgood-2"]
    nums = spark.createDataFrame([(99,), (100,), (-5,), (None,)], "number long")
    assert sorted(r.number for r in filter_below(nums).collect()) == [-5, 99]
