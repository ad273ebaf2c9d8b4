"""JSON payload cases for lenient and strict decoding, one payload each."""

import datetime as dt

import pytest

from tidelog.operators.events import accepted_events, classify_strict, decode_lenient, spelling
from tidelog.sources.logs import ENVELOPE

BASE = '{"event_type":"click","user_id":1,"item_id":2,"timestamp":3.5}'

# payloads made up for the test: (payload, lenient (event_type, user_id), strict reason or None)
CASES = [
    (BASE, ("click", 1), None),
    ('{"event_type":"click","user_id":1,"item_id":2,"timestamp":3.5,"extra":[1,{"a":2}]}', ("click", 1), None),
    ('{"event_type":"signup","user_id":1,"item_id":2,"timestamp":3.5}', ("signup", 1), None),
    ('{"event_type":5,"user_id":1,"item_id":2,"timestamp":3.5}', ("", 1), "bad_fields"),
    ('{"event_type":"click","user_id":"7","item_id":2,"timestamp":3.5}', ("click", None), "bad_fields"),
    ('{"event_type":"click","user_id":7.0,"item_id":2,"timestamp":3.5}', ("click", None), "bad_fields"),
    ('{"event_type":"click","user_id":4294967297,"item_id":2,"timestamp":3.5}', ("click", 4294967297), "bad_fields"),
    ('{"event_type":"click","user_id":1,"timestamp":3.5}', ("click", 1), "bad_fields"),
    ('{"event_type":"click","user_id":null,"item_id":2,"timestamp":3.5}', ("click", None), "bad_fields"),
    (BASE + " trailing", ("", None), "not_json"),
    (BASE + "}", ("", None), "not_json"),
    ('{"event_type":"click","user_id":1,"user_id":2,"item_id":2,"timestamp":3.5}', ("click", 2), "bad_fields"),
    ('["click",1,2,3.0]', ("", None), None),
    ('["click",1,2]', ("", None), "bad_fields"),
    ("{'user_id':1}", ("", None), "not_json"),
    ("nope", ("", None), "not_json"),
    ("5", ("", None), "not_object"),
    ('"text"', ("", None), "not_object"),
    ("null", ("", None), "not_object"),
    ("", ("", None), "not_json"),
    (' \n' + BASE + '\t\r\n ', ("click", 1), None),
    ('{"event_type":"c\\u006cick","user_id":-0,"item_id":2,"timestamp":1e400}', ("click", 0), None),
    ('{"event_type":"click","user_id":true,"item_id":2,"timestamp":3}', ("click", None), "bad_fields"),
    ('{"event_type":"click","user_id":1,"item_id":2,"timestamp":NaN}', ("", None), "not_json"),
    ('{"event_type":"a\tb","user_id":1,"item_id":2,"timestamp":3}', ("", None), "not_json"),
    ('{"event_type":"click","user_id":2147483648,"item_id":2,"timestamp":3}', ("click", 2147483648), "bad_fields"),
    (b'{"event_type":"\xff","user_id":1,"item_id":2,"timestamp":3}', ("", None), "not_json"),
    (None, None, "null_payload"),
]


@pytest.fixture(scope="module")
def log(spark):
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(b"1", None if p is None else (p if isinstance(p, bytes) else p.encode()), "activity", 0, i, ts)
            for i, (p, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_lenient_cases(log):
    got = {r.offset: (r.event_type, r.user_id) for r in decode_lenient(log).collect()}
    for i, (_, lenient, _) in enumerate(CASES):
        if lenient is None:
            assert i not in got
        else:
            assert got[i] == lenient, CASES[i][0]


def test_strict_cases(log):
    c = classify_strict(log)
    reasons = {r.offset: r.reason for r in c.collect()}
    for i, (_, _, reason) in enumerate(CASES):
        assert reasons[i] == reason, CASES[i][0]
    acc = {r.offset: r for r in accepted_events(c).collect()}
    assert (acc[0].event_type, acc[0].user_id, acc[0].item_id, acc[0].timestamp) == ("click", 1, 2, 3.5)
    assert acc[21].timestamp == float("inf")


# payload times made up for the test: (payload, floor of the timestamp member in seconds)
TIME_CASES = [
    ('{"timestamp":1772409601.311}', 1772409601),
    ('{"timestamp":1772409601}', 1772409601),
    ('{"timestamp":2.9999999999999999999}', 2),
    ('{"timestamp":-0.5}', -1),
    ('{"timestamp":-2}', -2),
    ('{"timestamp":1e2}', 100),
    ('{"timestamp":1.5E1}', 15),
    ('{"timestamp":"5"}', None),
    ('{"timestamp":null}', None),
    ('{"timestamp":1,"timestamp":7.5}', 7),
    ('{"ts":1}', None),
    ('[1,2,3,4]', None),
    ('{"timestamp":1} x', None),
]


def test_payload_time_cases(spark):
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(b"1", p.encode(), "activity", 0, i, ts) for i, (p, _) in enumerate(TIME_CASES)]
    log = spark.createDataFrame(rows, ENVELOPE)
    got = {r.offset: r.payload_second for r in decode_lenient(log, with_payload_time=True).collect()}
    assert [got[i] for i in range(len(TIME_CASES))] == [want for _, want in TIME_CASES]


def test_decoders_set_the_option_they_need(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # a payload made up for the test, with a repeated member
    log = spark.createDataFrame([(b"1", b'{"event_type":"a","user_id":1,"user_id":2}', "activity", 0, 0, ts)], ENVELOPE)
    row = decode_lenient(log).collect()[0]
    assert (row.event_type, row.user_id) == ("a", 2)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "true"


def test_records_of_other_types_are_left_out_before_decoding(spark):
    # Payloads made up for the test.
    event = '{"event_type":"%s","user_id":1,"item_id":2,"timestamp":3.5}'
    other = [event % "page_view", event % "Click", '["purchase",1,2,3.0]', "nope", "", None]
    kept = [event % "click", event % "c\\u006cick", '["\\u0063lick",1,2,3.0]', event % "clicked", event % "a\\nb", "click"]
    payloads = [p.encode() if isinstance(p, str) else p for p in (*other, *kept, *(c[0] for c in CASES))]
    log = spark.createDataFrame([(None, p, "t", 0, i, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)) for i, p in enumerate(payloads)], ENVELOPE)
    clicks = lambda records: {r.offset for r in accepted_events(classify_strict(records)).filter("event_type = 'click'").collect()}
    found = spelling(log, "click")
    assert {r.offset for r in found.collect() if r.offset < 12} == set(range(6, 12))
    assert clicks(found) == clicks(log) >= {6, 7, 8}
