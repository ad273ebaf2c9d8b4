"""Names that change while streams run, on records made up for the tests."""

import datetime as dt

import pytest

from tidelog.sources.logs import ENVELOPE, read_log
from tidelog.sources.versioned import read_latest_table
from tidelog.streaming.jobs import start_good_values_named, start_latest_table
from tidelog.streaming.named_keys import start_named_keys

NOW = {"availableNow": True}
T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.fixture()
def folders(tmp_path):
    return lambda *names: [str(tmp_path / n) for n in names]


def send(spark, path, *rows):
    """Appends (offset, key, value) records; whole numbers are 8-byte keys."""
    key = lambda k: k.to_bytes(8, "big", signed=True) if isinstance(k, int) else k.encode()
    records = [(key(k), None if v is None else v.encode(), "t", 0, o, T0) for o, k, v in rows]
    spark.createDataFrame(records, ENVELOPE).coalesce(1).write.mode("append").parquet(path)


def test_a_rename_affects_only_later_records(spark, folders):
    tagged, names, table, out, rejects, ck, ck2 = folders("tagged", "names", "table", "out", "rejects", "ck", "ck2")

    def run():
        start_latest_table(spark, names, table, ck2, kind="lookup", trigger=NOW).awaitTermination()
        start_good_values_named(spark, tagged, names, out, rejects, ck, lookup_table=table, trigger=NOW).awaitTermination()
        return sorted((r.offset, bytes(r.value).decode()) for r in read_log(spark, out).collect())

    send(spark, names, (1, 5, "pear"), (2, 6, "fig"))
    send(spark, tagged, (1, "a", "good-5"), (2, "b", "good-7"), (3, "c", "good-6"))
    assert run() == [(1, "pear"), (3, "fig")]
    send(spark, names, (3, 5, "quince"), (4, 6, None), (5, 7, "plum"))
    send(spark, tagged, (4, "a", "good-5"), (5, "b", "good-7"), (6, "c", "good-6"))
    assert run() == [(1, "pear"), (3, "fig"), (4, "quince"), (5, "plum")]


def test_named_keys_follow_both_logs(spark, folders):
    tagged, names, tables, ck = folders("tagged", "names", "tables", "ck")

    def run():
        q = start_named_keys(spark, tagged, names, tables, ck, trigger=NOW)
        q.awaitTermination()
        assert q.exception() is None
        return {bytes(r.key).decode(): (r.item_id, r.name) for r in read_latest_table(spark, f"{tables}/named").collect()}

    send(spark, names, (1, 5, "pear"), (2, 6, "fig"))
    send(spark, tagged, (1, "a", "good-5"), (2, "b", "good-5"), (3, "c", "good-6"), (4, "d", "good-7"), (5, "e", "bad-5"))
    assert run() == {"a": (5, "pear"), "b": (5, "pear"), "c": (6, "fig")}
    send(spark, names, (3, 5, "quince"), (4, 7, "plum"))
    assert run() == {"a": (5, "quince"), "b": (5, "quince"), "c": (6, "fig"), "d": (7, "plum")}
    send(spark, tagged, (6, "a", "good-7"), (7, "b", None), (8, "e", "good-6"))
    send(spark, names, (5, 6, None))
    assert run() == {"a": (7, "plum"), "d": (7, "plum")}
    send(spark, names, (6, 6, "fig"))
    assert run() == {"a": (7, "plum"), "c": (6, "fig"), "d": (7, "plum"), "e": (6, "fig")}
