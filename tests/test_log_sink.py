"""Logs and reader positions that are written can be read back and go on."""

from collections import defaultdict

from helpers import bag
from tidelog.operators.audit import backlog, invalid_utf8_fields
from tidelog.operators.events import decode_lenient
from tidelog.plans.logs import events_publish
from tidelog.sources import (
    advance_positions, group_positions, read_log, resume_records, save_positions, saved_positions, write_log,
)
from tidelog.sources.positions import GROUP_OFFSETS

POSITION = "group_id string, topic string, partition int, committed_offset long"


def test_offsets_go_on_without_gaps(spark, tmp_path):
    path = str(tmp_path / "clicks")
    first = [(b"hot", str(i).encode()) for i in range(300)] + [(None, b"x")] * 9 + [(b"k", None)]
    second = [(b"hot", str(i).encode()) for i in range(300, 350)] + [(b"new", b"")]
    for rows in (first, second, []):
        write_log(spark.createDataFrame(rows, "key binary, value binary").coalesce(3), path)
    got = read_log(spark, path).collect()
    assert bag((r.key, r.value) for r in got) == bag(first + second)
    assert {r.topic for r in got} == {"clicks"}
    offsets = defaultdict(list)
    for r in got:
        offsets[r.partition].append(r.offset)
    assert all(sorted(o) == list(range(len(o))) for o in offsets.values())
    hot = sorted((r for r in got if r.key == b"hot"), key=lambda r: r.offset)
    assert len({r.partition for r in hot}) == 1
    assert [int(r.value) for r in hot] == list(range(350))


def test_published_events_come_back(spark, odd_dir, tmp_path):
    path = str(tmp_path / "activity")
    published = events_publish(spark, odd_dir)
    write_log(published, path)
    assert decode_lenient(read_log(spark, path)).distinct().count() == published.count() > 0


def test_saved_positions_resume_where_reading_ended(spark, tmp_path):
    log_path, path = str(tmp_path / "values"), str(tmp_path / "positions")
    rows = [(str(i).encode(), b"v") for i in range(40)]
    write_log(spark.createDataFrame(rows, "key binary, value binary"), log_path)
    read = read_log(spark, log_path)
    new = advance_positions(spark.createDataFrame([], GROUP_OFFSETS), read, "g", "values")
    save_positions(new, path)
    save_positions(new, path)
    save_positions(new.selectExpr("group_id", "topic", "partition", "0L committed_offset", "committed_at", "metadata"), path)
    write_log(spark.createDataFrame([(b"1", b"later")], "key binary, value binary"), log_path)
    left = resume_records(read_log(spark, log_path), group_positions(saved_positions(spark, path), "g", "values"))
    assert [bytes(r.value) for r in left.collect()] == [b"later"]


def test_backlog_of_several_groups(spark):
    positions = spark.createDataFrame(
        [("a", "t", 0, 0), ("b", "t", 0, 5), ("c", "t", 0, 99), ("b", "t", 0, 5), ("a", "t", 1, 3), ("a", "u", 0, 1)], POSITION)
    records = spark.createDataFrame([("t", 0, i) for i in (0, 1, 4, 6, 7)] + [("t", 1, 2)], "topic string, partition int, offset long")
    assert bag(backlog(positions, records).collect()) == bag(
        [("a", "t", 0, 0, 8, 5), ("b", "t", 0, 5, 8, 2), ("b", "t", 0, 5, 8, 2), ("c", "t", 0, 99, 8, 0),
         ("a", "t", 1, 3, 3, 0), ("a", "u", 0, 1, None, 0)])


def test_both_fields_of_a_record_can_be_invalid(spark):
    rows = [(b"\xff", b"\xfe", "t", 0, 0), (b"a", b"\xfe", "t", 0, 1), (None, None, "t", 0, 2), (b"a", b"b", "t", 0, 3)]
    log = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    assert bag(invalid_utf8_fields(log).select("offset", "field", "bytes").collect()) == bag(
        [(0, "key", b"\xff"), (0, "value", b"\xfe"), (1, "value", b"\xfe")])
