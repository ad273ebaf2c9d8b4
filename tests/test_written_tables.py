"""Sessions, item reports, loads, appended events and streamed counts on small inputs made up for the tests."""

import datetime as dt
import zlib

from helpers import bag
from tidelog.operators.windows import sessions
from tidelog.plans import activity, logs, replays, tagged, written
from tidelog.plans.common import all_logs, table_path
from tidelog.sources.logs import ENVELOPE, read_log
from tidelog.sources.tables import load_export, topic_table

T0 = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def record(offset, seconds, key, value, topic="t", partition=0):
    return (key, value, topic, partition, offset, at(seconds))


def save(spark, root, name, rows):
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(table_path(str(root), name))


def test_a_session_ends_after_more_than_the_gap(spark):
    rows = [(1, at(0), "click"), (1, at(1800), "other"), (1, at(3600.000001), "click"), (1, at(3599), "purchase"),
            (1, at(5400.000002), "page_view"), (2, at(5), "click"), (None, at(6), "click")]
    got = sessions(spark.createDataFrame(rows, "user_id long, timestamp timestamp, event_type string"), 1800)
    assert got.columns == ["user_id", "session_start", "session_end", "events", "page_view", "click", "purchase"]
    assert bag(got.collect()) == bag([(1, at(0), at(3600.000001), 4, 0, 2, 1), (1, at(5400.000002), at(5400.000002), 1, 1, 0, 0),
                                      (2, at(5), at(5), 1, 0, 1, 0)])


def event(kind, user, item):
    return f'{{"event_type":"{kind}","user_id":{user},"item_id":{item},"timestamp":1.5}}'.encode()


def test_items_are_named_now_and_as_of_then(spark, tmp_path):
    save(spark, tmp_path, "event_log", [record(0, 10, b"1", event("click", 1, 7)), record(0, 10, b"1", event("click", 1, 7)),
                                        record(1, 20, b"1", event("page_view", 1, 7)), record(2, 30, b"2", event("x", 2, 7)),
                                        record(3, 40, b"2", event("purchase", 2, 8)), record(4, 50, b"2", b"{}")])
    seven = (7).to_bytes(8, "big")
    save(spark, tmp_path, "lookup_log", [record(0, 15, seven, b"old"), record(1, 20, seven, b"gone"), record(2, 20, seven, b"new"),
                                         record(3, 30, seven, None), record(4, 60, seven, b"last")])
    assert bag(activity.item_activity_report(spark, str(tmp_path)).collect()) == bag([(7, "last", 1, 1, 0, 2), (8, None, 0, 0, 1, 1)])
    assert bag(activity.events_named_as_of(spark, str(tmp_path)).collect()) == bag([(0, 1, 1, "page_view", 7, at(20), "new")])


def test_loading_an_export_again_adds_nothing(spark, odd_dir, tmp_path):
    report = written.topic_tables_load(spark, odd_dir)
    rows = {(r.load, r.topic, r.partition): (r.rows_read, r.records_added) for r in report.collect()}
    extents = {(r.topic, r.partition): r.records for r in logs.log_partition_extents(spark, odd_dir).collect()}
    assert {k[1:]: v[1] for k, v in rows.items() if k[0] == 1} == extents
    assert all(added == 0 for (load, *_), (_, added) in rows.items() if load == 2)
    tables = str(tmp_path / "tables")
    export = all_logs(spark, odd_dir)
    load_export(export.filter("offset % 3 = 0"), tables)
    load_export(export, tables)
    held = read_log(spark, topic_table(tables, "activity")).collect()
    assert bag(held) == bag(logs.log_dedup(spark, odd_dir).filter("topic = 'activity'").collect())


def test_a_group_has_nothing_left_after_saving(spark, odd_dir):
    before = {(r.group_id, r.topic, r.partition): r.committed_offset for r in spark.read.parquet(table_path(odd_dir, "group_offsets")).collect()}
    after = {(r.group_id, r.topic, r.partition): r.committed_offset for r in written.group_positions_saved(spark, odd_dir).collect()}
    ends = {r.partition: r.end_offset for r in logs.log_partition_extents(spark, odd_dir).filter("topic = 'tagged-values'").collect()}
    mine = lambda k: k[:2] == ("count-app", "tagged-values")
    assert {k: v for k, v in after.items() if not mine(k)} == {k: v for k, v in before.items() if not mine(k)}
    partitions = set(ends) | {k[2] for k in before if mine(k)}
    assert {k[2]: v for k, v in after.items() if mine(k)} == {
        p: max(ends.get(p, 0), before.get(("count-app", "tagged-values", p), 0)) for p in partitions}


def test_appended_events_follow_the_log(spark, sf_small):
    new = written.activity_log_append(spark, sf_small).collect()
    assert bag((r.key.decode(), r.value.decode()) for r in new) == bag(logs.events_publish(spark, sf_small).collect())
    ends = {r.partition: r.end_offset for r in logs.log_partition_extents(spark, sf_small).filter("topic = 'activity'").collect()}
    assert all(r.partition == zlib.crc32(r.key) % 12 and r.offset >= ends.get(r.partition, 0) for r in new)
    assert len({(r.partition, r.offset) for r in new}) == len(new)
    sent = {}
    for r in sorted(new, key=lambda r: r.offset):
        time = float(r.value.decode().rsplit(":", 1)[1][:-1])
        assert time >= sent.get(r.partition, time)
        sent[r.partition] = time


def test_overlapping_windows_close_one_by_one(spark, tmp_path):
    start = 100 - T0.timestamp()
    save(spark, tmp_path, "tagged_log", [record(0, start, b"a", b"good-1"), record(1, start + 6, b"b", b"good-1"), record(2, start + 2, b"a", b"good-1")])
    got = replays.hopping_grace_counts(spark, str(tmp_path)).collect()
    assert {(r.key, int(r.window_start.timestamp())): r.good_count for r in got} == {
        **{("a", s): 1 for s in (96, 98, 100, 102)}, **{("b", s): 1 for s in (102, 104, 106)}}


def test_named_output_is_a_log(spark, odd_dir):
    want = tagged.good_values_named(spark, odd_dir).select("key", "name").collect()
    got = replays.good_values_named_stream(spark, odd_dir).collect()
    text = lambda b: None if b is None else b.decode()
    assert bag((text(r.key), text(r.value)) for r in got) == bag(want)


def test_stage_counts_come_from_progress(spark, odd_dir):
    assert bag(replays.report_stage_counts_stream(spark, odd_dir).collect()) == bag(activity.report_stage_counts(spark, odd_dir).collect())
