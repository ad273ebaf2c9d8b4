"""Streams over logs whose files don't follow their offsets; small logs are made up for the tests."""

import datetime as dt
import os

from helpers import bag
from tidelog.plans import tagged
from tidelog.plans.common import log
from tidelog.sources.logs import ENVELOPE, read_log, read_log_stream
from tidelog.sources.ordered import write_in_order
from tidelog.streaming.jobs import read_grace_counts, start_grace_counts

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
NOW = {"availableNow": True}


def records(spark, offsets, partition=0):
    return spark.createDataFrame([(b"k", b"v", "t", partition, o, T0) for o in offsets], ENVELOPE)


def test_micro_batches_follow_the_offsets(spark, tmp_path):
    path, ck = str(tmp_path / "log"), str(tmp_path / "ck")
    mixed = records(spark, [90, 10, 50, 10, 70, 30]).union(records(spark, [8, 4], partition=1))
    assert write_in_order(mixed, path, records_per_file=2) == 3
    assert write_in_order(mixed, path, records_per_file=2) == 0
    assert write_in_order(mixed.union(records(spark, [95, 93, 91])), path, records_per_file=2) == 2
    got = []

    def each(batch, batch_id):
        got.append([(r.partition, r.offset) for r in batch.collect()])

    read_log_stream(spark, path, 1).writeStream.foreachBatch(each).option("checkpointLocation", ck).trigger(**NOW).start().awaitTermination()
    assert len(got) >= 5
    for partition, offsets in {0: [10, 30, 50, 70, 90, 91, 93, 95], 1: [4, 8]}.items():
        assert [o for batch in got for p, o in sorted(batch) if p == partition] == offsets


def test_a_partition_left_out_by_a_failed_write_is_added(spark, tmp_path):
    path = str(tmp_path / "log")
    write_in_order(records(spark, [1, 2, 3]), path, records_per_file=2)
    both = records(spark, [1, 2, 3]).union(records(spark, [1, 2, 3], partition=1))
    write_in_order(both, path, records_per_file=2)
    assert bag(read_log(spark, path).collect()) == bag(both.collect())


def test_grace_on_a_stream_over_one_large_file(spark, sf_small, tmp_path):
    path, counts, dropped, ck = (str(tmp_path / n) for n in ("log", "counts", "dropped", "ck"))
    assert write_in_order(log(spark, sf_small, "tagged_log"), path, records_per_file=100) > 1
    q = start_grace_counts(spark, path, counts, dropped, ck, trigger=NOW, max_files_per_trigger=3)
    q.awaitTermination()
    assert q.lastProgress["batchId"] > 0
    assert bag(read_grace_counts(spark, counts).collect()) == bag(tagged.grace_good_counts(spark, sf_small).collect())


def test_one_file_given_by_its_uri_is_a_stream(spark, sf_small):
    path = os.path.join(sf_small, "lookup_log.parquet")
    q = read_log_stream(spark, f"file://{path}").writeStream.format("memory").queryName("by_uri").trigger(**NOW).start()
    q.awaitTermination()
    assert spark.table("by_uri").count() == read_log(spark, path).count() > 0
