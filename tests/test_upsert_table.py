"""Latest-value tables that rewrite only what changed, on records made up for the tests."""

import glob
import os

import pytest

from tidelog.sources.versioned import committed_versions, merge_into, read_latest_table, read_version, superseded_files

SCHEMA = "key string, value string, partition int, offset long"
CARRY = ("value", "partition", "offset")


@pytest.fixture()
def table(tmp_path):
    return str(tmp_path / "table")


def files(table):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{table}/version=*/**/*.parquet", recursive=True)}


def merge(spark, table, rows, **more):
    return merge_into(spark, table, spark.createDataFrame(rows, SCHEMA), carry=CARRY, **more)


def content(df):
    return {r.key: r.value for r in df.collect()}


def test_a_merge_leaves_other_buckets_alone(spark, table):
    merge(spark, table, [(f"k{i}", "old", 0, i) for i in range(1000)], buckets=50)
    before = files(table)
    assert len(before) == 50
    merge(spark, table, [("k7", "new", 0, 2000), ("k8", None, 0, 2001), ("k7", "older", 1, 3)])
    after = files(table)
    assert before.items() <= after.items() and len(after) - len(before) <= 2
    want = {f"k{i}": "old" for i in range(1000)} | {"k7": "new"}
    del want["k8"]
    assert content(read_latest_table(spark, table)) == want
    assert content(read_version(spark, table, 0)) == {f"k{i}": "old" for i in range(1000)}


def test_full_buckets_are_put_together(spark, table):
    for n in range(6):
        merge(spark, table, [(f"k{i}", f"v{n}", 0, 10 * n + i) for i in range(3 if n else 10)], buckets=1, most_files=3)
        assert content(read_latest_table(spark, table)) == {f"k{i}": f"v{n if i < 3 else 0}" for i in range(10)}
    old = superseded_files(spark, table)
    assert old == [f"{table}/version={n}/bucket=0" for n in range(3)]
    assert superseded_files(spark, table, keep=6) == []


def test_deletes_outlive_older_records_and_repeats(spark, table):
    merge(spark, table, [("a", "1", 0, 5), (None, "no key", 0, 6)], most_files=1)
    merge(spark, table, [("a", None, 0, 9)], most_files=1)
    merge(spark, table, [("a", "late", 1, 7), ("b", "2", 1, 8)], most_files=1)
    assert content(read_latest_table(spark, table)) == {"b": "2"}
    assert merge(spark, table, [("b", "3", 1, 10)], version=2) == 2  # written again, as by a repeated micro-batch
    assert committed_versions(spark, table) == [0, 1, 2]
    assert content(read_latest_table(spark, table)) == {"b": "3"}


def test_a_table_without_rows(spark, table):
    with pytest.raises(FileNotFoundError):
        read_latest_table(spark, table)
    merge(spark, table, [])
    assert read_latest_table(spark, table).columns == ["key", *CARRY]
    assert read_latest_table(spark, table).count() == 0
    merge(spark, table, [("a", "1", 0, 1)])
    assert content(read_latest_table(spark, table)) == {"a": "1"}


def test_rows_are_compared_only_where_merges_overlap(spark, table):
    merge(spark, table, [("a", "1", 0, 1), ("a", "2", 0, 2), ("b", None, 0, 3), ("c", "3", 0, 4), (None, "no key", 0, 5)], buckets=1)
    shuffles = lambda: read_latest_table(spark, table)._jdf.queryExecution().executedPlan().toString().count("Exchange")
    assert shuffles() == 0
    assert content(read_latest_table(spark, table)) == {"a": "2", "c": "3"}
    merge(spark, table, [("c", None, 0, 6), ("b", "late", 0, 2)])
    assert shuffles() == 1
    assert content(read_latest_table(spark, table)) == {"a": "2"}


def test_a_table_with_single_and_several_files_a_bucket(spark, table):
    merge(spark, table, [(f"k{i}", "old" if i % 2 else None, 0, i) for i in range(100)], buckets=10)
    merge(spark, table, [("k1", "new", 0, 200), ("k3", None, 0, 201)])
    got = read_latest_table(spark, table)
    assert got.columns == ["key", *CARRY]
    assert content(got) == {f"k{i}": "old" for i in range(5, 100, 2)} | {"k1": "new"}
