"""A task's share of a log stays the same, however large the log is."""

import pytest
from pyspark.sql import functions as F

from tidelog.operators import spread
from tidelog.operators.audit import grace_needed, late_records, lateness
from tidelog.operators.erasure import without_users
from tidelog.sources.logs import messages

ROWS = 400_000


@pytest.fixture
def log(spark, monkeypatch):
    """Records made up for the test, in two partitions; a task gets 4 MB of them."""
    monkeypatch.setattr(spread, "TASK_BYTES", 4 << 20)
    n = F.col("id")
    text = n.cast("string")
    return spark.range(ROWS).select(F.encode(text, "utf-8").alias("key"), F.encode(F.rpad(text, 100, "x"), "utf-8").alias("value"),
                                    F.concat(F.lit("t"), n % 2).alias("topic"), (n % 2).cast("int").alias("partition"), (n * 10).alias("offset"),
                                    F.timestamp_seconds(n).alias("timestamp"))


def largest_share(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_grace_periods_are_found_in_small_shares(log):
    assert largest_share(lateness(log)) < ROWS / 8
    assert {r.grace_us for r in grace_needed(log, [90]).collect()} == {0}


def test_late_records_are_counted_over_small_ranges(log):
    back = log.withColumn("timestamp", F.when(F.col("offset") == 3_999_990, F.timestamp_seconds(F.lit(0))).otherwise(F.col("timestamp")))
    assert largest_share(lateness(back)) < ROWS / 8
    assert {tuple(r) for r in late_records(back).collect()} == {("t0", 0, ROWS // 2, 0, 0), ("t1", 1, ROWS // 2, 1, (ROWS - 3) * 10**6)}


def test_messages_are_found_in_small_shares(log):
    assert largest_share(messages(log)) < ROWS / 8


def test_users_are_erased_in_small_shares(log):
    left = without_users(log, log.filter("key = cast('7' as binary)").select(F.col("key").alias("user")))
    assert largest_share(left) < ROWS / 8
    assert left.count() == ROWS - 1
