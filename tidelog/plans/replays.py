"""Jobs whose answer is what a stream emits: run the streaming query over the
log table until it has read everything, then return what it wrote.

The run's checkpoint and output go to a new folder under the session's
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidelog.plans.common import run_dir, table_path
from tidelog.sources.logs import read_log
from tidelog.sources.versioned import read_latest_table
from tidelog.streaming import jobs
from tidelog.streaming.active_users import read_active_users, start_user_bitmaps
from tidelog.streaming.credited import start_credited_purchases
from tidelog.streaming.named_keys import start_named_keys
from tidelog.streaming.progress import read_stage_counts, run_counted


def watermark_good_counts(spark: SparkSession, root: str, width: str = "5 seconds",
                          lateness: str = "1 second") -> DataFrame:
    """5 s window counts of good tagged records as the watermarked stream emits them.

    Only windows the watermark has closed by the end of the input appear;
    records behind the watermark when they arrive are not counted.
    """
    run = run_dir(spark, "watermark_good_counts")
    out = os.path.join(run, "out")
    q = jobs.start_watermark_good_counts(spark, table_path(root, "tagged_log"), out, os.path.join(run, "ck"),
                                         width=width, lateness=lateness, trigger={"availableNow": True})
    q.awaitTermination()
    return spark.read.schema("key string, window_start timestamp, window_end timestamp, good_count bigint") \
        .parquet(out)


def activity_report_processing_time(spark: SparkSession, root: str, seconds: int = 3) -> DataFrame:
    """The activity report as a wall-clock reader produces it: one row per trigger.

    Each row counts the events that arrived since the previous trigger,
    stamped with the time it was reported; nothing carries over between rows.
    """
    run = run_dir(spark, "activity_report_processing_time")
    out = os.path.join(run, "out")
    q = jobs.start_activity_report_processing_time(spark, table_path(root, "event_log"), out,
                                                   os.path.join(run, "ck"), seconds=seconds, available_now=True)
    q.awaitTermination()
    return jobs.read_activity_report_processing_time(spark, out, seconds)


def hopping_grace_counts(spark: SparkSession, root: str, width_seconds: int = 5, slide_seconds: int = 2,
                         grace_seconds: int = 1) -> DataFrame:
    """Good tagged records per key in 5 s windows every 2 s, without those that
    come after a window's 1 s of grace."""
    run = run_dir(spark, "hopping_grace_counts")
    counts = os.path.join(run, "counts")
    jobs.start_grace_counts(spark, table_path(root, "tagged_log"), counts, os.path.join(run, "dropped"), os.path.join(run, "ck"),
                            width_seconds, grace_seconds, slide_seconds, trigger={"availableNow": True}).awaitTermination()
    return jobs.read_grace_counts(spark, counts, width_seconds)


def good_values_named_stream(spark: SparkSession, root: str) -> DataFrame:
    """Good tagged records named by a stream that rebuilds its lookup table in
    each micro-batch, as its output log holds them."""
    run = run_dir(spark, "good_values_named")
    named = os.path.join(run, "named")
    jobs.start_good_values_named(spark, table_path(root, "tagged_log"), table_path(root, "lookup_log"), named,
                                 os.path.join(run, "rejects"), os.path.join(run, "ck"), refresh_lookup=True,
                                 trigger={"availableNow": True}).awaitTermination()
    return read_log(spark, named).select("key", "value")


def report_stage_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """What the streaming activity report reads, skips and counts at each stage,
    added up from the progress of its micro-batches."""
    run = run_dir(spark, "report_stage_counts")
    counts = os.path.join(run, "counts")
    run_counted(spark, "activity_report", counts, lambda: jobs.start_activity_report(
        spark, table_path(root, "event_log"), os.path.join(run, "report"), os.path.join(run, "ck"), trigger={"availableNow": True}))
    return read_stage_counts(spark, counts)


def active_users_trailing_day(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, exactly: the users active in it and in the 24 hours that end with it."""
    run = run_dir(spark, "active_users")
    users = os.path.join(run, "users")
    start_user_bitmaps(spark, table_path(root, "event_log"), users, os.path.join(run, "ck"), trigger={"availableNow": True}).awaitTermination()
    return read_active_users(spark, users)


def tagged_keys_named(spark: SparkSession, root: str) -> DataFrame:
    """The item name each tagged key stands for, from a table kept current by both logs."""
    run = run_dir(spark, "tagged_keys_named")
    start_named_keys(spark, table_path(root, "tagged_log"), table_path(root, "lookup_log"), run, os.path.join(run, "ck"),
                     trigger={"availableNow": True}).awaitTermination()
    return read_latest_table(spark, os.path.join(run, "named")).select("key", "item_id", "name")


TAGGED_KEYS_NAMED_SQL = """
WITH k AS (SELECT DISTINCT ON (key) key, try(decode(value)) AS v FROM tagged_log WHERE key IS NOT NULL ORDER BY key, "offset" DESC, partition DESC),
g AS (SELECT key, CASE WHEN regexp_full_match(substr(v, instr(v, '-') + 1), '[+-]?[0-9]+')
                       THEN try_cast(substr(v, instr(v, '-') + 1) AS BIGINT) END AS item_id FROM k WHERE contains(v, 'good-')),
n AS (SELECT DISTINCT ON (key) key AS id, try(decode(value)) AS name FROM lookup_log WHERE octet_length(key) = 8 ORDER BY key, "offset" DESC, partition DESC)
SELECT g.key, item_id, name FROM g JOIN n ON item_id >= 0 AND lpad(hex(item_id), 16, '0') = hex(id) WHERE name IS NOT NULL
"""


def purchases_with_click(spark: SparkSession, root: str, reach_seconds: int = 86400) -> DataFrame:
    """Every purchase with the number and the latest of the same user's clicks on the
    item in the 24 hours up to it, from a table that a stream keeps right."""
    run = run_dir(spark, "purchases_with_click")
    start_credited_purchases(spark, table_path(root, "event_log"), run, os.path.join(run, "ck"), reach_seconds,
                             trigger={"availableNow": True}).awaitTermination()
    return read_latest_table(spark, os.path.join(run, "purchases")).select(
        "partition", "offset", "user_id", "item_id", "purchase_time", "clicks", "click_time")
