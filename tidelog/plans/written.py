"""Jobs that write: topic tables, reader positions, events at the end of a log,
copies of logs, and a log without the users who asked to be forgotten.

What a run writes goes to a new folder under the session's checkpoint folder
(``spark.checkpoint.dir``) and is read back from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.aggregates import count_by_key
from tidelog.operators.erasure import erasure_requests, without_users
from tidelog.operators.tagged import classify_tagged, counted_good
from tidelog.plans.common import all_logs, log, run_dir, table
from tidelog.sources.logs import read_log, records
from tidelog.sources.mirror import copied_positions, copy_logs, read_copy
from tidelog.sources.positions import process_unread, save_positions, saved_positions
from tidelog.sources.publish import append_records, events_publish, write_log
from tidelog.sources.tables import load_export


def topic_tables_load(spark: SparkSession, root: str) -> DataFrame:
    """What loading the three logs into their topic tables adds, the first time and again."""
    tables = run_dir(spark, "topic_tables")
    first, again = (load_export(all_logs(spark, root), tables).select(F.lit(i).alias("load"), "*") for i in (1, 2))
    return first.unionAll(again)


def group_positions_saved(spark: SparkSession, root: str, group: str = "count-app", topic: str = "tagged-values") -> DataFrame:
    """All reader positions after one group has counted the good records it had not read yet."""
    run = run_dir(spark, "group_positions")
    positions, counts = os.path.join(run, "positions"), os.path.join(run, "counts")
    save_positions(table(spark, root, "group_offsets"), positions)

    def count_good(unread: DataFrame) -> None:
        good = records(classify_tagged(unread).filter(counted_good()).select("key_text", "partition", "offset"))
        count_by_key(good, "key_text").write.parquet(counts)

    process_unread(log(spark, root, "tagged_log"), positions, group, topic, count_good)
    return saved_positions(spark, positions).select("group_id", "topic", "partition", "committed_offset")


def activity_log_append(spark: SparkSession, root: str, topic: str = "activity", partitions: int = 12) -> DataFrame:
    """The waiting events as records at the end of the activity log, in the order of their own times."""
    new = os.path.join(run_dir(spark, "activity_log"), topic)
    published, _ = events_publish(table(spark, root, "outbound_events").orderBy("timestamp"))
    append_records(published, new, topic, partitions, after=log(spark, root, "event_log"))
    return read_log(spark, new)


def logs_mirrored(spark: SparkSession, root: str) -> DataFrame:
    """The three logs as a second site holds them: complete, in order, with offsets from 0 without gaps."""
    site = run_dir(spark, "mirror")
    copy_logs(all_logs(spark, root), site)
    return read_copy(spark, site).select("topic", "partition", "offset", "source_offset", "key", "value", "timestamp")


LOGS_MIRRORED_SQL = """
SELECT topic, partition, row_number() OVER (PARTITION BY topic, partition ORDER BY "offset") - 1 AS "offset",
       "offset" AS source_offset, key, value, timestamp
FROM (SELECT DISTINCT topic, partition, "offset", key, value, timestamp FROM
      (SELECT * FROM event_log UNION ALL BY NAME SELECT * FROM tagged_log UNION ALL BY NAME SELECT * FROM lookup_log))
"""


def group_positions_mirrored(spark: SparkSession, root: str) -> DataFrame:
    """Every reader group's position, and where the group reads on in the copied logs."""
    run = run_dir(spark, "mirror")
    site, saved = os.path.join(run, "logs"), os.path.join(run, "positions")
    copy_logs(log(spark, root, "event_log").unionByName(log(spark, root, "tagged_log")), site)
    positions = table(spark, root, "group_offsets")
    save_positions(copied_positions(positions, site), saved)
    there = saved_positions(spark, saved).withColumnRenamed("committed_offset", "mirrored_offset")
    group = ["group_id", "topic", "partition"]
    return positions.select(*group, "committed_offset").join(there.select(*group, "mirrored_offset"), group)


GROUP_POSITIONS_MIRRORED_SQL = """
SELECT g.group_id, g.topic, g.partition, g.committed_offset,
       count(DISTINCT l."offset") FILTER (l."offset" < g.committed_offset) AS mirrored_offset
FROM group_offsets g LEFT JOIN (SELECT topic, partition, "offset" FROM event_log UNION ALL
                                SELECT topic, partition, "offset" FROM tagged_log) l USING (topic, partition)
GROUP BY ALL
"""


def activity_log_erasure(spark: SparkSession, root: str) -> DataFrame:
    """The activity log, written without any record about users who asked to be forgotten."""
    path = os.path.join(run_dir(spark, "activity_log"), "activity")
    activity = log(spark, root, "event_log")
    write_log(without_users(activity, erasure_requests(activity)), path)
    return read_log(spark, path).select("partition", "offset", "key", "value", "timestamp")
