"""Jobs over the logs themselves: de-duplication, byte hygiene, partition
extents, keys across partitions, late timestamps, reader backlog, and
publishing rows as log records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelog.operators.audit import (
    backlog, grace_needed, hot_keys, invalid_utf8_fields, keys_in_many_partitions as _keys_in_many_partitions,
    late_records, partition_extents,
)
from tidelog.plans.common import ALL_LOGS, all_logs, log, table, union
from tidelog.sources.logs import records
from tidelog.sources.publish import dimension_publish, events_publish as _events_publish

def log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per (topic, partition, offset) over the three logs."""
    return records(all_logs(spark, root))


LOG_DEDUP_SQL = """
SELECT DISTINCT * FROM (SELECT * FROM event_log UNION ALL SELECT * FROM tagged_log UNION ALL SELECT * FROM lookup_log)
"""


def invalid_utf8_records(spark: SparkSession, root: str) -> DataFrame:
    """Key or value bytes that are not valid UTF-8, one row per record and field.

    Lookup keys are binary integers and are not checked.
    """
    parts = [invalid_utf8_fields(log(spark, root, n), check_key=(n != "lookup_log")) for n in ALL_LOGS]
    return records(union(parts))


INVALID_UTF8_RECORDS_SQL = """
WITH a AS (SELECT DISTINCT * FROM (SELECT * FROM event_log UNION ALL SELECT * FROM tagged_log
                                    UNION ALL SELECT * FROM lookup_log))
SELECT topic, partition, "offset", 'key' AS field, key AS bytes FROM a
WHERE topic <> 'item-names' AND key IS NOT NULL AND try(decode(key)) IS NULL
UNION ALL
SELECT topic, partition, "offset", 'value' AS field, value AS bytes FROM a
WHERE value IS NOT NULL AND try(decode(value)) IS NULL
"""


def keys_in_many_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Keys (as bytes) found in two or more partitions of the tagged or activity log."""
    recs = records(union([log(spark, root, n).select("topic", "partition", "offset", "key")
                           for n in ("tagged_log", "event_log")]))
    return _keys_in_many_partitions(recs).select("topic", "key", "partitions", "records")


KEYS_IN_MANY_PARTITIONS_SQL = """
WITH a AS (SELECT DISTINCT topic, partition, "offset", key FROM
           (SELECT * FROM tagged_log UNION ALL SELECT * FROM event_log) WHERE key IS NOT NULL)
SELECT topic, key, count(DISTINCT partition) AS partitions, count(*) AS records FROM a
GROUP BY topic, key HAVING count(DISTINCT partition) >= 2
"""


def late_records_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition of the activity and tagged logs: late records and largest lateness."""
    return late_records(union([log(spark, root, n).select("topic", "partition", "offset", "timestamp")
                                for n in ("event_log", "tagged_log")]))


LATE_RECORDS_BY_PARTITION_SQL = """
WITH a AS (SELECT DISTINCT topic, partition, "offset", epoch_us(timestamp) AS t FROM
           (SELECT * FROM event_log UNION ALL SELECT * FROM tagged_log)),
p AS (SELECT *, max(t) OVER (PARTITION BY topic, partition ORDER BY "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM a)
SELECT topic, partition, count(*) AS records, count(*) FILTER (WHERE t < prev) AS late_records,
       coalesce(max(prev - t) FILTER (WHERE t < prev), 0) AS max_lateness_us
FROM p GROUP BY topic, partition
"""


def log_partition_extents(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: records, offset range, next offset and time range."""
    return partition_extents(union([log(spark, root, n).select("topic", "partition", "offset", "timestamp")
                                     for n in ALL_LOGS]))


LOG_PARTITION_EXTENTS_SQL = """
SELECT topic, partition, count(DISTINCT "offset") AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, max("offset") + 1 AS end_offset,
       min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp
FROM (SELECT * FROM event_log UNION ALL SELECT * FROM tagged_log UNION ALL SELECT * FROM lookup_log)
GROUP BY topic, partition
"""


def group_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per saved reader position: the partition's end offset and the records left to read."""
    recs = records(union([log(spark, root, n).select("topic", "partition", "offset")
                           for n in ("event_log", "tagged_log")]))
    return backlog(table(spark, root, "group_offsets"), recs)


GROUP_BACKLOG_SQL = """
WITH a AS (SELECT DISTINCT topic, partition, "offset" FROM
           (SELECT * FROM event_log UNION ALL SELECT * FROM tagged_log))
SELECT g.group_id, g.topic, g.partition, g.committed_offset,
       (SELECT max("offset") + 1 FROM a WHERE a.topic = g.topic AND a.partition = g.partition) AS end_offset,
       (SELECT count(*) FROM a WHERE a.topic = g.topic AND a.partition = g.partition
                                 AND a."offset" >= g.committed_offset) AS pending
FROM group_offsets g
"""


def events_publish(spark: SparkSession, root: str) -> DataFrame:
    """Outbound typed events as activity records: decimal user-id key, compact JSON value."""
    published, _ = _events_publish(table(spark, root, "outbound_events"))
    return published


def events_publish_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Outbound events that cannot be published (a null field or a non-finite time)."""
    _, rejects = _events_publish(table(spark, root, "outbound_events"))
    return rejects


def word_list_publish(spark: SparkSession, root: str) -> DataFrame:
    """The ordered word list as lookup changelog records keyed by position."""
    return dimension_publish(table(spark, root, "word_list"), "pos", "word")


WORD_LIST_PUBLISH_SQL = """
SELECT from_hex(lpad(to_hex(pos::BIGINT), 16, '0')) AS key, encode(word) AS value FROM word_list
"""


def _timed_logs(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The activity and tagged logs, whose times are their producers'."""
    return union([log(spark, root, n).select("topic", "partition", "offset", "timestamp", *columns) for n in ("event_log", "tagged_log")])


def grace_period_needed(spark: SparkSession, root: str) -> DataFrame:
    """How long windows must wait per log partition so that 90, 95 or 99 % of records are in time."""
    return grace_needed(_timed_logs(spark, root), percents=(90, 95, 99))


def hot_keys_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Keys that carry 1 % or more of a log's records in an hour."""
    return hot_keys(records(_timed_logs(spark, root, "key")), share=0.01)
