"""Jobs over the tagged log: values such as ``good-42`` keyed by ``key<n>``.

Good records contain 'good-' and carry the integer after their first dash.
Every job counts each (partition, offset) once; copies left by overlapping
exports are removed after decoding, so the shuffle carries only the columns
a job keeps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.binary import long_to_be8, utf8_bytes
from tidelog.operators.aggregates import count_by_key, running_count
from tidelog.operators.lookup import dimension_table, lookup_as_of, lookup_join
from tidelog.operators.tables import coalesce_changes, order_key, table_changes, table_latest
from tidelog.operators.tagged import (
    DEFAULT_LIMIT, classify_tagged, counted_good, filter_below, good_changelog, parsed_good,
)
from tidelog.operators.tap import stage_counts
from tidelog.operators.windows import (
    grace_verdicts, hopping_count, tumbling_count, window_label,
)
from tidelog.plans.common import log, run_dir, table
from tidelog.sources.logs import records
from tidelog.sources.positions import group_positions, resume_records
from tidelog.sources.versioned import merge_into, read_latest_table

TAGGED = "tagged_log"
LOOKUP = "lookup_log"


def _classified(spark: SparkSession, root: str) -> DataFrame:
    return classify_tagged(log(spark, root, TAGGED))


def small_good_values(spark: SparkSession, root: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Good tagged values below ``limit``: key text, the number, partition, offset.

    Rejected records (undecodable, or good without a number) give no row;
    ``unparsable_good_values`` lists them. No shuffle but the one removing
    export copies, which sees only the few rows that pass.
    """
    c = _classified(spark, root).filter(parsed_good())
    rows = filter_below(c, limit).select(F.col("key_text").alias("key"), F.col("number").alias("value"),
                                         "partition", "offset")
    return records(rows)


SMALL_GOOD_VALUES_SQL = """
WITH t AS (SELECT DISTINCT partition, "offset", key, value FROM tagged_log),
d AS (SELECT partition, "offset", try(decode(key)) AS k, try(decode(value)) AS v FROM t),
g AS (SELECT *, substr(v, strpos(v, '-') + 1) AS rest FROM d WHERE contains(v, 'good-')),
n AS (SELECT k, CASE WHEN regexp_full_match(rest, '[+-]?[0-9]+') THEN try_cast(rest AS BIGINT) END AS num,
             partition, "offset" FROM g)
SELECT k AS key, num AS value, partition, "offset" FROM n WHERE num IS NOT NULL AND num < 100
"""


def unparsable_good_values(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of small_good_values: stored key and value bytes and the reason."""
    c = _classified(spark, root).filter(F.col("reject").isNotNull())
    return records(c.select("partition", "offset", "key", "value", F.col("reject").alias("reason")))


UNPARSABLE_GOOD_VALUES_SQL = """
WITH t AS (SELECT DISTINCT partition, "offset", key, value FROM tagged_log),
d AS (SELECT *, try(decode(value)) AS v FROM t),
r AS (SELECT partition, "offset", key, value,
        CASE WHEN value IS NOT NULL AND v IS NULL THEN 'invalid_utf8'
             WHEN contains(v, 'good-') AND NOT coalesce(
                 regexp_full_match(substr(v, strpos(v, '-') + 1), '[+-]?[0-9]+')
                 AND try_cast(substr(v, strpos(v, '-') + 1) AS BIGINT) IS NOT NULL, false)
             THEN 'bad_number' END AS reason FROM d)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def stage_counts_small_good(spark: SparkSession, root: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Records entering and leaving each stage of small_good_values."""
    c = _classified(spark, root)
    flags = records(c.select(
        "partition", "offset",
        (F.col("reject") == "invalid_utf8").alias("undecodable"),
        F.col("good"),
        parsed_good().alias("parsed"),
        F.col("reject").isNotNull().alias("rejected"),
        (parsed_good() & (F.col("number") < limit)).alias("below_limit")))
    return stage_counts(flags, [
        ("read", F.lit(True)), ("undecodable", F.col("undecodable")), ("contains_good", F.col("good")),
        ("parsed", F.col("parsed")), ("rejected", F.col("rejected")), ("below_limit", F.col("below_limit"))])


def _good_numbers(spark: SparkSession, root: str, with_time: bool = False) -> DataFrame:
    cols = [F.col("key_text").alias("key"), F.col("number").alias("item_id"), "partition", "offset"]
    if with_time:
        cols.append("timestamp")
    return records(_classified(spark, root).filter(parsed_good()).select(*cols))


def good_values_named(spark: SparkSession, root: str, broadcast: bool | None = None) -> DataFrame:
    """Good records whose number is a live lookup id, with that id's name.

    The lookup table is the state after the whole lookup changelog; misses
    give no row (see ``enrich_misses``).
    """
    good = _good_numbers(spark, root)
    dim = dimension_table(log(spark, root, LOOKUP))
    j = lookup_join(good, dim, good["item_id"] == dim["id"], "inner", broadcast)
    return j.select("key", "item_id", "name", "partition", "offset")


GOOD_NUMBERS_SQL = """
WITH t AS (SELECT DISTINCT partition, "offset", key, value FROM tagged_log),
d AS (SELECT partition, "offset", try(decode(key)) AS k, try(decode(value)) AS v FROM t),
g AS (SELECT *, substr(v, strpos(v, '-') + 1) AS rest FROM d WHERE contains(v, 'good-'))
SELECT k AS key, try_cast(rest AS BIGINT) AS item_id, partition, "offset" FROM g
WHERE regexp_full_match(rest, '[+-]?[0-9]+') AND try_cast(rest AS BIGINT) IS NOT NULL
"""

LOOKUP_SNAPSHOT_SQL = """
WITH l AS (SELECT DISTINCT partition, "offset", key, value FROM lookup_log WHERE octet_length(key) = 8),
u AS (SELECT ('0x' || hex(key))::UBIGINT AS u, partition, "offset", value FROM l),
i AS (SELECT CAST(CASE WHEN u >= 9223372036854775808::UBIGINT THEN u::HUGEINT - 18446744073709551616::HUGEINT
                       ELSE u::HUGEINT END AS BIGINT) AS id, partition, "offset", value FROM u),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, partition DESC) AS rn FROM i)
SELECT id, try(decode(value)) AS name FROM r WHERE rn = 1 AND try(decode(value)) IS NOT NULL
"""

GOOD_VALUES_NAMED_SQL = f"""
WITH good AS ({GOOD_NUMBERS_SQL}), dim AS ({LOOKUP_SNAPSHOT_SQL})
SELECT key, item_id, name, partition, "offset" FROM good JOIN dim ON item_id = id
"""


def enrich_misses(spark: SparkSession, root: str) -> DataFrame:
    """Good parsed records whose number is not a live lookup id."""
    good = _good_numbers(spark, root)
    dim = dimension_table(log(spark, root, LOOKUP))
    return good.join(dim, good["item_id"] == dim["id"], "left_anti").select("key", "item_id", "partition", "offset")


ENRICH_MISSES_SQL = f"""
WITH good AS ({GOOD_NUMBERS_SQL}), dim AS ({LOOKUP_SNAPSHOT_SQL})
SELECT key, item_id, partition, "offset" FROM good WHERE item_id NOT IN (SELECT id FROM dim)
"""


def good_values_named_current(spark: SparkSession, root: str) -> DataFrame:
    """Good records named by the lookup entry current at each record's time.

    The live lookup table changes while records flow; a record sees the name
    its id had when the record was appended (its timestamp), not the final
    one. Records whose id was unknown or deleted at that time give no row.
    """
    good = _good_numbers(spark, root, with_time=True)
    j = lookup_as_of(good, log(spark, root, LOOKUP), "item_id", "timestamp")
    return j.select("key", "item_id", "name", "partition", "offset", F.col("r.timestamp").alias("timestamp"),
                    F.col("valid_from").alias("name_since"))


def good_table_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Change stream of the filtered, mapped tagged table (deletes as null values)."""
    cl = good_changelog(_classified(spark, root))
    return records(cl.select("key", "value", "partition", "offset"))


GOOD_TABLE_CHANGELOG_SQL = """
WITH t AS (SELECT DISTINCT partition, "offset", key, value FROM tagged_log),
d AS (SELECT partition, "offset", try(decode(key)) AS k, try(decode(value)) AS v FROM t)
SELECT k AS key, CASE WHEN contains(v, 'good-') THEN substr(v, strpos(v, '-') + 1) END AS value,
       partition, "offset"
FROM d WHERE k IS NOT NULL
"""


def good_table_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of the filtered, mapped tagged table: one per live key.

    The latest record per key decides, so a key whose latest value fails
    the filter is absent even if an older value passed. Copies of a record
    agree, so no separate de-duplication is needed before taking the latest.
    """
    cl = good_changelog(_classified(spark, root))
    return table_latest(cl, key="key", carry=("value",)).select("key", "value")


GOOD_TABLE_SNAPSHOT_SQL = f"""
WITH c AS ({GOOD_TABLE_CHANGELOG_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) AS rn FROM c)
SELECT key, value FROM r WHERE rn = 1 AND value IS NOT NULL
"""


def good_changelog_coalesced(spark: SparkSession, root: str, interval: str = "2500 milliseconds") -> DataFrame:
    """The good table's changes as a cached table emits them.

    One row per key and commit interval (of record time) holding the key's
    last change in it, deletes included: ``emitted_at`` is the interval's
    end.
    """
    cl = good_changelog(_classified(spark, root))
    return coalesce_changes(cl, interval=interval).select("key", "value", "emitted_at", "partition", "offset")


def _counted_copies(spark: SparkSession, root: str) -> DataFrame:
    """Counted good records, export copies not yet removed."""
    c = _classified(spark, root).filter(counted_good())
    return c.select(F.col("key_text").alias("key"), "partition", "offset", "timestamp")


def _counted(spark: SparkSession, root: str) -> DataFrame:
    return records(_counted_copies(spark, root))


def good_counts_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Good, parsed records per key over all time (null or non-UTF-8 keys ignored)."""
    return count_by_key(_counted(spark, root), "key", out="good_count")


COUNTED_SQL = """
WITH t AS (SELECT DISTINCT partition, "offset", key, value, timestamp FROM tagged_log),
d AS (SELECT partition, "offset", timestamp, try(decode(key)) AS k, try(decode(value)) AS v FROM t),
g AS (SELECT *, substr(v, strpos(v, '-') + 1) AS rest FROM d WHERE contains(v, 'good-') AND k IS NOT NULL)
SELECT k AS key, partition, "offset", timestamp FROM g
WHERE regexp_full_match(rest, '[+-]?[0-9]+') AND try_cast(rest AS BIGINT) IS NOT NULL
"""

GOOD_COUNTS_BY_KEY_SQL = f"""
WITH c AS ({COUNTED_SQL})
SELECT key, count(*) AS good_count FROM c GROUP BY key
"""


def good_count_updates(spark: SparkSession, root: str) -> DataFrame:
    """Running good count per key at each counted record (offset, then partition order)."""
    return running_count(_counted_copies(spark, root), "key", order=("offset", "partition"), dedup=True).select(
        "key", "partition", "offset", "running_count")


GOOD_COUNT_UPDATES_SQL = f"""
WITH c AS ({COUNTED_SQL})
SELECT key, partition, "offset",
       count(*) OVER (PARTITION BY key ORDER BY "offset", partition ROWS UNBOUNDED PRECEDING) AS running_count
FROM c
"""


def good_counts_log_records(spark: SparkSession, root: str) -> DataFrame:
    """Final per-key good counts as output-log records: UTF-8 key, 8-byte count."""
    counts = good_counts_by_key(spark, root)
    return counts.select(utf8_bytes(F.col("key")).alias("key"), long_to_be8(F.col("good_count")).alias("value"))


def tumbling_good_counts(spark: SparkSession, root: str, width: str = "5 seconds") -> DataFrame:
    """Counted good records per key in epoch-aligned 5 s windows."""
    return tumbling_count(_counted(spark, root), "key", width, out="good_count")


TUMBLING_GOOD_COUNTS_SQL = f"""
WITH c AS ({COUNTED_SQL}),
w AS (SELECT key, epoch_us(timestamp) // 5000000 AS k FROM c)
SELECT key, make_timestamp(k * 5000000) AS window_start, make_timestamp((k + 1) * 5000000) AS window_end,
       count(*) AS good_count
FROM w GROUP BY key, k
"""


def hopping_good_counts(spark: SparkSession, root: str, width: str = "5 seconds", slide: str = "2 seconds") -> DataFrame:
    """Counted good records per key in 5 s windows starting every 2 s."""
    return hopping_count(_counted(spark, root), "key", width, slide, out="good_count")


HOPPING_GOOD_COUNTS_SQL = f"""
WITH c AS ({COUNTED_SQL}),
w AS (SELECT key, (epoch_us(timestamp) // 2000000 - i) * 2000000 AS s, epoch_us(timestamp) AS t
      FROM c, range(3) r(i))
SELECT key, make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, count(*) AS good_count
FROM w WHERE t < s + 5000000 AND s >= 0 GROUP BY key, s
"""


def _grace(spark: SparkSession, root: str) -> DataFrame:
    return grace_verdicts(_counted_copies(spark, root), width_seconds=5, grace_seconds=1, dedup=True)


def grace_good_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per key and 5 s window, the counted records the 1 s grace rule keeps."""
    kept = _grace(spark, root).filter(~F.col("dropped"))
    return kept.groupBy("key", "window_start", "window_end").agg(F.count(F.lit(1)).alias("good_count"))


GRACE_SQL = f"""
WITH c AS ({COUNTED_SQL}),
s AS (SELECT *, epoch_us(timestamp) // 5000000 AS k,
             max(epoch_us(timestamp)) OVER (PARTITION BY partition ORDER BY "offset"
                                            ROWS UNBOUNDED PRECEDING) AS st FROM c)
SELECT *, (k + 1) * 5000000 + 1000000 <= st AS dropped FROM s
"""

GRACE_GOOD_COUNTS_SQL = f"""
WITH g AS ({GRACE_SQL})
SELECT key, make_timestamp(k * 5000000) AS window_start, make_timestamp((k + 1) * 5000000) AS window_end,
       count(*) AS good_count
FROM g WHERE NOT dropped GROUP BY key, k
"""


def grace_dropped_records(spark: SparkSession, root: str) -> DataFrame:
    """Counted records the grace rule drops, with the stream time that dropped them."""
    d = _grace(spark, root).filter(F.col("dropped"))
    return d.select("key", "partition", "offset", "timestamp", "window_start", "stream_time")


GRACE_DROPPED_RECORDS_SQL = f"""
WITH g AS ({GRACE_SQL})
SELECT key, partition, "offset", timestamp, make_timestamp(k * 5000000) AS window_start,
       make_timestamp(st) AS stream_time
FROM g WHERE dropped
"""


def window_count_labels(spark: SparkSession, root: str) -> DataFrame:
    """Grace-limited window counts labelled '<key>:<HH:mm:ss of the window end>' (UTC)."""
    g = grace_good_counts(spark, root)
    return g.select(window_label(F.col("key"), F.col("window_end")).alias("label"),
                    "key", "window_start", "good_count")


def window_count_label_records(spark: SparkSession, root: str) -> DataFrame:
    """The labelled window counts as output-log records: UTF-8 label key, 8-byte big-endian count.

    Labels repeat across days and may collide between keys, so a reader
    keeping the last record per label sees only one of them; the records
    are for display, the labelled counts table is the source of truth.
    """
    labels = window_count_labels(spark, root)
    return labels.select(utf8_bytes(F.col("label")).alias("key"), long_to_be8(F.col("good_count")).alias("value"))


WINDOW_COUNT_LABELS_SQL = f"""
WITH g AS ({GRACE_GOOD_COUNTS_SQL})
SELECT key || ':' || strftime(window_end, '%H:%M:%S') AS label, key, window_start, good_count FROM g
"""


def latest_value_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Latest value per key of the tagged log as stored bytes; deletes remove keys."""
    return table_latest(log(spark, root, TAGGED), key="key").select(
        "key", "value", "partition", "offset", "timestamp")


LATEST_VALUE_PER_KEY_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) AS rn
           FROM tagged_log WHERE key IS NOT NULL)
SELECT key, value, partition, "offset", timestamp FROM r WHERE rn = 1 AND value IS NOT NULL
"""


def deleted_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose latest record is a delete, when it happened, and whether they ever had a value."""
    t = log(spark, root, TAGGED).filter(F.col("key").isNotNull()).withColumn("_order", order_key())
    # every carried column is fixed-width, so this stays a hash aggregate
    agg = t.groupBy("key").agg(
        F.max_by(F.col("value").isNull(), "_order").alias("deleted"),
        F.max_by("partition", "_order").alias("partition"),
        F.max_by("offset", "_order").alias("offset"),
        F.max_by("timestamp", "_order").alias("deleted_at"),
        F.max(F.col("value").isNotNull()).alias("had_value"))
    return agg.filter(F.col("deleted")).select("key", "partition", "offset", "deleted_at", "had_value")


DELETED_KEYS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) AS rn,
                  bool_or(value IS NOT NULL) OVER (PARTITION BY key) AS had_value
           FROM tagged_log WHERE key IS NOT NULL)
SELECT key, partition, "offset", timestamp AS deleted_at, had_value FROM r WHERE rn = 1 AND value IS NULL
"""


def records_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Tagged records per key (stored bytes), ignoring null keys and deletes."""
    t = log(spark, root, TAGGED).filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    return count_by_key(records(t.select("key", "partition", "offset")), "key", out="records")


RECORDS_PER_KEY_SQL = """
SELECT key, count(DISTINCT (partition, "offset")) AS records FROM tagged_log
WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
"""


def tagged_log_decode(spark: SparkSession, root: str) -> DataFrame:
    """The tagged log as text with its coordinates; undecodable values kept as bytes."""
    c = _classified(spark, root)
    return records(c.select(
        "topic", "partition", "offset", "timestamp",
        F.when(F.length("key") > 0, F.col("key_text")).alias("key"),
        F.col("text").alias("value"),
        F.when(F.col("value").isNotNull() & F.col("text").isNull(), F.col("value")).alias("raw_value")))


TAGGED_LOG_DECODE_SQL = """
SELECT DISTINCT topic, partition, "offset", timestamp,
       CASE WHEN octet_length(key) > 0 THEN try(decode(key)) END AS key,
       try(decode(value)) AS value,
       CASE WHEN value IS NOT NULL AND try(decode(value)) IS NULL THEN value END AS raw_value
FROM tagged_log
"""


def group_resume_records(spark: SparkSession, root: str, group: str = "count-app",
                         topic: str = "tagged-values") -> DataFrame:
    """Tagged records a reader group reads after a restart (from its saved positions)."""
    pos = group_positions(table(spark, root, "group_offsets"), group, topic)
    unread = resume_records(log(spark, root, TAGGED), pos)
    return records(unread.select("partition", "offset", "key", "value", "timestamp"))


GROUP_RESUME_RECORDS_SQL = """
WITH t AS (SELECT DISTINCT partition, "offset", key, value, timestamp FROM tagged_log),
p AS (SELECT DISTINCT partition, committed_offset FROM group_offsets
      WHERE group_id = 'count-app' AND topic = 'tagged-values')
SELECT t.* FROM t LEFT JOIN p USING (partition)
WHERE p.committed_offset IS NULL OR t."offset" >= p.committed_offset
"""


def table_latest_merge(spark: SparkSession, root: str, table_dir: str | None = None, group: str = "table-app",
                       topic: str = "tagged-values") -> DataFrame:
    """A saved latest-value table after the later changes were merged into it.

    Writes the latest-value table of the records before the group's committed
    positions to ``table_dir`` (by default a new folder), merges every other
    record into it as upserts and deletes, and returns the merged table. It
    equals the latest-value table over the whole log wherever the cut falls,
    and running it again over the same log changes nothing.
    """
    table_dir = table_dir or os.path.join(run_dir(spark, "table_latest_merge"), "table")
    t = log(spark, root, TAGGED).filter(F.col("key").isNotNull())
    pos = group_positions(table(spark, root, "group_offsets"), group, topic)
    j = t.join(pos, "partition", "left")
    before = F.coalesce(F.col("offset") < F.col("committed_offset"), F.lit(False))
    cols = ["key", "value", "partition", "offset", "timestamp"]
    merge_into(spark, table_dir, j.filter(before).select(*cols))
    merge_into(spark, table_dir, j.filter(~before).select(*cols))
    return read_latest_table(spark, table_dir).select(*cols)


def tagged_table_changes(spark: SparkSession, root: str, group: str = "count-app", topic: str = "tagged-values") -> DataFrame:
    """What a copy of the tagged table must insert, update and delete since the
    group's committed positions, where it last caught up."""
    pos = group_positions(table(spark, root, "group_offsets"), group, topic)
    t = log(spark, root, TAGGED).join(pos, "partition", "left")
    return table_changes(t, F.col("offset") < F.col("committed_offset"))


TAGGED_TABLE_CHANGES_SQL = """
WITH t AS (SELECT t.*, coalesce(t."offset" < p.committed_offset, false) AS before FROM tagged_log t
           LEFT JOIN (SELECT DISTINCT partition, committed_offset FROM group_offsets
                      WHERE group_id = 'count-app' AND topic = 'tagged-values') p USING (partition) WHERE key IS NOT NULL),
o AS (SELECT DISTINCT ON (key) key, value FROM t WHERE before ORDER BY key, "offset" DESC, partition DESC),
n AS (SELECT DISTINCT ON (key) key, value FROM t ORDER BY key, "offset" DESC, partition DESC)
SELECT key, CASE WHEN o.value IS NULL THEN 'insert' WHEN n.value IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.value AS old_value, n.value AS new_value
FROM n LEFT JOIN o USING (key) WHERE o.value IS DISTINCT FROM n.value
"""
