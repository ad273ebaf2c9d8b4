"""Jobs over the lookup changelog: 8-byte big-endian ids to UTF-8 names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.lookup import decode_lookup_log, dimension_table, name_history
from tidelog.plans.common import log
from tidelog.plans.tagged import LOOKUP_SNAPSHOT_SQL
from tidelog.sources.logs import records

LOOKUP = "lookup_log"


def lookup_log_decode(spark: SparkSession, root: str) -> DataFrame:
    """The lookup changelog as typed rows; undecodable keys and names kept as bytes."""
    return records(decode_lookup_log(log(spark, root, LOOKUP)))


LOOKUP_LOG_DECODE_SQL = """
WITH l AS (SELECT DISTINCT * FROM lookup_log),
u AS (SELECT *, CASE WHEN octet_length(key) = 8 THEN ('0x' || hex(key))::UBIGINT END AS u FROM l)
SELECT topic, partition, "offset", timestamp,
       CAST(CASE WHEN u >= 9223372036854775808::UBIGINT THEN u::HUGEINT - 18446744073709551616::HUGEINT
                 ELSE u::HUGEINT END AS BIGINT) AS id,
       CASE WHEN key IS NOT NULL AND octet_length(key) <> 8 THEN key END AS raw_key,
       try(decode(value)) AS name,
       CASE WHEN value IS NOT NULL AND try(decode(value)) IS NULL THEN value END AS raw_value
FROM u
"""


def lookup_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The id-to-name table after the whole changelog."""
    return dimension_table(log(spark, root, LOOKUP))


def shared_lookup_names(spark: SparkSession, root: str) -> DataFrame:
    """Names held by two or more live ids."""
    dim = dimension_table(log(spark, root, LOOKUP))
    return (dim.groupBy("name").agg(F.count(F.lit(1)).alias("ids"), F.min("id").alias("min_id"),
                                     F.max("id").alias("max_id"))
            .filter(F.col("ids") >= 2))


SHARED_LOOKUP_NAMES_SQL = f"""
WITH d AS ({LOOKUP_SNAPSHOT_SQL})
SELECT name, count(*) AS ids, min(id) AS min_id, max(id) AS max_id FROM d GROUP BY name HAVING count(*) >= 2
"""


def lookup_changes_by_id(spark: SparkSession, root: str) -> DataFrame:
    """How often each lookup id changed: records, deletes, distinct names, first
    and last change time, and whether it is live after the whole changelog.

    Ids whose names churn make enriched output unstable over time. Records
    without an 8-byte id are left out; each (partition, offset) counts once.
    """
    decoded = records(decode_lookup_log(log(spark, root, LOOKUP)).filter(F.col("id").isNotNull())
                      .select("id", "partition", "offset", "timestamp", "name",
                              F.col("raw_value").isNotNull().alias("_raw")))
    per_id = decoded.groupBy("id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("name").isNull() & ~F.col("_raw")).alias("deletes"),
        F.count_distinct("name").alias("names"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"))
    live = dimension_table(log(spark, root, LOOKUP)).select("id", F.lit(True).alias("live"))
    return (per_id.join(live, "id", "left")
            .select("id", "records", "deletes", "names", "first_at", "last_at",
                    F.coalesce(F.col("live"), F.lit(False)).alias("live")))


LOOKUP_CHANGES_BY_ID_SQL = f"""
WITH l AS (SELECT DISTINCT partition, "offset", key, value, timestamp FROM lookup_log WHERE octet_length(key) = 8),
u AS (SELECT ('0x' || hex(key))::UBIGINT AS u, value, timestamp FROM l),
i AS (SELECT CAST(CASE WHEN u >= 9223372036854775808::UBIGINT THEN u::HUGEINT - 18446744073709551616::HUGEINT
                       ELSE u::HUGEINT END AS BIGINT) AS id, value, try(decode(value)) AS name, timestamp FROM u),
d AS ({LOOKUP_SNAPSHOT_SQL})
SELECT i.id, count(*) AS records, count(*) FILTER (WHERE i.value IS NULL) AS deletes,
       count(DISTINCT i.name) AS names, min(i.timestamp) AS first_at, max(i.timestamp) AS last_at,
       bool_or(d.id IS NOT NULL) AS live
FROM i LEFT JOIN d ON i.id = d.id GROUP BY i.id
"""


def item_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Which name each item had from when until when."""
    return name_history(log(spark, root, LOOKUP))


ITEM_NAME_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT partition, "offset", timestamp AS t, key, try(decode(value)) AS name FROM lookup_log WHERE octet_length(key) = 8),
c AS (SELECT key, t, first(name ORDER BY "offset" DESC, partition DESC) AS name FROM r GROUP BY key, t),
p AS (SELECT *, lag(name) OVER w AS before, row_number() OVER w AS k FROM c WINDOW w AS (PARTITION BY key ORDER BY t)),
n AS (SELECT *, lead(t) OVER (PARTITION BY key ORDER BY t) AS until FROM p WHERE k = 1 OR name IS DISTINCT FROM before)
SELECT (('0x' || hex(key))::UHUGEINT - CASE WHEN hex(key) >= '8' THEN 18446744073709551616 ELSE 0 END)::BIGINT AS id, name, t AS valid_from, until AS valid_to
FROM n WHERE name IS NOT NULL
"""
