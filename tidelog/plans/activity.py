"""Jobs over the activity log: JSON events keyed by user id.

Payloads are decoded once per job with Spark's variant functions; counts
remove export copies on the decoded columns, so the shuffle carries a few
small columns, not the payload bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.binary import utf8_or_null
from tidelog.operators.aggregates import count_by_category, count_by_key, distinct_count
from tidelog.operators.events import (
    accepted_events, classify_strict, decode_lenient, payload_members, rejected_events, spelling,
)
from tidelog.operators.links import linked_groups, most_shared
from tidelog.operators.lookup import dimension_table, lookup_as_of, lookup_join
from tidelog.operators.tap import stage_counts
from tidelog.operators.windows import REPORTED_TYPES, interval_report, sessions, window_index
from tidelog.plans.common import log
from tidelog.sources.logs import messages, records

EVENTS = "event_log"
LOOKUP = "lookup_log"

# Width of one activity report interval, in seconds.
REPORT_SECONDS = 3


def _lenient(spark: SparkSession, root: str, with_payload_time: bool = False) -> DataFrame:
    return decode_lenient(log(spark, root, EVENTS, spread=True), with_payload_time=with_payload_time)


def events_ingest_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Event type text and user id read field by field from each non-null payload."""
    return records(_lenient(spark, root).select("partition", "offset", "event_type", "user_id"))


def activity_interval_report(spark: SparkSession, root: str, seconds: int = REPORT_SECONDS) -> DataFrame:
    """Per 3 s interval of record time: page_view, click and purchase counts and
    exact distinct users, every interval from the first to the last, idle ones
    with zeros."""
    ev = _lenient(spark, root).select("partition", "offset", "timestamp", "event_type", "user_id")
    return interval_report(ev, window_index(F.col("timestamp"), seconds), seconds, dedup=True)


def activity_report_payload_time(spark: SparkSession, root: str, seconds: int = REPORT_SECONDS) -> DataFrame:
    """The 3 s activity report placed by the time written inside each payload.

    Records whose payload has no numeric ``timestamp`` member are left out;
    the interval holding the number is found from its exact value. Every
    interval between the first and the last payload time gets a row, so one
    producer that writes milliseconds for seconds stretches the report over
    billions of idle ones.
    """
    ev = (_lenient(spark, root, with_payload_time=True)
          .filter(F.col("payload_second").isNotNull())
          .select("partition", "offset", "payload_second", "event_type", "user_id"))
    k = F.floor(F.col("payload_second") / F.lit(seconds)).cast("bigint")
    return interval_report(ev, k, seconds, dedup=True)


def distinct_users_total(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct user ids over the whole log, any event type.

    Copies of a record carry the same id, so no de-duplication is needed.
    """
    return distinct_count(_lenient(spark, root), "user_id", out="distinct_users")


def _types(spark: SparkSession, root: str) -> DataFrame:
    return records(_lenient(spark, root).select("partition", "offset", "event_type"))


def event_type_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-time counts of the three reported event types, zero when unseen."""
    return count_by_category(_types(spark, root), "event_type", REPORTED_TYPES,
                             name="event_type", out="events")


def ignored_event_types(spark: SparkSession, root: str) -> DataFrame:
    """Event types the report ignores, exactly as decoded, with their counts."""
    t = _types(spark, root).filter(~F.col("event_type").isin(*REPORTED_TYPES))
    return count_by_key(t, "event_type", out="events")


def records_per_user_key(spark: SparkSession, root: str) -> DataFrame:
    """Activity records per record key text (null, non-UTF-8 keys and null payloads ignored)."""
    t = log(spark, root, EVENTS).filter(F.col("value").isNotNull())
    t = t.select(utf8_or_null(F.col("key")).alias("key"), "partition", "offset").filter(F.col("key").isNotNull())
    return count_by_key(records(t), "key", out="records")


RECORDS_PER_USER_KEY_SQL = """
SELECT try(decode(key)) AS key, count(DISTINCT (partition, "offset")) AS records FROM event_log
WHERE value IS NOT NULL AND try(decode(key)) IS NOT NULL GROUP BY 1
"""


def payload_key_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Records whose key is not the payload's user id in decimal text."""
    d = _lenient(spark, root).withColumn("key_text", utf8_or_null(F.col("key")))
    bad = F.col("user_id").isNotNull() & (
        F.col("key_text").isNull() | (F.col("key_text") != F.col("user_id").cast("string")))
    return records(d.filter(bad).select("partition", "offset", F.col("key_text").alias("key"), "user_id"))


def report_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """What the activity report reads, skips and counts at each stage."""
    d = decode_lenient(log(spark, root, EVENTS, spread=True), skip_null=False)
    nn = F.col("value").isNotNull()
    flags = records(d.select(
        "partition", "offset",
        (~nn).alias("null_payload"),
        (nn & ~F.col("readable")).alias("unreadable"),
        (nn & F.col("event_type").isin(*REPORTED_TYPES)).alias("reported_type"),
        (nn & F.col("user_id").isNotNull()).alias("with_user")))
    return stage_counts(flags, [("read", F.lit(True)), ("null_payload", F.col("null_payload")),
                                ("unreadable", F.col("unreadable")), ("reported_type", F.col("reported_type")),
                                ("with_user", F.col("with_user"))])


def hourly_distinct_users_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per hour of record time (HyperLogLog++).

    Sketches merge across partitions and do not depend on row order or
    repeated rows; ``rsd`` is the relative standard deviation.
    """
    d = _lenient(spark, root).filter(F.col("user_id").isNotNull())
    return (d.groupBy(F.window("timestamp", "1 hour").alias("w"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))
            .select(F.col("w.start").alias("window_start"), "approx_users"))


def _strict(spark: SparkSession, root: str, *types: str) -> DataFrame:
    """Classified records; with ``types``, only those that can be events of these types."""
    activity = log(spark, root, EVENTS, spread=True)
    return classify_strict(spelling(activity, *types) if types else activity)


def events_ingest_strict(spark: SparkSession, root: str) -> DataFrame:
    """Typed events accepted by strict ingest (all four fields, right types)."""
    return records(accepted_events(_strict(spark, root)))


def event_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every record strict ingest does not accept, with the first reason that applies."""
    return records(rejected_events(_strict(spark, root))).select("partition", "offset", "reason", "value")


def event_reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records per reason."""
    r = records(rejected_events(_strict(spark, root)).select("partition", "offset", "reason"))
    return count_by_key(r, "reason", out="records")


def events_named_items(spark: SparkSession, root: str, broadcast: bool | None = None) -> DataFrame:
    """Accepted events whose item id is a live lookup id, with the item's name."""
    ev = events_ingest_strict(spark, root)
    dim = dimension_table(log(spark, root, LOOKUP))
    j = lookup_join(ev, dim, ev["item_id"].cast("bigint") == dim["id"], "inner", broadcast)
    return j.select("partition", "offset", "user_id", "event_type", "item_id", "name")


def events_named_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Accepted events with the name their item had at the record's time.

    Events whose item had no name then, or a deleted or undecodable one, are
    left out.
    """
    ok = _strict(spark, root).filter(F.col("reason").isNull())
    ev = records(ok.select("partition", "offset", F.col("user_id_").alias("user_id"), F.col("event_type_").alias("event_type"),
                           F.col("item_id_").alias("item_id"), F.col("timestamp").alias("event_time")))
    return lookup_as_of(ev, log(spark, root, LOOKUP), "item_id", "event_time").select(*ev.columns, "name")


def item_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Per item of the accepted events: its live name, views, clicks, purchases
    and exact distinct users.

    Events are first added up per item and user, so a popular item reaches
    its last step as one row per user and task, already counted.
    """
    ev = records(accepted_events(_strict(spark, root)).select("partition", "offset", "item_id", "user_id", "event_type"))
    per_user = ev.groupBy("item_id", "user_id").agg(*[F.count_if(F.col("event_type") == t).alias(t) for t in REPORTED_TYPES])
    items = per_user.groupBy("item_id").agg(*[F.sum(t).alias(t) for t in REPORTED_TYPES],
                                            F.count("user_id").alias("distinct_users"))
    names = dimension_table(log(spark, root, LOOKUP))
    named = lookup_join(items, names, items["item_id"].cast("bigint") == names["id"], "left")
    return named.select("item_id", "name", *REPORTED_TYPES, "distinct_users")


def user_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Each user's visits, parted by more than 30 minutes without a record."""
    ev = records(_lenient(spark, root).select("partition", "offset", "timestamp", "event_type", "user_id"))
    return sessions(ev, gap_seconds)


def events_without_resends(spark: SparkSession, root: str) -> DataFrame:
    """One record per message sent, with how often its producer sent it."""
    return messages(log(spark, root, EVENTS)).select("partition", "offset", "key", "value", "timestamp", "sendings")


EVENTS_WITHOUT_RESENDS_SQL = """
SELECT partition, min("offset") AS "offset", key, value, timestamp, count(DISTINCT "offset") AS sendings
FROM event_log GROUP BY partition, key, value, timestamp
"""


def item_conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per item: users who viewed it, who then clicked it, and who then bought it.

    Only a user's first view, the first click from then on and the last purchase
    decide, so events are reduced to one row per item and user before items are counted.
    """
    ok = _strict(spark, root).filter(F.col("reason").isNull())
    ev = ok.select(F.col("item_id_").alias("item_id"), F.col("user_id_").alias("user_id"), F.col("event_type_").alias("type"), "timestamp")
    pair = ["item_id", "user_id"]
    times = (ev.filter(F.col("type").isin("page_view", "purchase")).groupBy(*pair)
             .agg(F.min(F.when(F.col("type") == "page_view", F.col("timestamp"))).alias("viewed"),
                  F.max(F.when(F.col("type") == "purchase", F.col("timestamp"))).alias("bought"))
             .filter(F.col("viewed").isNotNull()))
    clicks = (ev.filter(F.col("type") == "click").select(*pair, "timestamp").distinct().join(times, pair)
              .filter(F.col("timestamp") >= F.col("viewed")).groupBy(*pair).agg(F.min("timestamp").alias("clicked")))
    steps = times.join(clicks, pair, "left")
    return steps.groupBy("item_id").agg(F.count(F.lit(1)).alias("viewers"), F.count("clicked").alias("clickers"),
                                        F.count_if(F.col("bought") >= F.col("clicked")).alias("buyers"))


def event_payload_fields(spark: SparkSession, root: str) -> DataFrame:
    """Which fields payloads carry, with which JSON types, how often and from when to when."""
    members = records(payload_members(log(spark, root, EVENTS, spread=True)).select("partition", "offset", "timestamp", "members"))
    return members.select("timestamp", F.inline("members")).groupBy("field", "type").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))


def linked_users(spark: SparkSession, root: str) -> DataFrame:
    """Users with several ids: each id that a record names together with another,
    and the smallest id it is linked to, directly or through others."""
    key = utf8_or_null(F.col("key"))
    other = F.when(key.rlike(r"\A(0|-?[1-9][0-9]*)\z"), key.try_cast("bigint"))
    pairs = _lenient(spark, root).select("user_id", other.alias("key_id")).filter("user_id != key_id")
    return linked_groups(pairs).select(F.col("id").alias("user_id"), "group_id")


def related_items(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Per item the ten others that most of its users clicked too."""
    clicks = _strict(spark, root, "click").filter(F.col("reason").isNull() & (F.col("event_type_") == "click"))
    pairs = clicks.select(F.col("item_id_").alias("item_id"), F.col("user_id_").alias("user_id"))
    return (most_shared(pairs, "item_id", "user_id", top)
            .select("item_id", "position", F.col("related").alias("related_item_id"), F.col("common").alias("common_users")))
