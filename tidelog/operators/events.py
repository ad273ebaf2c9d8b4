"""Activity events from JSON payloads: lenient field-by-field reads and
strict typed ingest with a rejects side output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions.binary import is_utf8, utf8_lossy, utf8_or_null
from tidelog.functions.json_fields import (
    EVENT_FIELDS, event_member, int32_of, is_number_kind, json_kind, lenient_event_type,
    lenient_user_id, member_types, parse_payload, payload_number, shape_ok,
)
from tidelog.operators.fence import fence
from tidelog.session import configure

# Why strict ingest rejects a record, in the order the reasons are judged.
REJECT_REASONS = ("null_payload", "not_json", "not_object", "bad_fields")


def _payload(log: DataFrame) -> DataFrame:
    configure(log.sparkSession)
    return log.withColumn("_obj", parse_payload(F.col("value")))


def decode_lenient(log: DataFrame, with_payload_time: bool = False, skip_null: bool = True) -> DataFrame:
    """Add ``readable``, ``event_type`` and ``user_id`` to each record.

    Records with a null value are skipped unless ``skip_null`` is False
    (then they read as unreadable). ``event_type`` is the member's
    text when it is a JSON string, else ''; ``user_id`` is the member when it
    is a JSON integer within 64 bits, else null. A repeated member keeps its
    last value; unreadable payloads and non-objects give '' and null. With
    ``with_payload_time`` also adds ``payload_second``, the floor of a numeric
    ``timestamp`` member in whole seconds (null when absent or not a number).
    """
    d = _payload(log.filter(F.col("value").isNotNull()) if skip_null else log)
    d = (d.withColumn("readable", F.col("_obj").isNotNull())
          .withColumn("event_type", lenient_event_type(F.col("_obj")))
          .withColumn("user_id", lenient_user_id(F.col("_obj"))))
    if with_payload_time:
        d = d.withColumn("payload_second", payload_number(F.col("_obj"), "timestamp"))
    derived = ["readable", "event_type", "user_id"] + (["payload_second"] if with_payload_time else [])
    return fence(d.drop("_obj"), derived)


def payload_members(log: DataFrame) -> DataFrame:
    """Records whose payload is a readable object, with ``members``: its top-level
    fields and their JSON types."""
    d = _payload(log.filter(F.col("value").isNotNull() & (json_kind(F.col("value")) == "object")))
    d = d.withColumn("members", member_types(F.col("_obj"), F.col("value").cast("string"))).drop("_obj")
    return fence(d, ["members"]).filter(F.col("members").isNotNull())


def spelling(log: DataFrame, *types: str) -> DataFrame:
    """The records that can be events of one of the ``types``, judged before any payload is decoded.

    JSON writes a text as it is or escapes some of its characters with a backslash.
    A payload with neither the type nor a backslash can't hold it; what stays is
    still to be decoded.
    """
    text = F.col("value").cast("string")
    found = text.contains("\\")
    for t in types:
        found = found | text.contains(t)
    return log.filter(found)


def classify_strict(log: DataFrame) -> DataFrame:
    """Add ``reason`` (null when accepted) and the typed fields ``event_type_``,
    ``user_id_``, ``item_id_`` and ``timestamp_`` (see ``accepted_events``).

    Accepted: valid UTF-8 with exactly one JSON value, an object with a
    string ``event_type``, 32-bit integer ``user_id`` and ``item_id`` and a
    numeric ``timestamp`` (other members ignored, repeated names reject), or
    an array of exactly those four in that order.

    Each step is its own projection: the parsed payload and the members are
    computed once and referenced by name, which keeps generated code small.
    """
    value = F.col("value")
    d = _payload(log).withColumn("_kind", json_kind(value))
    obj, kind = F.col("_obj"), F.col("_kind")
    d = d.select("*", *[event_member(obj, kind, n).alias(f"_m_{n}") for n in EVENT_FIELDS],
                 shape_ok(obj, kind, value.cast("string")).alias("_shape"))
    d = d.select("*", *[F.schema_of_variant(F.col(f"_m_{n}")).alias(f"_k_{n}") for n in EVENT_FIELDS])
    d = d.select(
        "*",
        F.when(F.col("_k_event_type") == "STRING",
               F.try_variant_get(F.col("_m_event_type"), "$", "string")).alias("event_type_"),
        int32_of(F.col("_m_user_id"), F.col("_k_user_id")).alias("user_id_"),
        int32_of(F.col("_m_item_id"), F.col("_k_item_id")).alias("item_id_"),
        F.when(is_number_kind(F.col("_k_timestamp")),
               F.try_variant_get(F.col("_m_timestamp"), "$", "double")).alias("timestamp_"))
    fields_ok = F.coalesce(F.col("_shape") & F.col("event_type_").isNotNull() & F.col("user_id_").isNotNull()
                           & F.col("item_id_").isNotNull() & F.col("timestamp_").isNotNull(), F.lit(False))
    reason = (F.when(value.isNull(), F.lit("null_payload"))
              .when(~is_utf8(value) | obj.isNull(), F.lit("not_json"))
              .when(kind == "scalar", F.lit("not_object"))
              .when(~fields_ok, F.lit("bad_fields")))
    drop = ["_obj", "_kind", "_shape", *[f"_m_{n}" for n in EVENT_FIELDS], *[f"_k_{n}" for n in EVENT_FIELDS]]
    d = d.withColumn("reason", reason).drop(*drop)
    return fence(d, ["reason", *[f"{n}_" for n in EVENT_FIELDS]])


def accepted_events(classified: DataFrame) -> DataFrame:
    """Accepted records: partition, offset, key (lossy UTF-8) and the four fields."""
    return (classified.filter(F.col("reason").isNull())
            .select("partition", "offset", utf8_lossy(F.col("key")).alias("key"),
                    *[F.col(f"{n}_").alias(n) for n in EVENT_FIELDS]))


def rejected_events(classified: DataFrame) -> DataFrame:
    """Rejected records: partition, offset, reason and the payload bytes."""
    return (classified.filter(F.col("reason").isNotNull())
            .select("partition", "offset", "reason", "value"))


def key_text(log: DataFrame) -> DataFrame:
    """Add ``key_text``: the key as UTF-8 text, null when null or invalid."""
    return log.withColumn("key_text", utf8_or_null(F.col("key")))
