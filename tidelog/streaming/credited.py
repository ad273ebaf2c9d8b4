"""A table of purchases with the clicks that led to them, right however late clicks arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.credit import clicks_before
from tidelog.operators.events import classify_strict, spelling
from tidelog.sources.versioned import merge_into, read_version
from tidelog.streaming.jobs import records_stream

_TYPES = ("purchase", "click")
_PAIR = ("user_id", "item_id")
_EVENT = ("event_type", *_PAIR, "timestamp", "partition", "offset", "earlier")
_PURCHASE = ("partition", "offset", *_PAIR, "purchase_time", "clicks", "click_time", "batch")


def _messages(batch: DataFrame) -> DataFrame:
    """Purchases and clicks by message: what a producer sends again has the same
    partition, key, value and time, and counts as the record with the smallest offset."""
    sent = F.concat_ws("/", "partition", F.unix_micros("timestamp"), F.coalesce(F.hex("key"), F.lit("-")), F.hex("value"))
    ok = classify_strict(spelling(batch, *_TYPES)).filter(F.col("reason").isNull() & F.col("event_type_").isin(*_TYPES))
    return ok.select(F.sha2(sent, 256).alias("message"), F.col("event_type_").alias("event_type"), F.col("user_id_").alias("user_id"),
                     F.col("item_id_").alias("item_id"), "timestamp", "partition", "offset", (-F.col("offset")).alias("earlier"))


def start_credited_purchases(spark: SparkSession, log: str | DataFrame, tables: str, checkpoint: str, reach_seconds: int = 86400,
                             trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``<tables>/purchases``: each purchase with its number of clicks and the latest one.

    Purchases and clicks are kept in ``<tables>/events``, placed by user and item. A
    micro-batch adds its own and then works out anew the purchases of the users and
    items it names, reading only their buckets; so a click corrects purchases that
    came before it. Both are tables of ``sources.versioned``, numbered by
    micro-batch: a batch that runs again after a failure changes nothing.
    """
    events, purchases = (os.path.join(tables, n) for n in ("events", "purchases"))

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = _messages(batch).persist()
        try:
            merge_into(spark, events, new, key="message", carry=_EVENT, order=("earlier",), value="event_type",
                       version=batch_id, place=_PAIR)
            named = new.select(*_PAIR).distinct()
            held = read_version(spark, events, batch_id, near=named).join(named, list(_PAIR), "left_semi")
            rows = clicks_before(held, reach_seconds).withColumnRenamed("timestamp", "purchase_time")
            merge_into(spark, purchases, rows.select("message", *_PURCHASE[:-1], F.lit(batch_id).cast("long").alias("batch")),
                       key="message", carry=_PURCHASE, order=("batch",), value="purchase_time", version=batch_id)
        finally:
            new.unpersist()

    w = records_stream(spark, log, max_files_per_trigger, dedup_delay=None).writeStream.foreachBatch(each)
    return w.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "5 seconds"})).start()
