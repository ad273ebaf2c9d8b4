"""A table that joins two logs and stays current whichever of them changes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.lookup import decode_lookup_log
from tidelog.operators.tagged import classify_tagged, parsed_good
from tidelog.sources.logs import ENVELOPE_COLUMNS
from tidelog.sources.versioned import merge_into, read_version
from tidelog.streaming.jobs import records_stream

_ORDER = ("offset", "partition")


def start_named_keys(spark: SparkSession, tagged: str | DataFrame, lookup_log: str | DataFrame, tables: str, checkpoint: str,
                     trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``<tables>/named``: key, item_id and name for each tagged key whose latest
    value is the number of a live item.

    Both logs are read once, as streams. Each micro-batch merges its records into
    the latest values per key and the names per id, and then writes anew the rows
    of the keys it touched and of all keys that hold a renamed id. All three are
    tables of ``sources.versioned``, numbered by micro-batch, so a batch that runs
    again after a failure changes nothing, and untouched buckets stay as they are.
    """
    read = lambda log, side: (records_stream(spark, log, max_files_per_trigger, dedup_delay=None)
                              .select(*ENVELOPE_COLUMNS, F.lit(side).alias("side")))
    both = read(tagged, "key").unionByName(read(lookup_log, "name"))
    keys, names, named = (os.path.join(tables, n) for n in ("keys", "names", "named"))

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            values = classify_tagged(batch.filter("side = 'key' and key is not null")).select(
                "key", F.when(parsed_good(), F.col("number")).alias("item_id"), *_ORDER)
            items = decode_lookup_log(batch.filter("side = 'name'")).filter(F.col("id").isNotNull()).select("id", "name", *_ORDER)
            merge_into(spark, keys, values, carry=("item_id", *_ORDER), value="item_id", version=batch_id)
            merge_into(spark, names, items, key="id", carry=("name", *_ORDER), value="name", version=batch_id)
            held = read_version(spark, keys, batch_id).select("key", "item_id")
            renamed = held.join(items.select(F.col("id").alias("item_id")).distinct(), "item_id").select("key")
            touched = values.select("key").union(renamed).distinct()
            live = read_version(spark, names, batch_id).select(F.col("id").alias("item_id"), "name")
            rows = touched.join(held, "key", "left").join(live, "item_id", "left")
            merge_into(spark, named, rows.select("key", "item_id", "name", F.lit(batch_id).cast("long").alias("batch")),
                       carry=("item_id", "name", "batch"), value="name", order=("batch",), version=batch_id)
        finally:
            batch.unpersist()

    w = both.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "5 seconds"})).start()
