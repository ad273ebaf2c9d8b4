"""Exact active users from hourly bitmaps that a stream keeps."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.events import decode_lenient
from tidelog.operators.windows import fill_indexes, window_index
from tidelog.streaming.jobs import records_stream

_HOUR = 3600


def user_bitmaps(events: DataFrame) -> DataFrame:
    """The users of each hour as bitmaps: hour (its index since the epoch),
    bucket (which 32,768 ids) and users (a bit for each of them).

    Bitmaps of one hour and bucket merge with ``bitmap_or_agg``, so copies and
    late records change nothing that is already there.
    """
    return (events.filter(F.col("user_id").isNotNull())
            .groupBy(window_index(F.col("timestamp"), _HOUR).alias("hour"), F.bitmap_bucket_number("user_id").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users")))


def start_user_bitmaps(spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the bitmaps of every hour: each micro-batch adds those of the hours it
    touches, however late a record comes, and reads no earlier record again."""
    events = decode_lenient(records_stream(spark, source, max_files_per_trigger, dedup_delay=None))

    def each(batch: DataFrame, batch_id: int) -> None:
        user_bitmaps(batch).write.mode("overwrite").parquet(os.path.join(output, f"batch={batch_id}"))

    w = events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def read_active_users(spark: SparkSession, output: str, hours: int = 24) -> DataFrame:
    """Per hour from the first to the last with users: hour_start, users_hour, and
    users_day, the different users of the ``hours`` that end with it.

    Each hour's bitmaps are merged into the hours that still count them; no event
    is read. Bits are counted per bucket, so no task holds all users of an hour.
    """
    merged = (spark.read.schema("hour bigint, bucket bigint, users binary").parquet(output)
              .groupBy("hour", "bucket").agg(F.bitmap_or_agg("users").alias("users")))
    reach = merged.select(F.explode(F.sequence("hour", F.col("hour") + hours - 1)).alias("at"), "hour", "bucket", "users")
    own = F.max(F.when(F.col("at") == F.col("hour"), F.bitmap_count("users")))
    counts = (reach.groupBy("at", "bucket").agg(own.alias("own"), F.bitmap_count(F.bitmap_or_agg("users")).alias("all"))
              .groupBy("at").agg(F.sum("own").alias("users_hour"), F.sum("all").alias("users_day")))
    filled = fill_indexes(counts, "at", {"users_hour": 0, "users_day": 0})
    last = merged.agg(F.max("hour").alias("last"))
    return (filled.join(F.broadcast(last), F.col("at") <= F.col("last"))  # one row
            .select(F.timestamp_seconds(F.col("at") * _HOUR).alias("hour_start"), "users_hour", "users_day"))
