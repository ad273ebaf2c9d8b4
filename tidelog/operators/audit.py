"""Log hygiene: bad bytes, keys that wander across partitions, late
timestamps, partition extents and reader backlog."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions.binary import is_utf8
from tidelog.operators.aggregates import PARTITION_RANGE, running_max

_ID = ["topic", "partition", "offset"]


def invalid_utf8_fields(log: DataFrame, check_key: bool = True) -> DataFrame:
    """One row per record and field whose non-null bytes are not valid UTF-8.

    Columns: topic, partition, offset, field ('key' or 'value'), bytes.
    """
    names = ["key", "value"] if check_key else ["value"]
    bad = {n: F.col(n).isNotNull() & ~is_utf8(F.col(n)) for n in names}
    fields = [F.when(b, F.struct(F.lit(n).alias("field"), F.col(n).alias("bytes"))) for n, b in bad.items()]
    # Few records are bad, so arrays are built for those only.
    return log.filter(reduce(or_, bad.values())).select(*_ID, F.inline(F.array_compact(F.array(*fields))))


def keys_in_many_partitions(records: DataFrame) -> DataFrame:
    """Keys found in two or more partitions of their topic.

    ``records`` holds one row per record (topic, partition, offset, key).
    Counts per (topic, key, partition) are combined before the shuffle by
    (topic, key), so a key with a large share of the log stays cheap.
    """
    per_part = (records.filter(F.col("key").isNotNull())
                .groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("_n")))
    return (per_part.groupBy("topic", "key")
            .agg(F.count(F.lit(1)).alias("partitions"), F.sum("_n").alias("records"))
            .filter(F.col("partitions") >= 2))


def lateness(log: DataFrame, range_size: int = PARTITION_RANGE) -> DataFrame:
    """One row per record: topic, partition and ``late_us``, how many microseconds
    its timestamp is below the largest at lower offsets of its partition; null if
    it isn't. Copies of a record count once."""
    d = log.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("_us"))
    d = running_max(d, ["topic", "partition"], "_us", order="offset", range_size=range_size,
                    inclusive=False, out="_prev", dedup=True)
    return d.select("topic", "partition", F.when(F.col("_us") < F.col("_prev"), F.col("_prev") - F.col("_us")).alias("late_us"))


def grace_needed(log: DataFrame, percents: Sequence[int], k: int = 16384) -> DataFrame:
    """Per topic partition and percentage: the lateness that this share of its
    records don't exceed, as ``grace_us``.

    Read from a mergeable quantile sketch of each partition, whose size depends on
    ``k`` alone; with the default, ranks are off by well below 0.1 %.
    """
    late = lateness(log).select("topic", "partition", F.coalesce("late_us", F.lit(0)).alias("late_us"))
    sketches = late.groupBy("topic", "partition").agg(F.kll_sketch_agg_bigint("late_us", k).alias("sketch"))
    reads = [F.struct(F.lit(p).alias("percent"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100)).alias("grace_us")) for p in percents]
    return sketches.select("topic", "partition", F.inline(F.array(*reads)))


def hot_keys(log: DataFrame, share: float, tracked: int = 10_000) -> DataFrame:
    """Per topic and hour: the keys that carry ``share`` or more of its records, with
    their estimated ``records``.

    One pass with a mergeable summary of frequent keys per topic and hour, so
    nothing is held for each key. Every key above the share is found; keys
    below half of it never are, and counts are off by less than that half. ``log``
    has each record once; those without a key are left out.
    """
    most = int(2 / share)
    hours = (log.filter(F.col("key").isNotNull()).groupBy("topic", F.window("timestamp", "1 hour").alias("w"))
             .agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(hex(key), {most}, {tracked})").alias("top")))
    keys = hours.select("topic", F.col("w.start").alias("hour_start"), "total", F.inline("top"))
    return (keys.filter(F.col("count") >= F.col("total") * (0.75 * share))
            .select("topic", "hour_start", F.unhex("item").alias("key"), F.col("count").alias("records")))


def late_records(log: DataFrame, range_size: int = PARTITION_RANGE) -> DataFrame:
    """Per topic partition: records, late records and the largest lateness.

    A record is late when its timestamp is below the largest timestamp at
    lower offsets of its partition. Copies of a record count once.
    """
    lag = F.col("late_us")
    return (lateness(log, range_size).groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(lag).alias("late_records"),
                 F.coalesce(F.max(lag), F.lit(0)).cast("bigint").alias("max_lateness_us")))


def partition_extents(log: DataFrame) -> DataFrame:
    """Per topic partition: distinct offsets, offset range, next offset and time range.

    Copies of a record share its offset and timestamp, so only the offset
    count needs them removed; it is planned as a distinct count.
    """
    return (log.groupBy("topic", "partition")
            .agg(F.count_distinct("offset").alias("records"),
                 F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"),
                 (F.max("offset") + 1).alias("end_offset"),
                 F.min("timestamp").alias("min_timestamp"),
                 F.max("timestamp").alias("max_timestamp")))


def backlog(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Per saved position: the partition's end offset and the records still to read.

    ``positions`` has (group_id, topic, partition, committed_offset);
    ``records`` one row per record (topic, partition, offset). Each record is
    counted once, at the last saved position before it; a position's backlog is
    the sum of the counts from there on, so more groups add no work per record.
    """
    place = ["topic", "partition"]
    cuts = positions.groupBy(*place).agg(F.collect_set("committed_offset").alias("cuts"))
    last = F.array_max(F.filter("cuts", lambda c: c <= F.col("offset")))
    counts = (records.join(cuts, place).groupBy(*place, last.alias("committed_offset"))
              .agg(F.count(F.lit(1)).alias("n"), (F.max("offset") + 1).alias("end")))
    saved = positions.select(*place, "committed_offset", "group_id", F.lit(True).alias("saved"))
    both = saved.unionByName(counts, allowMissingColumns=True)
    onward = Window.partitionBy(*place).orderBy(F.desc_nulls_last("committed_offset")).rangeBetween(Window.unboundedPreceding, 0)
    return (both.withColumn("pending", F.coalesce(F.sum("n").over(onward), F.lit(0)))
            .withColumn("end_offset", F.max("end").over(Window.partitionBy(*place)))
            .where("saved").select("group_id", *place, "committed_offset", "end_offset", "pending"))
