"""Time windows: interval reports with idle intervals, tumbling and hopping
counts, the grace-period rule for late records, and window labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.operators.aggregates import PARTITION_RANGE, running_max
from tidelog.session import checkpoint_root

# Event types the activity report counts, in report order.
REPORTED_TYPES = ("page_view", "click", "purchase")

# Window indexes per generated block when idle intervals are filled in.
_FILL_BLOCK = 4096

_US = 1_000_000


def epoch_us(ts: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP."""
    return F.unix_micros(ts)


def window_index(ts: Column, width_seconds: int) -> Column:
    """Index k of the epoch-aligned window [k*w, (k+1)*w) holding ``ts``."""
    return F.floor(epoch_us(ts) / F.lit(width_seconds * _US)).cast("bigint")


def window_bounds(k: Column, width_seconds: int) -> tuple[Column, Column]:
    """Start and end TIMESTAMPs of window index ``k``."""
    start = F.timestamp_micros(k * F.lit(width_seconds * _US))
    end = F.timestamp_micros((k + 1) * F.lit(width_seconds * _US))
    return start, end


def fill_indexes(agg: DataFrame, k: str, fill: dict[str, object]) -> DataFrame:
    """Add a row for every index between the smallest and largest ``k`` present.

    The index range is cut into blocks that are spread over tasks before
    each block is expanded, so a long span never lands in one task. Missing
    rows take the ``fill`` values. ``agg`` is computed when this is called.
    """
    spark = agg.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The aggregate feeds both the bounds and the join; it is one row per
    # index, so it is computed once and saved to the checkpoint folder.
    checkpoint_root(spark)
    agg = agg.checkpoint(eager=True)
    bounds = agg.agg(F.min(k).alias("_lo"), F.max(k).alias("_hi"))
    blocks = bounds.select(
        "_lo", "_hi",
        F.explode(F.sequence(F.floor(F.col("_lo") / _FILL_BLOCK).cast("bigint"),
                             F.floor(F.col("_hi") / _FILL_BLOCK).cast("bigint"))).alias("_b"))
    ks = (blocks.repartition(parts, "_b")
          .select(F.explode(F.sequence(F.greatest(F.col("_b") * _FILL_BLOCK, F.col("_lo")),
                                       F.least(F.col("_b") * _FILL_BLOCK + (_FILL_BLOCK - 1), F.col("_hi"))))
                  .alias(k)))
    return ks.join(agg, k, "left").fillna(fill)


def interval_report(events: DataFrame, k: Column, width_seconds: int,
                    types: Sequence[str] = REPORTED_TYPES, fill_idle: bool = True,
                    dedup: bool = False) -> DataFrame:
    """Per window: one count per listed event type and exact distinct users.

    ``events`` has ``event_type`` and ``user_id``; ``k`` is the window index
    of each event. Counts use exact matches, distinct users count non-null
    ids over events of every type. With ``fill_idle`` every window between
    the first and the last reports, idle ones with zeros.

    With ``dedup`` identical copies of an event row are removed first, by an
    exchange on the whole row (which holds the record identity, so it is
    even). Partitioning by (window, user) instead would let one busy user in
    one window fill a task; here the (window, user) step runs after a
    map-side partial aggregation, which collapses such a pair first.
    """
    d = events.withColumn("_k", k)
    if dedup:
        d = d.distinct()
    aggs = [F.count_if(F.col("event_type") == F.lit(t)).alias(t) for t in types]
    agg = d.groupBy("_k").agg(*aggs, F.count_distinct("user_id").alias("distinct_users"))
    if fill_idle:
        agg = fill_indexes(agg, "_k", {t: 0 for t in (*types, "distinct_users")})
    start, end = window_bounds(F.col("_k"), width_seconds)
    return agg.select(start.alias("window_start"), end.alias("window_end"),
                      *[F.col(t).cast("bigint").alias(t) for t in types],
                      F.col("distinct_users").cast("bigint"))


def sessions(events: DataFrame, gap_seconds: int, types: Sequence[str] = REPORTED_TYPES) -> DataFrame:
    """Each user's events in sessions parted by more than ``gap_seconds`` of silence.

    ``events`` has ``user_id``, ``timestamp`` and ``event_type``; rows without
    a user are left out. Returns the session's first and last time, its events
    and one count per listed type. Events of a user in one block of time as
    long as the gap always share a session, so they are added up before the
    shuffle, and a busy user's window holds blocks instead of events.
    """
    us, gap = epoch_us(F.col("timestamp")), F.lit(gap_seconds * _US)
    blocks = (events.filter(F.col("user_id").isNotNull()).groupBy("user_id", (us - F.pmod(us, gap)).alias("_block"))
              .agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"), F.count(F.lit(1)).alias("_events"),
                   *[F.count_if(F.col("event_type") == t).alias(t) for t in types]))
    by_user = Window.partitionBy("user_id").orderBy("_block")
    silence = epoch_us(F.col("_first")) - epoch_us(F.lag("_last").over(by_user))
    numbered = blocks.withColumn("_new", silence > gap).withColumn("_session", F.count_if("_new").over(by_user))
    return (numbered.groupBy("user_id", "_session")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"), F.sum("_events").alias("events"),
                 *[F.sum(t).alias(t) for t in types])
            .drop("_session"))


def tumbling_count(df: DataFrame, key: str, width: str = "5 seconds", time_col: str = "timestamp",
                   out: str = "count") -> DataFrame:
    """Rows per key in epoch-aligned tumbling windows (start inclusive)."""
    return (df.groupBy(key, F.window(F.col(time_col), width).alias("w"))
            .agg(F.count(F.lit(1)).alias(out))
            .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), out))


def hopping_count(df: DataFrame, key: str, width: str = "5 seconds", slide: str = "2 seconds",
                  time_col: str = "timestamp", out: str = "count") -> DataFrame:
    """Rows per key in hopping windows; a row counts in every window holding it.

    Windows that would start before 1970-01-01 are left out.
    """
    return (df.groupBy(key, F.window(F.col(time_col), width, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias(out))
            .filter(F.unix_micros(F.col("w.start")) >= 0)
            .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), out))


def grace_verdicts(df: DataFrame, width_seconds: int = 5, grace_seconds: int = 1,
                   partition_col: str = "partition", order: str = "offset", time_col: str = "timestamp",
                   range_size: int = PARTITION_RANGE, dedup: bool = False) -> DataFrame:
    """Mark each row with its window and whether the grace rule drops it.

    Within a log partition, in offset order, stream time at a row is the
    largest timestamp at or before it. A row is dropped when its window's
    end plus the grace period is at or before that stream time. Partitions
    never affect each other. ``dedup`` removes identical copies first. Adds ``window_start``, ``window_end``,
    ``stream_time`` and ``dropped``.
    """
    us = epoch_us(F.col(time_col))
    d = df.withColumn("_ts_us", us)
    d = running_max(d, [partition_col], "_ts_us", order=order, range_size=range_size,
                    inclusive=True, out="_st_us", dedup=dedup)
    k = F.floor(F.col("_ts_us") / F.lit(width_seconds * _US)).cast("bigint")
    end_us = (k + 1) * F.lit(width_seconds * _US)
    return (d.withColumn("window_start", F.timestamp_micros(k * F.lit(width_seconds * _US)))
             .withColumn("window_end", F.timestamp_micros(end_us))
             .withColumn("stream_time", F.timestamp_micros(F.col("_st_us")))
             .withColumn("dropped", end_us + F.lit(grace_seconds * _US) <= F.col("_st_us"))
             .drop("_ts_us", "_st_us"))


def window_label(key: Column, window_end: Column) -> Column:
    """'<key>:<HH:mm:ss>' of the window end in UTC, whatever the session zone."""
    sod = F.pmod(F.floor(F.unix_micros(window_end) / F.lit(_US)), F.lit(86400))
    hms = F.format_string("%02d:%02d:%02d", (sod / 3600).cast("int"),
                          ((sod % 3600) / 60).cast("int"), (sod % 60).cast("int"))
    return F.concat(key, F.lit(":"), hms)
