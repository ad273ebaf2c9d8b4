"""Streams that report each time interval once, after it has closed.

An interval closes when the newest record is later than its end by ``lateness``;
records that come for it afterwards are dropped. Choose a ``lateness`` that
covers what producers hold back. Where late records must count in any case, use the
reports of ``jobs`` that readers add up.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tidelog.operators.events import decode_lenient
from tidelog.operators.windows import REPORTED_TYPES, window_index
from tidelog.streaming.jobs import records_stream

REPORT = "window_start timestamp, window_end timestamp, page_view bigint, click bigint, purchase bigint, distinct_users bigint"


class IdleIntervals(StatefulProcessor):
    """Passes closed intervals on in order, with a row of zeros for each idle one.

    The state is the next interval to report. A timer at its end reports it if
    it stays idle, so silence shows as soon as time has moved on.
    """

    def __init__(self, seconds: int) -> None:
        self.seconds = seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.next = handle.getValueState("next", "interval bigint")

    def _idle(self, start: int, end: int) -> Iterator[Row]:
        for k in range(start, end):
            yield self._row(k, [0] * (len(REPORTED_TYPES) + 1))

    def _row(self, k: int, counts: list[int]) -> Row:
        return Row(interval=k, **dict(zip((*REPORTED_TYPES, "distinct_users"), counts, strict=True)))

    def _wait(self, interval: int) -> None:
        self.next.update((interval,))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer((interval + 1) * self.seconds * 1000)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        at = self.next.get()[0] if self.next.exists() else None
        for r in sorted(rows, key=lambda r: r.interval):
            yield from self._idle(r.interval if at is None else at, r.interval)
            yield self._row(r.interval, [r[c] for c in (*REPORTED_TYPES, "distinct_users")])
            at = r.interval + 1
        self._wait(at)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        at = self.next.get()[0]
        closed = max(at, timerValues.getCurrentWatermarkInMs() // (self.seconds * 1000))
        yield from self._idle(at, closed)
        self._wait(closed)

    def close(self) -> None:
        pass


def closed_intervals(events: DataFrame, seconds: int) -> DataFrame:
    """Counts per type and distinct users of each interval, once it has closed.

    ``events`` is a stream with a watermark on ``timestamp``. Users are counted
    in two steps, so no state holds all users of an interval in one row.
    """
    counts = [F.count_if(F.col("event_type") == t).alias(t) for t in REPORTED_TYPES]
    per_user = events.groupBy(F.window("timestamp", f"{seconds} seconds").alias("w"), "user_id").agg(*counts)
    return (per_user.groupBy(F.window("w", f"{seconds} seconds").alias("w"))
            .agg(*[F.sum(t).alias(t) for t in REPORTED_TYPES], F.count("user_id").alias("distinct_users")))


def start_closed_activity_report(spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, seconds: int = 3,
                                 lateness: str = "1 minute", trigger: dict | None = None,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """The activity report as it appears while the stream runs: each interval once,
    after it has closed, idle ones with zeros.

    Rows are appended to ``output``. The next interval to report is part of
    the checkpoint, so after a stop no interval is lost or repeated. Only closed
    intervals, one row each, pass through the task that fills in idle ones.
    """
    events = decode_lenient(records_stream(spark, source, max_files_per_trigger, lateness=lateness))
    closed = closed_intervals(events, seconds).select(window_index(F.col("w.start"), seconds).alias("interval"), "w",
                                                      *REPORTED_TYPES, "distinct_users", F.lit(0).alias("report"))
    filled = closed.groupBy("report").transformWithState(
        IdleIntervals(seconds), f"interval bigint, {REPORT.split('window_end timestamp, ')[1]}", "Append", "EventTime")
    start = F.timestamp_seconds(F.col("interval") * seconds)
    rows = filled.select(start.alias("window_start"), F.timestamp_seconds((F.col("interval") + 1) * seconds).alias("window_end"),
                         *REPORTED_TYPES, "distinct_users")
    q = rows.writeStream.outputMode("append").format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return q.trigger(**(trigger or {"processingTime": f"{seconds} seconds"})).start()


def start_closed_hourly_users(spark: SparkSession, source: str | DataFrame, output: str, checkpoint: str, log2_size: int = 14,
                              lateness: str = "1 hour", trigger: dict | None = None,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Estimated distinct users of each hour, once it has closed, from a
    HyperLogLog sketch of ``2 ** log2_size`` registers that is the hour's whole state."""
    events = decode_lenient(records_stream(spark, source, max_files_per_trigger, lateness=lateness)).filter(F.col("user_id").isNotNull())
    hours = events.groupBy(F.window("timestamp", "1 hour").alias("w")).agg(F.hll_sketch_agg("user_id", log2_size).alias("users"))
    rows = hours.select(F.col("w.start").alias("window_start"), F.hll_sketch_estimate("users").alias("approx_users"))
    q = rows.writeStream.outputMode("append").format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return q.trigger(**(trigger or {"processingTime": "1 minute"})).start()
