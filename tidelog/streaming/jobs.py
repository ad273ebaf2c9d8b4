"""Streaming versions of the jobs.

Outputs that a plain file sink cannot express (two outputs from one input,
update-mode totals, merged tables) are written from ``foreachBatch`` into
one folder per micro-batch id, overwritten if the batch is replayed after a
failure, which keeps them exactly-once. Outputs made of log records (key and
value bytes) may instead name a Kafka topic by its writer options.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.functions.binary import long_from_be8, long_to_be8, utf8_bytes
from tidelog.operators.aggregates import running_max
from tidelog.operators.events import accepted_events, classify_strict, decode_lenient, rejected_events
from tidelog.operators.tagged import DEFAULT_LIMIT, classify_tagged, counted_good, good_changelog, parsed_good
from tidelog.operators.tap import stream_tap
from tidelog.operators.windows import REPORTED_TYPES, window_index
from tidelog.session import configure
from tidelog.sources.logs import read_log, read_log_stream
from tidelog.sources.publish import append_batch, write_log
from tidelog.sources.versioned import merge_into, read_latest_table

# How long after a record's arrival its copies are recognised; record
# identities are held in state that long.
DEFAULT_DEDUP_DELAY = "7 days"


def records_stream(spark: SparkSession, path: str | DataFrame, max_files_per_trigger: int | None = None,
                   dedup_delay: str | None = DEFAULT_DEDUP_DELAY, lateness: str | None = None) -> DataFrame:
    """A log folder as a stream of records, each (partition, offset) once.

    Exported files can repeat records. A record's identity is kept for
    ``dedup_delay`` after it arrived, whatever time its producer gave it, so
    a wrong clock never makes other records late. Jobs that close event-time
    windows pass ``lateness`` instead: the watermark then follows the record
    times, and a record older than the newest time less ``lateness`` is
    dropped. A log source that never repeats records (a broker) needs no
    de-duplication: pass ``dedup_delay=None``. ``path`` may also be a
    streaming frame in the envelope schema, such as
    ``sources.read_kafka_stream``.
    """
    configure(spark)
    s = path if isinstance(path, DataFrame) else read_log_stream(spark, path, max_files_per_trigger)
    if lateness is not None:
        return s.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(["partition", "offset"])
    if dedup_delay is None:
        return s
    return (s.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", dedup_delay)
            .dropDuplicatesWithinWatermark(["partition", "offset"]).drop("_arrived"))


@contextmanager
def _computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """A micro-batch that several outputs read, computed by the first of them."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def _batch_dir(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch={batch_id}")


def _write_batch(df: DataFrame, output: str | dict, batch_id: int) -> None:
    """Write one micro-batch's rows to an output.

    A folder gets ``batch=<id>``, overwritten if the batch is replayed, so
    the output is exactly-once. A dict of Kafka options sends the rows'
    ``key`` and ``value`` to that topic; a replayed batch is sent again
    (at-least-once), as with any Kafka producer.
    """
    if isinstance(output, dict):
        write_log(df.select("key", "value"), kafka=output)
    else:
        df.write.mode("overwrite").parquet(_batch_dir(output, batch_id))


def _topic(output: str | dict) -> str:
    return output["topic"] if isinstance(output, dict) else os.path.basename(output.rstrip("/"))


def _append_to_log(records: DataFrame, output: str | dict, checkpoint: str, batch_id: int) -> None:
    """Append one micro-batch's new records to an output log; its ends are kept
    beside the query's checkpoint."""
    if isinstance(output, dict):
        write_log(records.select("key", "value"), kafka=output)
    else:
        append_batch(records, output, os.path.join(checkpoint, "log_ends"), batch_id, _topic(output))


def _output_records(df: DataFrame, key: Column, value: Column, output: str | dict, *more: Column) -> DataFrame:
    """Output-log records, at most one for each input record, whose partition,
    offset and time they keep; the folder's name is their topic."""
    return df.select(utf8_bytes(key).alias("key"), value.alias("value"), F.lit(_topic(output)).alias("topic"),
                     "partition", "offset", "timestamp", *more)


def start_small_good_values(spark: SparkSession, source: str, output: str | dict, rejects: str, checkpoint: str,
                            limit: int = DEFAULT_LIMIT, trigger: dict | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Good values below ``limit`` as output-log records; rejects to their own folder.

    Output records: key as UTF-8 bytes, value the number as 8 big-endian
    bytes, in the envelope that ``read_log`` reads. Stage counts are attached to each
    micro-batch's progress under the name ``small_good_values``.
    """
    c = classify_tagged(records_stream(spark, source, max_files_per_trigger))
    c, _ = stream_tap(c, "small_good_values", [
        ("read", F.lit(True)), ("undecodable", F.col("reject") == "invalid_utf8"),
        ("contains_good", F.col("good")), ("parsed", parsed_good()),
        ("rejected", F.col("reject").isNotNull()), ("below_limit", parsed_good() & (F.col("number") < limit))])
    c = c.select("key", "value", "partition", "offset", "timestamp", "key_text", "good", "number", "reject")

    def each(batch: DataFrame, batch_id: int) -> None:
        with _computed_once(batch):
            good = _output_records(batch.filter(parsed_good() & (F.col("number") < limit)),
                                   F.col("key_text"), long_to_be8(F.col("number")), output)
            bad = batch.filter(F.col("reject").isNotNull()).select(
                "partition", "offset", "key", "value", F.col("reject").alias("reason"))
            _write_batch(good, output, batch_id)
            _write_batch(bad, rejects, batch_id)

    w = c.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "1 second"})).start()


def start_unparsable_good_values(spark: SparkSession, source: str, output: str, checkpoint: str,
                                 trigger: dict | None = None, max_files_per_trigger: int | None = None
                                 ) -> StreamingQuery:
    """The quarantine of the tagged jobs as a stream: rejected records as they arrive.

    Records whose value is not valid UTF-8, or that hold 'good-' without a
    parsable number, are appended with their stored bytes and the reason.
    Run it beside the counting or enrichment streams to keep what they set
    aside; the file sink commits each micro-batch once.
    """
    c = classify_tagged(records_stream(spark, source, max_files_per_trigger)).filter(F.col("reject").isNotNull())
    out = c.select("partition", "offset", "key", "value", F.col("reject").alias("reason"))
    q = (out.writeStream.outputMode("append").format("parquet").option("path", output)
         .option("checkpointLocation", checkpoint))
    return q.trigger(**(trigger or {"processingTime": "1 second"})).start()


def start_good_values_named(spark: SparkSession, source: str, lookup_log: str, output: str | dict, rejects: str,
                            checkpoint: str, refresh_lookup: bool = False, lookup_table: str | None = None, trigger: dict | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Good tagged records named from the lookup table, written as output-log records.

    The lookup table is built from the whole lookup changelog before the
    stream starts. With ``refresh_lookup`` it is rebuilt at the start of
    every micro-batch, so later batches see later names; rows already
    written are never revised. ``lookup_table`` names a table that
    ``start_latest_table`` keeps of the changelog (kind 'lookup'): each
    micro-batch takes its newest version, and the changelog is read only there. Output records: the tagged key and the name
    as UTF-8 bytes, in the envelope that ``read_log`` reads, plus item_id. Rejected tagged
    records go to ``rejects`` with their reason.
    """
    from tidelog.operators.lookup import dimension_table

    def build_table() -> DataFrame:
        if lookup_table is not None:
            return read_latest_table(spark, lookup_table).select("id", "name")
        return dimension_table(read_log(spark, lookup_log))

    fixed = None if refresh_lookup or lookup_table is not None else build_table().cache()
    if fixed is not None:
        fixed.count()
    c = classify_tagged(records_stream(spark, source, max_files_per_trigger))
    c = c.select("key", "value", "partition", "offset", "timestamp", "key_text", "good", "number", "reject")

    def each(batch: DataFrame, batch_id: int) -> None:
        dim = fixed if fixed is not None else build_table()
        with _computed_once(batch):
            good = batch.filter(parsed_good())
            named = _output_records(good.join(dim, good["number"] == dim["id"]), F.col("key_text"),
                                    utf8_bytes(F.col("name")), output, F.col("number").alias("item_id"))
            bad = batch.filter(F.col("reject").isNotNull()).select(
                "partition", "offset", "key", "value", F.col("reject").alias("reason"))
            _write_batch(named, output, batch_id)
            _write_batch(bad, rejects, batch_id)

    w = c.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "1 second"})).start()


def start_good_counts(spark: SparkSession, source: str, output: str | dict, checkpoint: str,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running good counts per key, emitted as changed totals every 2.5 s.

    Each micro-batch writes the keys whose totals changed as output-log
    records (UTF-8 key bytes, 8-byte big-endian count), which ``read_log``
    and ``read_log_stream`` read; the last record per key is its total. Totals
    are state in the checkpoint.
    """
    c = classify_tagged(records_stream(spark, source, max_files_per_trigger)).filter(counted_good())
    counts = c.groupBy(F.col("key_text").alias("key")).agg(F.count(F.lit(1)).alias("good_count"))

    def each(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(utf8_bytes(F.col("key")).alias("key"), long_to_be8(F.col("good_count")).alias("value"))
        _append_to_log(out, output, checkpoint, batch_id)

    w = counts.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "2500 milliseconds"})).start()


def start_key_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                     what: str = "records", trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """All-time counts per key as a stream of changed totals.

    ``what='records'``: tagged records per key as stored bytes, null keys and
    deletes ignored. ``what='tumbling'``: counted good records per key and
    5 s window of record time, however late a record comes. Each micro-batch writes the changed rows with
    its batch id; the last row per key (and window) is the current total.
    """
    recs = records_stream(spark, source, max_files_per_trigger)
    if what == "records":
        counts = (recs.filter(F.col("key").isNotNull() & F.col("value").isNotNull())
                  .groupBy("key").agg(F.count(F.lit(1)).alias("records")))
    elif what == "tumbling":
        c = classify_tagged(recs).filter(counted_good())
        counts = (c.groupBy(F.col("key_text").alias("key"), F.window("timestamp", "5 seconds").alias("w"))
                  .agg(F.count(F.lit(1)).alias("good_count"))
                  .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "good_count"))
    else:
        raise ValueError(f"what must be 'records' or 'tumbling', not {what!r}")

    def each(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), output, batch_id)

    w = counts.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "2500 milliseconds"})).start()


def read_current_totals(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """The last total per key (and window) from a changed-totals output."""
    recs = spark.read.parquet(output).drop("batch")
    value_cols = [c for c in recs.columns if c not in (*keys, "batch_id")]
    latest = recs.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in value_cols])


def read_count_log(spark: SparkSession, output: str) -> DataFrame:
    """Current totals from a count output log: the last record per key."""
    latest = read_log(spark, output).groupBy("key").agg(F.max_by("value", "offset").alias("value"))
    return latest.select(F.col("key").cast("string").alias("key"), long_from_be8(F.col("value")).alias("good_count"))


def start_activity_report(spark: SparkSession, source: str, output: str, checkpoint: str,
                          seconds: int = 3, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """The interval report as a stream, which counts every record however late.

    Each micro-batch writes its own counts per interval and user;
    ``read_activity_report`` adds them up, so a late record raises the counts
    of its interval and a user seen in several batches counts once. Stage
    counts (read, null_payload, unreadable, reported_type, with_user) appear
    in each micro-batch's progress under ``activity_report``.
    """
    ev = decode_lenient(records_stream(spark, source, max_files_per_trigger), skip_null=False)
    nn = F.col("value").isNotNull()
    ev, _ = stream_tap(ev, "activity_report", [
        ("read", F.lit(True)), ("null_payload", ~nn), ("unreadable", nn & ~F.col("readable")),
        ("reported_type", nn & F.col("event_type").isin(*REPORTED_TYPES)),
        ("with_user", nn & F.col("user_id").isNotNull())])
    ev = ev.filter(nn)

    def each(batch: DataFrame, batch_id: int) -> None:
        per_user = batch.groupBy(window_index(F.col("timestamp"), seconds).alias("interval"), "user_id").agg(
            *[F.count_if(F.col("event_type") == t).alias(t) for t in REPORTED_TYPES])
        _write_batch(per_user, output, batch_id)

    w = ev.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "3 seconds"})).start()


def read_activity_report(spark: SparkSession, output: str, seconds: int = 3) -> DataFrame:
    """The report over everything ``start_activity_report`` has written so far.

    Every interval between the first and the last one with records gets a
    row; idle ones report zeros.
    """
    from tidelog.operators.windows import fill_indexes, window_bounds

    per_user = spark.read.parquet(output).groupBy("interval", "user_id").agg(*[F.sum(t).alias(t) for t in REPORTED_TYPES])
    counts = [*REPORTED_TYPES, "distinct_users"]
    report = per_user.groupBy("interval").agg(*[F.sum(t).alias(t) for t in REPORTED_TYPES],
                                              F.count("user_id").alias("distinct_users"))
    filled = fill_indexes(report, "interval", {c: 0 for c in counts})
    start, end = window_bounds(F.col("interval"), seconds)
    return filled.select(start.alias("window_start"), end.alias("window_end"),
                         *[F.col(c).cast("bigint").alias(c) for c in counts])


def start_activity_report_processing_time(spark: SparkSession, source: str, output: str, checkpoint: str,
                                          seconds: int = 3, max_files_per_trigger: int | None = None,
                                          available_now: bool = False) -> StreamingQuery:
    """The report reset by wall-clock time: one row per micro-batch, every ``seconds``.

    Each trigger counts what arrived since the previous one and stamps the
    row with the time the batch ran. Counts and users are not carried across
    rows. Spark runs no batch when nothing arrived;
    ``read_activity_report_processing_time`` adds the rows of zeros.
    ``available_now`` reads what is there in as many batches as needed and
    stops, for replays.
    """
    ev = decode_lenient(records_stream(spark, source, max_files_per_trigger))

    def each(batch: DataFrame, batch_id: int) -> None:
        row = batch.agg(*[F.count_if(F.col("event_type") == t).cast("bigint").alias(t) for t in REPORTED_TYPES],
                        F.count_distinct("user_id").cast("bigint").alias("distinct_users"))
        row = row.select(F.current_timestamp().alias("reported_at"), F.lit(batch_id).cast("bigint").alias("batch_id"),
                         *REPORTED_TYPES, "distinct_users")
        _write_batch(row, output, batch_id)

    w = ev.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        return w.trigger(availableNow=True).start()
    return w.trigger(processingTime=f"{seconds} seconds").start()


def read_activity_report_processing_time(spark: SparkSession, output: str, seconds: int = 3) -> DataFrame:
    """The wall-clock report written so far, with a row of zeros, stamped with its
    end, for each interval between its first and last row in which nothing arrived."""
    from tidelog.operators.windows import fill_indexes, window_bounds

    counts = [*REPORTED_TYPES, "distinct_users"]
    rows = spark.read.parquet(output).select("reported_at", "batch_id", *counts)
    filled = fill_indexes(rows.withColumn("interval", window_index(F.col("reported_at"), seconds)), "interval", {c: 0 for c in counts})
    _, end = window_bounds(F.col("interval"), seconds)
    return filled.select(F.coalesce("reported_at", end).alias("reported_at"), "batch_id", *counts)


def start_watermark_good_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                                width: str = "5 seconds", lateness: str = "1 second", trigger: dict | None = None,
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """5 s window counts of good records under a 1 s watermark, each window once it closes.

    Spark's watermark is global and moves between micro-batches, so it
    admits some records the per-partition grace rule drops and drops
    nothing inside a batch; ``grace_good_counts`` is the exact replay.
    """
    c = classify_tagged(records_stream(spark, source, max_files_per_trigger, lateness=lateness))
    c = c.filter(counted_good())
    counts = (c.groupBy(F.col("key_text").alias("key"), F.window("timestamp", width).alias("w"))
              .agg(F.count(F.lit(1)).alias("good_count"))
              .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "good_count"))
    q = (counts.writeStream.outputMode("append").format("parquet").option("path", output)
         .option("checkpointLocation", checkpoint))
    return q.trigger(**(trigger or {"processingTime": "1 second"})).start()


# Output of the running count per counted record, and the state per key.
_UPDATES_SCHEMA = "key string, partition int, offset bigint, running_count bigint"
_UPDATES_STATE = "count bigint"


def _running_count_rule(key, frames, state):
    """Number each key's records in (offset, partition) order, continuing its count."""
    import pandas as pd
    pdf = pd.concat(list(frames), ignore_index=True)
    if pdf.empty:
        return
    pdf = pdf.sort_values(["offset", "partition"], kind="stable")
    before = state.get[0] if state.exists else 0
    counts = before + pd.Series(range(1, len(pdf) + 1), dtype="int64")
    state.update((int(counts.iloc[-1]),))
    yield pd.DataFrame({"key": pdf["key"].values, "partition": pdf["partition"].values,
                        "offset": pdf["offset"].values, "running_count": counts.values})


def start_good_count_updates(spark: SparkSession, source: str, output: str, checkpoint: str,
                             trigger: dict | None = None, max_files_per_trigger: int | None = 16
                             ) -> StreamingQuery:
    """The running good count per key at each counted record, as a stream.

    Each key's total so far is state in the checkpoint, so after a restart
    the numbering continues. A group is one key's records in one
    micro-batch, so ``max_files_per_trigger`` (or ``maxOffsetsPerTrigger``)
    bounds even a key that holds a large share of the log; micro-batches
    must arrive in offset order.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    c = classify_tagged(records_stream(spark, source, max_files_per_trigger)).filter(counted_good())
    rows = c.select(F.col("key_text").alias("key"), "partition", "offset")
    out = rows.groupBy("key").applyInPandasWithState(
        _running_count_rule, _UPDATES_SCHEMA, _UPDATES_STATE, "append", GroupStateTimeout.NoTimeout)
    q = (out.writeStream.outputMode("append").format("parquet").option("path", output)
         .option("checkpointLocation", checkpoint))
    return q.trigger(**(trigger or {"processingTime": "2500 milliseconds"})).start()


def start_grace_counts(spark: SparkSession, source: str, counts: str | dict, dropped: str, checkpoint: str,
                       width_seconds: int = 5, grace_seconds: int = 1, slide_seconds: int | None = None,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """The exact grace rule on a stream, keeping each log partition's stream time.

    Stream time per log partition is the largest timestamp of counted good
    records so far, in offset order. Each micro-batch saves it beside the
    query's checkpoint and the next one starts from there, so a restarted
    query continues where it stopped. A record is judged for each of its
    windows by itself; with ``slide_seconds`` windows overlap. Each
    micro-batch appends how many records it adds to each key and window to the
    output log ``counts``: UTF-8 key bytes, 8-byte big-endian count, and the
    window's end as the record's time. ``read_grace_counts`` adds them up. The
    records and windows it drops go to ``dropped``.
    Micro-batches must arrive in offset order; ``sources.ordered.write_in_order``
    prepares exported files for that.
    """
    c = classify_tagged(records_stream(spark, source, max_files_per_trigger)).filter(counted_good())
    rows = c.select(F.col("key_text").alias("key"), "partition", "offset", "timestamp")
    times = os.path.join(checkpoint, "stream_time")
    window = F.window("timestamp", f"{width_seconds} seconds", f"{slide_seconds or width_seconds} seconds")

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        schema = "partition int, _seen timestamp"
        seen = (spark.read.schema(schema).parquet(_batch_dir(times, batch_id - 1)) if batch_id
                else spark.createDataFrame([], schema))
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        judged = (running_max(batch, ["partition"], "timestamp", out="_max", tasks=tasks).join(seen, "partition", "left")
                  .withColumn("stream_time", F.greatest("_max", "_seen")).drop("_max", "_seen"))
        with _computed_once(judged):
            placed = (judged.select("*", window.alias("w")).filter(F.unix_micros("w.start") >= 0)
                      .select("key", "partition", "offset", "timestamp", F.col("w.start").alias("window_start"),
                              F.col("w.end").alias("window_end"), "stream_time"))
            late = F.col("window_end") + F.expr(f"interval {grace_seconds} seconds") <= F.col("stream_time")
            added = placed.filter(~late).groupBy("key", "window_end").agg(F.count(F.lit(1)).alias("n"))
            _append_to_log(added.select(utf8_bytes(F.col("key")).alias("key"), long_to_be8(F.col("n")).alias("value"),
                                        F.col("window_end").alias("timestamp")), counts, checkpoint, batch_id)
            _write_batch(placed.filter(late), dropped, batch_id)
            now = seen.unionAll(judged.select("partition", "stream_time")).groupBy("partition").agg(F.max("_seen").alias("_seen"))
            _write_batch(now, times, batch_id)

    w = rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "1 second"})).start()


def read_grace_counts(spark: SparkSession, counts: str, width_seconds: int = 5) -> DataFrame:
    """Counts per key and window from the output log of a grace stream."""
    totals = read_log(spark, counts).groupBy("key", "timestamp").agg(F.sum(long_from_be8(F.col("value"))).alias("good_count"))
    return totals.select(F.col("key").cast("string").alias("key"), (F.col("timestamp") - F.expr(f"interval {width_seconds} seconds")).alias("window_start"),
                         F.col("timestamp").alias("window_end"), "good_count")


def start_hourly_users(spark: SparkSession, source: str, output: str, checkpoint: str,
                       log2_size: int = 14, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Sketches of the users seen in each hour, however late a record comes.

    Each micro-batch writes one HyperLogLog sketch per hour it touches, of
    ``2 ** log2_size`` registers; ``read_hourly_users`` merges them.
    """
    ev = decode_lenient(records_stream(spark, source, max_files_per_trigger)).filter(F.col("user_id").isNotNull())

    def each(batch: DataFrame, batch_id: int) -> None:
        hours = batch.groupBy(F.window("timestamp", "1 hour").alias("w")).agg(F.hll_sketch_agg("user_id", log2_size).alias("users"))
        _write_batch(hours.select(F.col("w.start").alias("window_start"), "users"), output, batch_id)

    w = ev.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def read_hourly_users(spark: SparkSession, output: str) -> DataFrame:
    """Estimated distinct users per hour over everything written so far."""
    merged = spark.read.parquet(output).groupBy("window_start").agg(F.hll_union_agg("users").alias("users"))
    return merged.select("window_start", F.hll_sketch_estimate("users").alias("approx_users"))


def start_events_ingest(spark: SparkSession, source: str, accepted: str, rejects: str, checkpoint: str,
                        lookup_log: str | None = None, named: str | None = None, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Strict ingest as a stream: typed events to one folder, rejects with reasons to another.

    With ``lookup_log`` and ``named``, accepted events whose item id is a
    live lookup id are also written to ``named`` with the item's name; the
    lookup table is built once, before the stream starts.
    """
    c = classify_strict(records_stream(spark, source, max_files_per_trigger))
    dim = None
    if lookup_log is not None and named is not None:
        from tidelog.operators.lookup import dimension_table
        dim = dimension_table(read_log(spark, lookup_log)).cache()
        dim.count()

    def each(batch: DataFrame, batch_id: int) -> None:
        with _computed_once(batch):
            ok = accepted_events(batch)
            _write_batch(ok, accepted, batch_id)
            _write_batch(rejected_events(batch), rejects, batch_id)
            if dim is not None:
                j = ok.join(dim, ok["item_id"].cast("bigint") == dim["id"])
                _write_batch(j.select("partition", "offset", "user_id", "event_type", "item_id", "name"), named, batch_id)

    w = c.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "1 second"})).start()


def _table_records(stream: DataFrame, kind: str) -> tuple[DataFrame, str, str]:
    """Changelog records of a table kind, with its key and value column names."""
    if kind == "raw":
        s = stream.filter(F.col("key").isNotNull()).select("key", "value", "partition", "offset", "timestamp")
        return s, "key", "value"
    if kind == "good":
        return good_changelog(classify_tagged(stream)), "key", "value"
    if kind == "lookup":
        from tidelog.operators.lookup import decode_lookup_log
        d = decode_lookup_log(stream).filter(F.col("id").isNotNull())
        return d.select("id", "name", "partition", "offset", "timestamp"), "id", "name"
    raise ValueError(f"kind must be 'raw', 'good' or 'lookup', not {kind!r}")


def start_latest_table(spark: SparkSession, source: str, table: str, checkpoint: str, kind: str = "raw",
                       trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a latest-value table of a log as versioned snapshots, one per micro-batch.

    ``kind``: 'raw' keeps stored key and value bytes; 'good' keeps the
    filtered, mapped tagged table (a failing update deletes); 'lookup' keeps
    the id-to-name lookup table (undecodable names delete). Each micro-batch
    merges its records into the previous snapshot (latest offset, then
    partition, wins; deletes remove keys) and writes ``version=<batch id>``.
    Readers use ``read_latest_table``, which picks the newest committed
    version. Replaying a batch rewrites its own version from the same
    inputs, so the table does not change.
    """
    s, key, value = _table_records(records_stream(spark, source, max_files_per_trigger), kind)
    carry = [c for c in s.columns if c != key]

    def each(batch: DataFrame, batch_id: int) -> None:
        with _computed_once(batch):
            merge_into(spark, table, batch, key=key, carry=carry, value=value, version=batch_id)

    w = s.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "1 second"})).start()


def start_good_changelog_coalesced(spark: SparkSession, source: str, output: str, checkpoint: str,
                                   trigger: dict | None = None, max_files_per_trigger: int | None = None
                                   ) -> StreamingQuery:
    """The filtered, mapped tagged table emitted as one update per changed key per trigger.

    The latest change per key (offset, then partition) is state; each
    trigger (2.5 s by default) writes the keys that changed, deletes as null
    values, with the batch id. The last row per key is the table's content.
    """
    cl = good_changelog(classify_tagged(records_stream(spark, source, max_files_per_trigger)))
    latest = cl.groupBy("key").agg(F.max_by(F.struct("value", "partition", "offset"),
                                            F.struct("offset", "partition")).alias("_l"))
    out = latest.select("key", F.col("_l.value").alias("value"), F.col("_l.partition").alias("partition"),
                        F.col("_l.offset").alias("offset"))

    def each(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), output, batch_id)

    w = out.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "2500 milliseconds"})).start()


def start_good_changelog(spark: SparkSession, source: str, output: str, checkpoint: str,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """The filtered, mapped tagged table's change stream written as an output log.

    Records: UTF-8 key bytes, and the mapped value as UTF-8 bytes or null for a
    delete, in the envelope that ``read_log`` reads. The file sink commits each
    micro-batch once, so a restart neither loses nor repeats a change.
    """
    cl = good_changelog(classify_tagged(records_stream(spark, source, max_files_per_trigger)))
    out = _output_records(cl, F.col("key"), utf8_bytes(F.col("value")), output)
    q = (out.writeStream.outputMode("append").format("parquet").option("path", output)
         .option("checkpointLocation", checkpoint))
    return q.trigger(**(trigger or {"processingTime": "1 second"})).start()


