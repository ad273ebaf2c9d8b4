"""Publishing rows as log records: keys and values as bytes."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions.binary import long_to_be8, utf8_bytes
from tidelog.session import checkpoint_root
from tidelog.sources.logs import ENVELOPE, ENVELOPE_COLUMNS, read_log_so_far

# JSON short escapes for control characters, as the JSON grammar names them.
_SHORT_ESCAPES = [("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t"), ("\b", "\\b"), ("\f", "\\f")]


def json_string(s: Column) -> Column:
    """Text as a JSON string literal.

    '"' and '\\' are escaped, control characters below U+0020 use the short
    escapes where JSON has one and ``\\u00xx`` (lowercase hex) otherwise;
    everything else stays literal UTF-8. Only text that holds a control
    character goes through the per-character rewrite.
    """
    e = F.replace(s, F.lit("\\"), F.lit("\\\\"))
    e = F.replace(e, F.lit('"'), F.lit('\\"'))

    def one(c: Column) -> Column:
        out = None
        for raw, esc in _SHORT_ESCAPES:
            out = (F.when(c == raw, F.lit(esc)) if out is None else out.when(c == raw, F.lit(esc)))
        return out.when(F.ascii(c) < 32, F.format_string("\\u%04x", F.ascii(c))).otherwise(c)

    ctrl = F.array_join(F.transform(F.split(e, ""), one), "")
    e = F.when(s.rlike(r"[\x00-\x1f]"), ctrl).otherwise(e)
    return F.concat(F.lit('"'), e, F.lit('"'))


def plain_decimal(sci: Column) -> Column:
    """Rewrite a number printed as ``d.ddde±n`` without the exponent.

    The digits are kept as they are; only the decimal point moves. At least
    one digit stays after the point.
    """
    neg = sci.startswith("-")
    body = F.regexp_replace(sci, "^-", "")
    mant = F.regexp_extract(body, r"^([0-9.]+)", 1)
    exp = F.regexp_extract(body, r"[eE]([+-]?[0-9]+)$", 1).cast("int")
    digits = F.regexp_replace(mant, r"\.", "")
    point = F.when(F.instr(mant, ".") > 0, F.instr(mant, ".") - 1).otherwise(F.length(mant))
    int_len = point + exp
    n = F.length(digits)
    big = F.when(n <= int_len, F.concat(digits, F.repeat(F.lit("0"), int_len - n), F.lit(".0"))) \
           .otherwise(F.concat(F.substr(digits, F.lit(1), int_len), F.lit("."),
                               F.substr(digits, int_len + 1)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -int_len), digits)
    moved = F.when(int_len > 0, big).otherwise(small)
    moved = F.regexp_replace(F.regexp_replace(moved, r"(\.[0-9]*?)0+$", "$1"), r"\.$", ".0")
    return F.when(neg, F.concat(F.lit("-"), moved)).otherwise(moved)


# Digits after the point tried inline before the general search.
_FAST_DIGITS = 8


def shortest_decimal(x: Column) -> Column:
    """A finite double as the shortest plain decimal that reads back as it.

    No exponent and at least one digit after the point (``1772409600.5``,
    ``1772409600.0``). Candidates with 1 to 8 digits after the point are
    tried in order and the first that parses back to the same double is
    kept. Otherwise the shortest number of significant digits that reads
    back is found among the 1 to 17 digit exponent forms, and the point is
    moved to drop the exponent.
    """
    cands = []
    for n in range(1, _FAST_DIGITS + 1):
        s = F.format_string(f"%.{n}f", x)
        cands.append(F.when((F.abs(x) < 1e15) & (s.cast("double") == x), s))
    sci = F.transform(F.sequence(F.lit(0), F.lit(16)),
                      lambda p: F.printf(F.concat(F.lit("%."), p.cast("string"), F.lit("e")), x))
    first = F.element_at(F.filter(sci, lambda t: t.cast("double") == x), 1)
    return F.coalesce(*cands, plain_decimal(first))


def events_publish(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed events as activity records (key, value text), plus the rejects.

    The key is ``user_id`` in decimal; the value is
    ``{"event_type":E,"user_id":U,"item_id":I,"timestamp":T}`` with no white
    space. Rows with a null field or a NaN or infinite timestamp cannot be
    written that way and are returned as the second frame. Repeated rows are
    published again.
    """
    ts = F.col("timestamp")
    ok = (F.col("event_type").isNotNull() & F.col("user_id").isNotNull()
          & F.col("item_id").isNotNull() & ts.isNotNull()
          & ~F.isnan(ts) & (F.abs(ts) != float("inf")))
    ok = F.coalesce(ok, F.lit(False))
    good = events.filter(ok)
    rejects = events.filter(~ok)
    value = F.concat(
        F.lit('{"event_type":'), json_string(F.col("event_type")),
        F.lit(',"user_id":'), F.col("user_id").cast("string"),
        F.lit(',"item_id":'), F.col("item_id").cast("string"),
        F.lit(',"timestamp":'), shortest_decimal(ts),
        F.lit("}"))
    return good.select(F.col("user_id").cast("string").alias("key"), value.alias("value")), rejects


def dimension_publish(rows: DataFrame, id_col: str = "pos", name_col: str = "word") -> DataFrame:
    """A lookup table as changelog records: 8-byte big-endian id, UTF-8 name.

    Duplicate names stay under each id; a null name becomes a delete.
    """
    return rows.select(long_to_be8(F.col(id_col)).alias("key"), utf8_bytes(F.col(name_col)).alias("value"))


def encode_records(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """Select record key and value columns, already encoded as bytes.

    Build them with ``utf8_bytes`` for text and ``long_to_be8`` for 64-bit
    integers; a null value stays null (a delete).
    """
    return df.select(key.alias("key"), value.alias("value"))


def append_records(df: DataFrame, path: str, topic: str, partitions: int = 8, after: DataFrame | None = None) -> None:
    """Append (key, value) records to a file log that ``read_log`` and
    ``read_log_stream`` can read.

    Records of a key share a partition (the CRC-32 of the key bytes modulo
    ``partitions``) and keep the order of ``df``; those
    without a key are dealt over all partitions. Offsets go on, without gaps,
    from the last one in the folder, so a log has one writer at a time. Where
    the log's earlier records lie elsewhere, ``after`` is those records. Only a
    count per task and partition is added up to number the records, so a hot
    key stays spread over the tasks that hold it.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    place = F.monotonically_increasing_id()
    rows = (df.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), place.alias("_place"))
            .withColumn("partition", F.pmod(F.coalesce(F.crc32("key"), F.col("_place")), F.lit(partitions)).cast("int"))
            .withColumn("_task", F.shiftright("_place", 33))
            .checkpoint())
    counts = rows.groupBy("partition", "_task").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("partition", "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    old = read_log_so_far(spark, path).select("partition", "offset")
    if after is not None:
        old = old.unionAll(after.select("partition", "offset"))
    ends = old.groupBy("partition").agg((F.max("offset") + 1).alias("_next"))
    first = first.join(ends, "partition", "left").withColumn("_first", F.col("_first") + F.coalesce("_next", F.lit(0)))
    rank = F.row_number().over(Window.partitionBy("partition", "_task").orderBy("_place"))
    numbered = (rows.withColumn("_rank", rank).join(first, ["partition", "_task"])
                .withColumn("offset", F.col("_first") + F.col("_rank") - 1)
                .withColumns({"topic": F.lit(topic), "timestamp": F.current_timestamp()}))
    numbered.select(*ENVELOPE_COLUMNS).write.mode("append").parquet(path)


def append_batch(df: DataFrame, path: str, ends: str, batch_id: int, topic: str, partitions: int = 8) -> None:
    """Append a stream's micro-batch of (key, value) records to a file log, once.

    The records of a micro-batch make up one folder, which is replaced when the
    batch runs again after a failure; what a failed run left is never read.
    Keys are dealt to partitions as in ``append_records``, and offsets go on
    from the batch before, whose ends are kept under ``ends``. Within a batch,
    records are in the order of their ``timestamp`` (the present time if ``df``
    has none), then key and value, so a repeated batch gets the same offsets.
    """
    spark = df.sparkSession
    schema = "partition int, next bigint"
    old = (spark.read.schema(schema).parquet(os.path.join(ends, f"batch={batch_id - 1}")) if batch_id
           else spark.createDataFrame([], schema))
    time = F.col("timestamp") if "timestamp" in df.columns else F.current_timestamp()
    rows = df.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), time.alias("timestamp"))
    rows = rows.withColumn("partition", F.pmod(F.coalesce(F.crc32("key"), F.xxhash64("value")), F.lit(partitions)).cast("int"))
    rank = F.row_number().over(Window.partitionBy("partition").orderBy("timestamp", "key", "value"))
    numbered = (rows.withColumn("_rank", rank).join(F.broadcast(old), "partition", "left")  # one row per partition
                .withColumn("offset", F.coalesce("next", F.lit(0)) + F.col("_rank") - 1).withColumn("topic", F.lit(topic)))
    folder = os.path.join(path, f"batch={batch_id}")
    numbered.select(*ENVELOPE_COLUMNS).write.mode("overwrite").parquet(folder)
    new = spark.read.schema(ENVELOPE).parquet(folder).select("partition", (F.col("offset") + 1).alias("next"))
    now = old.unionAll(new).groupBy("partition").agg(F.max("next").alias("next"))
    now.coalesce(1).write.mode("overwrite").parquet(os.path.join(ends, f"batch={batch_id}"))


def write_log(df: DataFrame, path: str | None = None, kafka: dict[str, str] | None = None,
              topic: str | None = None) -> None:
    """Write (key, value) records to a log: Kafka when options are given, else files.

    In files, records that already have an envelope keep it, as when a log is
    copied; others get one from ``append_records``, with the folder's name as
    the default ``topic``. A failed write raises, so nothing is reported as sent
    that was not.
    """
    if kafka is not None:
        df.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value") \
          .write.format("kafka").options(**kafka).save()
    elif set(ENVELOPE_COLUMNS) <= set(df.columns):
        df.select(*ENVELOPE_COLUMNS).write.mode("append").parquet(path)
    else:
        append_records(df, path, topic or path.rstrip("/").rsplit("/", 1)[-1])
