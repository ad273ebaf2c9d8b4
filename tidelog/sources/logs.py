"""Logs in the envelope schema of a log source.

A log is a partitioned append-only sequence of records. Exported copies can
hold the same record more than once; a record is identified by
(topic, partition, offset) and its copies are identical, so ``records``
removes them with a hash aggregate over whichever columns a job still needs
(after decoding, so the shuffle carries only those columns).
"""

from __future__ import annotations

import glob
import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.operators.spread import tasks_for

# The envelope of a log record, as a log source delivers it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table."""
    return spark.read.parquet(path)


def read_log(spark: SparkSession, *paths: str) -> DataFrame:
    """Read an exported log (Parquet, in one or more places) in the envelope schema."""
    return spark.read.schema(ENVELOPE).parquet(*paths).select(*ENVELOPE_COLUMNS)


def read_log_so_far(spark: SparkSession, path: str) -> DataFrame:
    """Read a log that may not have been written yet; then it is empty."""
    try:
        return read_log(spark, path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ENVELOPE)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, on any storage that Spark reads, is one file."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    storage = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return storage.exists(where) and storage.getFileStatus(where).isFile()


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of exported log files (or one file) as an unbounded stream.

    The stream's position is kept in the query's checkpoint, which plays the
    part of a reader group's saved offsets.
    """
    r = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        # a single exported file: read it as the one-file listing of its folder
        r = r.option("basePath", os.path.dirname(path))
        path = glob.escape(path[:-1]) + "[" + path[-1] + "]"
    return r.parquet(path)


def kafka_options(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                  extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for Spark's Kafka source: subscribe to one topic.

    With no saved position a reader starts at the earliest record; a
    streaming query's checkpoint then keeps its position.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": starting_offsets}
    opts.update(extra or {})
    return opts


def read_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Batch read of a Kafka topic, projected to the envelope schema."""
    return spark.read.format("kafka").options(**options).load().select(*ENVELOPE_COLUMNS)


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Streaming read of a Kafka topic, projected to the envelope schema."""
    return spark.readStream.format("kafka").options(**options).load().select(*ENVELOPE_COLUMNS)


def records(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per record: drop the identical copies that exports repeat.

    ``columns`` must include what identifies a record in this frame
    (``partition`` and ``offset`` for a single topic; add ``topic`` when
    logs are mixed). Copies of a record are equal in every column, so a
    plain ``distinct`` over any projection that keeps the identity is exact
    and runs as a hash aggregate with a map-side partial step.
    """
    if columns is not None:
        df = df.select(*columns)
    return df.distinct()


def messages(log: DataFrame) -> DataFrame:
    """One record per message: a producer that sends a record again, unsure
    whether it arrived, repeats its key, value and timestamp in the same partition.

    The smallest offset stays; ``sendings`` counts the records. Nulls equal
    each other. Export copies, which share an offset, count once. Both steps
    use one exchange of the rows, whose size is read first to give it enough tasks.
    """
    same = ["partition", "key", "value", "timestamp"]
    sent = log.select(*same, "offset").repartition(tasks_for(log), *same).distinct()
    return sent.groupBy(*same).agg(F.min("offset").alias("offset"), F.count(F.lit(1)).alias("sendings"))
