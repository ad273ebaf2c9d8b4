"""Copies of logs at a second site, with offsets of their own.

A copied partition keeps the order of its source but has offsets 0, 1, 2 and so
on without gaps. ``read_log`` reads the copy; each record also keeps its
``source_offset``. How far the copy reaches is saved beside it, under ``_copied``,
once all records of a run are written.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.operators.aggregates import PARTITION_RANGE, running_count
from tidelog.sources.logs import ENVELOPE, ENVELOPE_COLUMNS

COPY = T.StructType([*ENVELOPE.fields, T.StructField("source_offset", T.LongType(), False)])
_WHERE = ["topic", "partition"]
_ENDS = "topic string, partition int, source_next long, next long, run int"


def _read_so_far(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_copy(spark: SparkSession, site: str) -> DataFrame:
    """The copied records, with ``source_offset``."""
    return spark.read.schema(COPY).parquet(site).select(*COPY.fieldNames())


def copied_ends(spark: SparkSession, site: str) -> DataFrame:
    """Per topic and partition: the source offset to copy next, and the offset it will get."""
    return (_read_so_far(spark, os.path.join(site, "_copied"), _ENDS).groupBy(*_WHERE)
            .agg(F.max("source_next").alias("source_next"), F.max("next").alias("next"), F.max("run").alias("run")))


def not_copied(logs: DataFrame, ends: DataFrame) -> DataFrame:
    """The records past the copy's ``ends``, with ``source_next`` and ``next`` of their partition.

    The ends are one row per partition of a topic, however long the logs are, so they
    are broadcast and the records need no shuffle to meet them.
    """
    return (logs.select(*ENVELOPE_COLUMNS).join(F.broadcast(ends.drop("run")), _WHERE, "left")
            .filter(F.col("source_next").isNull() | (F.col("offset") >= F.col("source_next"))))


def copy_logs(logs: DataFrame, site: str) -> None:
    """Bring the copy of one or more logs at ``site`` up to date.

    Only records past the ones already copied are read into the copy, and copies
    that exports repeat count once. A run that failed has left some of its
    records but not its ends; the next run gives all of them the same offsets
    again and writes those that are missing. Records are numbered by ranges of
    offsets, so a large partition is spread over many tasks. A site takes one
    run at a time.
    """
    spark = logs.sparkSession
    ends = copied_ends(spark, site)
    run = (ends.agg(F.max("run")).first()[0] + 1) if not ends.isEmpty() else 0
    numbered = running_count(not_copied(logs, ends), _WHERE, order=("offset",), range_size=PARTITION_RANGE, out="_n", dedup=True)
    new = (numbered.withColumn("source_offset", F.col("offset"))
           .withColumn("offset", F.coalesce("next", F.lit(0)) + F.col("_n") - 1).select(*COPY.fieldNames()))

    def written() -> DataFrame:
        stored = T.StructType([*COPY.fields, T.StructField("run", T.IntegerType())])
        return _read_so_far(spark, site, stored).filter(F.col("run") == run)

    left = written().select(*_WHERE, "offset")
    if not left.isEmpty():
        new = new.join(left, [*_WHERE, "offset"], "left_anti")
    (new.withColumns({"table": F.col("topic"), "run": F.lit(run)})
     .write.mode("append").partitionBy("table", "run").parquet(site))
    reached = written().groupBy(*_WHERE).agg((F.max("source_offset") + 1).alias("source_next"), (F.max("offset") + 1).alias("next"))
    reached.withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(os.path.join(site, "_copied"))


def copied_positions(positions: DataFrame, site: str) -> DataFrame:
    """Reader positions translated to the copy: the columns of ``positions``, with
    ``committed_offset`` as the offset from which the group reads on there.

    A position in a gap leads to the next record, one past the end to the copy's
    end, and one in a partition that was never copied to 0. Positions that groups
    share are looked up once.
    """
    saved = [*_WHERE, "committed_offset"]
    copied = read_copy(positions.sparkSession, site).select(*_WHERE, "source_offset", "offset")
    before = (copied.join(positions.select(*saved).distinct(), _WHERE).filter("source_offset < committed_offset")
              .groupBy(*saved).agg((F.max("offset") + 1).alias("_next")))
    return (positions.join(before, saved, "left").withColumn("committed_offset", F.coalesce("_next", F.lit(0)).cast("long"))
            .select(*positions.columns))
