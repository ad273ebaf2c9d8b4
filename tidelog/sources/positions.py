"""Reader-group positions: where a group resumes in each partition."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Saved positions of reader groups, one row per (group_id, topic, partition).
GROUP_OFFSETS = T.StructType([
    T.StructField("group_id", T.StringType(), False),
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("committed_offset", T.LongType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
    T.StructField("metadata", T.StringType(), True),
])


def group_positions(offsets: DataFrame, group_id: str, topic: str) -> DataFrame:
    """(partition, committed_offset) saved by one group for one topic."""
    return (offsets.filter((F.col("group_id") == group_id) & (F.col("topic") == topic))
            .select("partition", "committed_offset").distinct())


def resume_records(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Records a group reads after a restart.

    In a partition with a saved position: the records at or past it (a
    position may fall in an offset gap or past the end). In a partition with
    none: every record, from the earliest. ``positions`` has one row per
    partition; Spark picks the join by its size.
    """
    j = log.join(positions, "partition", "left")
    return (j.filter(F.col("committed_offset").isNull()
                     | (F.col("offset") >= F.col("committed_offset")))
            .drop("committed_offset"))


def advance_positions(positions: DataFrame, processed: DataFrame, group_id: str, topic: str) -> DataFrame:
    """The group's positions after it has processed ``processed`` records.

    Per partition the new position is one past the largest processed offset,
    never behind the saved one; partitions with nothing processed keep
    their saved position. The result has the columns of the positions table,
    stamped with the time of the update, ready to replace the group's rows.
    """
    mine = positions.filter((F.col("group_id") == group_id) & (F.col("topic") == topic))
    done = processed.groupBy("partition").agg((F.max("offset") + 1).alias("_next"))
    both = mine.select("partition", "committed_offset", "metadata").join(done, "partition", "full")
    return both.select(
        F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"), "partition",
        F.greatest(F.col("committed_offset"), F.col("_next")).alias("committed_offset"),
        F.current_timestamp().alias("committed_at"), F.col("metadata"))


def save_positions(positions: DataFrame, path: str) -> None:
    """Add reader positions to the table at ``path``; earlier rows stay as history."""
    positions.select(*GROUP_OFFSETS.fieldNames()).write.mode("append").parquet(path)


def saved_positions(spark: SparkSession, path: str) -> DataFrame:
    """The furthest position saved for each (group_id, topic, partition).

    Saving the same positions twice, or older ones late, changes nothing.
    """
    rest = F.struct("committed_at", "metadata")
    return (spark.read.schema(GROUP_OFFSETS).parquet(path).groupBy("group_id", "topic", "partition")
            .agg(F.max(F.struct("committed_offset", rest.alias("rest"))).alias("last"))
            .select("group_id", "topic", "partition", "last.committed_offset", "last.rest.committed_at", "last.rest.metadata"))


def process_unread(log: DataFrame, path: str, group_id: str, topic: str, process: Callable[[DataFrame], None]) -> None:
    """Hand a group the records past its saved positions, then save its new ones.

    ``log`` holds the records of ``topic``, ``path`` the saved positions.
    Positions are saved only once ``process`` has returned: after a failure
    the group starts again where it was.
    """
    saved = saved_positions(log.sparkSession, path)
    unread = resume_records(log, group_positions(saved, group_id, topic))
    process(unread)
    save_positions(advance_positions(saved, unread, group_id, topic), path)
