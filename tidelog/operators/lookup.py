"""Lookup tables built from a changelog, and joins against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidelog.functions.binary import long_from_be8, utf8_or_null
from tidelog.operators.tables import table_latest


def decode_lookup_log(log: DataFrame) -> DataFrame:
    """Typed rows of a lookup changelog (64-bit big-endian ids, UTF-8 names).

    ``id`` is the key read as a signed 64-bit integer when it is exactly 8
    bytes; ``raw_key`` keeps other non-null keys. ``name`` is the value when
    it is valid UTF-8; ``raw_value`` keeps other non-null values. A delete
    (null value) gives both null.
    """
    key, value = F.col("key"), F.col("value")
    name = utf8_or_null(value)
    return log.select(
        "topic", "partition", "offset", "timestamp",
        long_from_be8(key).alias("id"),
        F.when(key.isNotNull() & (F.length(key) != 8), key).alias("raw_key"),
        name.alias("name"),
        F.when(value.isNotNull() & name.isNull(), value).alias("raw_value"),
    )


def dimension_table(lookup_log: DataFrame) -> DataFrame:
    """The id-to-name table after the whole changelog.

    Records without an id are ignored; each id takes its latest record (by
    offset, then partition); a delete or a latest name that is not valid
    UTF-8 leaves the id absent. Names may repeat across ids.
    """
    decoded = decode_lookup_log(lookup_log).filter(F.col("id").isNotNull())
    return (table_latest(decoded, key="id", carry=("name", "partition", "offset"), value="name")
            .select("id", "name"))


def name_history(lookup_log: DataFrame) -> DataFrame:
    """Which name each id had from when until when: id, name, valid_from, valid_to
    (null while it holds).

    An id's records apply by their time; of equal times, the one with the highest
    offset, then partition. Deletes and undecodable names end a period. Sending
    the same name again doesn't. The changelog is windowed by id.
    """
    decoded = decode_lookup_log(lookup_log).filter(F.col("id").isNotNull())
    changes = decoded.groupBy("id", "timestamp").agg(F.max_by(F.struct("name"), F.struct("offset", "partition")).alias("_last"))
    by_id = Window.partitionBy("id").orderBy("timestamp")
    named = changes.select("id", "timestamp", F.col("_last.name").alias("name"))
    first = named.withColumn("_new", F.coalesce(~F.col("name").eqNullSafe(F.lag("name").over(by_id)) | F.lag("id").over(by_id).isNull(), F.lit(True)))
    periods = first.filter("_new").withColumn("valid_to", F.lead("timestamp").over(by_id))
    return periods.filter(F.col("name").isNotNull()).select("id", "name", F.col("timestamp").alias("valid_from"), "valid_to")


def lookup_join(records: DataFrame, table: DataFrame, on: Column, how: str = "inner",
                broadcast: bool | None = None) -> DataFrame:
    """Join records to a lookup table on a key derived from the records.

    ``broadcast=None`` leaves the strategy to Spark, which broadcasts the
    table when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``
    and otherwise shuffles, with adaptive execution revising the choice from
    runtime sizes; ``True`` forces a broadcast for tables known to be small.
    """
    t = F.broadcast(table) if broadcast else table
    return records.join(t, on, how)


def lookup_as_of(records: DataFrame, lookup_log: DataFrame, record_key: str, time_col: str = "timestamp") -> DataFrame:
    """Join each record to the name its id had at the record's time.

    The lookup changelog becomes validity intervals per id: each record of
    an id holds from its timestamp until the id's next record (ordered by
    timestamp, then offset, then partition). A record takes the interval that
    contains its time; deletes and undecodable names give no match. The
    intervals come from the changelog alone, so the join is an equi-join on
    the id with a range condition, and the record side is never grouped.
    """
    decoded = (decode_lookup_log(lookup_log).filter(F.col("id").isNotNull())
               .select("id", "name", "timestamp", "offset", "partition").distinct())
    w = Window.partitionBy("id").orderBy("timestamp", "offset", "partition")
    intervals = (decoded.withColumn("valid_to", F.lead("timestamp").over(w))
                 .filter(F.col("name").isNotNull())
                 .select(F.col("id").alias("_lid"), F.col("name"),
                         F.col("timestamp").alias("valid_from"), "valid_to"))
    r = records.alias("r")
    cond = ((F.col(record_key) == F.col("_lid"))
            & (F.col(f"r.{time_col}") >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col(f"r.{time_col}") < F.col("valid_to"))))
    return r.join(intervals, cond, "inner").drop("_lid")
