"""Changelog tables: latest value per key, with deletes.

A changelog is a frame of records (key, value, ...) where a record replaces
the previous one with the same key and a null value deletes the key. The
latest record of a key is the one with the highest (offset, partition);
record timestamps play no part.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = ("offset", "partition")


def table_latest(changelog: DataFrame, key: str | Sequence[str] = "key",
                 carry: Sequence[str] = ("value", "partition", "offset", "timestamp"),
                 order: Sequence[str] = ORDER, value: str = "value",
                 keep_deletes: bool = False) -> DataFrame:
    """The latest record per key; by default only keys whose latest is not a delete.

    Null keys are dropped. One hash aggregation by key with ``max_by`` over
    the order columns: the partial step runs before the shuffle, so a key
    that holds a large share of the log still sends one row per map task.
    ``keep_deletes=True`` keeps keys whose latest record is a delete (with a
    null ``value``).
    """
    keys = [key] if isinstance(key, str) else list(key)
    carry = [c for c in carry if c not in keys]
    order_col = F.struct(*[F.col(c) for c in order])
    latest = F.max_by(F.struct(*[F.col(c) for c in carry]), order_col).alias("_latest")
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    out = (changelog.filter(keyed)
           .groupBy(*keys).agg(latest)
           .select(*keys, *[F.col("_latest")[c].alias(c) for c in carry]))
    if not keep_deletes:
        out = out.filter(F.col(value).isNotNull())
    return out


def order_key(offset: str = "offset", partition: str = "partition") -> Column:
    """(offset, partition) packed into one DECIMAL(38,0) that sorts the same way.

    Partitions are non-negative 32-bit integers. A fixed-width ordering lets
    ``max_by`` of fixed-width columns run as a hash aggregate.
    """
    return F.col(offset).cast("decimal(38,0)") * F.lit(2 ** 32) + F.col(partition).cast("decimal(38,0)")


def table_filter(changelog: DataFrame, predicate: Column, value: str = "value") -> DataFrame:
    """Filter a table as a changelog: a failing update becomes a delete.

    Incoming deletes pass through untested. Filtering the records instead
    would bring back a key's older value.
    """
    v = F.col(value)
    return changelog.withColumn(value, F.when(v.isNotNull() & F.coalesce(predicate, F.lit(False)), v))


def table_map_values(changelog: DataFrame, fn: Callable[[Column], Column], value: str = "value") -> DataFrame:
    """Map each live value; deletes stay deletes."""
    v = F.col(value)
    return changelog.withColumn(value, F.when(v.isNotNull(), fn(v)))


def table_to_changelog(changelog: DataFrame, key: str = "key") -> DataFrame:
    """The change stream of a table with caching off: one row per keyed record."""
    return changelog.filter(F.col(key).isNotNull())


def coalesce_changes(changelog: DataFrame, interval: str = "2500 milliseconds", key: str = "key",
                     time_col: str = "timestamp", value: str = "value",
                     order: Sequence[str] = ORDER) -> DataFrame:
    """One update per changed key per interval, as a cached table emits.

    Within each interval of ``time_col`` only the key's last change (by
    offset, then partition) is kept, a delete included.
    """
    w = F.window(F.col(time_col), interval)
    carry = [value, *[c for c in order]]
    return (changelog.groupBy(key, w.alias("interval"))
            .agg(F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order])).alias("_l"))
            .select(F.col(key), F.col("interval.end").alias("emitted_at"),
                    *[F.col("_l")[c].alias(c) for c in carry]))


def table_changes(changelog: DataFrame, before: Column, key: str = "key", value: str = "value",
                  order: Sequence[str] = ORDER) -> DataFrame:
    """What turns the table of the records marked ``before`` into that of all records.

    One row per key that differs: key, change ('insert', 'update' or 'delete'),
    old_value and new_value. Both tables come from one aggregation, whose partial
    step runs before the shuffle; null keys are dropped.
    """
    latest = F.struct(*[F.col(c) for c in order])
    both = (changelog.filter(F.col(key).isNotNull()).withColumn("_before", F.coalesce(before, F.lit(False))).groupBy(key)
            .agg(F.max_by(F.struct(value), F.when(F.col("_before"), latest)).alias("_old"), F.max_by(F.struct(value), latest).alias("_new")))
    old, new = F.col("_old")[value], F.col("_new")[value]
    change = F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    return both.filter(~old.eqNullSafe(new)).select(key, change.alias("change"), old.alias("old_value"), new.alias("new_value"))


def merge_latest(snapshot: DataFrame, changes: DataFrame, key: str = "key",
                 carry: Sequence[str] = ("value", "partition", "offset", "timestamp"),
                 order: Sequence[str] = ORDER, value: str = "value",
                 keep_deletes: bool = False) -> DataFrame:
    """Upsert changes into a snapshot of latest values.

    Per key, a change later than the snapshot's record (higher offset, then
    partition) replaces it, a delete removes it, and new keys are inserted.
    Applying the same changes twice gives the same table. Changes may hold
    older records than the snapshot only if it was made, and is kept, with
    ``keep_deletes``: a deleted key's older value is then known to be old.
    """
    cols = [key, *carry]
    both = snapshot.select(*cols).unionByName(changes.select(*cols))
    return table_latest(both, key=key, carry=carry, order=order, value=value, keep_deletes=keep_deletes)
