"""Counts per key and category, exact distinct counts, running totals.

Running totals and running maxima are prefix scans. A window over a whole
key or log partition would put all of its rows in one task, so both scans
here run in two levels: rows are cut into ranges of the order column, each
range is scanned in its own window partition, and a small per-range summary
supplies what came before the range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.operators.spread import tasks_for

# Offsets per range in the two-level scans: bounds the rows one window
# partition holds, whatever the share of a key or partition in the log.
DEFAULT_RANGE = 1 << 20
# The same where groups are log partitions: few and large, so that many small
# ranges fill the tasks evenly.
PARTITION_RANGE = 1 << 16


def count_by_key(df: DataFrame, key: str | Sequence[str] = "key", out: str = "count") -> DataFrame:
    """Rows per key over all time (partial counts are combined before the shuffle)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def count_by_category(df: DataFrame, col: str, categories: Sequence[str],
                      name: str = "category", out: str = "count") -> DataFrame:
    """One row per listed category with its exact-match count, zero when unseen.

    A single aggregate computes every category's count, then the columns
    are turned into rows, so categories never seen still report 0 and other
    values are ignored.
    """
    aggs = [F.count_if(F.col(col) == F.lit(c)).alias(f"_c{i}") for i, c in enumerate(categories)]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(f"_c{i}").alias(out)) for i, c in enumerate(categories)]))
    return wide.select(stacked.alias("_s")).select(f"_s.{name}", f"_s.{out}")


def distinct_count(df: DataFrame, col: str, out: str = "distinct") -> DataFrame:
    """Exact number of distinct non-null values of ``col`` (one row)."""
    return df.agg(F.count_distinct(F.col(col)).alias(out))


def _range_of(order_col: str, range_size: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(range_size)).cast("bigint")


def _ranged(df: DataFrame, group: list[str], order_col: str, range_size: int, dedup: bool, tasks: int | None = None) -> DataFrame:
    """Rows cut into (group, range) and hash-partitioned by them, into as many
    tasks as their size asks for unless ``tasks`` is given.

    With ``dedup`` the identical copies of a row are removed after that
    exchange, so removing copies, the window and the per-range summary all
    use one shuffle of the rows.
    """
    d = df.withColumn("_range", _range_of(order_col, range_size))
    # Rows with a null group or order value join nothing later; dropping them
    # here, before the exchange, keeps both consumers of this frame identical,
    # so the exchange is computed once and reused.
    keyed = F.col("_range").isNotNull()
    for g in group:
        keyed = keyed & F.col(g).isNotNull()
    d = d.filter(keyed).repartition(tasks or tasks_for(df), *group, "_range")
    return d.distinct() if dedup else d


def running_count(df: DataFrame, key: str | Sequence[str], order: Sequence[str] = ("offset", "partition"),
                  range_size: int = DEFAULT_RANGE, out: str = "running_count", dedup: bool = False) -> DataFrame:
    """Number of rows of the key at or before each row, in ``order``.

    The first order column (an offset) is cut into ranges; the rank inside a
    (key, range) window plus the counts of the key's earlier ranges gives the
    running count. ``dedup`` removes identical copies of rows first. Rows
    with a null key or order value are dropped.
    """
    keys = [key] if isinstance(key, str) else list(key)
    d = _ranged(df, keys, order[0], range_size, dedup)
    per_range = d.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = (per_range.withColumn("_before", F.coalesce(F.sum("_n").over(
        Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .drop("_n"))
    ranked = d.withColumn("_rank", F.row_number().over(
        Window.partitionBy(*keys, "_range").orderBy(*order)))
    return (ranked.join(before, [*keys, "_range"])
            .withColumn(out, (F.col("_rank") + F.col("_before")).cast("bigint"))
            .drop("_range", "_rank", "_before"))


def running_max(df: DataFrame, group: Sequence[str], value: str, order: str = "offset",
                range_size: int = PARTITION_RANGE, inclusive: bool = True,
                out: str = "running_max", dedup: bool = False, tasks: int | None = None) -> DataFrame:
    """Largest ``value`` among the group's rows at or before (or strictly before) each row.

    ``order`` must be unique within a group (after ``dedup`` removes
    identical copies, if asked). Null when nothing precedes. Rows with a
    null group or order value are dropped. Rows are counted first, to spread
    them over enough tasks; give ``tasks`` where they can be read only once.
    """
    group = list(group)
    d = _ranged(df, group, order, range_size, dedup, tasks)
    # The count keeps the removal of copies on this side too, so that both
    # sides of the join below read one and the same exchange.
    per_range = d.groupBy(*group, "_range").agg(F.max(value).alias("_m"), F.count(F.lit(1)).alias("_n"))
    before = (per_range.filter("_n > 0").withColumn("_before", F.max("_m").over(
        Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
        .drop("_m", "_n"))
    end = 0 if inclusive else -1
    inside = d.withColumn("_inside", F.max(value).over(
        Window.partitionBy(*group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, end)))
    return (inside.join(before, [*group, "_range"])
            .withColumn(out, F.greatest(F.col("_inside"), F.col("_before")))
            .drop("_range", "_inside", "_before"))
