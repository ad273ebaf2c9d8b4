"""A reproducible shuffle of all rows into shards, by a Feistel permutation."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.tables import kept, row_id, whole_text

ROUNDS = 6
_PLACE_BITS = 33  # monotonically_increasing_id keeps the partition above these


def feistel(x: Column, rows: int, seed: int) -> Column:
    """One pass of a keyed permutation of the numbers below ``_domain(rows)``.

    A number is a pair (left, right); each round adds a hash of one half to the
    other, which can always be undone, so no two numbers meet.
    """
    a, b = _sides(rows)
    half = F.struct(F.floor(x / F.lit(b)).cast("long").alias("l"), F.pmod(x, F.lit(b)).alias("r"))
    step = lambda s, i: F.when(
        i % 2 == 0, F.struct(F.pmod(s.l + F.pmod(F.xxhash64(s.r, i, F.lit(seed)), F.lit(a)), F.lit(a)).alias("l"), s.r.alias("r")),
    ).otherwise(F.struct(s.l.alias("l"), F.pmod(s.r + F.pmod(F.xxhash64(s.l, i, F.lit(seed)), F.lit(b)), F.lit(b)).alias("r")))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), half, step, lambda s: s.l * F.lit(b) + s.r)


def _sides(rows: int) -> tuple[int, int]:
    a = max(1, isqrt(max(rows, 1)))
    return a, -(-max(rows, 1) // a)


def _domain(rows: int) -> int:
    a, b = _sides(rows)
    return a * b


def longest_walk(spark, rows: int, seed: int) -> int:
    """Passes after which every row number has landed below ``rows``.

    A walk only leaves the row numbers through the few numbers between ``rows``
    and the size of the domain (less than its square root), so following those
    gives the exact bound.
    """
    steps, out = 1, spark.range(rows, _domain(rows) if rows else 0)
    while out.limit(1).count():
        out = kept(out.select(feistel(F.col("id"), rows, seed).alias("id")).where(F.col("id") >= rows))
        steps += 1
    return steps


def permuted(number: Column, rows: int, steps: int, seed: int) -> Column:
    """The place of a row number in the shuffled order of ``rows`` rows."""
    at = feistel(number, rows, seed)
    for _ in range(steps - 1):
        at = F.when(at < rows, at).otherwise(feistel(at, rows, seed))
    return at


def numbered(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Rows with a gapless ``number`` from 0 in the given order, and how many there are.

    Rows are sorted by range over all tasks; only a count per task is added up.
    """
    placed = kept(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", _PLACE_BITS)
    counts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = kept(counts.select("part", F.expr("sum(n) over (order by part) - n").alias("before"), "n"))
    total = before.agg(F.sum("n")).first()[0] or 0
    out = placed.withColumn("part", part).join(F.broadcast(before.drop("n")), "part")  # a row per task
    return out.withColumn("number", F.col("before") + F.col("place").bitwiseAND(2**_PLACE_BITS - 1)).drop("part", "before", "place"), total


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 42) -> DataFrame:
    """Deal all documents into ``shards`` shards whose counts differ by one at most.

    Columns: doc_id, size (UTF-8 bytes and one more), text_crc32, shard, and
    slot (the place within the shard, gapless from 0). The same rows and seed
    give the same result, and (shard, slot) follows from a row's number alone:
    its shuffled place modulo, and divided by, the number of shards. Rows are
    numbered by doc_id, nulls last, then by text; rows that repeat both take
    neighbouring numbers. A null text has no bytes. Other columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_id().alias("o"),
                       (F.octet_length(whole_text()) + 1).cast("long").alias("size"),
                       F.crc32(whole_text().cast("binary")).alias("text_crc32"), F.xxhash64(whole_text()).alias("h"))
    rows, total = numbered(rows, ["o", "h"])
    steps = longest_walk(docs.sparkSession, total, seed)
    placed = rows.withColumn("p", permuted(F.col("number"), total, steps, seed))
    return placed.select("doc_id", "size", "text_crc32", F.pmod("p", F.lit(shards)).cast("int").alias("shard"),
                         F.floor(F.col("p") / shards).cast("long").alias("slot"))
