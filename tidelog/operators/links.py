"""Groups and pairs that rows form with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.session import checkpoint_root


def _stars(edges: DataFrame) -> bool:
    """True when every id hangs on one smaller id that hangs on none."""
    hangs = edges.select("high")
    return (edges.groupBy("high").count().filter("count > 1").isEmpty()
            and edges.join(hangs.withColumnRenamed("high", "low"), "low", "left_semi").isEmpty())


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest id of each linked id's group: long columns ``id`` and ``group_id``.

    ``links`` has two long columns; direction, repeats and links of an id to itself
    don't matter. Each round moves an id's larger neighbours, then its smaller
    ones, to the smallest of them, so a chain shortens by a factor and the number
    of links never grows. Rounds are cut by checkpoints.
    """
    checkpoint_root(links.sparkSession)
    one, other = (F.col(f"`{c}`") for c in links.columns)
    edges = links.select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low")).filter("high > low").distinct().checkpoint()
    while not _stars(edges):
        near = edges.selectExpr("high as id", "low as neighbour").unionAll(edges.selectExpr("low as id", "high as neighbour"))
        least = near.groupBy("id").agg(F.min("neighbour").alias("least"))
        moved = near.join(least, "id").filter("neighbour > id").selectExpr("neighbour as high", "least(id, least) as low").distinct()
        lowest = moved.groupBy("high").agg(F.min("low").alias("lowest"))
        rest = moved.join(lowest, "high").filter("low > lowest").selectExpr("low as high", "lowest as low")
        edges = lowest.selectExpr("high", "lowest as low").unionAll(rest).distinct().checkpoint()
    return edges.selectExpr("high as id", "low as group_id").unionAll(edges.selectExpr("low as id", "low as group_id").distinct())


def most_shared(members: DataFrame, item: str, owner: str, top: int, part_size: int = 500) -> DataFrame:
    """For each item the ``top`` others that share most owners with it: the item,
    ``position`` from 1, ``related`` and ``common``; ties go to the smaller item.

    ``members`` may repeat. The items of an owner with many are cut into parts of
    about ``part_size``, each paired with all of the owner's items in a task of
    its own, and pairs are counted before they are shuffled.
    """
    checkpoint_root(members.sparkSession)
    held = members.select(F.col(item).alias("item"), F.col(owner).alias("owner")).distinct()
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("owner")) / part_size).cast("int")
    held = held.withColumn("parts", parts).checkpoint()
    one = held.select("owner", "item", F.pmod(F.xxhash64("item"), F.col("parts")).cast("int").alias("part"))
    other = held.select("owner", F.col("item").alias("related"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = one.join(other, ["owner", "part"]).filter("item < related").groupBy("item", "related").agg(F.count(F.lit(1)).alias("common"))
    both = pairs.select(F.inline(F.array(F.struct("item", "related", "common"),
                                         F.struct(F.col("related").alias("item"), F.col("item").alias("related"), "common"))))
    position = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("common"), "related"))
    return (both.withColumn("position", position).filter(F.col("position") <= top)
            .select(F.col("item").alias(item), "position", "related", "common"))
