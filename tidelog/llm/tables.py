"""Reading documents, keys of texts, and groups of linked rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.session import checkpoint_root

LAST_ID = 2**63 - 1


def row_id(name: str = "doc_id") -> Column:
    """The id as a long; a null id comes after every other."""
    return F.coalesce(F.col(name).cast("long"), F.lit(LAST_ID))


def whole_text(name: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def text_keys(text: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes that stand for a text in joins."""
    return F.xxhash64(text), F.xxhash64(F.lit(1), text)


def text_bytes(docs: DataFrame) -> int:
    """Bytes of all texts, which sets how many parts a job deals them into."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def kept(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read from there, so
    that they are computed once and outlive a lost executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: columns ``id``, ``root``.

    ``links`` has two long columns ``a`` and ``b``. Each round hangs the larger
    neighbours of every id on its smallest neighbour, then does the same with
    the smaller ones, until nothing changes. The minimum of an id's neighbours
    is taken before the shuffle, so an id with very many links is no burden.
    """
    def smallest(e: DataFrame) -> DataFrame:
        return e.groupBy("a").agg(F.min("b").alias("least"))

    both = lambda e: e.unionAll(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    shape = lambda e: tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    edges = kept(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = shape(edges)
    while seen[0]:
        around = both(edges)
        large = (around.join(smallest(around), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        small = large.join(smallest(large), "a")
        edges = kept(small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                    F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                     .select("e.*").where("a != b").distinct())
        now = shape(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
