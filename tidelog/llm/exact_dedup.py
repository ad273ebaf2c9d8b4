"""Exact duplicates of texts, found through an extendible-hash index on shared files.

The index is a folder. ``pages/version=<n>/bucket=<b>`` holds the entries of one
bucket, and ``directory/version=<n>`` says for each cell, the leading bits of a
hash, which bucket it belongs to and in which version that was last written.
Adding documents writes only the buckets they fall into, and a new directory.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.tables import kept, whole_text
from tidelog.session import checkpoint_root

CAPACITY = 20_000
BITS = 16
_DIRECTORY = "cell bigint, depth int, version int"
_ENTRY = "h bigint, chain int, text_sha256 string, keep_id bigint, group_size bigint"


def _bucket(cell: Column, depth: Column, bits: int) -> Column:
    """The bucket of a cell: its first ``depth`` bits behind a 1, which tells
    prefixes of different lengths apart."""
    power = F.pow(F.lit(2), depth).cast("bigint")
    return power + F.floor(cell / F.pow(F.lit(2), F.lit(bits) - depth)).cast("bigint")


def split_buckets(directory: DataFrame, hashes: DataFrame, capacity: int, bits: int) -> DataFrame:
    """The directory after its overfull buckets were split on their next bit, as
    often as needed and ``bits`` allows.

    ``hashes`` has a row for each entry ``h`` of the buckets that may have grown;
    others keep their depth. Both tables have at most 2**bits rows once counted.
    """
    cells = hashes.groupBy(F.shiftrightunsigned("h", 64 - bits).alias("cell")).agg(F.count("*").alias("n"))
    depths = F.explode(F.sequence(F.lit(0), F.lit(bits - 1))).alias("at")
    overfull = (cells.select("cell", "n", depths).groupBy("at", _bucket(F.col("cell"), F.col("at"), bits).alias("prefix"))
                .agg(F.sum("n").alias("held")).where(F.col("held") > capacity))
    split = (directory.select("cell", depths).withColumn("prefix", _bucket(F.col("cell"), F.col("at"), bits))
             .join(overfull, ["at", "prefix"]).groupBy("cell").agg((F.max("at") + 1).alias("needed")))
    return directory.join(split, "cell", "left").withColumn("depth", F.greatest("depth", F.coalesce("needed", F.lit(0)))).drop("needed")


def read_directory(spark: SparkSession, index: str, version: int, bits: int = BITS) -> DataFrame:
    """Columns cell, depth, version and bucket: 2**bits rows."""
    rows = spark.read.schema(_DIRECTORY).parquet(os.path.join(index, "directory", f"version={version}"))
    return rows.withColumn("bucket", _bucket(F.col("cell"), F.col("depth"), bits))


def _entries(spark: SparkSession, index: str, directory: DataFrame) -> DataFrame:
    """The entries of a directory's buckets, each with its bucket."""
    pages = directory.where("version is not null").select("bucket", "version").distinct()
    stored = spark.read.schema(f"{_ENTRY}, version int, bucket bigint").parquet(os.path.join(index, "pages"))
    return stored.join(F.broadcast(pages), ["bucket", "version"])  # at most one row per bucket


def add_documents(docs: DataFrame, index: str, version: int, capacity: int = CAPACITY, bits: int = BITS) -> None:
    """Write ``version`` of an index: the one before with ``docs`` added.

    Version 0 begins with one empty bucket. Texts are compared by their bytes;
    copies within a task are merged before the shuffle, so a text that fills a
    third of the table costs one row per task. Different texts that share a hash
    stand behind each other in a chain. Writing a version again replaces it.
    """
    spark = docs.sparkSession
    if version:
        old = read_directory(spark, index, version - 1, bits)
    else:
        none = F.lit(None).cast("int")
        old = spark.range(2**bits).select(F.col("id").alias("cell"), F.lit(0).alias("depth"), none.alias("version"), F.lit(1).cast("bigint").alias("bucket"))
    cell = F.shiftrightunsigned("h", 64 - bits)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).withColumn("h", F.xxhash64("text"))
    new = kept(texts.groupBy("h", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
               .select("h", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    touched = new.select(cell.alias("cell")).distinct().join(old, "cell").select("bucket").distinct()
    mine = kept(old.join(touched, "bucket", "left_semi"))  # cells of the buckets that grow
    entries = new
    if version:
        held = _entries(spark, index, mine).select(new.columns)
        entries = new.unionByName(held).groupBy("h", "text_sha256").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    grown = split_buckets(mine.select("cell", "depth"), entries.select("h"), capacity, bits).withColumn("version", F.lit(version))
    directory = old.join(touched, "bucket", "left_anti").select("cell", "depth", "version").unionByName(grown)
    folder = os.path.join(index, "directory", f"version={version}")
    directory.coalesce(1).write.mode("overwrite").parquet(folder)
    buckets = read_directory(spark, index, version, bits).select("cell", "bucket")
    placed = entries.withColumn("cell", cell).join(F.broadcast(buckets), "cell")  # 2**bits rows
    chain = F.expr("row_number() over (partition by bucket, h order by text_sha256)").cast("int")
    # Each task owns a range of buckets and hashes, so a bucket has few files.
    (placed.repartitionByRange("bucket", "h").withColumn("chain", chain).select("bucket", "h", "chain", "text_sha256", "keep_id", "group_size")
     .write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(index, "pages", f"version={version}")))


def find_documents(docs: DataFrame, index: str, version: int, bits: int = BITS) -> DataFrame:
    """The index entry of every document whose text the index holds.

    A row finds its cell's bucket in the directory, then its hash in that bucket,
    then its text along the chain. Columns as of ``exact_duplicates``.
    """
    directory = read_directory(docs.sparkSession, index, version, bits)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(whole_text()).alias("h"), F.sha2(whole_text(), 256).alias("text_sha256"))
    asked = (rows.withColumn("cell", F.shiftrightunsigned("h", 64 - bits))
             .join(F.broadcast(directory.select("cell", "bucket")), "cell"))  # 2**bits rows
    found = asked.join(_entries(docs.sparkSession, index, directory), ["bucket", "h", "text_sha256"])
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """One row per document with the row that stays for its text.

    Columns: doc_id, keep_id (the largest doc_id with the same text),
    group_size, kept, text_sha256. A null text counts as empty. A null doc_id
    is smaller than any other. Rows that repeat both id and text are marked
    alike. Other columns are not read. An empty table gives no rows. The index
    goes to a new folder under the shared checkpoint folder.
    """
    index = f"{checkpoint_root(docs.sparkSession)}/exact-{uuid4().hex}"
    add_documents(docs, index, 0, capacity)
    return find_documents(docs, index, 0)
