"""Latest-value tables in one folder, of which a merge rewrites only what changed.

Keys are dealt into buckets by their hash. Each merge writes a file of changes
for every bucket it touches under ``<table>/version=<n>`` and leaves all other
files alone. Its commit, under ``<table>/_committed/version=<n>``, lists the files
that make up each bucket; readers take the newest one and, per key, the latest
record. A bucket with too many files is written anew, so reading stays cheap.

A merge without a commit is never read, and repeating one from the same inputs
changes nothing. Deleted keys are kept as records without a value, so that an
older record that arrives later can't revive one.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.operators.tables import ORDER, table_latest

# For small tables; a table of terabytes should be created with thousands.
BUCKETS = 32
MOST_FILES = 8
_COMMIT = "bucket int, part bigint, buckets int, key string, value string, order array<string>, schema string"


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Committed version numbers of a table, oldest first (a small list)."""
    try:
        rows = spark.read.parquet(os.path.join(table, "_committed")).select("version").distinct().collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(r.version for r in rows)


def _commit(spark: SparkSession, table: str, version: int) -> list:
    """Which versions hold files of each bucket; at most buckets times files rows."""
    return spark.read.schema(_COMMIT).parquet(os.path.join(table, "_committed", f"version={version}")).collect()


def _records(spark: SparkSession, table: str, files: Sequence[tuple[int, int]], schema: T.StructType) -> DataFrame:
    """The stored records of (bucket, version) files."""
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(table, f"version={part}", f"bucket={bucket}") for bucket, part in files])


def _bucket(columns: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


def read_version(spark: SparkSession, table: str, version: int, near: DataFrame | None = None) -> DataFrame:
    """The live keys of one version of the table.

    ``near`` has the columns that place the table's rows, in their order and types; then only the
    buckets that can hold rows with its values are read.
    """
    rows = _commit(spark, table, version)
    how = rows[0]
    schema = T.StructType.fromJson(json.loads(how.schema))
    files = [(r.bucket, r.part) for r in rows if r.bucket is not None]
    if near is not None:
        wanted = {b for (b,) in near.select(_bucket(near.columns, how.buckets)).distinct().collect()}  # at most one row a bucket
        files = [f for f in files if f[0] in wanted]
    merges = Counter(bucket for bucket, _ in files)
    once = [f for f in files if merges[f[0]] == 1]
    several = [f for f in files if merges[f[0]] > 1]
    live = _records(spark, table, once, schema).filter(F.col(how.value).isNotNull())
    if not several:
        return live
    latest = table_latest(_records(spark, table, several, schema), key=how.key, carry=schema.names[1:], order=how.order, value=how.value)
    return live.unionByName(latest) if once else latest


def read_latest_table(spark: SparkSession, table: str) -> DataFrame:
    """The newest committed version of the table."""
    versions = committed_versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table}")
    return read_version(spark, table, versions[-1])


def merge_into(spark: SparkSession, table: str, changes: DataFrame, key: str = "key",
               carry: Sequence[str] = ("value", "partition", "offset", "timestamp"),
               order: Sequence[str] = ORDER, value: str = "value", version: int | None = None,
               buckets: int = BUCKETS, most_files: int = MOST_FILES, place: Sequence[str] = ()) -> int:
    """Upsert changelog records into a latest-value table and commit a new version.

    Per key the latest record (by ``order``) wins and a null ``value``
    deletes the key; keys only in the changes are inserted. The new version
    number is returned. Merging the same changes again gives the same rows.
    Only buckets that hold changed keys get a new file; one that would have
    more than ``most_files`` is written as a whole. ``buckets`` counts when the
    table is created. Rows are placed by their key, or by the columns ``place``, which
    must be the same in all records of a key and in every merge.
    """
    place = place or (key,)
    versions = committed_versions(spark, table)
    prior = [v for v in versions if version is None or v < version]
    if version is None:
        version = (versions[-1] + 1) if versions else 0
    held = _commit(spark, table, prior[-1]) if prior else []
    buckets = held[0].buckets if held else buckets
    files: dict[int, list[int]] = {}
    for r in held:
        if r.bucket is not None:
            files.setdefault(r.bucket, []).append(r.part)
    carry = [c for c in carry if c != key]
    changes = changes.select(key, *carry)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in changes.schema])
    folder = os.path.join(table, f"version={version}")

    def write(records: DataFrame, mode: str) -> None:
        latest = table_latest(records, key=key, carry=carry, order=order, value=value, keep_deletes=True)
        placed = latest.withColumn("bucket", _bucket(place, buckets))
        placed.repartition("bucket").write.mode(mode).partitionBy("bucket").parquet(folder)

    full = [b for b, parts in files.items() if len(parts) >= most_files]
    if full:
        # The few buckets whose files are put together, with what changes in them now.
        changed = changes.withColumn("bucket", _bucket(place, buckets))
        stored = _records(spark, table, [(b, p) for b in full for p in files[b]], schema)
        write(stored.unionByName(changed.filter(F.col("bucket").isin(full)).drop("bucket")), "overwrite")
        write(changed.filter(~F.col("bucket").isin(full)).drop("bucket"), "append")
    else:
        write(changes, "overwrite")
    # The folders' names tell which buckets were written; the rows need not be read for it.
    written = spark.read.schema("bucket int").parquet(folder).inputFiles()
    for b in sorted({int(os.path.basename(os.path.dirname(f)).removeprefix("bucket=")) for f in written}):
        files[b] = [version] if b in full else [*files.get(b, []), version]
    how = (buckets, key, value, list(order), schema.json())
    rows = [(b, part, *how) for b, parts in files.items() for part in parts] or [(None, None, *how)]
    spark.createDataFrame(rows, _COMMIT).coalesce(1).write.mode("overwrite").parquet(os.path.join(table, "_committed", f"version={version}"))
    return version


def superseded_files(spark: SparkSession, table: str, keep: int = 1) -> list[str]:
    """Folders that none of the newest ``keep`` versions reads, for the storage's
    own clean-up; nothing here deletes them."""
    versions = committed_versions(spark, table)
    held = [{(r.bucket, r.part) for r in _commit(spark, table, v) if r.bucket is not None} for v in versions]
    needed = set().union(*held[-keep:]) if keep else set()
    return sorted(os.path.join(table, f"version={part}", f"bucket={bucket}") for bucket, part in set().union(*held) - needed)
