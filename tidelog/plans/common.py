"""Paths and readers shared by the jobs."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tidelog.session import checkpoint_root, configure
from tidelog.sources.logs import ENVELOPE_COLUMNS, read_log, read_table

ALL_LOGS = ("event_log", "tagged_log", "lookup_log")


def table_path(root: str, name: str) -> str:
    """The Parquet path of table ``name`` under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def log(spark: SparkSession, root: str, name: str, spread: bool = False) -> DataFrame:
    """Read log table ``name`` in the envelope schema.

    ``spread`` is for jobs that spend much CPU per record (JSON decoding):
    when the files give fewer read tasks than the cluster has cores, the
    records are hash-partitioned by (partition, offset) before decoding.
    That exchange also serves the later removal of export copies, which
    groups by those columns, so it adds no shuffle. Large inputs already
    split into enough tasks and are left as they are.
    """
    configure(spark)
    df = read_log(spark, table_path(root, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if _read_tasks(df) < cores:
            df = df.repartition(cores, "partition", "offset")
    return df


def _read_tasks(df: DataFrame) -> int:
    """Number of read tasks the scan of ``df`` plans (from its file splits)."""
    return df.rdd.getNumPartitions()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder, shared by all executors, for what one run of a job writes."""
    return os.path.join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex}")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name``."""
    configure(spark)
    return read_table(spark, table_path(root, name))


def union(frames: list[DataFrame]) -> DataFrame:
    """The rows of all frames, columns matched by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def all_logs(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the three exported logs."""
    return union([log(spark, root, n).select(*ENVELOPE_COLUMNS) for n in ALL_LOGS])
