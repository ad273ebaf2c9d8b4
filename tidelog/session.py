"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the results depend on: a JSON member that repeats keeps its last
# value, which the event decoders rely on.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Recommended settings for sessions built here: UTC times, adaptive
# execution re-planning joins and skewed partitions from runtime sizes, and
# streaming state (record ids, counts, windows) kept in RocksDB, which spills
# to disk instead of holding every key in executor memory.
JOB_CONF = {
    **REQUIRED_CONF,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply REQUIRED_CONF to an existing session and return it."""
    for k, v in REQUIRED_CONF.items():
        spark.conf.set(k, v)
    return spark


def build_session(master: str | None = None, app_name: str = "tidelog",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with JOB_CONF applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in JOB_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a fresh temporary folder is created and
    registered; on a cluster an unset value is an error, because a folder
    local to one machine would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return d
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidelog-ckpt-"))
    return sc.getCheckpointDir()
