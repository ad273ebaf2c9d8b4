"""One table of records per topic, loaded from exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.session import checkpoint_root
from tidelog.sources.logs import ENVELOPE_COLUMNS, read_log_so_far

_ID = ["topic", "partition", "offset"]


def topic_table(tables: str, topic: str) -> str:
    """Where the table of ``topic`` lies in a folder of topic tables; ``read_log`` reads it."""
    return os.path.join(tables, f"table={topic}")


def load_export(export: DataFrame, tables: str) -> DataFrame:
    """Add an export's records to the topic tables in ``tables``, each record once.

    Records that a table holds already, and copies within the export, are left
    out, so loading an export again, or after a failed load, adds what is
    missing. The records are shuffled once, by their identity. Returns per
    topic and partition of the export the rows read and the records added.
    Tables take one load at a time.
    """
    spark = export.sparkSession
    checkpoint_root(spark)

    def held(out: str) -> DataFrame:
        return read_log_so_far(spark, tables).groupBy("topic", "partition").agg(F.count(F.lit(1)).alias(out))

    before = held("_before").checkpoint()
    new = (export.select(*ENVELOPE_COLUMNS).repartition(*_ID).distinct()
           .join(read_log_so_far(spark, tables).select(*_ID), _ID, "left_anti"))
    new.withColumn("table", F.col("topic")).write.mode("append").partitionBy("table").parquet(tables)
    read = export.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("rows_read"))
    report = read.join(held("_after"), ["topic", "partition"]).join(before, ["topic", "partition"], "left")
    return report.select("topic", "partition", "rows_read",
                         (F.col("_after") - F.coalesce("_before", F.lit(0))).alias("records_added")).checkpoint()
