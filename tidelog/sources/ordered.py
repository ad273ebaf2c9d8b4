"""Log files that a stream reads in offset order."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.aggregates import PARTITION_RANGE, running_count
from tidelog.session import checkpoint_root
from tidelog.sources.logs import ENVELOPE, ENVELOPE_COLUMNS, read_log_so_far

_WHERE = ["topic", "partition"]


def write_in_order(log: DataFrame, path: str, records_per_file: int = 1_000_000) -> int:
    """Add a log's records to the folder ``path`` so that ``read_log_stream`` gets each
    partition in offset order, whatever files they came in; returns the rounds written.

    A file stream reads files by the time they were written. So the records are cut
    into slices, with up to ``records_per_file`` of each partition, and written one
    slice after the other, each partition in one file. However many files a
    micro-batch takes, no record comes before an earlier one of its partition.

    Copies that exports repeat count once, and only records past those already in
    the folder are added. A slice of a partition is there as a whole or not at all,
    so after a failure the next call goes on where it stopped. Each record is
    staged once in the shared checkpoint folder. On storage that keeps whole seconds
    only, choose slices that take longer than that to write.
    """
    spark = log.sparkSession
    staged = os.path.join(checkpoint_root(spark), "runs", f"in_order-{uuid.uuid4().hex}")
    ends = read_log_so_far(spark, path).groupBy(*_WHERE).agg(F.max("offset").alias("_last"))
    ahead = (log.select(*ENVELOPE_COLUMNS).join(ends, _WHERE, "left")
             .filter(F.col("_last").isNull() | (F.col("offset") > F.col("_last"))).drop("_last"))
    numbered = running_count(ahead, _WHERE, order=("offset",), range_size=PARTITION_RANGE, out="_n", dedup=True)
    piece = F.floor((F.col("_n") - 1) / records_per_file).cast("int")
    numbered.withColumn("slice", piece).drop("_n").write.partitionBy("slice").parquet(staged)
    slices = sorted(s for (s,) in spark.read.schema("slice int").parquet(staged).distinct().collect())
    for s in slices:
        rows = spark.read.schema(ENVELOPE).parquet(os.path.join(staged, f"slice={s}"))
        rows.repartition(*_WHERE).sortWithinPartitions(*_WHERE, "offset").write.mode("append").parquet(path)
    return len(slices)
