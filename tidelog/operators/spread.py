"""How many tasks a job deals its rows to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What one task gets, and what a row takes besides its keys and payloads.
TASK_BYTES = 64 << 20
ROW_BYTES = 200


def tasks_for(df: DataFrame) -> int:
    """Tasks to deal the rows of ``df`` to, so that each gets about as much however
    large the table is.

    For steps that keep their rows in memory, as sorting or removing copies does.
    Left to itself, Spark joins small partitions by their compressed size, and
    records of a log compress to a small part of what they take in memory. Rows
    without binary columns are only counted, for which files are not read.
    """
    payloads = [F.coalesce(F.octet_length(f"`{f.name}`"), F.lit(0)) for f in df.schema if isinstance(f.dataType, T.BinaryType)]
    size = df.agg(F.sum(sum(payloads, F.lit(ROW_BYTES)).cast("bigint"))).first()[0] if payloads else df.count() * ROW_BYTES
    return (size or 0) // TASK_BYTES + df.sparkSession.sparkContext.defaultParallelism
