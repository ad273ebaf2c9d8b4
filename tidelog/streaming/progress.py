"""Stage counts of a stream, as its progress reports them."""

from __future__ import annotations

import os
from collections.abc import Callable
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener

COUNTS = "batch_id bigint, stage string, records bigint"


class StageCounts(StreamingQueryListener):
    """Writes the counts of one ``stream_tap`` to a folder, one row per micro-batch and stage.

    A micro-batch that runs again, as after a failure, replaces its own rows.
    """

    def __init__(self, spark: SparkSession, name: str, output: str) -> None:
        self.spark, self.name, self.output = spark, name, output
        self.ended: dict[str, Event] = {}

    def onQueryStarted(self, event) -> None:
        self.ended[str(event.id)] = Event()

    def onQueryProgress(self, event) -> None:
        counts = event.progress.observedMetrics.get(self.name)
        if counts is not None:
            batch = event.progress.batchId
            rows = [(batch, stage, n) for stage, n in counts.asDict().items()]
            self.spark.createDataFrame(rows, COUNTS).coalesce(1).write.mode("overwrite").parquet(os.path.join(self.output, f"batch={batch}"))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.id)].set()


def run_counted(spark: SparkSession, name: str, output: str, start: Callable[[], StreamingQuery]) -> None:
    """Run a stream that ends by itself and write the counts of its tap ``name`` to ``output``."""
    listener = StageCounts(spark, name, output)
    spark.streams.addListener(listener)
    try:
        query = start()
        query.awaitTermination()
        # Progress arrives in order, and after it the news that the query has ended.
        if not listener.ended[str(query.id)].wait(600):
            raise TimeoutError("the stream has ended, but its last progress did not arrive")
    finally:
        spark.streams.removeListener(listener)


def read_stage_counts(spark: SparkSession, output: str) -> DataFrame:
    """Each stage's records over all micro-batches written so far."""
    return spark.read.schema(COUNTS).parquet(output).groupBy("stage").agg(F.sum("records").alias("records"))
