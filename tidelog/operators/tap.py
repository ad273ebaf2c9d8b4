"""Stage counters that watch a job without changing its rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def stage_counts(df: DataFrame, stages: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per stage with the number of rows its predicate holds for.

    All stages are counted in one aggregate over ``df``.
    """
    wide = df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(f"_s{i}") for i, (_, p) in enumerate(stages)])
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("stage"), F.col(f"_s{i}").alias("records"))
                               for i, (n, _) in enumerate(stages)]))
    return wide.select(rows.alias("_r")).select("_r.stage", "_r.records")


def stream_tap(df: DataFrame, name: str, stages: Sequence[tuple[str, Column]]) -> tuple[DataFrame, Observation | str]:
    """Attach per-stage counters to a frame; its rows stay as they are.

    In batch the returned ``Observation`` holds the counts once an action
    has run; on a stream the counts appear under ``name`` in each
    micro-batch's query progress (``observedMetrics``).
    """
    metrics = [F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in stages]
    if df.isStreaming:
        return df.observe(name, *metrics), name
    obs = Observation(name)
    return df.observe(obs, *metrics), obs
