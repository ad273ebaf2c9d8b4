"""Keyed-log analytics on Spark.

Batch and Structured Streaming jobs over partitioned append-only logs in the
log envelope schema (key, value, topic, partition, offset, timestamp): decode
bytes, ingest JSON events with a rejects side output, keep latest-value tables
with deletes, enrich from lookup changelogs, count per key and per window with
late-data rules, and audit the logs themselves.

Subpackages:
  functions  Column expressions (UTF-8, 8-byte integers, tagged values, JSON).
  sources    Reading logs and reader positions; publishing records.
  operators  DataFrame -> DataFrame building blocks.
  plans      Whole jobs over a folder of tables, one function per job.
  streaming  The same jobs as checkpointed Structured Streaming queries.

``tidelog.jobs.catalogue()`` lists the batch jobs by name and
``python -m tidelog`` runs one from the command line.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session", "jobs"]
