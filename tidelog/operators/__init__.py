"""DataFrame -> DataFrame building blocks of the jobs.

  tagged      tag filter, number after the first dash, bound, quarantine verdicts
  tables      latest value per key, table filter and map, change streams, merges
  lookup      lookup tables from changelogs, lookup joins, as-of lookups
  events      strict and lenient JSON event decoding
  aggregates  counts per key and category, distinct counts, two-level running scans
  windows     interval reports with idle intervals, tumbling/hopping counts, grace rule
  audit       invalid UTF-8, keys across partitions, late records, extents, backlog
  tap         stage counters that leave rows unchanged
  fence       keeps costly derived columns from being recomputed by later filters
"""
