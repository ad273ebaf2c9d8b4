"""Joins give the same rows whether or not the small side is broadcast."""

import duckdb

from helpers import bag
from tidelog.plans import tagged
from tidelog.plans.common import log, table
from tidelog.sources.positions import group_positions, resume_records


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("tagged_log", "lookup_log", "group_offsets"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_lookup_join_without_broadcast(spark, odd_dir):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = tagged.good_values_named(spark, odd_dir)
        got = df.collect()
        miss = tagged.enrich_misses(spark, odd_dir).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    con = _duck(odd_dir)
    assert bag(got) == bag(con.sql(tagged.GOOD_VALUES_NAMED_SQL).fetchall())
    assert bag(miss) == bag(con.sql(tagged.ENRICH_MISSES_SQL).fetchall())


def test_resume_records_without_broadcast(spark, odd_dir):
    t = log(spark, odd_dir, "tagged_log").select("partition", "offset", "key", "value", "timestamp").distinct()
    pos = group_positions(table(spark, odd_dir, "group_offsets"), "count-app", "tagged-values")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = resume_records(t, pos).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert bag(got) == bag(_duck(odd_dir).sql(tagged.GROUP_RESUME_RECORDS_SQL).fetchall())


def test_advanced_positions_leave_nothing_pending(spark, odd_dir):
    from tidelog.sources.positions import advance_positions
    t = log(spark, odd_dir, "tagged_log").select("partition", "offset", "key", "value", "timestamp").distinct()
    offsets = table(spark, odd_dir, "group_offsets")
    pos = group_positions(offsets, "count-app", "tagged-values")
    read = resume_records(t, pos)
    new = advance_positions(offsets, read, "count-app", "tagged-values")
    assert new.count() == t.select("partition").distinct().count()
    again = resume_records(t, group_positions(new, "count-app", "tagged-values"))
    assert again.count() == 0
