"""Laws between jobs and round trips through the log codecs, on generated logs."""

import datetime as dt
import os
import re
import tempfile

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from helpers import bag
from tidelog.functions.tags import has_tag, text_after_first_dash
from tidelog.operators.lookup import decode_lookup_log
from tidelog.operators.tables import table_filter, table_latest, table_map_values
from tidelog.plans import logs
from tidelog.sources.logs import ENVELOPE, read_log
from tidelog.sources.publish import dimension_publish, write_log

UTC = dt.timezone.utc

# tagged values, including odd ones, made up for the test
VALUES = st.one_of(st.none(), st.sampled_from(["good-1", "good--5", "bad-2", "xgood-0", "good-", "GOOD-3", "",
                                                "not-good-5", "good-7 "]))
KEYS = st.sampled_from(["a", "b", "c", "", "ä"])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(KEYS, VALUES, st.integers(0, 2)), min_size=1, max_size=25))
def test_snapshot_equals_replayed_changelog(spark, recs):
    rows = [(k, v, p, i) for i, (k, v, p) in enumerate(recs)]
    df = spark.createDataFrame(rows, "key string, value string, partition int, offset bigint")
    cl = table_map_values(table_filter(df, has_tag(F.col("value"))), text_after_first_dash)
    snap = table_latest(cl, carry=("value",)).select("key", "value")
    replay = {}
    for k, v, p, o in sorted(rows, key=lambda r: (r[3], r[2])):
        replay[k] = v[v.index("-") + 1:] if v is not None and "good-" in v else None
    assert bag(snap.collect()) == bag((k, v) for k, v in replay.items() if v is not None)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-(2 ** 63), 2 ** 63 - 1),
                          st.one_of(st.none(), st.text(max_size=8))), min_size=1, max_size=20))
def test_published_lookup_decodes_back(spark, pairs):
    df = spark.createDataFrame(pairs, "pos bigint, word string")
    recs = dimension_publish(df).withColumn("topic", F.lit("item-names")).withColumn("partition", F.lit(0)) \
        .withColumn("offset", F.monotonically_increasing_id()).withColumn("timestamp", F.current_timestamp())
    back = decode_lookup_log(recs).select("id", "name").collect()
    assert bag(back) == bag(pairs)


def test_log_sink_round_trip(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="tidelog-sink-"), "log")
    src = read_log(spark, f"{sf_small}/tagged_log.parquet")
    write_log(src, out)
    assert bag(read_log(spark, out).collect()) == bag(src.collect())


def test_dedup_law(spark, odd_dir):
    d = logs.log_dedup(spark, odd_dir)
    ids = d.select("topic", "partition", "offset")
    assert d.count() == ids.distinct().count()
    union = None
    for n in ("event_log", "tagged_log", "lookup_log"):
        t = read_log(spark, f"{odd_dir}/{n}.parquet")
        union = t if union is None else union.unionByName(t)
    assert d.subtract(union).count() == 0
    assert d.count() == union.select("topic", "partition", "offset").distinct().count()


def test_word_list_publish_decodes_back(spark, sf_small):
    pub = logs.word_list_publish(spark, sf_small)
    recs = pub.withColumn("topic", F.lit("item-names")).withColumn("partition", F.lit(0)) \
        .withColumn("offset", F.monotonically_increasing_id()).withColumn("timestamp", F.current_timestamp())
    back = decode_lookup_log(recs).select("id", "name").collect()
    words = spark.read.parquet(f"{sf_small}/word_list.parquet").select(F.col("pos").cast("bigint"), "word").collect()
    assert bag(back) == bag(words)


def test_kafka_options():
    from tidelog.sources.logs import kafka_options
    o = kafka_options("h:9092", "activity")
    assert o == {"kafka.bootstrap.servers": "h:9092", "subscribe": "activity", "startingOffsets": "earliest"}


def test_merge_into_saved_snapshot_is_repeatable(spark, odd_dir):
    from tidelog.plans import tagged
    from tidelog.sources.versioned import merge_into, read_latest_table, read_version
    table = os.path.join(tempfile.mkdtemp(prefix="tidelog-table-"), "latest")
    log = read_log(spark, f"{odd_dir}/tagged_log.parquet").filter(F.col("key").isNotNull())
    cut = F.col("offset") < 60000
    assert merge_into(spark, table, log.filter(cut)) == 0
    changes = log.filter(~cut)
    assert merge_into(spark, table, changes) == 1
    assert merge_into(spark, table, changes) == 2
    want = bag(tagged.latest_value_per_key(spark, odd_dir).collect())
    assert bag(read_latest_table(spark, table).collect()) == want
    assert bag(read_version(spark, table, 1).collect()) == want


def test_catalogue_holds_exactly_the_documented_jobs():
    from tidelog.jobs import catalogue
    with open(os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "README.md")) as f:
        section = f.read().split("\n## Jobs\n")[1].split("\n## ")[0]
    assert set(catalogue()) == set(re.findall(r"`(\w+)`", section))


def test_window_label_records_decode_back(spark, sf_small):
    from tidelog.plans import tagged
    recs = tagged.window_count_label_records(spark, sf_small).select(
        F.col("key").cast("string").alias("label"), F.conv(F.hex("value"), 16, -10).cast("bigint").alias("n"))
    want = tagged.window_count_labels(spark, sf_small).select("label", "good_count")
    assert bag(recs.collect()) == bag(want.collect())


def test_saved_merge_job_equals_latest_values(spark, odd_dir):
    from tidelog.plans import tagged
    table = os.path.join(tempfile.mkdtemp(prefix="tidelog-saved-"), "t")
    want = bag(tagged.latest_value_per_key(spark, odd_dir).collect())
    assert bag(tagged.table_latest_merge(spark, odd_dir, table).collect()) == want
    assert bag(tagged.table_latest_merge(spark, odd_dir, table).collect()) == want
