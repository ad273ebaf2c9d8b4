"""Physical plans: no Python evaluation, pruned scans, few exchanges, broadcast lookups."""

import contextlib
import io
import re

import pytest

from tidelog.plans import activity, logs, lookup, tagged

BATCH_JOBS = [
    tagged.small_good_values, tagged.unparsable_good_values, tagged.stage_counts_small_good,
    tagged.good_values_named, tagged.enrich_misses, tagged.good_values_named_current,
    tagged.good_table_changelog, tagged.good_table_snapshot, tagged.good_changelog_coalesced,
    tagged.good_counts_by_key, tagged.good_count_updates, tagged.good_counts_log_records,
    tagged.tumbling_good_counts, tagged.hopping_good_counts, tagged.grace_good_counts,
    tagged.grace_dropped_records, tagged.window_count_labels, tagged.latest_value_per_key,
    tagged.deleted_keys, tagged.records_per_key, tagged.tagged_log_decode, tagged.group_resume_records,
    tagged.table_latest_merge, activity.events_ingest_lenient, activity.activity_interval_report,
    activity.activity_report_payload_time, activity.distinct_users_total, activity.event_type_totals,
    activity.ignored_event_types, activity.records_per_user_key, activity.payload_key_mismatch,
    activity.report_stage_counts, activity.hourly_distinct_users_approx, activity.events_ingest_strict,
    activity.event_rejects, activity.event_reject_reason_counts, activity.events_named_items,
    lookup.lookup_log_decode, lookup.lookup_snapshot, lookup.shared_lookup_names, logs.log_dedup,
    logs.invalid_utf8_records, logs.keys_in_many_partitions, logs.late_records_by_partition,
    logs.log_partition_extents, logs.group_backlog, logs.events_publish, logs.word_list_publish,
]


def plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("simple")
    return buf.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, sf_small, job):
    p = plan(job(spark, sf_small))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_small_good_values_shuffles_once_and_prunes(spark, sf_small):
    p = plan(tagged.small_good_values(spark, sf_small))
    assert len(re.findall(r"Exchange hashpartitioning", p)) == 1
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", p).group(1)
    assert "timestamp" not in schema and "topic" not in schema


def test_lookup_join_broadcasts_the_small_table(spark, sf_small):
    assert "BroadcastHashJoin" in plan(tagged.good_values_named(spark, sf_small))


def test_json_jobs_read_only_what_they_need(spark, sf_small):
    p = plan(activity.event_type_totals(spark, sf_small))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", p).group(1)
    assert schema == "struct<value:binary,partition:int,offset:bigint>"


def test_key_filters_reach_the_scan(spark, sf_small):
    p = plan(tagged.records_per_key(spark, sf_small))
    assert re.search(r"PushedFilters: \[IsNotNull\(key\), IsNotNull\(value\)\]", p)


def test_running_count_uses_one_exchange_for_rows(spark, sf_small):
    p = plan(tagged.good_count_updates(spark, sf_small))
    big = [m for m in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", p) if "_range" in m and "key" in m]
    assert all(m.startswith("key") for m in big)
    assert "Window" in p


def test_interval_report_computes_its_aggregate_once(spark, sf_small):
    p = plan(activity.activity_interval_report(spark, sf_small))
    # both the bounds and the join read the checkpointed aggregate, not the log
    assert p.count("Scan ExistingRDD") == 2
    assert "FileScan" not in p
