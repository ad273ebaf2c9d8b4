"""Each job that has SQL stating its result returns exactly what the SQL returns (as a multiset).

Runs on the smallest tables and on the copy with nulls, repeated rows and
repeated keys.
"""

import duckdb
import pytest

from helpers import bag
from tidelog.plans import activity, logs, lookup, replays, tagged, written

TABLES = ["event_log", "tagged_log", "lookup_log", "outbound_events", "word_list", "group_offsets"]

CASES = [
    (tagged.small_good_values, tagged.SMALL_GOOD_VALUES_SQL),
    (tagged.unparsable_good_values, tagged.UNPARSABLE_GOOD_VALUES_SQL),
    (tagged.good_values_named, tagged.GOOD_VALUES_NAMED_SQL),
    (tagged.enrich_misses, tagged.ENRICH_MISSES_SQL),
    (tagged.good_table_changelog, tagged.GOOD_TABLE_CHANGELOG_SQL),
    (tagged.good_table_snapshot, tagged.GOOD_TABLE_SNAPSHOT_SQL),
    (tagged.good_counts_by_key, tagged.GOOD_COUNTS_BY_KEY_SQL),
    (tagged.good_count_updates, tagged.GOOD_COUNT_UPDATES_SQL),
    (tagged.tumbling_good_counts, tagged.TUMBLING_GOOD_COUNTS_SQL),
    (tagged.hopping_good_counts, tagged.HOPPING_GOOD_COUNTS_SQL),
    (tagged.grace_good_counts, tagged.GRACE_GOOD_COUNTS_SQL),
    (tagged.grace_dropped_records, tagged.GRACE_DROPPED_RECORDS_SQL),
    (tagged.window_count_labels, tagged.WINDOW_COUNT_LABELS_SQL),
    (tagged.latest_value_per_key, tagged.LATEST_VALUE_PER_KEY_SQL),
    (tagged.deleted_keys, tagged.DELETED_KEYS_SQL),
    (tagged.records_per_key, tagged.RECORDS_PER_KEY_SQL),
    (tagged.tagged_log_decode, tagged.TAGGED_LOG_DECODE_SQL),
    (tagged.group_resume_records, tagged.GROUP_RESUME_RECORDS_SQL),
    (tagged.table_latest_merge, tagged.LATEST_VALUE_PER_KEY_SQL),
    (replays.tagged_keys_named, replays.TAGGED_KEYS_NAMED_SQL),
    (tagged.tagged_table_changes, tagged.TAGGED_TABLE_CHANGES_SQL),
    (lookup.item_name_history, lookup.ITEM_NAME_HISTORY_SQL),
    (activity.records_per_user_key, activity.RECORDS_PER_USER_KEY_SQL),
    (activity.events_without_resends, activity.EVENTS_WITHOUT_RESENDS_SQL),
    (lookup.lookup_log_decode, lookup.LOOKUP_LOG_DECODE_SQL),
    (lookup.lookup_snapshot, tagged.LOOKUP_SNAPSHOT_SQL),
    (lookup.shared_lookup_names, lookup.SHARED_LOOKUP_NAMES_SQL),
    (lookup.lookup_changes_by_id, lookup.LOOKUP_CHANGES_BY_ID_SQL),
    (logs.log_dedup, logs.LOG_DEDUP_SQL),
    (logs.invalid_utf8_records, logs.INVALID_UTF8_RECORDS_SQL),
    (logs.keys_in_many_partitions, logs.KEYS_IN_MANY_PARTITIONS_SQL),
    (logs.late_records_by_partition, logs.LATE_RECORDS_BY_PARTITION_SQL),
    (logs.log_partition_extents, logs.LOG_PARTITION_EXTENTS_SQL),
    (logs.group_backlog, logs.GROUP_BACKLOG_SQL),
    (logs.word_list_publish, logs.WORD_LIST_PUBLISH_SQL),
    (written.logs_mirrored, written.LOGS_MIRRORED_SQL),
    (written.group_positions_mirrored, written.GROUP_POSITIONS_MIRRORED_SQL),
]


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("folder_fixture", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_its_sql(spark, request, folder_fixture, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    got = job(spark, folder).collect()
    want = _duck(folder).sql(sql).fetchall()
    assert bag(got) == bag(want)
