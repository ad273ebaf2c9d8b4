"""Reading logs and reader positions; publishing records to logs."""

from tidelog.sources.logs import (
    ENVELOPE, ENVELOPE_COLUMNS, read_log, read_log_stream, read_table, records,
    kafka_options, read_kafka, read_kafka_stream,
)
from tidelog.sources.decode import CODECS, decode_log
from tidelog.sources.versioned import committed_versions, merge_into, read_latest_table, superseded_files
from tidelog.sources.positions import (
    GROUP_OFFSETS, advance_positions, group_positions, process_unread, resume_records, save_positions, saved_positions,
)
from tidelog.sources.tables import load_export, topic_table
from tidelog.sources.publish import (
    append_records, encode_records, write_log, events_publish, dimension_publish, json_string,
    shortest_decimal,
)

__all__ = [
    "ENVELOPE", "ENVELOPE_COLUMNS", "read_log", "read_log_stream", "read_table", "records",
    "kafka_options", "read_kafka", "read_kafka_stream",
    "CODECS", "decode_log", "committed_versions", "merge_into", "read_latest_table", "superseded_files",
    "GROUP_OFFSETS", "advance_positions", "group_positions", "process_unread", "resume_records", "save_positions", "saved_positions",
    "append_records", "encode_records", "write_log", "events_publish", "dimension_publish", "json_string",
    "shortest_decimal", "load_export", "topic_table",
]
