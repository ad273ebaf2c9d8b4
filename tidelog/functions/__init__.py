"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from tidelog.functions.binary import (
    is_utf8, utf8_or_null, utf8_lossy, utf8_bytes, long_from_be8, long_to_be8,
)
from tidelog.functions.tags import (
    GOOD_TAG, has_tag, text_after_first_dash, parse_long_strict,
)
from tidelog.functions.json_fields import (
    single_json_value, parse_payload, lenient_event_type, lenient_user_id,
    json_kind, payload_number, int32_of, is_number_kind, event_member, shape_ok,
    EVENT_FIELDS,
)

__all__ = [
    "is_utf8", "utf8_or_null", "utf8_lossy", "utf8_bytes", "long_from_be8", "long_to_be8",
    "GOOD_TAG", "has_tag", "text_after_first_dash", "parse_long_strict",
    "single_json_value", "parse_payload", "lenient_event_type", "lenient_user_id",
    "json_kind", "payload_number", "int32_of", "is_number_kind", "event_member", "shape_ok",
    "EVENT_FIELDS",
]
