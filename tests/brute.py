"""Plain-Python versions of the decoding rules, used as the expected side of tests.

They run on small inputs collected to the test process, never inside a job.
"""

from __future__ import annotations

import json

INT32 = (-(2 ** 31), 2 ** 31 - 1)
INT64 = (-(2 ** 63), 2 ** 63 - 1)


class _Bad(Exception):
    pass


def _no_constants(name):
    raise _Bad(name)


def _pairs(pairs):
    d = {}
    dup = False
    for k, v in pairs:
        if k in d:
            dup = True
        d[k] = v
    return _Obj(d, dup)


class _Obj(dict):
    def __init__(self, d, dup):
        super().__init__(d)
        self.dup = dup


def utf8(b):
    if b is None:
        return None
    try:
        return bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        return None


def load(b):
    """(ok, value) for a payload: ok is False when it is not readable JSON."""
    s = utf8(b)
    if s is None:
        return False, None
    try:
        return True, json.loads(s, object_pairs_hook=_pairs, parse_constant=_no_constants)
    except (ValueError, _Bad, RecursionError):
        return False, None


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def lenient(b):
    """(event_type, user_id) for a non-null payload."""
    ok, v = load(b)
    if not ok or not isinstance(v, dict):
        return "", None
    et = v.get("event_type")
    uid = v.get("user_id")
    et = et if isinstance(et, str) else ""
    uid = uid if _is_int(uid) and INT64[0] <= uid <= INT64[1] else None
    return et, uid


def strict(b):
    """('ok', (event_type, user_id, item_id, timestamp)) or (reason, None)."""
    if b is None:
        return "null_payload", None
    ok, v = load(b)
    if not ok:
        return "not_json", None
    if isinstance(v, dict):
        if v.dup:
            return "bad_fields", None
        vals = [v.get(n) for n in ("event_type", "user_id", "item_id", "timestamp")]
    elif isinstance(v, list):
        if len(v) != 4:
            return "bad_fields", None
        vals = list(v)
    else:
        return "not_object", None
    et, uid, iid, ts = vals
    good = (isinstance(et, str)
            and _is_int(uid) and INT32[0] <= uid <= INT32[1]
            and _is_int(iid) and INT32[0] <= iid <= INT32[1]
            and (_is_int(ts) or isinstance(ts, float)))
    if not good:
        return "bad_fields", None
    return "ok", (et, uid, iid, float(ts))
