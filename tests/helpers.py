"""Comparing collected rows as multisets."""

import datetime as dt
import math
from collections import Counter


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)
