"""Decode a binary log into typed columns, keeping what does not decode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.binary import long_from_be8, utf8_or_null

# How key or value bytes are read: UTF-8 text or a 64-bit big-endian integer.
CODECS = ("text", "long")


def _decode(b: Column, codec: str) -> tuple[Column, Column]:
    if codec == "text":
        v = utf8_or_null(b)
    elif codec == "long":
        v = long_from_be8(b)
    else:
        raise ValueError(f"codec must be one of {CODECS}, not {codec!r}")
    return v, F.when(b.isNotNull() & v.isNull(), b)


def decode_log(log: DataFrame, key_as: str = "text", value_as: str = "text",
               empty_key_is_null: bool = True) -> DataFrame:
    """Typed rows of a log, one per input row, with the record coordinates.

    ``key``/``value`` hold the decoded text or integer; ``raw_key`` and
    ``raw_value`` keep non-null bytes that do not decode (not UTF-8, or not
    8 bytes long). A null value (a delete) stays null in both columns; an
    empty key reads as no key when ``empty_key_is_null``.
    """
    key, value = F.col("key"), F.col("value")
    if empty_key_is_null:
        key = F.when(F.length(key) > 0, key)
    k, raw_k = _decode(key, key_as)
    v, raw_v = _decode(value, value_as)
    return log.select("topic", "partition", "offset", "timestamp",
                      k.alias("key"), raw_k.alias("raw_key"), v.alias("value"), raw_v.alias("raw_value"))
