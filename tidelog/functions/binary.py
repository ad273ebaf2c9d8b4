"""Byte codecs: UTF-8 text and signed 64-bit big-endian integers.

Spark's BINARY to STRING cast keeps the bytes as they are, so validity is
checked on the cast result with ``is_valid_utf8``, which follows the Unicode
definition (no overlong forms, no surrogates, nothing above U+10FFFF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_utf8(b) -> Column:
    """True when the bytes are valid UTF-8; null for null input."""
    return F.is_valid_utf8(_col(b).cast("string"))


def utf8_or_null(b) -> Column:
    """The bytes as text when they are valid UTF-8, else null."""
    b = _col(b)
    return F.when(is_utf8(b), b.cast("string"))


def utf8_lossy(b) -> Column:
    """The bytes as text, each maximal invalid subpart replaced by U+FFFD."""
    return F.make_valid_utf8(_col(b).cast("string"))


def utf8_bytes(s) -> Column:
    """Text as its UTF-8 bytes."""
    return _col(s).cast("binary")


def long_from_be8(b) -> Column:
    """A signed 64-bit integer from exactly 8 big-endian bytes, else null."""
    b = _col(b)
    return F.when(F.length(b) == 8,
                  F.conv(F.hex(b), 16, -10).cast("bigint"))


def long_to_be8(n) -> Column:
    """A 64-bit integer as 8 big-endian bytes (two's complement)."""
    return F.unhex(F.lpad(F.hex(_col(n).cast("bigint")), 16, "0"))
