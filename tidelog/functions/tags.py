"""Tagged values: text such as ``good-42`` or ``bad-7``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tag that marks a value as good; matched case-sensitively anywhere.
GOOD_TAG = "good-"

# An optional sign then ASCII digits, nothing else (\z: no trailing newline).
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def has_tag(text: Column, tag: str = GOOD_TAG) -> Column:
    """True when ``tag`` occurs anywhere in ``text`` (not a prefix test)."""
    return text.contains(tag)


def text_after_first_dash(text: Column) -> Column:
    """The text after the first '-' (``good--5`` gives ``-5``)."""
    return F.substr(text, F.instr(text, "-") + 1)


def parse_long_strict(text: Column) -> Column:
    """Signed 64-bit integer from sign-and-ASCII-digits text, else null.

    Leading zeros and a leading '+' are accepted; whitespace, decimals,
    non-ASCII digits and values outside the 64-bit range give null.
    """
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("bigint"))
