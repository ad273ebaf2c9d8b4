"""Tagged values: filter on the tag, parse the number after the first dash.

``classify_tagged`` decodes each record once and names what every later step
needs, so the jobs differ only in which rows and columns they keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.binary import is_utf8, utf8_or_null
from tidelog.functions.tags import GOOD_TAG, has_tag, parse_long_strict, text_after_first_dash
from tidelog.operators.tables import table_filter, table_map_values, table_to_changelog

# Default bound of filter_below: values strictly below it are kept.
DEFAULT_LIMIT = 100


def classify_tagged(log: DataFrame, tag: str = GOOD_TAG) -> DataFrame:
    """Add the decoded text and the verdicts for each record.

    Columns added: ``key_text`` (key as UTF-8 text, null when null or
    invalid), ``text`` (value as UTF-8 text, null when null or invalid),
    ``good`` (text contains ``tag``), ``number`` (the integer after the first
    dash of a good value, null when it does not parse) and ``reject``
    ('invalid_utf8', 'bad_number' or null).
    """
    value = F.col("value")
    text = utf8_or_null(value)
    good = F.coalesce(has_tag(text, tag), F.lit(False))
    number = F.when(good, parse_long_strict(text_after_first_dash(text)))
    reject = (F.when(value.isNotNull() & ~is_utf8(value), F.lit("invalid_utf8"))
              .when(good & number.isNull(), F.lit("bad_number")))
    return (log.withColumn("key_text", utf8_or_null(F.col("key")))
               .withColumn("text", text)
               .withColumn("good", good)
               .withColumn("number", number)
               .withColumn("reject", reject))


def filter_contains(df: DataFrame, tag: str = GOOD_TAG, col: str = "text") -> DataFrame:
    """Keep rows whose text contains ``tag`` anywhere (case-sensitive); nulls drop."""
    return df.filter(has_tag(F.col(col), tag))


def extract_suffix_long(df: DataFrame, col: str = "text", out: str = "number",
                        on_error: str = "drop") -> DataFrame:
    """Replace text by the signed integer after its first dash.

    ``on_error``: 'drop' removes rows that do not parse, 'null' keeps them
    with a null number, 'fail' stops the job with an error naming the value.
    The verdict and the error sit in one expression so no reordering of
    filters can raise on a row that another filter removes.
    """
    n = parse_long_strict(text_after_first_dash(F.col(col)))
    if on_error == "fail":
        n = F.when(n.isNull(), F.raise_error(F.concat(F.lit("unparsable value: "), F.col(col)))
                   .cast("bigint")).otherwise(n)
        return df.withColumn(out, n)
    if on_error == "null":
        return df.withColumn(out, n)
    if on_error == "drop":
        return df.withColumn(out, n).filter(F.col(out).isNotNull())
    raise ValueError(f"on_error must be 'fail', 'null' or 'drop', not {on_error!r}")


def filter_below(df: DataFrame, limit: int = DEFAULT_LIMIT, col: str = "number") -> DataFrame:
    """Keep rows whose number is strictly below ``limit`` (no lower bound)."""
    return df.filter(F.col(col) < limit)


def parsed_good() -> Column:
    """Predicate: good record with a parsed number."""
    return F.col("good") & F.col("number").isNotNull()


def counted_good() -> Column:
    """Predicate: good, parsed and with a usable (valid UTF-8) key."""
    return parsed_good() & F.col("key_text").isNotNull()


def good_changelog(classified: DataFrame) -> DataFrame:
    """The tagged log as a filtered, mapped table's change stream.

    Keys that are null or not UTF-8 are dropped; a value that is missing,
    undecodable or lacks 'good-' becomes a delete; other values become the
    text after their first dash.
    """
    cl = classified.select(F.col("key_text").alias("key"), F.col("text").alias("value"),
                           "partition", "offset", "timestamp")
    cl = table_to_changelog(cl)
    cl = table_filter(cl, has_tag(F.col("value")))
    return table_map_values(cl, text_after_first_dash)
