"""Removal of lines that many documents share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.hashing import WHITE_SPACE
from tidelog.llm.tables import text_keys, whole_text


def line_keys(text: Column) -> Column:
    """Each line's key: without white space at its ends, A to Z lower-cased."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.split(folded, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE.decode())))


def _hashed(keys: Column) -> Column:
    return F.transform(keys, lambda x: F.struct(F.xxhash64(x).alias("l1"), F.xxhash64(F.lit(1), x).alias("l2"),
                                                (F.char_length(x)).alias("chars")))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """The documents without lines found in at least ``min_docs`` of them.

    All columns are returned, ``text`` without the dropped lines, and
    ``n_lines`` and ``n_dropped`` beside them (in place of columns so named).
    Lines are the same when they differ only in white space at their ends and
    in the case of A to Z; keys shorter than ``min_chars`` stay. A line counts
    once per row of the table. A null or empty text is one empty line and comes
    back empty. An empty table gives no rows.

    Lines travel as 128-bit hashes with their text's hash and position; texts
    are shuffled once, to meet the positions they lose. Rows with equal texts
    lose the same lines, so positions are kept once per text.
    """
    docs = docs.drop("n_lines", "n_dropped")
    k1, k2 = text_keys(whole_text())
    hashed = _hashed(line_keys(whole_text()))
    long_enough = F.col("line.chars") >= min_chars
    common = (docs.select(F.explode(F.array_distinct(hashed)).alias("line")).where(long_enough)
              .groupBy("line.l1", "line.l2").agg(F.count("*").alias("held")).where(F.col("held") >= min_docs)
              .select("l1", "l2"))
    lines = (docs.select(k1.alias("_k1"), k2.alias("_k2"), F.posexplode(hashed).alias("pos", "line")).where(long_enough)
             .select("_k1", "_k2", "pos", "line.l1", "line.l2"))
    lost = (lines.join(common, ["l1", "l2"]).select("_k1", "_k2", "pos").distinct()
            .groupBy("_k1", "_k2").agg(F.collect_list("pos").alias("_lost")))
    joined = docs.withColumns({"_k1": k1, "_k2": k2}).join(lost, ["_k1", "_k2"], "left")
    split = joined.withColumn("_lines", F.split(whole_text(), "\n"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_lost"))
    text = (F.when(F.col("_lost").isNull(), whole_text())
            .otherwise(F.array_join(F.transform(stay, lambda p: F.get(F.col("_lines"), p)), "\n")))
    return split.select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
                        F.size("_lines").cast("long").alias("n_lines"),
                        F.coalesce(F.size(F.col("_lost")), F.lit(0)).cast("long").alias("n_dropped"))
