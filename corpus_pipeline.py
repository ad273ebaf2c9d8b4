"""From raw documents to packed training sequences.

``run(spark, root)`` applies the stages to ``<root>/documents.parquet``. Each
stage works on all documents that the one before has kept; its result is written
to the shared checkpoint folder and read from there.

In every stage a null text counts as empty, an empty table gives an empty one,
and columns other than doc_id and text keep their names and values, whatever
they are called; only ``n_chars``, if there, is counted anew.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.byte_bpe import rank_file
from tidelog.llm.line_dedup import drop_common_lines
from tidelog.llm.minhash import near_duplicates
from tidelog.llm.packing import Limits, pack_texts
from tidelog.llm.queries import labelled_toxic
from tidelog.llm.suffix_dedup import remove_repeated_passages
from tidelog.llm.tables import kept, whole_text
from tidelog.llm.toxicity import fit, score
from tidelog.session import checkpoint_root


def _bare(docs: DataFrame) -> DataFrame:
    """doc_id and text, with all other columns in one, so that none has the name
    of a column that a stage adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", F.struct(*others).alias("_others"))


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from its changed ``_bare`` rows."""
    def column(name: str, kind: str) -> Column:
        if name == "text":
            return F.col("text")
        return F.char_length("text").cast(kind) if name == "n_chars" else F.col("_others").getField(name)

    return changed.select(*[column(c, kind).alias(c) for c, kind in docs.dtypes])


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a toxicity score above 0.5, which is also the score of a
    text that nothing is known about. Rows with equal texts share their fate."""
    scored = score(_bare(docs), fit(labelled_toxic(spark, root, docs)))
    return _like(docs, scored.where("score <= 0.5"))


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that ten or more of them share. Repeated rows
    count one by one; documents of which nothing is left stay, empty."""
    return _like(docs, drop_common_lines(_bare(docs), min_docs=10, min_chars=1))


def _numbered(docs: DataFrame) -> DataFrame:
    """``_bare`` rows that have an id, with a column ``_id``: that id, or where
    several texts have the same, a hash above 2**62 for all but one of them."""
    named, text = docs.where("doc_id is not null"), F.xxhash64(whole_text())
    texts = named.groupBy("doc_id").agg(F.min(text).alias("_text"), F.max(text).alias("_last"))
    several = kept(texts.where("_text < _last").drop("_last"))
    own = F.col("doc_id").cast("long")
    if several.isEmpty():
        return named.withColumn("_id", own)
    other = F.xxhash64("doc_id", whole_text()).bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    return named.join(several, "doc_id", "left").withColumn("_id", F.when(text != F.col("_text"), other).otherwise(own))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, and those without an id.
    Different texts with the same id are different documents."""
    named = _numbered(_bare(docs))
    groups = near_duplicates(named.select(F.col("_id").alias("doc_id"), "text"), words=5, percent=80)
    stay = groups.where("kept and doc_id is not null").select(F.col("doc_id").alias("_id")).distinct()
    named = named.join(stay, "_id", "left_semi").dropDuplicates(["_id"])
    return _like(docs, named).unionByName(docs.where("doc_id is null"))


def drop_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those of which
    nothing is left go."""
    left = remove_repeated_passages(_bare(docs), length=50, with_text=True)
    return _like(docs, left.where("n_removed < n_bytes or n_bytes = 0"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sequences of 2048 tokens, as pieces of documents with their token ids. An
    empty text is its end id alone; repeated rows are packed one by one."""
    return pack_texts(docs, rank_file(), end_id=1, limits=Limits(segments=2048))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near dedup", drop_near_duplicates),
    ("passage dedup", drop_passages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of a folder's ``documents``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/pipeline-{uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
