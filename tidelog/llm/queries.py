"""Each operator applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.byte_bpe import decode_ids, encode_texts, rank_file
from tidelog.llm.exact_dedup import exact_duplicates
from tidelog.llm.infilling import fill_in_middle, restored_text
from tidelog.llm.line_dedup import drop_common_lines
from tidelog.llm.metric_join import near_vectors
from tidelog.llm.minhash import near_duplicates
from tidelog.llm.packing import Limits, pack_texts
from tidelog.llm.phrase_dedup import remove_repeated_phrases
from tidelog.llm.resampling import resample
from tidelog.llm.sharding import shuffle_into_shards
from tidelog.llm.suffix_dedup import remove_repeated_passages
from tidelog.llm.toxicity import fit, score


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Which row stays for every text of ``documents``."""
    return exact_duplicates(_table(spark, root, "documents"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` shuffled into 16 shards of equal row counts."""
    placed = shuffle_into_shards(_table(spark, root, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` without the lines that ten or more of them share, as digests."""
    cleaned = drop_common_lines(_table(spark, root, "documents"), min_docs=10, min_chars=1)
    return cleaned.select(F.col("doc_id").cast("long").alias("doc_id"), "n_lines", "n_dropped",
                          F.sha2("text", 256).alias("kept_sha256"))


def suffix_dedup(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` without 50-byte strings that an earlier one holds, as digests."""
    return remove_repeated_passages(_table(spark, root, "documents"), length=50)


def phrase_dedup(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` without 13-word sequences that an earlier one holds, as digests."""
    return remove_repeated_phrases(_table(spark, root, "documents"), length=13).drop("n_spans")


def byte_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Every text of ``documents`` encoded and decoded again, as digests."""
    ranks = rank_file()
    ids = decode_ids(encode_texts(_table(spark, root, "documents"), ranks), ranks)
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens, each document
    followed by id 1."""
    pieces = pack_texts(_table(spark, root, "documents"), rank_file(), end_id=1, limits=Limits(segments=2048))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def held_out() -> Column:
    """Whether a document is kept from learning: a fifth, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def labelled_toxic(spark: SparkSession, root: str, docs: DataFrame) -> DataFrame:
    """Texts and toxicity labels of the documents that may be learned from."""
    labels = _table(spark, root, "labels").select(F.col("doc_id"), F.col("toxic").alias("label"))
    return docs.select("doc_id", "text").join(labels, "doc_id").where(~held_out())


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every one of ``documents``."""
    docs = _table(spark, root, "documents")
    scored = score(docs.select("doc_id", "text"), fit(labelled_toxic(spark, root, docs)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def minhash_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``documents`` that share 80 % or more of their word pairs."""
    return near_duplicates(_table(spark, root, "documents"), words=2, percent=80)


def vector_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Links between ``embeddings`` of one label with a cosine of 0.98 or more."""
    return near_vectors(_table(spark, root, "embeddings"), cosine=0.98)


def fill_middle(spark: SparkSession, root: str) -> DataFrame:
    """Every text of ``documents`` rearranged for filling in its middle, and the
    text restored from that, as digests."""
    out = fill_in_middle(_table(spark, root, "documents"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def importance_resampling(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of ``documents``, drawn by how much they look like ``benchmark``."""
    return resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"), percent=25, min_words=20)
