"""Stages of the corpus pipeline on small made-up rows."""

from collections import Counter

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F


def test_without_labels_no_document_is_toxic(spark, documents, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, documents, str(tmp_path)).count() == documents.count()


def test_different_texts_with_one_id_all_stay(spark):
    rows = [(1, "a b c d e f g"), (5, "a b c d e f g"), (5, "h i j k l m n"), (5, "o p q r s t u"), (5, "o p q r s t u")]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, left.collect())) == [rows[0], rows[2], rows[3]]


def odd(documents):
    """The made-up documents with columns named like those that stages add."""
    names = ["score", "n_lines", "_id", "n_bytes", "kept_sha256", "_others", "text of"]
    return documents.select("*", *[F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names], F.lit(7).alias("n_chars"))


def test_stages_keep_columns_that_are_named_like_their_own(spark, documents, tmp_path):
    docs = odd(documents)
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    held = {tuple(r) for r in docs.drop("text", "n_chars").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, str(tmp_path))
        assert left.dtypes == docs.dtypes, name
        rows = left.collect()
        assert rows and {tuple(r) for r in left.drop("text", "n_chars").collect()} <= held, name
        assert name in ("toxicity", "near dedup") or all(r.n_chars == len(r.text) for r in rows), name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name


def test_common_lines_and_repeated_passages_leave_the_texts(spark):
    """Made-up texts with one common line and one common passage."""
    passage = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(i, f"own {i}\nBUY now\n{chr(97 + i)}{passage}") for i in range(12)], "doc_id long, text string")
    lines = corpus_pipeline.drop_lines(spark, docs, "")
    assert {r.doc_id: r.text for r in lines.collect()} == {i: f"own {i}\n{chr(97 + i)}{passage}" for i in range(12)}
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_passages(spark, lines, "").collect()}
    assert left == {i: f"own {i}\n{chr(97 + i)}" + passage * (i == 0) for i in range(12)}


def test_all_stages_together(spark, documents, tmp_path):
    odd(documents).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    held = Counter()
    for p in pieces:
        held[p.sequence_id] += p.length
        assert len(np.frombuffer(bytes(p.ids), "<u4")) == p.length
    assert max(held.values()) <= 2048
    whole = Counter()
    for p in pieces:
        whole[p.doc_id] += p.length
    assert all(whole[p.doc_id] >= p.doc_tokens for p in pieces)
