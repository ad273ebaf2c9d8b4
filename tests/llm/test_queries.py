"""What the queries return for the tables of a folder, column by column."""

from collections import defaultdict
from zlib import crc32

import numpy as np
import os
import pytest
from tokenizers import Tokenizer

from tidelog.llm import queries


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    """The made-up documents, with thousands of tiny ones and one of a million spaces."""
    root = str(tmp_path_factory.mktemp("tables"))
    more = [(1000 + i, f"t{i % 10}", "") for i in range(4000)] + [(6000, "a" + " " * 1_000_000 + "b  <|endoftext|>", "")]
    documents.unionByName(spark.createDataFrame(more, documents.schema)).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_packed_documents_hold_the_ids_of_the_tokenizer(spark, folder):
    docs = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = defaultdict(list)
    for (i, _), e in zip(docs, tokenizer.encode_batch([t for _, t in docs], add_special_tokens=False), strict=True):
        ids[i].append(np.array([*e.ids, 1], "<u4"))
    pieces = queries.pack_documents(spark, folder).collect()
    assert sum(p.length for p in pieces) == sum(len(x) for own in ids.values() for x in own)
    for p in pieces:
        assert any(len(x) == p.doc_tokens and crc32(x[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for x in ids[p.doc_id])
    held = defaultdict(int)
    for p in pieces:
        held[p.sequence_id] += p.length
    assert max(held.values()) == 2048
    assert sum(n < 2048 for n in held.values()) <= spark.read.parquet(f"{folder}/documents.parquet").rdd.getNumPartitions()


def test_a_score_of_one_half_counts_as_toxic(spark, folder):
    got = queries.toxicity(spark, folder).collect()
    assert {(r.score, r.predicted) for r in got} == {(0.5, 1)}
    assert all(r.held_out == (r.doc_id is not None and crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
