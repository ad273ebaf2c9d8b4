"""Drawing the documents that look most like a target collection."""

from __future__ import annotations

import math
import string
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.hashing import text_buffer
from tidelog.llm.tables import kept, row_id, whole_text

BUCKETS = 10_000
_RUN_ROWS = 100_000
_MOST_RUNS = 1024
# Digits, letters (lower-cased) and all bytes of other characters make words.
_WORD = bytes(b if b > 127 or chr(b) in string.digits + string.ascii_letters else 32 for b in range(256)).lower()


def feature_buckets(text: bytes, buckets: int, most: int = 1 << 20) -> Iterator[tuple[int, np.ndarray]]:
    """Words of a text, and the buckets of its words and pairs of neighbours.

    A long text comes in parts of about ``most`` bytes, cut between words.
    """
    text, at, last = text.translate(_WORD), 0, None
    while at < len(text):
        end = text.find(b" ", at + most)
        end = len(text) if end < 0 else end
        words = text[at:end].split()
        at = end
        if not words:
            continue
        single = list(map(crc32, words))
        before = single[:-1] if last is None else [last, *single[:-1]]
        pairs = map(crc32, words[len(words) - len(before):], map(crc32, repeat(b" "), before))
        last = single[-1]
        yield len(words), np.array([*single, *pairs], np.int64) % buckets


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[bytes]:
    data, offsets = text_buffer(batch.column(column))
    for i, j in zip(offsets.tolist(), offsets[1:].tolist(), strict=False):
        yield data[i:j].tobytes()


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Each task adds up its own, so one row per task and bucket is shuffled and
    one per bucket comes back.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in _texts(batch, 0):
                for _, own in feature_buckets(text, buckets):
                    held += np.bincount(own, minlength=buckets)
        at = np.flatnonzero(held)
        yield pa.record_batch([pa.array(at), pa.array(held[at])], ["bucket", "n"])

    found = texts.select(whole_text().alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for r in found.collect():  # at most one row per bucket
        counts[r.bucket] = r.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more common each bucket is in the target, in thousandths of the
    natural logarithm, every bucket counted once more than it was seen."""
    rest, own = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log(float(t + 1) * rest / (float(s + 1) * own)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weights(docs: DataFrame, gains: np.ndarray, seed: int = 7) -> DataFrame:
    """Columns doc_id, n_words, n_features, weight (the mean gain of a text's
    features, rounded down; 0 without any) and score, which adds Gumbel noise
    so that the highest scores are a random draw by weight."""
    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, text in zip(batch.column(0).to_pylist(), _texts(batch, 1), strict=True):
                n_words = n = total = 0
                for words, own in feature_buckets(text, len(gains)):
                    n_words, n, total = n_words + words, n + len(own), total + int(gains[own].sum())
                weight = total // n if n else 0
                h = int(sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
                noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
                out.append((i, n_words, n, weight, weight + noise))
            yield pa.record_batch([pa.array(c, pa.int64()) for c in list(zip(*out, strict=True)) or [()] * 5],
                                  ["doc_id", "n_words", "n_features", "weight", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return rows.mapInArrow(rate, "doc_id long, n_words long, n_features long, weight long, score long")


def ranked(rows: DataFrame, total: int, run_rows: int = _RUN_ROWS) -> DataFrame:
    """``rows`` with a column ``rank``: 1, 2, 3 ... from the highest score down,
    ties to the smaller doc_id.

    Parallel sorting by regular sampling. Runs of rows are sorted where they
    lie, and every so many rows of each give a sample. Evenly spaced samples
    split the order into segments of at most twice the mean size. The rows of a
    segment meet and are merged; the sizes of those before it say where its
    ranks begin. ``total`` is the number of rows, which are read three times.
    The samples sent to the driver are never more than the square of the number
    of runs, of which there are at most 1024.
    """
    runs = min(_MOST_RUNS, max(total // run_rows, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    step = max(1, total // runs**2)
    local = (rows.select("*", (-F.col("score")).alias("_order"), row_id().alias("_id")).coalesce(runs)
             .sortWithinPartitions("_order", "_id"))

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            yield batch.take(pa.array(range(-seen % step, len(batch), step), pa.int64()))
            seen += len(batch)

    samples = sorted(map(tuple, local.select("_order", "_id").mapInArrow(sample, "_order long, _id long").collect()))
    gap = max(1, len(samples) // runs)
    splitters = samples[gap::gap][:runs - 1]

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("_order").to_pylist(), batch.column("_id").to_pylist(), strict=True)
            yield batch.append_column("_segment", pa.array([bisect_left(splitters, k) for k in keys], pa.int32()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in local.schema) + ", _segment int"
    dealt = local.mapInArrow(deal, schema)
    sizes = dict(map(tuple, dealt.groupBy("_segment").count().collect()))  # one row per segment
    begins = np.cumsum([0, *[sizes.get(s, 0) for s in range(len(splitters) + 1)]]).tolist()
    merged = F.row_number().over(Window.partitionBy("_segment").orderBy("_order", "_id"))
    first = F.get(F.array(*map(F.lit, begins)), F.col("_segment"))
    return dealt.withColumn("rank", merged + first.cast("long")).drop("_segment", "_order", "_id")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = BUCKETS, seed: int = 7) -> DataFrame:
    """Draw documents in proportion to how much they look like ``target``.

    Columns: doc_id, n_features, weight, score and rank, for every document; a
    null rank means not drawn. Of the documents with at least ``min_words``
    words, ``percent`` in a hundred are drawn, those with the highest scores.
    Words are runs of letters and digits, A to Z lower-cased; features are words
    and pairs of neighbours.

    A null text has no words. A null doc_id comes after every other. Rows that
    repeat an id and text have neighbouring ranks. Other columns are not read.
    An empty table gives no rows; an empty target favours rare features.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    rows = kept(weights(docs, gains, seed))
    enough = rows.where(F.col("n_words") >= min_words)
    total = enough.count()
    drawn = ranked(enough, total)
    columns = ["doc_id", "n_features", "weight", "score"]
    rank = F.when(F.col("rank") <= total * percent // 100, F.col("rank"))
    return (drawn.select(*columns, rank.alias("rank"))
            .unionAll(rows.where(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long").alias("rank"))))
