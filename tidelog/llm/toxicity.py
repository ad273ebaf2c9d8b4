"""Toxicity scores from a sparse logistic regression over hashed word patterns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.hashing import mix, slices, text_buffer, word_hashes, word_runs
from tidelog.llm.tables import whole_text

BITS = 20
_GAP = 2


def word_patterns(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashed features of texts, in slices: first row, features, and where each
    row's features begin.

    Features are words (A to Z lower-cased), pairs of neighbours, and pairs with
    one word skipped; each counts once per text.
    """
    data, offsets = text_buffer(column)
    for a, b in slices(offsets):
        own = offsets[a:b + 1] - offsets[a]
        starts, ends, at = word_runs(data[offsets[a]:offsets[b]], own)
        words = word_hashes(data[offsets[a]:offsets[b]], starts, ends, lower=True)
        row = np.repeat(np.arange(b - a), np.diff(at)).astype(np.uint64)
        hashes, rows = [words], [row]
        for gap in range(1, _GAP + 1):
            same = row[gap:] == row[:-gap]
            hashes.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[same])
            rows.append(row[gap:][same])
        both = np.unique(np.concatenate(rows) << np.uint64(BITS) | np.concatenate(hashes) >> np.uint64(64 - BITS))
        begin = np.searchsorted(both, np.arange(b - a + 1, dtype=np.uint64) << np.uint64(BITS))
        yield a, (both & np.uint64(2**BITS - 1)).astype(np.int64), begin


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def ftrl(examples: list[np.ndarray], labels: list[int], epochs: int, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    """Weights (the last is the bias) by follow-the-regularized-leader.

    Each coordinate has its own learning rate, which falls with the squares of
    its past gradients, and stays exactly 0 until the sum of its gradients
    exceeds ``l1``. Examples of the rarer label weigh as much in sum as the rest.
    """
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        own = z[i]
        return np.where(np.abs(own) <= l1, 0.0, -(own - np.sign(own) * l1) / ((beta + np.sqrt(n[i])) / alpha + l2))

    share = max(1, sum(labels)) / max(1, len(labels))
    cost = (0.5 / max(1 - share, 1e-9) if share < 1 else 1.0, 0.5 / share)
    for _ in range(epochs):
        for x, y in zip(examples, labels, strict=True):
            i = np.append(x, 2**BITS)
            w = weights(i)
            g = (_sigmoid(w.sum()) - y) * cost[y]
            root = np.sqrt(n[i])
            n[i] += g * g
            z[i] += g - (np.sqrt(n[i]) - root) / alpha * w
    return weights(slice(None))


def fit(examples: DataFrame, most: int = 10_000, epochs: int = 5, alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Non-zero weights, as positions and values, learned from labelled texts.

    ``examples`` has columns text and label (0 or 1; rows with another or null
    label are left out). About ``most`` of them are used, so that one task can
    learn from them in order. They are chosen by a hash of the text and, if there
    is such a column, doc_id; without it, copies of a text are chosen or left out
    together. The weights have at
    most 2**20 + 1 entries, and usually about a thousand. Without examples there
    are no weights, and every score is 0.5, which speaks neither for nor against
    a text: only higher scores call it toxic.
    """
    chance = F.xxhash64(whole_text(), F.lit(3), *[F.col(c) for c in examples.columns if c == "doc_id"])
    rows = examples.where("label in (0, 1)").select(whole_text().alias("text"), F.col("label").cast("int").alias("label"),
                                                    chance.alias("h"), F.lit(0).alias("learner"))
    there = rows.count()
    if there > most:
        rows = rows.where(F.pmod("h", F.lit(2**62)) < 2**62 * most // there)

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by([("h", "ascending"), ("label", "ascending")])
        examples = [features[i:j] for _, features, begin in word_patterns(table["text"])
                    for i, j in zip(begin, begin[1:], strict=False)]
        w = ftrl(examples, table["label"].to_pylist(), epochs, alpha, beta, l1, l2)
        at = np.flatnonzero(w)
        return pa.table({"at": at, "w": w[at]})

    learned: pd.DataFrame = rows.groupBy("learner").applyInArrow(learn, "at long, w double").toPandas()
    return learned["at"].to_numpy(np.int64), learned["w"].to_numpy(float)


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The documents with a double column ``score`` from 0 to 1 (in place of one
    so named): how likely the whole text is toxic.

    A null or empty text has the score of a text without known words. An empty
    table gives no rows. All other columns pass through as they are.
    """
    at, values = model

    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = np.zeros(2**BITS + 1)
        w[at] = values
        for texts in batches:
            out = np.empty(len(texts))
            for first, features, begin in word_patterns(pa.array(texts, pa.large_string())):
                sums = np.concatenate([[0.0], np.cumsum(w[features])])
                out[first:first + len(begin) - 1] = sums[begin[1:]] - sums[begin[:-1]]
            yield pd.Series(_sigmoid(out + w[-1]))

    return docs.withColumn("score", F.pandas_udf(rate, "double")(whole_text()))
