"""Fingerprints of documents that can be updated when a paragraph changes.

A fingerprint is a vector. That of a document is the sum of its paragraphs'
vectors, each lane modulo a power of two. So the order of paragraphs doesn't
matter, a paragraph is inserted or deleted by adding or subtracting its vector,
and no other text has to be read again.

The first lanes tell texts apart: 16 of 64 bits from a cryptographic hash of
each paragraph. The other 256, of 32 bits, tell how alike texts are: every run of
eight bytes adds 1 or -1 to one of them, so the angle between two vectors
estimates how many runs the texts share, with an error of about 0.06.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import shake_128

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.llm.hashing import byte_symbols, gram_hashes, slices, text_buffer
from tidelog.llm.tables import whole_text

IDENTITY, LIKENESS = 16, 256
SIZE = 8 * IDENTITY + 4 * LIKENESS
_RUN = 8


def _lanes(fingerprint: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(fingerprint, "<u8", IDENTITY), np.frombuffer(fingerprint, "<u4", offset=8 * IDENTITY)


def inserted(fingerprint: bytes, paragraphs: bytes) -> bytes:
    """The fingerprint after the paragraphs of another one are added."""
    return b"".join((a + b).tobytes() for a, b in zip(_lanes(fingerprint), _lanes(paragraphs), strict=True))


def deleted(fingerprint: bytes, paragraphs: bytes) -> bytes:
    """The fingerprint after the paragraphs of another one are taken away."""
    return b"".join((a - b).tobytes() for a, b in zip(_lanes(fingerprint), _lanes(paragraphs), strict=True))


def fingerprints(texts: list[bytes]) -> list[bytes]:
    """The fingerprint of each text; line feeds part its paragraphs."""
    parts = [t.split(b"\n") for t in texts]
    count = np.fromiter(map(len, parts), np.int64, len(parts))
    hashed = np.frombuffer(b"".join([shake_128(p).digest(8 * IDENTITY) for ps in parts for p in ps]), "<u8").reshape(-1, IDENTITY)
    identity = np.add.reduceat(hashed, np.cumsum(count) - count, axis=0)
    # Paragraphs shorter than a run are filled up; the filling also ends each
    # paragraph, so no run covers parts of two.
    filled = [p.ljust(_RUN, b"\0") if p else p for ps in parts for p in ps]
    sizes = np.fromiter(map(len, filled), np.int64, len(filled))
    grams = gram_hashes(byte_symbols(np.frombuffer(b"".join(filled), np.uint8)), _RUN)
    ends = np.cumsum(sizes)
    inside = np.ones(sizes.sum(), bool)
    for k in range(1, _RUN):
        inside[(ends - k)[sizes > 0]] = False
    text = np.repeat(np.repeat(np.arange(len(parts)), count), sizes)[:len(grams)][inside[:len(grams)]]
    grams = grams[inside[:len(grams)]]
    lane = text * LIKENESS + (grams >> np.uint64(56)).astype(np.int64)
    up = (grams & np.uint64(1)).astype(bool)
    size = len(parts) * LIKENESS
    likeness = (np.bincount(lane[up], minlength=size) - np.bincount(lane[~up], minlength=size)).astype("<i4").reshape(-1, LIKENESS)
    return [a.tobytes() + b.tobytes() for a, b in zip(identity, likeness, strict=True)]


def with_fingerprints(rows: DataFrame, columns: dict[str, str], near: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """The rows with binary fingerprint columns in place of text columns.

    ``columns`` names the new column for each text column; ``near`` names columns
    for the likeness (see there) of two of the texts. A new column replaces one
    with the same name; all others pass through as they are, with nulls and
    repeats. A null text is empty. An empty table gives no rows. Whole texts are
    read where they lie. A text that stands in several columns or rows of a
    batch is hashed once.
    """
    near = near or {}
    others = [f for f in rows.schema if f.name not in {*columns, *columns.values(), *near}]
    names = [f.name for f in others] + [*columns.values(), *near]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [text_buffer(c) for c in batch.columns[len(others):]]
            for a, b in slices(sum(offsets for _, offsets in own)):
                texts = [[data[i:j].tobytes() for i, j in zip(offsets[a:b].tolist(), offsets[a + 1:b + 1].tolist(), strict=True)] for data, offsets in own]
                different = list(dict.fromkeys(t for column in texts for t in column))
                found = dict(zip(different, fingerprints(different), strict=True))
                vectors = {c: [found[t] for t in column] for c, column in zip(columns, texts, strict=True)}
                yield pa.record_batch([*[c.slice(a, b - a) for c in batch.columns[:len(others)]],
                                       *[pa.array(v, pa.binary()) for v in vectors.values()],
                                       *[pa.array(_likeness(vectors[x], vectors[y])) for x, y in near.values()]], names)

    texts = rows.select(*[F.col(f"`{f.name}`") for f in others], *[whole_text(f"`{c}`").alias(new) for c, new in columns.items()])
    return texts.mapInArrow(add, T.StructType([*others, *[T.StructField(c, T.BinaryType()) for c in columns.values()],
                                              *[T.StructField(c, T.DoubleType()) for c in near]]))


def _likeness(a: Sequence[bytes], b: Sequence[bytes]) -> np.ndarray:
    """0 to 1 for each pair; 1 for equal fingerprints."""
    x, y = (np.frombuffer(b"".join(c), np.uint8).reshape(-1, SIZE)[:, 8 * IDENTITY:].copy().view("<i4").astype(float) for c in (a, b))
    size = np.sqrt((x * x).sum(1) * (y * y).sum(1))
    cosine = (x * y).sum(1) / np.where(size > 0, size, 1)
    return np.where([p == q for p, q in zip(a, b, strict=True)], 1.0, np.clip(cosine, 0, 1))


def likeness(a: str | Column, b: str | Column) -> Column:
    """How alike the texts of two fingerprint columns are, from 0 to 1: the cosine
    between their counts of eight-byte runs, as estimated from the vectors."""
    return F.pandas_udf(lambda x, y: pd.Series(_likeness(x, y), dtype=float), "double")(a, b)
