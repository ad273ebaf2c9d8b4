"""Byte-level BPE encoding and decoding from a file of merge ranks."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.hashing import slices, text_buffer
from tidelog.llm.tables import whole_text

# How texts are split before merging, as published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.uint64(2**64 - 1)
_LOW = np.uint64(2**32 - 1)
_CELLS = 1 << 18
_CACHED = 200_000


class Vocabulary:
    """Tokens by id, and the merges that their ranks allow."""

    def __init__(self, ranks: bytes, pattern: str):
        tokens = {base64.b64decode(t): int(n) for t, n in map(bytes.split, ranks.splitlines())}
        self.ids = tokens
        self.pieces = regex.compile(pattern)
        self.byte = np.array([tokens[bytes((b,))] for b in range(256)], np.int64)
        merges = {(tokens[t[:i]] << 32) | tokens[t[i:]]: n for t, n in tokens.items()
                  for i in range(1, len(t)) if t[:i] in tokens and t[i:] in tokens}
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[p] for p in self.pairs.tolist()], np.uint64)
        self.sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        for t, n in tokens.items():
            self.sizes[n] = len(t)
        by_id = sorted(tokens, key=tokens.get)
        self.flat = np.frombuffer(b"".join(by_id), np.uint8)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.cache: dict[str, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of each neighbouring pair, above its position; _NONE where they don't merge."""
        key = np.where((left < 0) | (right < 0), -1, (left << 32) | right)
        i = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[i] == key, self.merged[i] << np.uint64(32) | at.astype(np.uint64), _NONE)

    def merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Token ids, as 32-bit integers, of pieces of up to ``width`` (a power of two) bytes.

        Each piece has a segment tree over its byte positions, whose nodes hold
        the least rank of a pair below them and, of equal ranks, the first. The
        root names the next merge; then three leaves change (the merged pair,
        its right half, its left neighbour) and the nodes above them. All
        pieces take one step at a time together.
        """
        n = len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        column = np.arange(width)
        live = column < sizes[:, None]
        # One more column on each side of nothing: position width, which is also -1.
        symbol = np.full((n, width + 1), -1, np.int64)
        symbol[:, :width][live] = self.byte[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
        before = np.tile(np.append(np.arange(-1, width - 1), width), (n, 1))
        before[:, 0] = width
        tree = np.full((n, 2 * width), _NONE, np.uint64)
        tree[:, width:] = self.rank(symbol[:, :width], symbol[:, 1:], np.broadcast_to(column, (n, width)))
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        row = np.flatnonzero(tree[:, 1] != _NONE) if width > 1 else np.zeros(0, np.int64)
        while len(row):
            least = tree[row, 1]
            at = (least & _LOW).astype(np.int64)
            gone = after[row, at]
            right, left = after[row, gone], before[row, at]
            symbol[row, at] = (least >> np.uint64(32)).astype(np.int64)
            live[row, gone] = False
            after[row, at] = right
            before[row, right] = at
            symbol[row, width] = -1
            tree[row, width + gone] = _NONE
            tree[row, width + at] = self.rank(symbol[row, at], symbol[row, right], at)
            some = left < width
            tree[row[some], width + left[some]] = self.rank(symbol[row, left], symbol[row, at], left)[some]
            leaves = [width + gone, width + at, np.where(some, width + left, width + at)]
            level = width
            while level > 1:
                level //= 2
                leaves = [x >> 1 for x in leaves]
                for x in leaves:
                    tree[row, x] = np.minimum(tree[row, 2 * x], tree[row, 2 * x + 1])
            row = row[tree[row, 1] != _NONE]
        ids = symbol[:, :width][live].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(live.sum(1))).tolist()
        return [ids[i:j] for i, j in zip([0, *ends], ends, strict=False)]

    def encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Token ids, as 32-bit integers, of each different piece."""
        found = {p: np.int32(self.ids[p]).tobytes() for p in pieces if p in self.ids}
        rest: dict[int, list[bytes]] = {}
        for p in set(pieces) - found.keys():
            rest.setdefault(1 << max(1, len(p) - 1).bit_length(), []).append(p)
        for width, own in rest.items():
            step = max(1, _CELLS // width)
            for i in range(0, len(own), step):
                found.update(zip(own[i:i + step], self.merge(own[i:i + step], width), strict=True))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids, as 32-bit integers, of each text.

        A piece always begins at a space that something other than white space
        follows, so texts are cut there and each different cut is encoded once.
        """
        units = [_units(t) for t in texts]
        new = set().union(*units) - self.cache.keys()
        if new:
            if len(self.cache) + len(new) > _CACHED:
                self.cache.clear()
                new = set().union(*units)
            split = {u: [p.encode() for p in self.pieces.findall(u)] for u in new}
            ids = self.encode_pieces([p for ps in split.values() for p in ps])
            self.cache.update((u, b"".join([ids[p] for p in ps])) for u, ps in split.items())
        return [b"".join(map(self.cache.__getitem__, u)) for u in units]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a sequence of ids."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.flat[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


_CUT = re.compile(r"(?= \S)")
_UNEVEN = re.compile(r" (?:\s|\Z)")


def _units(text: str) -> list[str]:
    if not text:
        return []
    if text[0] == " " or _UNEVEN.search(text):
        return [u for u in _CUT.split(text) if u]
    first, *rest = text.split(" ")
    return [first, *[" " + u for u in rest]]


@lru_cache(2)
def _vocabulary(ranks: bytes, pattern: str) -> Vocabulary:
    return Vocabulary(ranks, pattern)


def rank_file(path: str | None = None) -> bytes:
    """The content of a rank file, by default the one of the folder that
    TOKENIZER_DIR names. It is read where the job is planned and sent along."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every whole text: columns doc_id and ``ids``.

    Special tokens are ordinary text. A null or empty text has no ids. Rows are
    encoded one by one, so null and repeated ids pass through; other columns
    are not read. An empty table gives no rows.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks, pattern)
        for batch in batches:
            _, offsets = text_buffer(batch.column(1))
            for a, b in slices(offsets, 1 << 20):
                ids = vocabulary.encode(batch.column(1).slice(a, b - a).to_pylist())
                ends = np.cumsum([0, *map(len, ids)]) // 4
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.record_batch([batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """The bytes that each row's ``ids`` stand for: adds a binary column
    ``decoded`` (a cut sequence may end within a character). Null ids give no
    bytes."""
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks, SPLIT_PATTERN)
        for batch in batches:
            column = batch.column(1)
            sizes = np.array([0 if n is None else n for n in column.value_lengths().to_pylist()], np.int64)
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            ids = column.flatten().to_numpy(zero_copy_only=False)
            texts = []
            for a, b in slices(offsets, 1 << 17):
                own = ids[offsets[a]:offsets[b]]
                data = vocabulary.decode(own).tobytes()
                ends = np.concatenate([[0], np.cumsum(vocabulary.sizes[own])])[offsets[a:b + 1] - offsets[a]].tolist()
                texts += [data[i:j] for i, j in zip(ends, ends[1:], strict=False)]
            yield pa.record_batch([batch.column(0), column, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
