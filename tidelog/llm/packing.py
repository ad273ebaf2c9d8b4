"""Packing tokenized examples into training sequences of a fixed length."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.byte_bpe import SPLIT_PATTERN
from tidelog.llm.hashing import slices, text_buffer
from tidelog.llm.tables import whole_text

END_OF_TEXT = "<|endoftext|>"
# Runs that the library's search for where white space ends would give up on.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
_POOL_TOKENS = 1 << 20
_POOL_ITEMS = 2048


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class Item:
    """Part of an example that is still to be placed. Its first ``prompt``
    tokens bear no loss."""

    row: tuple
    ids: np.ndarray
    start: int
    prompt: int

    def need(self) -> tuple[int, int, int]:
        return len(self.ids), 1, max(0, len(self.ids) - self.prompt)


@dataclass
class Packer:
    """Fills one sequence at a time from a bounded pool of examples.

    Each step takes, of the examples that still fit, the one whose needs (as
    shares of the limits) have the largest dot product with the room left: long
    examples first, and those that use what is plentiful. With ``cut``, the
    next example is then cut to fill the rest.
    """

    limits: Limits
    cut: bool
    pool: list[Item] = field(default_factory=list)
    tokens: int = 0

    def add(self, item: Item) -> None:
        self.pool.append(item)
        self.tokens += len(item.ids)

    def full(self) -> bool:
        return self.tokens >= _POOL_TOKENS or len(self.pool) >= _POOL_ITEMS

    def sequences(self, least: int = 0) -> Iterator[list[Item]]:
        """Sequences until at most ``least`` tokens and examples are left."""
        most = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], np.int64)
        pool, needs = self.pool, np.array([i.need() for i in self.pool], np.int64).reshape(-1, 3)
        there = np.ones(len(pool), bool)
        while there.any() and (self.tokens > least * _POOL_TOKENS // 100 or there.sum() > least * _POOL_ITEMS // 100):
            room, held = most.copy(), []
            while room[0] and room[1]:
                fits = there & (needs <= room).all(1)
                if fits.any():
                    worth = np.where(fits, (needs / most) @ (room / most), -1.0)
                    best = int(worth.argmax())
                    held.append(pool[best])
                    room -= needs[best]
                    there[best] = False
                    continue
                if not self.cut or not there.any():
                    break
                best = int(np.where(there, needs[:, 0], -1).argmax())
                item = pool[best]
                n = min(int(room[0]), len(item.ids), item.prompt + int(room[2]))
                if not n:
                    break
                head = Item(item.row, item.ids[:n], item.start, min(item.prompt, n))
                pool[best] = Item(item.row, item.ids[n:], item.start + n, max(0, item.prompt - n))
                held.append(head)
                room -= head.need()
                needs[best] = pool[best].need()
            if not held:  # nothing fits into an empty sequence, and nothing may be cut
                break
            self.tokens -= sum(len(i.ids) for i in held)
            yield held
        self.pool = [i for i, t in zip(pool, there, strict=True) if t]


@lru_cache(4)
def _encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    tokens = {base64.b64decode(t): int(n) for t, n in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=tokens, special_tokens={END_OF_TEXT: len(tokens)})


def token_ids(ranks: bytes, text: str) -> np.ndarray:
    """The ids of a whole text.

    A run of white space is one piece but for its last character, which begins
    the next one unless the text or a special token follows. Long runs are cut
    there and encoded as the pieces they are.
    """
    encoding = _encoding(ranks)
    if len(text) < 10_000 or not (runs := list(_LONG_SPACE.finditer(text))):
        return encoding.encode_to_numpy(text, allowed_special="all")
    ids, at = [], 0
    for run in runs:
        end = run.end()
        if end < len(text) and not text.startswith(END_OF_TEXT, end):
            end -= 1
        ids += [encoding.encode_to_numpy(text[at:run.start()], allowed_special="all"),
                _encoding(ranks, r"\s+").encode_to_numpy(text[run.start():end])]
        at = end
    return np.concatenate([*ids, encoding.encode_to_numpy(text[at:], allowed_special="all")])


def pack_texts(docs: DataFrame, ranks: bytes, end_id: int, limits: Limits = Limits(), cut: bool = True,
               prompt_tokens: str | None = None) -> DataFrame:
    """Tokenize all texts and pack them into sequences within ``limits``.

    Returns one row per piece: doc_id, start and length (in the document's
    tokens, which end with ``end_id``), ids (unsigned 32-bit, little-endian),
    doc_tokens, sequence_id and offset (its place in the sequence, gapless from
    0). With ``cut`` a document may lie in several pieces and only the last
    sequence of each task has room left. Without, examples stay whole, and one
    that exceeds the limits alone gets a null sequence_id and offset.
    ``prompt_tokens`` names a column with how many leading tokens of an example
    bear no loss (null: none).

    A null or empty text has only the end id. Null and repeated doc_ids pass
    through; other columns are not read. An empty table gives no rows. Each
    task packs what it reads, so nothing is shuffled, and keeps a bounded pool.
    """
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, cut)
        number = TaskContext.get().partitionId() << 33
        end = np.array([end_id], np.uint32)

        def rows(sequences: Iterable[list[Item]], placed: bool = True) -> pa.RecordBatch:
            nonlocal number
            out = []
            for items in sequences:
                at = 0
                for i in items:
                    out.append((i.row[0], i.start, len(i.ids), i.ids.tobytes(), i.row[1], number if placed else None, at if placed else None))
                    at += len(i.ids)
                number += 1
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = list(zip(*out, strict=True)) or [()] * 7
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                   ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            _, offsets = text_buffer(batch.column(1))
            for a, b in slices(offsets):
                own = batch.slice(a, b - a)
                for doc_id, text, prompt in zip(*(c.to_pylist() for c in own.columns), strict=True):
                    ids = np.append(token_ids(ranks, text), end).astype("<u4")
                    packer.add(Item((doc_id, len(ids)), ids, 0, prompt))
                    if packer.full():
                        yield rows(packer.sequences(least=50))
        yield rows(packer.sequences())
        yield rows(([i] for i in packer.pool), placed=False)

    prompt = F.greatest(F.coalesce(F.col(prompt_tokens).cast("long"), F.lit(0)), F.lit(0)) if prompt_tokens else F.lit(0)
    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"), prompt.cast("long").alias("prompt"))
    return columns.mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
