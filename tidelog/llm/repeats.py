"""Windows of symbols (bytes or words) that an earlier document also holds.

The shared part of two operators. A window is a fixed number of consecutive
symbols. Of the shorter runs inside a window, the one with the smallest hash is
its anchor, so equal windows have equal anchors wherever they stand, and one
anchor serves many neighbouring windows. The work then goes in three steps:

1. Blocks of documents send the sorted hashes of their anchors, dealt by hash
   range, and get back one bit each: does another document have this anchor?
2. For those anchors only, blocks send the text around them (the region that
   all of the anchor's windows cover), once per different region, with the
   smallest id that has it. Whoever gathers an anchor's regions compares real
   text and returns a mask per region: which of its windows does a document
   with a smaller id hold?
3. Blocks apply the masks to their documents.

A text is shuffled once; copies of a text are merged before that. No step needs
all regions of one document, or all documents with one passage, in one place:
a block sends a common region once, however many of its documents share it.

Where a common passage meets other text in every document, its outermost anchors
have a region for each. Step 1 therefore also counts regions. An anchor with more
than ``MOST_REGIONS`` is crowded: its windows are dealt one by one, by their own
hash, each once per block with the smallest id there.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.hashing import byte_symbols, gram_hashes, mix, prefix_sums, run_hashes, slices
from tidelog.llm.tables import row_id, text_bytes, text_keys, whole_text

BLOCK_BYTES = 4 << 20
PART_BYTES = 12 << 20
MOST_REGIONS = 4096
_CROWD = 4  # parts for windows of crowded anchors, for each part of anchors
_POSITION = np.uint64(2**32 - 1)
_CODEC = "zstd"

_TEXTS = "k1 long, k2 long, id long, text binary, block int"
_RUNS = "block int, part int, step int, data binary"


@dataclass(frozen=True)
class Scheme:
    """What a symbol is, and how many make a window and an anchor."""

    words: bool
    window: int
    anchor: int

    @property
    def most(self) -> int:
        """Most windows that one anchor can serve."""
        return self.window - self.anchor + 1


def pack(*values) -> bytes:
    raw = pickle.dumps(values, 5)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, _CODEC, asbytes=True)


def unpack(data: bytes) -> tuple:
    return pickle.loads(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), _CODEC, asbytes=True))


def anchored(symbols: np.ndarray, offsets: np.ndarray, scheme: Scheme) -> tuple[np.ndarray, ...]:
    """For each anchor: its row, first window, number of windows, position, hash,
    and a hash of its region."""
    n = len(symbols) - scheme.window + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    hashes = gram_hashes(symbols, scheme.anchor)
    # The position in the low bits picks the first of equal hashes.
    least = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span * 2 <= scheme.most:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if rest := scheme.most - span:
        least = np.minimum(least[:-rest], least[rest:])
    at = (least & _POSITION).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = row[:n] == row[scheme.window - 1:]
    turn = np.ones(n + 1, bool)
    turn[1:-1] = (at[1:] != at[:-1]) | (row[1:n] != row[:n - 1])
    first = np.flatnonzero(turn[:-1] & inside)
    # A run of windows also ends where they would leave the document.
    edge = np.flatnonzero(turn | np.append(~inside, True))
    count = edge[np.searchsorted(edge, first, "right")] - first
    around = run_hashes(prefix_sums(symbols), first, first + count - 1 + scheme.window) + (at[first] - first).astype(np.uint64)
    # Anchors are the smallest hashes around, so they are mixed again to fill the parts evenly.
    return row[first], first, count, at[first], mix(hashes[at[first]]), around


class Block:
    """The different texts of one block and their anchors."""

    def __init__(self, table: pa.Table, scheme: Scheme):
        self.scheme = scheme
        least: dict[tuple[int, int], tuple[int, int]] = {}
        keys = zip(table["k1"].to_pylist(), table["k2"].to_pylist(), strict=True)
        for i, (key, at) in enumerate(zip(keys, table["id"].to_pylist(), strict=True)):
            if key not in least or at < least[key][0]:
                least[key] = (at, i)
        order = sorted((at, key, i) for key, (at, i) in least.items())
        self.keys = [key for _, key, _ in order]
        self.ids = np.array([at for at, _, _ in order], np.int64)
        column = table["text"]
        texts = [column[i].as_py() for _, _, i in order]
        if scheme.words:
            split = [t.split() for t in texts]
            sizes = [len(w) for w in split]
            self.data = b" ".join([b" ".join(w) for w in split if w])
            raw = np.frombuffer(self.data, np.uint8)
            gaps = np.flatnonzero(raw == 32)
            some = len(raw) > 0
            self.starts = np.concatenate([[0], gaps + 1]) if some else np.zeros(0, np.int64)
            self.ends = np.append(gaps, len(raw)) if some else np.zeros(0, np.int64)
        else:
            sizes = [len(t) for t in texts]
            self.data = b"".join(texts)
        self.offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64)
        found = [self._slice(a, b) for a, b in slices(self.offsets)]
        join = lambda k: np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64)
        self.row, self.first, self.count, self.at = (join(k) for k in range(4))
        self.hash, self.around = join(4).astype(np.uint64), join(5).astype(np.uint64)

    def _symbols(self, lo: int, hi: int) -> np.ndarray:
        if not self.scheme.words:
            return byte_symbols(np.frombuffer(self.data, np.uint8)[lo:hi])
        if lo == hi:
            return np.zeros(0, np.uint64)
        base = self.starts[lo]
        raw = np.frombuffer(self.data, np.uint8)[base:self.ends[hi - 1]]
        return run_hashes(prefix_sums(byte_symbols(raw)), self.starts[lo:hi] - base, self.ends[lo:hi] - base)

    def _slice(self, a: int, b: int) -> tuple[np.ndarray, ...]:
        lo, hi = self.offsets[a], self.offsets[b]
        row, first, count, at, hashes, around = anchored(self._symbols(lo, hi), self.offsets[a:b + 1] - lo, self.scheme)
        return row + a, first + lo, count, at + lo, hashes, around

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted different anchor hashes, the last bit telling whether several
        texts of the block have it; and each anchor's place among them."""
        order = np.argsort(self.hash, kind="stable")
        ranked, rows = self.hash[order] >> np.uint64(1), self.row[order]
        new = np.ones(len(ranked), bool)
        new[1:] = ranked[1:] != ranked[:-1]
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(ranked)) - 1
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        if not len(begin):
            return np.zeros(0, np.uint64), place
        return ranked[begin] << np.uint64(1) | (rows[begin] != rows[end]).astype(np.uint64), place

    def variety(self, place: np.ndarray, anchors: int) -> np.ndarray:
        """How many different regions each of the sorted anchors has here."""
        order = np.lexsort((self.around, place))
        place, around = place[order], self.around[order]
        new = np.ones(len(order), bool)
        new[1:] = (place[1:] != place[:-1]) | (around[1:] != around[:-1])
        return np.bincount(place[new], minlength=anchors).astype(np.uint32)

    def region(self, first: int, at: int, count: int) -> bytes:
        """What the windows of an anchor cover: from the anchor on, then what
        stands before it."""
        end = first + count - 1 + self.scheme.window
        if not self.scheme.words:
            return self.data[at:end] + self.data[first:at] + bytes((at - first,))
        right = self.data[self.starts[at]:self.ends[end - 1]]
        return right + b"\n" + (self.data[self.starts[first]:self.ends[at - 1]] if at > first else b"")

    def regions(self, shared: np.ndarray, parts: int) -> Iterator[tuple[int, list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
        """By part: the sorted different regions of shared anchors, the smallest
        id with each, which anchors they come from, and each one's region."""
        chosen = np.flatnonzero(shared)
        part = part_of(self.hash[chosen], parts)
        order = np.argsort(part, kind="stable")
        chosen, part = chosen[order], part[order]
        for lo, hi in zip(*_groups(part), strict=True):
            own = chosen[lo:hi]
            found = (self.region(f, a, c) for f, a, c in
                     zip(self.first[own].tolist(), self.at[own].tolist(), self.count[own].tolist(), strict=True))
            ranked, least, index = _different(found, self.ids[self.row[own]])
            yield int(part[lo]), ranked, least, own, index

    def windows(self, crowded: np.ndarray, parts: int) -> Iterator[tuple[int, list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """By part, numbered after those of regions: the sorted different windows
        of crowded anchors, the smallest id with each, where windows start, the
        id there, and which window it is."""
        count = self.count[crowded]
        start = np.repeat(self.first[crowded] - np.cumsum(count) + count, count) + np.arange(count.sum())
        ids = np.repeat(self.ids[self.row[crowded]], count)
        hashes = np.zeros(len(start), np.uint64)
        size = self.scheme.window
        for a, b in slices(self.offsets) if len(start) else ():
            lo, hi = self.offsets[a], self.offsets[b]
            i, j = np.searchsorted(start, (lo, hi))
            if i < j:
                hashes[i:j] = gram_hashes(self._symbols(lo, hi), size)[start[i:j] - lo]
        part = part_of(hashes, _CROWD * parts)
        order = np.argsort(part, kind="stable")
        start, ids, part = start[order], ids[order], part[order]
        for lo, hi in zip(*_groups(part), strict=True):
            own = start[lo:hi]
            begin, end = (self.starts[own], self.ends[own + size - 1]) if self.scheme.words else (own, own + size)
            found = (self.data[i:j] for i, j in zip(begin.tolist(), end.tolist(), strict=True))
            ranked, least, index = _different(found, ids[lo:hi])
            yield parts + int(part[lo]), ranked, least, own, ids[lo:hi], index


def _different(strings: Iterable[bytes], ids: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The sorted different strings, the smallest id of each, and each one's place."""
    seen: dict[bytes, int] = {}
    index = np.fromiter((seen.setdefault(s, len(seen)) for s in strings), np.int64, len(ids))
    ranked = sorted(seen)
    place = np.empty(len(seen), np.int64)
    place[[seen[r] for r in ranked]] = np.arange(len(ranked))
    index = place[index]
    least = np.full(len(ranked), np.iinfo(np.int64).max)
    np.minimum.at(least, index, ids)
    return ranked, least, index


def _groups(ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    begin = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(ranked) else np.zeros(0, np.int64)
    return begin, np.append(begin[1:], len(ranked)) if len(ranked) else begin


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The hash range, of ``parts`` equal ones, that each hash lies in."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _table(rows: list[tuple], names: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [f.split() for f in names.split(", ")]
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(fields)
    return pa.table([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def _first_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out copies of a text that this task has already passed on with a
    smaller id."""
    seen: dict[tuple[int, int], int] = {}
    for batch in batches:
        take = []
        for i, (a, b, at) in enumerate(zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True)):
            if at < seen.get((a, b), 2**63):
                seen[a, b] = at
                take.append(i)
        yield batch.take(pa.array(take, pa.int64()))


def _send_anchors(scheme: Scheme, parts: int) -> Callable[[pa.Table], pa.Table]:
    def send(table: pa.Table) -> pa.Table:
        block = Block(table, scheme)
        hashes, place = block.anchors()
        regions = block.variety(place, len(hashes))
        own = table["block"][0].as_py()
        part = part_of(hashes, parts)
        return _table([(own, int(part[a]), 0, hashes[a:b].tobytes() + regions[a:b].tobytes())
                       for a, b in zip(*_groups(part), strict=True)], _RUNS)
    return send


def _mark_shared(table: pa.Table) -> pa.Table:
    """Two bits for each anchor of each run: is it shared, and is it crowded?"""
    data = table["data"].to_pylist()
    runs = [np.frombuffer(x, np.uint64, len(x) // 12) for x in data]
    hashes = np.concatenate(runs)
    regions = np.concatenate([np.frombuffer(x, np.uint32, offset=8 * len(r)) for x, r in zip(data, runs, strict=True)])
    order = np.argsort(hashes >> np.uint64(1), kind="stable")
    ranked = hashes[order]
    begin, end = _groups(ranked >> np.uint64(1))
    several = (end - begin > 1) | (np.bitwise_or.reduceat(ranked, begin) & np.uint64(1)).astype(bool)
    crowded = several & (np.add.reduceat(regions[order].astype(np.int64), begin) > MOST_REGIONS)
    marks = np.empty((2, len(hashes)), bool)
    marks[:, order] = np.repeat([several, crowded], end - begin, axis=1)
    cut = np.split(marks, np.cumsum([len(r) for r in runs])[:-1], axis=1)
    part = table["part"][0].as_py()
    return _table([(b, part, 1, np.packbits(c).tobytes()) for b, c in zip(table["block"].to_pylist(), cut, strict=True)], _RUNS)


def _shared(block: Block, answers: pa.Table, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether each anchor of the block stands in another document too: those
    judged by their regions, and the crowded ones."""
    hashes, place = block.anchors()
    sizes = np.bincount(part_of(hashes, parts), minlength=parts)
    marks = {p: d for p, s, d in zip(*(answers[c].to_pylist() for c in ("part", "step", "data")), strict=True) if s == 1}
    flags = [np.unpackbits(np.frombuffer(marks[p], np.uint8), count=2 * sizes[p]).astype(bool).reshape(2, -1) for p in sorted(marks)]
    shared, crowded = np.concatenate(flags, axis=1)[:, place] if flags else np.zeros((2, len(place)), bool)
    return shared & ~crowded, crowded


def _send_regions(scheme: Scheme, parts: int, encode: Callable) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _table([], _RUNS)
        block = Block(table, scheme)
        own = table["block"][0].as_py()
        shared, crowded = _shared(block, answers, parts)
        rows = [(own, part, 2, pack(*encode(ranked), least.tobytes())) for part, ranked, least, _, _ in block.regions(shared, parts)]
        rows += [(own, part, 4, pack(ranked, least.tobytes())) for part, ranked, least, *_ in block.windows(crowded, parts)]
        return _table(rows, _RUNS)
    return send


def _judge_windows(table: pa.Table) -> pa.Table:
    """A bit for each window of each run: does a smaller id hold it?"""
    runs = []
    smallest: dict[bytes, int] = {}
    for data in table["data"].to_pylist():
        windows, least = unpack(data)
        least = np.frombuffer(least, np.int64)
        runs.append((windows, least))
        for w, at in zip(windows, least.tolist(), strict=True):
            if at < smallest.get(w, 2**63):
                smallest[w] = at
    rows = []
    for block, part, (windows, least) in zip(table["block"].to_pylist(), table["part"].to_pylist(), runs, strict=True):
        before = np.fromiter((smallest[w] for w in windows), np.int64, len(windows)) < least
        rows.append((block, part, 5, np.packbits(before).tobytes()))
    return _table(rows, _RUNS)


def _judge(scheme: Scheme, judge: Callable) -> Callable[[pa.Table], pa.Table]:
    def compare(table: pa.Table) -> pa.Table:
        if table["step"][0].as_py() == 4:
            return _judge_windows(table)
        runs = []
        for data in table["data"].to_pylist():
            *coded, least = unpack(data)
            runs.append((coded, np.frombuffer(least, np.int64).tolist()))
        masks = judge(runs, scheme)
        part = table["part"][0].as_py()
        return _table([(b, part, 3, pack(np.array(m, np.uint32).tobytes()))
                       for b, m in zip(table["block"].to_pylist(), masks, strict=True)], _RUNS)
    return compare


def judge_group(regions: dict[bytes, int], windows: Callable[[bytes], list]) -> dict[bytes, int]:
    """For the regions of one anchor, each with its smallest id: a mask of the
    windows that a region with a smaller id also holds."""
    if len(regions) == 1:
        return dict.fromkeys(regions, 0)
    held = {r: windows(r) for r in regions}
    least: dict = {}
    for r, at in regions.items():
        for w in held[r]:
            if at < least.get(w, 2**63):
                least[w] = at
    return {r: sum(1 << j for j, w in enumerate(held[r]) if least[w] < at) for r, at in regions.items()}


def _apply(scheme: Scheme, parts: int, with_text: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    columns = _result(with_text)

    def apply(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _table([], columns)
        block = Block(table, scheme)
        judged = [x for x in zip(*(answers[c].to_pylist() for c in ("part", "step", "data")), strict=True) if x[1] > 1]
        masks = {p: np.frombuffer(unpack(d)[0], np.uint32) for p, s, d in judged if s == 3}
        before = {p: np.unpackbits(np.frombuffer(d, np.uint8)).astype(bool) for p, s, d in judged if s == 5}
        edges = np.zeros(block.offsets[-1] + 1, np.int32)
        shared, crowded = _shared(block, answers, parts)
        for part, _, least, start, ids, index in block.windows(crowded, parts):
            start = start[(ids > least[index]) | before[part][index]]
            np.add.at(edges, start, 1)
            np.add.at(edges, start + scheme.window, -1)
        for part, _, least, own, index in block.regions(shared, parts):
            later = block.ids[block.row[own]] > least[index]
            first, count = block.first[own], block.count[own]
            np.add.at(edges, first[later], 1)
            np.add.at(edges, (first + count - 1 + scheme.window)[later], -1)
            mask = np.where(later, np.uint32(0), masks[part][index])
            for j in range(scheme.most):
                start = first[(mask >> np.uint32(j) & np.uint32(1)).astype(bool) & (j < count)] + j
                np.add.at(edges, start, 1)
                np.add.at(edges, start + scheme.window, -1)
        lost = np.cumsum(edges[:-1], dtype=np.int32) > 0
        rise = lost.copy()
        rise[1:] &= ~lost[:-1]
        begin = block.offsets[:-1][np.diff(block.offsets) > 0]
        rise[begin] = lost[begin]
        total = lambda x: [int(np.count_nonzero(x[i:j])) for i, j in zip(block.offsets, block.offsets[1:], strict=False)]
        rows = []
        for i, (key, removed, spans) in enumerate(zip(block.keys, total(lost), total(rise), strict=True)):
            lo, hi = block.offsets[i], block.offsets[i + 1]
            text = _rest(block, lo, hi, lost[lo:hi] if removed else None)
            rows.append((*key, int(block.ids[i]), int(hi - lo), removed, spans, hashlib.sha256(text).hexdigest(),
                         *[text.decode("utf-8", "ignore")] * with_text))
        return _table(rows, columns)
    return apply


def _rest(block: Block, lo: int, hi: int, lost: np.ndarray | None) -> bytes:
    """A document without its lost symbols."""
    if lo == hi:
        return b""
    if not block.scheme.words:
        return block.data[lo:hi] if lost is None else np.frombuffer(block.data, np.uint8)[lo:hi][~lost].tobytes()
    words = block.data[block.starts[lo]:block.ends[hi - 1]]
    return words if lost is None else b" ".join(w for w, gone in zip(words.split(b" "), lost.tolist(), strict=True) if not gone)


def _result(with_text: bool) -> str:
    return "k1 long, k2 long, first_id long, n_symbols long, n_removed long, n_spans long, kept_sha256 string" + ", kept string" * with_text


def without_repeats(docs: DataFrame, scheme: Scheme, encode: Callable, judge: Callable, with_text: bool = False) -> DataFrame:
    """One row per different text: its two keys, the smallest id that has it,
    and what is left of it there."""
    total = text_bytes(docs)
    blocks, parts = total // BLOCK_BYTES + 12, total // PART_BYTES + 6
    k1, k2 = text_keys(whole_text())
    texts = docs.select(k1.alias("k1"), k2.alias("k2"), row_id().alias("id"), whole_text().cast("binary").alias("text"),
                        F.pmod(k1, F.lit(blocks)).cast("int").alias("block")).mapInArrow(_first_copies, _TEXTS)
    by_block = texts.groupBy("block")
    anchors = by_block.applyInArrow(_send_anchors(scheme, parts), _RUNS)
    shared = anchors.groupBy("part").applyInArrow(_mark_shared, _RUNS)
    regions = by_block.cogroup(shared.groupBy("block")).applyInArrow(_send_regions(scheme, parts, encode), _RUNS)
    masks = regions.groupBy("part").applyInArrow(_judge(scheme, judge), _RUNS)
    return by_block.cogroup(shared.unionAll(masks).groupBy("block")).applyInArrow(_apply(scheme, parts, with_text), _result(with_text))
