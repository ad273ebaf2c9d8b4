"""Removal of repeated passages, brought together by merging sorted suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.repeats import Scheme, judge_group, without_repeats
from tidelog.llm.tables import row_id, text_keys, whole_text

_ANCHOR = 19


def front_code(ranked: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted strings as the length shared with the one before, and the rest."""
    if not ranked:
        return b"", b"", b""
    sizes = np.fromiter(map(len, ranked), np.int64, len(ranked))
    grid = np.array(ranked, f"S{sizes.max()}").view(np.uint8).reshape(len(ranked), -1)
    differ = grid[1:] != grid[:-1]
    shared = np.where(differ.any(1), differ.argmax(1), sizes.max())
    shared = np.concatenate([[0], np.minimum(shared, np.minimum(sizes[1:], sizes[:-1]))])
    rest = b"".join([s[n:] for s, n in zip(ranked, shared.tolist(), strict=True)])
    return shared.astype(np.uint16).tobytes(), (sizes - shared).astype(np.uint16).tobytes(), rest


def decode_run(shared: bytes, sizes: bytes, rest: bytes) -> Iterator[tuple[bytes, int]]:
    """Each string of a front-coded run, and the length it shares with the one before."""
    at, last = 0, b""
    for n, size in zip(np.frombuffer(shared, np.uint16).tolist(), np.frombuffer(sizes, np.uint16).tolist(), strict=True):
        last = last[:n] + rest[at:at + size]
        at += size
        yield last, n


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix; ``known`` bytes are equal for certain."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differ.bit_length() + 7) // 8


def merge_runs(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[bytes, int, int]]:
    """All strings of sorted runs in order: string, length shared with the one
    put out before, and the run it comes from.

    A loser tree whose nodes also keep how much the loser shares with the
    string that beat it. Of two strings the one that shares more with the last
    output is the smaller; only when both share the same are bytes compared,
    and then from there on, so no known prefix is read again.
    """
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    ended = (b"", -1)
    head = [next(r, ended) for r in runs] + [ended] * (leaves - len(runs))

    def play(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        """Winner and loser; each is (string, shared with the last output, run)."""
        if a[1] != b[1]:
            return (a, b) if a[1] > b[1] else (b, a)
        if a[1] < 0:
            return a, b
        n = common_prefix(a[0], b[0], a[1])
        if a[0][n:n + 1] <= b[0][n:n + 1]:
            return a, (b[0], n, b[2])
        return b, (a[0], n, a[2])

    losers: list = [None] * leaves
    level = [(s, n, k) for k, (s, n) in enumerate(head)]
    first = leaves
    while len(level) > 1:
        first //= 2
        played = [play(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        losers[first:first + len(played)] = [loser for _, loser in played]
        level = [winner for winner, _ in played]
    winner = level[0] if level else (b"", -1, 0)
    while winner[1] >= 0:
        yield winner
        run = winner[2]
        winner = (*next(runs[run], ended), run)
        node = (run + leaves) // 2
        while node:
            other = losers[node]
            if other[1] > winner[1]:
                losers[node], winner = winner, other
            elif other[1] == winner[1]:
                winner, losers[node] = play(winner, other)
            node //= 2


def _windows(region: bytes, size: int) -> list[bytes]:
    before = region[-1]
    text = region[-1 - before:-1] + region[:-1 - before]
    return [text[j:j + size] for j in range(len(text) - size + 1)]


def _judge(runs: list, scheme: Scheme) -> list[list[int]]:
    """Masks for the regions of each run, from one merge of all runs."""
    full = 2**scheme.most - 1
    masks: list[list[int]] = [[] for _ in runs]
    ids = [iter(least) for _, least in runs]
    group: list[tuple[bytes, int, int]] = []

    def close() -> None:
        if len(group) == 1:
            masks[group[0][1]].append(0)
            return
        least: dict[bytes, int] = {}
        for region, _, at in group:
            if at < least.get(region, 2**63):
                least[region] = at
        found = judge_group(least, lambda r: _windows(r, scheme.window))
        for region, run, at in group:
            masks[run].append(full if at > least[region] else found[region])

    for region, shared, run in merge_runs([decode_run(*coded) for coded, _ in runs]):
        if shared < scheme.anchor and group:
            close()
            group = []
        group.append((region, run, next(ids[run])))
    if group:
        close()
    return masks


def remove_repeated_passages(docs: DataFrame, length: int = 50, with_text: bool = False) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in
    a document with a smaller doc_id.

    Columns: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256 (of the remaining bytes). With ``with_text``, all columns of
    ``docs`` come back instead, ``text`` being what remains (without characters
    cut in two), and these counts beside them, in place of columns so named.

    Texts are taken as UTF-8 and whole; strings never cross documents and are
    judged on the input. A null text is empty. A null doc_id comes after every
    other; rows with equal ids are not earlier than each other. An empty table
    gives no rows.

    Blocks of documents sort suffixes, truncated where no window reaches
    further, and exchange them front-coded. A merge brings those with a common
    start together, and their windows are compared. See ``repeats`` for which
    suffixes need to travel.
    """
    scheme = Scheme(words=False, window=length, anchor=max(1, min(length, max(_ANCHOR, length - 31))))
    left = without_repeats(docs, scheme, front_code, _judge, with_text)
    return for_each_document(docs, left, length, "n_bytes", with_text)


def for_each_document(docs: DataFrame, left: DataFrame, window: int, size: str, with_text: bool) -> DataFrame:
    """What is left of every document, from what is left of the first with its
    text: a later copy loses everything if a window fits into it."""
    counts = [size, "n_removed", "n_spans", "kept_sha256"]
    others = [c for c in docs.columns if c not in ("text", *counts)] if with_text else []
    k1, k2 = text_keys(whole_text())
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others] or [F.lit(0)]).alias("others"),
                       F.col("doc_id").cast("long").alias("doc_id"), row_id().alias("_id"), k1.alias("k1"), k2.alias("k2"))
    gone = (F.col("_id") > F.col("first_id")) & (F.col("n_symbols") >= window)
    pick = lambda all_of_it, name: F.when(gone, all_of_it).otherwise(F.col(name))
    found = {size: F.col("n_symbols"), "n_removed": pick(F.col("n_symbols"), "n_removed"),
             "n_spans": pick(F.lit(1).cast("long"), "n_spans"), "kept_sha256": pick(F.sha2(F.lit(""), 256), "kept_sha256")}
    joined = rows.join(left, ["k1", "k2"])
    if not with_text:
        return joined.select("doc_id", *[v.alias(k) for k, v in found.items()])
    text = pick(F.lit(""), "kept").alias("text")
    return joined.select(*[text if c == "text" else F.col("others")[c].alias(c) for c in docs.columns if c not in counts],
                         *[v.alias(k) for k, v in found.items()])
