"""Near-duplicate texts by min-max hashing of word shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.hashing import mix, prefix_sums, run_hashes, slices, text_buffer, word_hashes, word_runs
from tidelog.llm.tables import components, kept, whole_text

PERMUTATIONS = 48
_VALUES = 2 * PERMUTATIONS  # the minimum and maximum of each
_MISSED = 4e-6
_ROWS = 4096
BLOCK_ROWS = 512
_HASH_BITS = np.uint64(51)
_SALTS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODEC = "zstd"


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of up to 4096 texts: hashes of 51 bits below the
    row's number, in order, and where each row begins.

    A shingle is ``words`` neighbouring words, A to Z lower-cased; a text of
    fewer words is one shingle.
    """
    starts, ends, at = word_runs(data, offsets)
    sums = prefix_sums(word_hashes(data, starts, ends, lower=True))
    counts = np.diff(at)
    row = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(len(row))
    full = first + words <= at[1:][row]
    short = np.flatnonzero((counts > 0) & (counts < words))
    begin = np.concatenate([first[full], at[short]])
    end = np.concatenate([first[full] + words, at[short + 1]])
    rows = np.concatenate([row[full], short]).astype(np.uint64)
    found = np.unique(rows << _HASH_BITS | run_hashes(sums, begin, end) >> (np.uint64(64) - _HASH_BITS))
    return found, np.searchsorted(found, np.arange(len(counts) + 1, dtype=np.uint64) << _HASH_BITS)


def _row_slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    for a, b in slices(offsets):
        for i in range(a, b, _ROWS):
            yield i, min(b, i + _ROWS)


def band_size(percent: int) -> int:
    """How many hash values make a band: as many as still let a pair with just
    ``percent`` of common shingles share one of the bands, but for few in a million."""
    for size in (4, 3, 2, 1):
        if (1 - (percent / 100) ** size) ** (_VALUES // size) <= _MISSED:
            return size
    raise ValueError(f"percent must be 13 or more, not {percent}")


def _signatures(words: int, size: int):
    bands = _VALUES // size

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for a, b in _row_slices(offsets):
                found, begin = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], words)
                sizes = np.diff(begin)
                some, cut = np.flatnonzero(sizes), begin[:-1][sizes > 0]
                h = mix(found & (np.uint64(1) << _HASH_BITS) - np.uint64(1))
                values = np.zeros((b - a, _VALUES), np.uint64)
                whole = np.zeros((b - a, 2), np.uint64)
                if len(some):
                    for k, salt in enumerate(_SALTS):
                        permuted = h * salt
                        values[some, 2 * k] = np.minimum.reduceat(permuted, cut)
                        values[some, 2 * k + 1] = np.maximum.reduceat(permuted, cut)
                    whole[some, 0] = np.add.reduceat(h, cut)
                    whole[some, 1] = np.add.reduceat(mix(h), cut)
                values = mix(values)
                keys = np.zeros((b - a, bands), np.uint64)
                for j in range(size):
                    keys = mix(keys * np.uint64(31) + values[:, j::size] + np.arange(bands, dtype=np.uint64))
                bits = np.packbits((values & np.uint64(1)).astype(bool), axis=1)
                bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.int64)
                yield pa.record_batch([
                    batch.column(0).slice(a, b - a), pa.array(sizes), *(pa.array(whole[:, k].view(np.int64)) for k in range(2)),
                    *(pa.array(np.ascontiguousarray(bits[:, k])) for k in range(2)),
                    pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), bands).cast(pa.list_(pa.int64())),
                ], ["id", "n", "s1", "s2", "c1", "c2", "keys"])
    return sign


def _alike(a: Column, b: Column, percent: int) -> Column:
    """Whether one bit of each hash value leaves a pair in question.

    A bit differs with half the chance that the value does. The limit lies
    seven standard deviations beyond what pairs at the threshold show.
    """
    n, q = _VALUES, (100 - percent) / 200
    differ = F.bit_count(a["c1"].bitwiseXOR(b["c1"])) + F.bit_count(a["c2"].bitwiseXOR(b["c2"]))
    return differ <= int(n * q + 7 * sqrt(n * q * (1 - q)))


def _compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [len(t).to_bytes(8, "little") + pa.compress(t, _CODEC, asbytes=True) for t in batch.column(1).to_pylist()]
        yield pa.record_batch([batch.column(0), pa.array(texts, pa.binary())], ["id", "text"])


def _plain(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Texts as they were before ``_compress``."""
    return pa.array([pa.decompress(t[8:], int.from_bytes(t[:8], "little"), _CODEC, asbytes=True) for t in column.to_pylist()], pa.large_binary())


def _confirm(words: int, percent: int):
    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [int.from_bytes(t.as_py()[:8], "little") for k in (2, 3) for t in batch.column(k)]
            both = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64).reshape(2, -1).sum(0))])
            for a, b in _row_slices(both):
                own = batch.slice(a, b - a)
                left, right = (shingle_sets(*text_buffer(_plain(own.column(k))), words) for k in (2, 3))
                rows = np.arange(b - a + 1, dtype=np.uint64) << _HASH_BITS
                union = np.diff(np.searchsorted(np.union1d(left[0], right[0]), rows))
                common = np.diff(left[1]) + np.diff(right[1]) - union
                yield own.select(["a", "b"]).filter(pa.array(100 * common >= percent * union))
    return confirm


def _common(sets: list[np.ndarray], asks: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each of ``asks``, how many values it shares with each of ``sets``."""
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    for ask in asks:
        lo, hi = np.searchsorted(values, ask, "left"), np.searchsorted(values, ask, "right")
        n = hi - lo
        yield np.bincount(owner[np.repeat(hi - np.cumsum(n), n) + np.arange(n.sum())], minlength=len(sets))


def _compare_blocks(words: int, percent: int):
    """Links from the asking rows of each block to its other rows, as far as
    they connect different components."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("head", "ascending"), ("i", "ascending"), ("j", "ascending"), ("asks", "ascending"), ("id", "ascending")])
        texts = _plain(table["text"])
        _, offsets = text_buffer(texts)
        sets: list[np.ndarray] = []
        for a, b in _row_slices(offsets):
            found, begin = shingle_sets(*text_buffer(texts.slice(a, b - a)), words)
            found &= (np.uint64(1) << _HASH_BITS) - np.uint64(1)
            sets += [found[i:j] for i, j in zip(begin, begin[1:], strict=False)]
        asks, ids, roots = (table[c].to_pylist() for c in ("asks", "id", "root"))
        blocks: dict[tuple, tuple[list[int], list[int]]] = {}
        for k, block in enumerate(zip(*(table[c].to_pylist() for c in ("head", "i", "j")), strict=True)):
            blocks.setdefault(block, ([], []))[asks[k]].append(k)
        links, above = [], {r: r for r in roots}

        def top(r: int) -> int:
            while above[r] != r:
                above[r] = r = above[above[r]]
            return r

        for others, own in blocks.values():
            if not others or not own:
                continue
            sizes = np.array([len(sets[k]) for k in others])
            for q, common in zip(own, _common([sets[k] for k in others], [sets[k] for k in own]), strict=True):
                for k in np.flatnonzero(100 * common >= percent * (len(sets[q]) + sizes - common)).tolist():
                    a, b = sorted((top(roots[q]), top(roots[others[k]])))
                    if a != b:
                        above[b] = a
                        links.append((ids[q], ids[others[k]]))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return compare


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts linked by ``percent`` or more of common shingles.

    Columns: doc_id, n_shingles, component_id (the smallest doc_id reachable by
    links, the row's own included) and kept (it is that one). Two texts are
    linked if 100 * common shingles >= percent * all their shingles, counted on
    the full sets; ``percent`` is 13 or more. A null or empty text, or one without words, has no shingles
    and links with nothing, like a row without doc_id. Rows that repeat a
    doc_id are one document. Other columns are not read. An empty table gives
    no rows.

    Texts with the same shingles form a class, and its smallest id stands for
    it. Classes that share a band are candidates. They are confirmed on their
    texts in two steps, so that large groups never turn into pairs of rows:
    first every member with the head (the smallest id) of its band; then, among
    members with a common head, those that lie outside the head's component
    are asked against all others, in blocks of bounded size.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), whole_text().alias("text"))
    signed = kept(rows.mapInArrow(_signatures(words, band_size(percent)), "id long, n long, s1 long, s2 long, c1 long, c2 long, keys array<long>"))
    same = ["s1", "s2", "n"]
    classes = kept(signed.where("n > 0 and id is not null").groupBy(*same)
                   .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min_by(F.struct("c1", "c2", "keys"), "id").alias("m")))
    entries = classes.select(F.explode("m.keys").alias("key"), F.struct("id", "m.c1", "m.c2").alias("m"))
    heads = entries.groupBy("key").agg(F.min("m").alias("head"), F.count("*").alias("held")).where("held > 1").drop("held")
    bands = kept(entries.join(heads, "key").distinct())

    texts = (rows.where("id is not null").join(bands.select(F.col("m.id").alias("id")).distinct(), "id")
             .select("id", F.col("text").cast("binary").alias("text")))
    texts = kept(texts.mapInArrow(_compress, "id long, text binary"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Of pairs of members a and b, the ids of those that are linked."""
        ids = pairs.where(_alike(F.col("a"), F.col("b"), percent)).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).where("a != b").distinct()
        with_b = ids.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        with_both = with_b.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        return kept(with_both.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(words, percent), "a long, b long"))

    links = confirmed(bands.select(F.col("head").alias("a"), F.col("m").alias("b")))
    members = bands.select(F.col("head.id").alias("head"), F.col("m.id").alias("id")).distinct()
    members = kept(members.join(components(links), "id", "left").select("head", "id", F.coalesce("root", "id").alias("root")))
    main = members.groupBy("head").agg(F.min("root").alias("main"), F.max("root").alias("last"), F.count("*").alias("n")).where("main < last")
    apart = members.join(main, "head").select("head", "id", "root", "n", (F.col("root") != F.col("main")).alias("asks"))
    asking = apart.where("asks").groupBy("head").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("own"))
    apart = kept(apart.join(asking, "head").withColumn("others", F.ceil(F.col("n") / BLOCK_ROWS)))
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    columns = ["head", "i", "j", "asks", "id", "root"]
    blocks = (apart.where("asks").withColumns({"i": place("own"), "j": F.explode(F.expr("sequence(0L, others - 1)"))}).select(columns)
              .unionAll(apart.withColumns({"asks": F.lit(False), "i": F.explode(F.expr("sequence(0L, own - 1)")), "j": place("others")}).select(columns)))
    bins = blocks.count() // (2 * BLOCK_ROWS) + 12
    blocks = blocks.join(texts, "id").withColumn("bin", F.pmod(F.xxhash64("head", "i", "j"), F.lit(bins)))
    more = blocks.groupBy("bin").applyInArrow(_compare_blocks(words, percent), "a long, b long")
    roots = components(links.unionAll(more))

    found = (classes.select(*same, "id").join(roots, "id", "left").select(*same, F.coalesce("root", "id").alias("component_id")))
    return (signed.select(F.col("id").alias("doc_id"), *same).join(found, same, "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
