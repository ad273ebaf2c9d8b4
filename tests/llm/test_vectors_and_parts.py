"""The range join of vectors, and the parts that operators are built of."""

import random

import numpy as np
import tidelog.llm.metric_join as metric_join
from tidelog.llm.hashing import byte_symbols
from tidelog.llm.phrase_dedup import SuffixTree
from tidelog.llm.repeats import Scheme, anchored, part_of
from tidelog.llm.suffix_dedup import decode_run, front_code, merge_runs
from tidelog.llm.tables import components


def test_near_vectors(spark, monkeypatch):
    """Made-up vectors near a few centres, so that labels have links, chains,
    copies and, with small cells, several pivots."""
    monkeypatch.setattr(metric_join, "CELL_ROWS", 40)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    rows = []
    for i in range(300):
        v = centres[i % 12] * rng.uniform(0.5, 2) + rng.normal(size=8) * 0.16
        rows.append((i, v.astype(np.float32).tolist(), i % 12 // 6))
    rows += [(300 + i, rows[i][1], rows[i][2]) for i in range(5)]
    odd = [(400, None, 0), (401, [0.0] * 8, 0), (402, [float("nan")] * 8, 0), (403, [1.0, None] * 4, 0), (404, rows[0][1], None), (None, rows[0][1], 0)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in metric_join.near_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    x = np.array([v for _, v, _ in rows])
    near = (x @ x.T / np.linalg.norm(x, axis=1)[:, None] / np.linalg.norm(x, axis=1)) >= 0.98
    near &= np.array([[a[2] == b[2] for a in rows] for b in rows])
    ids = np.array([i for i, _, _ in rows])
    root = ids.copy()
    for _ in ids:
        root = np.where(near, root, 10**6).min(1)
    assert near.sum() > len(ids) + 100
    for k, i in enumerate(ids.tolist()):
        assert got[i] == (near[k].sum() - 1, root[k], root[k] == i)
    assert all(got[i] == (0, i, True) for i, _, _ in odd)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (5, 3), (3, 5)]
    got = {r.id: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect() if r.id != r.root}
    assert got == {**dict.fromkeys(range(11, 41), 10), **dict.fromkeys(range(101, 150), 100), 5: 3}


def test_merging_front_coded_runs():
    rnd = random.Random(1)
    runs = [sorted({bytes(rnd.choice(b"\x00ab") for _ in range(rnd.randrange(1, 9))) for _ in range(rnd.randrange(60))}) for _ in range(7)]
    assert [[s for s, _ in decode_run(*front_code(r))] for r in runs] == runs
    merged = list(merge_runs([decode_run(*front_code(r)) for r in runs]))
    assert [s for s, _, _ in merged] == sorted(s for r in runs for s in r)
    for (a, _, _), (b, shared, _) in zip(merged, merged[1:], strict=False):
        n = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        assert shared == n
    assert list(merge_runs([])) == []


def test_suffix_tree_keeps_the_smallest_id():
    rnd = random.Random(2)
    suffixes = [(tuple(rnd.choice("ab") for _ in range(6)), i) for i in rnd.sample(range(1000), 200)]
    tree = SuffixTree()
    leaves = [tree.add(words, i) for words, i in suffixes]
    for (words, _), leaf in zip(suffixes, leaves, strict=True):
        assert leaf[2] == min(i for other, i in suffixes if other == words)


def test_anchors_fill_the_parts_evenly():
    text = np.frombuffer(random.Random(6).randbytes(400_000), np.uint8)
    hashes = anchored(byte_symbols(text), np.array([0, len(text)]), Scheme(words=False, window=50, anchor=19))[4]
    sizes = np.bincount(part_of(hashes, 48), minlength=48)
    assert sizes.max() < 1.3 * sizes.mean() and sizes.min() > 0.7 * sizes.mean()
