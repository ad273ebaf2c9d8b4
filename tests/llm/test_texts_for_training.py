"""Rearranging, drawing and fingerprinting documents, on small made-up rows."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tidelog.llm import infilling, resampling
from tidelog.llm.fingerprints import deleted, fingerprints, inserted, likeness, with_fingerprints
from tidelog.llm.infilling import Draws, fill_in_middle, restored_text, unit_ends
from tidelog.llm.resampling import bucket_counts, ranked, resample


def bag(rows):
    return Counter(tuple(r) for r in rows)


def test_unit_ends(monkeypatch):
    assert unit_ends("aé\n🎉").tolist() == [1, 2, 3, 4]
    assert unit_ends("").tolist() == []
    assert unit_ends("to be  or not", r"\s*\S+").tolist() == [2, 5, 9, 13]
    with pytest.raises(ValueError, match="don't cover"):
        unit_ends("ends in space ", r"\s*\S+")
    monkeypatch.setattr(infilling, "_MOST_UNITS", 3)
    assert unit_ends("aé\n🎉bcd").tolist() == [1, 2, 3, 4, 5, 6, 7]
    assert unit_ends("to be  or not to be", r"\s*\S+").tolist() == [2, 5, 9, 13, 16, 19]
    with pytest.raises(ValueError, match="don't cover"):
        unit_ends("ends in space ", r"\s*\S+")


def test_middles_move_to_the_end_and_back(spark, documents, rows):
    marked = documents.unionByName(spark.createDataFrame([(900, "a <S> mark", "")], documents.schema))
    out = fill_in_middle(marked, draws=Draws(seed=5, changed=80, suffix_first=30)).withColumn("restored", restored_text(F.col("output"), F.col("form")))
    want = []
    for i, t in [*rows, (900, "a <S> mark")]:
        digest = sha256(f"5:{'' if i is None else i}".encode()).hexdigest()
        h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted(x % (len(t) + 1) for x in h[:2])
        if not t or "<S>" in t or h[2] % 100 >= 80:
            want.append((i, len(t), "plain", None, None, t, t))
        elif h[3] % 100 < 30:
            want.append((i, len(t), "spm", a, b - a, f"<S>{t[b:]}<P>{t[:a]}<M>{t[a:b]}", t))
        else:
            want.append((i, len(t), "psm", a, b - a, f"<P>{t[:a]}<S>{t[b:]}<M>{t[a:b]}", t))
    assert bag(out.collect()) == bag(want)
    assert {"plain", "spm", "psm"} == {w[2] for w in want}


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return len(words), [crc32(x.encode()) % 50 for x in [*words, *map(" ".join, zip(words, words[1:], strict=False))]]


def test_resampling_draws_by_likeness(spark, documents, rows):
    target = spark.createDataFrame([(r[1],) for r in rows[5:9]] + [(None,)], "text string")
    held, wanted = Counter(), Counter()
    for _, t in rows:
        held.update(features(t)[1])
    for _, t in rows[5:9]:
        wanted.update(features(t)[1])
    rest, own = held.total() + 50, wanted.total() + 50
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * rest / ((held[b] + 1) * own))) for b in range(50)]
    scored = []
    for i, t in rows:
        n, found = features(t)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(sha256(f"3:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n >= 10))
    order = sorted((s for s in scored if s[4]), key=lambda s: (-s[3], math.inf if s[0] is None else s[0]))
    got = resample(documents, target, percent=40, min_words=10, buckets=50, seed=3)
    assert bag(got.select("doc_id", "n_features", "weight", "score").collect()) == bag(s[:4] for s in scored)
    drawn = [tuple(r) for r in got.where("rank is not null").orderBy("rank").select("rank", "score", "doc_id").collect()]
    assert drawn == [(k + 1, s[3], s[0]) for k, s in enumerate(order[:len(order) * 40 // 100])]


def test_long_texts_are_counted_in_parts(spark, monkeypatch):
    text = "One twö three, 4 five! " * 40
    whole = [b.tolist() for _, b in resampling.feature_buckets(text.encode(), 99)]
    parts = list(resampling.feature_buckets(text.encode(), 99, most=30))
    assert len(whole) == 1 < len(parts) and sum(n for n, _ in parts) == 200
    assert Counter(whole[0]) == Counter(b for _, own in parts for b in own.tolist())
    assert bucket_counts(spark.createDataFrame([(text,)], "text string"), 99).sum() == 399


def test_ranks_of_sampled_segments(spark):
    rows = [(i, i * 7919 % 613 if i % 3 else 5) for i in range(5000)]
    df = spark.createDataFrame(rows, "doc_id long, score long").repartition(7)
    got = sorted((r.rank, r.score, r.doc_id) for r in ranked(df, len(rows), run_rows=300).collect())
    assert got == [(k + 1, s, i) for k, (i, s) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))]


def test_fingerprints_follow_changed_paragraphs():
    a, b, c, ab, ba, abc, other = fingerprints([b"first paragraph", b"second one", b"x", b"first paragraph\nsecond one", b"second one\nfirst paragraph",
                                                b"first paragraph\nsecond one\nx", b"first paragraphsecond one"])
    assert ab == ba == inserted(a, b) != other
    assert abc == inserted(ab, c) and deleted(abc, c) == ab and deleted(abc, ab) == c


def test_likeness_of_fingerprints(spark, documents, rows):
    texts = documents.withColumn("twice", F.concat_ws("\n", "text", "text")).withColumn("n", F.lit(1))
    out = with_fingerprints(texts, {"text": "own", "twice": "two"}, near={"near": ("text", "twice")})
    assert out.columns == ["doc_id", "kept", "n", "own", "two", "near"]
    seen = out.withColumn("again", likeness("own", "two")).collect()
    assert all(r.near == r.again for r in seen)
    want = {(i, *fingerprints([t.encode()])) for i, t in rows}
    assert {(r.doc_id, bytes(r.own)) for r in seen} == want
    assert all(r.near > 0.999 for r in seen if len(dict(rows)[r.doc_id]) > 1)
    far = spark.createDataFrame([("the quick brown fox jumps over the lazy dog " * 3, "entirely different words stand in this text")], "a string, b string")
    assert with_fingerprints(far, {"a": "a1", "b": "b1"}).select(likeness("a1", "b1")).first()[0] < 0.3


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle(empty).count() == resample(empty, empty).count() == with_fingerprints(empty, {"text": "f"}).count() == 0
