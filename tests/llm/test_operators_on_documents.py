"""Every operator on documents against a direct computation on small made-up rows."""

import glob
import os
import random
import string
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidelog.llm import phrase_dedup, suffix_dedup
from tidelog.llm.byte_bpe import decode_ids, encode_texts, rank_file
from tidelog.llm.exact_dedup import add_documents, exact_duplicates, find_documents, read_directory
from tidelog.llm.line_dedup import drop_common_lines
from tidelog.llm.minhash import near_duplicates
from tidelog.llm.packing import Limits, pack_texts
from tidelog.llm.phrase_dedup import remove_repeated_phrases
from tidelog.llm.repeats import Scheme, without_repeats
from tidelog.llm.sharding import shuffle_into_shards
from tidelog.llm.suffix_dedup import remove_repeated_passages
from tidelog.llm.toxicity import fit, score

LAST = 2**63 - 1


def digest(data):
    return sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def bag(rows):
    return Counter(tuple(r) for r in rows)


def reachable(ids, links):
    """The smallest id that each id reaches."""
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {i: top(i) for i in ids}


@pytest.fixture(scope="module")
def token_ids(rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t for _, t in rows], add_special_tokens=False)]


def test_exact_duplicates(documents, rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text].append(i)
    largest = {t: max((i for i in g if i is not None), default=None) for t, g in groups.items()}
    want = [(i, largest[t], len(groups[t]), i == largest[t], digest(t)) for i, t in rows]
    assert bag(exact_duplicates(documents).collect()) == bag(want)
    # Tiny buckets, split as deep as they go, hold the same.
    assert bag(exact_duplicates(documents, capacity=1).collect()) == bag(want)


def test_added_documents_rewrite_only_their_buckets(spark, documents, rows, tmp_path):
    index = str(tmp_path)
    early, late = documents.where("doc_id is null or doc_id % 9 > 0"), documents.where("doc_id % 9 = 0").limit(4)
    add_documents(early, index, 0, capacity=5)
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{index}/pages/**/*.parquet", recursive=True)}
    add_documents(late, index, 1, capacity=5)
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{index}/pages/**/*.parquet", recursive=True)}
    assert before.items() <= after.items() and 0 < len(after) - len(before) < len(before) / 2
    both = early.unionByName(late)
    assert bag(find_documents(both, index, 1).collect()) == bag(exact_duplicates(both).collect())
    held = read_directory(spark, index, 1)
    assert held.count() == held.select("cell").distinct().count() == 2**16 and held.select("bucket").distinct().count() > 10


def test_shards_are_even_and_reproducible(documents, rows):
    placed = shuffle_into_shards(documents, shards=7, seed=5)
    got = placed.collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert bag((r.doc_id, r.size) for r in got) == bag((i, len(t.encode()) + 1) for i, t in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert bag(shuffle_into_shards(documents.repartition(5), shards=7, seed=5).collect()) == bag(got)
    assert bag(shuffle_into_shards(documents, shards=7, seed=6).collect()) != bag(got)


def test_common_lines(documents, rows):
    key = lambda x: x.strip(" \t\n\x0b\x0c\r").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    held = Counter(k for _, t in rows for k in {key(x) for x in t.split("\n")})
    want = []
    for i, t in rows:
        lines = t.split("\n")
        stay = [x for x in lines if not key(x) or held[key(x)] < 10]
        want.append((i, "\n".join(stay), len(lines), len(lines) - len(stay)))
    got = drop_common_lines(documents)
    assert got.columns == ["doc_id", "text", "kept", "n_lines", "n_dropped"]
    assert bag(got.select("doc_id", "text", "n_lines", "n_dropped").collect()) == bag(want)
    assert sum(w[3] for w in want) >= 12


def without_windows(rows, split, join, size):
    """What is left of each row without windows that a smaller id holds."""
    split_rows = [(LAST if i is None else i, split(t.encode())) for i, t in rows]
    window = lambda x, k: x[k:k + size] if isinstance(x, bytes) else tuple(x[k:k + size])
    first = {}
    for i, x in split_rows:
        for k in range(len(x) - size + 1):
            first[window(x, k)] = min(i, first.get(window(x, k), LAST))
    for (doc_id, _), (i, x) in zip(rows, split_rows, strict=True):
        lost = [False] * len(x)
        for k in range(len(x) - size + 1):
            if first[window(x, k)] < i:
                lost[k:k + size] = [True] * size
        spans = sum(gone and not (k and lost[k - 1]) for k, gone in enumerate(lost))
        yield doc_id, len(x), sum(lost), spans, digest(join([s for s, gone in zip(x, lost, strict=True) if not gone]))


def test_repeated_passages(documents, rows):
    want = bag(without_windows(rows, bytes, bytes, 50))
    assert bag(remove_repeated_passages(documents).collect()) == want
    assert sum(w[2] for w in want) > 1000
    whole = remove_repeated_passages(documents, with_text=True)
    assert whole.columns[:3] == ["doc_id", "text", "kept"]
    assert bag(whole.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()) == want


def test_repeated_phrases(documents, rows):
    want = bag(without_windows(rows, bytes.split, b" ".join, 13))
    assert bag(remove_repeated_phrases(documents).collect()) == want
    assert sum(w[2] for w in want) > 100


@pytest.fixture(scope="module")
def quoting(spark):
    """Made-up documents that quote one passage, each amid other words."""
    rnd = random.Random(5)
    some = lambda n: " ".join(f"w{rnd.randrange(200)}" for _ in range(n))
    passage = some(20)
    return spark.createDataFrame([(i, f"{some(12)} {passage} {some(12)}") for i in range(6000)], "doc_id long, text string")


def test_a_phrase_amid_other_words_is_not_judged_in_one_group(quoting):
    def judge(runs, scheme):
        prefixes = Counter(tuple(region.split()[:scheme.anchor]) for (regions,), _ in runs for region in regions)
        assert max(prefixes.values(), default=0) <= 4096
        return phrase_dedup._judge(runs, scheme)

    left = without_repeats(quoting, Scheme(words=True, window=13, anchor=5), phrase_dedup._encode, judge)
    want = bag(without_windows([tuple(r) for r in quoting.collect()], bytes.split, b" ".join, 13))
    assert bag(left.select("first_id", "n_symbols", "n_removed", "n_spans", "kept_sha256").collect()) == want


def test_a_passage_amid_other_text_is_not_judged_in_one_group(quoting):
    def judge(runs, scheme):
        anchors = Counter(region[:scheme.anchor] for coded, _ in runs for region, _ in suffix_dedup.decode_run(*coded))
        assert max(anchors.values(), default=0) <= 4096
        return suffix_dedup._judge(runs, scheme)

    left = without_repeats(quoting, Scheme(words=False, window=50, anchor=19), suffix_dedup.front_code, judge)
    want = bag(without_windows([tuple(r) for r in quoting.collect()], bytes, bytes, 50))
    assert bag(left.select("first_id", "n_symbols", "n_removed", "n_spans", "kept_sha256").collect()) == want


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates(documents, rows, words):
    sets = []
    for i, t in rows:
        w = t.encode().lower().split()
        sets.append((i, {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()))
    named = [(i, s) for i, s in sets if i is not None]
    links = [(i, j) for i, s in named for j, other in named if s and other and 100 * len(s & other) >= 80 * len(s | other)]
    root = reachable({i for i, _ in named}, links)
    want = [(i, len(s), root.get(i), root.get(i) == i) for i, s in sets]
    assert bag(near_duplicates(documents, words=words).collect()) == bag(want)


def test_near_duplicates_with_half_of_the_shingles_in_common(spark):
    texts = [" ".join([*(f"both{i // 2}x{k}" for k in range(20)), *(f"own{i}x{k}" for k in range(10))]) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates(docs, words=1, percent=50).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(200)}
    with pytest.raises(ValueError, match="13 or more"):
        near_duplicates(docs, percent=5)


def test_byte_bpe_equals_the_library_and_turns_back(documents, rows, token_ids):
    ranks = rank_file()
    got = decode_ids(encode_texts(documents, ranks), ranks).collect()
    want = [(i, tuple(ids), t.encode()) for (i, t), ids in zip(rows, token_ids, strict=True)]
    assert bag((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in got) == bag(want)


@pytest.mark.parametrize("cut", [True, False])
def test_packing_keeps_every_token_within_the_limits(documents, token_ids, cut):
    limits = Limits(tokens=128, segments=6, loss_tokens=100)
    docs = documents.withColumn("prompt", F.when(F.col("doc_id") % 3 == 0, F.lit(20)))
    pieces = pack_texts(docs, rank_file(), end_id=1, limits=limits, cut=cut, prompt_tokens="prompt").collect()
    sequences = defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        if p.sequence_id is None:
            loss = p.length - (20 if p.doc_id is not None and p.doc_id % 3 == 0 else 0)
            assert not cut and (p.length > limits.tokens or loss > limits.loss_tokens)
        else:
            sequences[p.sequence_id].append(p)
    for own in sequences.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        loss = sum(max(0, p.start + p.length - max(p.start, 20 if p.doc_id is not None and p.doc_id % 3 == 0 else 0)) for p in own)
        assert at <= limits.tokens and len(own) <= limits.segments and loss <= limits.loss_tokens
    assert sum(p.length for p in pieces) == sum(len(i) + 1 for i in token_ids)


def test_toxicity_learns_and_leaves_other_columns(spark, documents):
    """Made-up insults mark the toxic examples."""
    plain = [(f"the report of day {i} was fine and word{i % 37} came home", i % 2) for i in range(600)]
    examples = [(t + (" you worthless clown" if y else " with a friend"), y) for t, y in plain]
    model = fit(spark.createDataFrame([*examples, ("no label", None)], "text string, label int"))
    asked = spark.createDataFrame([("A WORTHLESS clown wrote it",), ("a friend wrote it",)], "text string")
    toxic, clean = (r.score for r in score(asked, model).collect())
    assert clean < 0.5 <= toxic
    scored = score(documents, model)
    assert scored.columns == [*documents.columns, "score"]
    assert all(0 <= r.score <= 1 for r in scored.collect())
    none = fit(spark.createDataFrame([], "text string, label int"))
    assert {r.score for r in score(documents, none).collect()} == {0.5}


def test_toxicity_learns_from_a_share_of_the_copies_of_a_text(spark):
    """Two made-up texts with a thousand copies each."""
    examples = [(i, ("you worthless clown", "a friend wrote it")[i % 2], 1 - i % 2) for i in range(2000)]
    model = fit(spark.createDataFrame(examples, "doc_id long, text string, label int"), most=200)
    asked = spark.createDataFrame([("you worthless clown",), ("a friend wrote it",)], "text string")
    toxic, clean = (r.score for r in score(asked, model).collect())
    assert clean < 0.5 < toxic


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    ranks = rank_file()
    for out in (exact_duplicates(empty), shuffle_into_shards(empty), drop_common_lines(empty), near_duplicates(empty),
                remove_repeated_passages(empty), remove_repeated_phrases(empty), decode_ids(encode_texts(empty, ranks), ranks),
                pack_texts(empty, ranks, end_id=1)):
        assert out.count() == 0
