"""Linked users, related items and payload fields against plain Python; small inputs are made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

import brute
from helpers import bag
from tidelog.operators.events import payload_members
from tidelog.operators.links import linked_groups, most_shared
from tidelog.plans import activity
from tidelog.plans.common import log


def groups(pairs):
    """The smallest id that each id reaches."""
    near = defaultdict(set)
    for a, b in pairs:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    root = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            one = todo.pop()
            if one not in root:
                root[one] = start
                todo += near[one]
    return root


def related(owned, top):
    items = defaultdict(set)
    for item, owner in owned:
        items[owner].add(item)
    common = Counter(pair for held in items.values() for pair in permutations(held, 2))
    best = defaultdict(list)
    for (a, b), n in common.items():
        best[a].append((-n, b))
    return bag([(a, i + 1, b, -n) for a, others in best.items() for i, (n, b) in enumerate(sorted(others)[:top])])


def distinct_records(spark, folder):
    return {(r.partition, r.offset): r for r in log(spark, folder, "event_log").collect()}.values()


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_of_chains_stars_and_random_links(spark, seed):
    rnd = random.Random(seed)
    names = rnd.sample(range(-10**12, 10**12), 400)
    pairs = list(zip(names[:100], names[1:100])) + [(names[150], n) for n in names[151:200]]
    pairs += [tuple(rnd.choices(names[200:], k=2)) for _ in range(90)] + [(5, 5)] + [(names[1], names[0])]
    got = linked_groups(spark.createDataFrame(pairs, "a long, b long"))
    assert {r.id: r.group_id for r in got.collect()} == groups(pairs)
    assert got.count() == len(groups(pairs))


def test_no_links_give_no_groups(spark):
    assert linked_groups(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


@pytest.mark.parametrize("part_size", [3, 500])
def test_related_items_also_of_owners_with_many(spark, part_size):
    rnd = random.Random(3)
    owned = [(rnd.randrange(30), rnd.randrange(12)) for _ in range(120)] + [(i, 99) for i in range(30)] + [(1000, 1000)]
    got = most_shared(spark.createDataFrame(owned + owned[:9], "item int, owner int"), "item", "owner", 4, part_size)
    assert bag(got.collect()) == related(owned, 4)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_jobs_equal_plain_python(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = distinct_records(spark, folder)
    clicks = [(v[2], v[1]) for ok, v in (brute.strict(r.value) for r in rows) if ok == "ok" and v[0] == "click"]
    assert bag(activity.related_items(spark, folder).collect()) == related(clicks, 10)
    pairs = []
    for r in rows:
        key = brute.utf8(r.key)
        user = brute.lenient(r.value)[1] if r.value is not None else None
        if user is not None and key is not None and re.fullmatch("0|-?[1-9][0-9]*", key) and abs(int(key)) < 2**63:
            pairs.append((user, int(key)))
    assert bag(activity.linked_users(spark, folder).collect()) == bag(groups(pairs).items())
    seen = defaultdict(list)
    names = {str: "string", int: "integer", float: "decimal", bool: "boolean", type(None): "null", list: "array"}
    for r in rows:
        _, v = brute.load(r.value)
        for field, member in (v.items() if isinstance(v, dict) else ()):
            seen[field, names.get(type(member), "object")].append(r.timestamp)
    want = bag([(*k, len(times), min(times), max(times)) for k, times in seen.items()])
    assert bag(activity.event_payload_fields(spark, folder).collect()) == want


def test_types_of_unusual_members(spark):
    payload = ('{"a":7.0, "b":12345678901234567890, "c":1e3, "d":' + "1" * 60 + ', "e":-0, "f":12345678901234567890.0, "":null,'
               ' "g":{"x":1}, "h":[], "A":true, "m":5, "m":"last", "n":"x", "n":98765432109876543210}')
    rows = [(p.encode() if p else None,) for p in (payload, "{}", "[1]", "{'a':1}", None, '{"a":1} x')]
    got = payload_members(spark.createDataFrame(rows, "value binary")).select("members").collect()
    assert sorted(len(r.members) for r in got) == [0, 12]
    assert dict(max((r.members for r in got), key=len)) == {
        "a": "decimal", "b": "integer", "c": "decimal", "d": "integer", "e": "integer", "f": "decimal", "": "null",
        "g": "object", "h": "array", "A": "boolean", "m": "string", "n": "integer"}
