"""Pairs within groups, friend suggestions and audience overlap against plain Python on made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from adlens.operators.friends import friend_suggestions
from adlens.operators.pairs import pairs_in_groups
from adlens.operators.profile_store import audience_overlap
from adlens.sinks.profile_store import STORE_SCHEMA
from tests.conftest import spark_rows


def test_large_groups_lose_no_pair(spark):
    groups = {"large": range(150), "small": range(140, 160), "single": [1]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v long")
    found = Counter(tuple(r) for r in pairs_in_groups(rows, "g", "v", block=16).collect())
    assert found == Counter(pair for values in groups.values() for pair in combinations(values, 2))


def test_friend_suggestions(spark):
    rng = random.Random(2)
    links = [(rng.randrange(40), rng.choice([0, rng.randrange(40)])) for _ in range(120)] + [(None, 3), (5, None), (6, 6)]
    people = [i for i in range(36)]
    friends = defaultdict(set)
    for a, b in links:
        if None not in (a, b) and a != b:
            friends[a].add(b)
            friends[b].add(a)
    expected = []
    for p in people:
        shared = sorted((-len(friends[p] & friends[q]), q) for q in people if q != p and q not in friends[p] and friends[p] & friends[q])
        expected += [(p, q, -n, rank) for rank, (n, q) in enumerate(shared[:3], 1)]
    got = friend_suggestions(spark.createDataFrame([(p,) for p in people + [1]], "id long"), spark.createDataFrame(links, "src long, dst long"), k=3)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_audience_overlap(spark):
    rows = [("u1", [("a", 1), ("b", 2), ("b", 2), (None, 1)], "1"), ("u1", [("c", 0), ("a", 5)], "2"), ("u2", [("a", 1), ("c", None)], "1"),
            ("u3", None, "1"), ("u3", [("b", 1), ("c", 1)], "1"), (None, [("a", 1), ("c", 1)], "1")]
    got = spark_rows(audience_overlap(spark.createDataFrame(rows, STORE_SCHEMA)))
    assert got == [("a", "b", 1, round(1 / 3, 6)), ("b", "c", 1, 0.5)]
