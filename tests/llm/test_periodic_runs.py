"""Runs of repeated words against a search of every period at every place."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.llm.periodic_runs import find_runs, periodic_runs


def runs_by_brute_force(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)  # smaller periods come first
            start = end - period + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def collapsed_by_brute_force(words):
    gone = {i for start, period, length in runs_by_brute_force(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.tuples(st.text("abc", min_size=1, max_size=6), st.integers(1, 12)), max_size=6), min_size=1, max_size=4))
def test_equals_brute_force(texts):
    texts = ["".join(unit * times for unit, times in text) for text in texts]
    hashes = np.array([ord(c) for t in texts for c in t], np.uint64)
    found = list(zip(*(x.tolist() for x in find_runs(hashes, np.array([len(t) for t in texts])))))
    assert found == [(k, start, length, period) for k, t in enumerate(texts) for start, period, length in runs_by_brute_force(t)]


def test_runs_and_collapsed_texts_of_a_table(spark):
    rng = random.Random(2)
    phrase = lambda n: [rng.choice(["go", "Go", "stop", "猫", "\x00", "a,"]) for _ in range(n)]
    texts = [" ".join(phrase(rng.randrange(30)) + phrase(rng.randrange(1, 9)) * rng.randrange(12) + phrase(5)) for _ in range(200)]
    texts += [None, "", " \n", "x " * 5, "x\t" * 6, "one\ntwo  three", "x " * 50_000, texts[0], texts[0]]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    rows = sorted(periodic_runs(docs).collect())
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        if text == "x " * 50_000:
            assert [tuple(r) for r in row["runs"]] == [(0, 50_000, 1)] and row["collapsed"] == "x"
            continue
        words = [w.decode() for w in (text or "").encode().split()]
        assert row["n_words"] == len(words)
        assert [(r["start"], r["period"], r["length"]) for r in row["runs"]] == runs_by_brute_force(words)
        assert row["collapsed"] == collapsed_by_brute_force(words)


def test_an_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
