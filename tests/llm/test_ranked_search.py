"""Ranked search against plain scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from adlens.llm import ranked_search
from adlens.llm.ranked_search import index_texts, search
from adlens.llm.shingles import ALPHANUMERIC, words

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in _TERM.findall(text or "")]


def best_by_brute_force(docs, queries, k):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        scored = []
        for doc_id, c in held:
            m = 75 + 25 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if c[t])
            scored += [(-score, doc_id is not None, doc_id or 0)] if score else []
        out += [(item, rank, doc if known else None, -score) for rank, (score, known, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def found(spark, docs, queries, k=5, packet_terms=20_000, **sizes):
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    q = spark.createDataFrame(queries, "item_id string, text string")
    return sorted(tuple(r) for r in search(index_texts(d, **sizes), q, k, packet_terms).collect())


def test_equals_brute_force_on_random_texts(spark):
    rng = random.Random(11)
    vocabulary = [f"w{k}" for k in range(300)] + ["Été", "été", "B52", "猫", "don't"]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    text = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    docs = [(k, text(rng.choice([0, 1, 5, 40, 40, 900]))) for k in range(400)]
    docs += [(1000 + k, docs[k % 3 + 5][1]) for k in range(60)]  # many equal scores
    docs += [(7, "w250 w250"), (7, "w250 w250"), (None, "w250 w251"), (8, None), (9, "\x00 !?")]
    queries = [(f"q{k}", text(rng.randrange(1, 30))) for k in range(25)]
    queries += [("none", "!"), ("null", None), ("absent", "nowhere"), ("w", "w250 W250 w299")]
    expected = best_by_brute_force(docs, queries, 5)
    assert found(spark, docs, queries) == expected
    # Small blocks and packets, and so few rows that nearly every term seems to be there.
    assert found(spark, docs, queries, packet_terms=20, rows_per_term=1, block_bytes=2000) == expected


def test_most_documents_are_never_scored(monkeypatch):
    scored = []
    score = ranked_search._Queries._score
    monkeypatch.setattr(ranked_search._Queries, "_score", lambda self, q, *rest: (scored.append(len(q)), score(self, q, *rest))[1])
    rng = random.Random(5)
    docs = pa.RecordBatch.from_pydict({"doc_id": list(range(5000)), "text": [
        " ".join(f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(100)) for _ in range(5000)]})
    df = Counter(t for text in docs.column("text").to_pylist() for t in set(text.split()))
    own = list(dict.fromkeys(docs.column("text")[3].as_py().split()))
    hashes = words(pa.array([" ".join(own)]), ALPHANUMERIC).hashes
    weights = np.array([int(1000 * math.log(10_002 / (2 * df[t] + 1))) for t in own])
    queries = ranked_search._Queries(["q"] * len(own), hashes, weights, 20)
    for block in ranked_search._blocks(docs, 16, 1 << 22):
        queries.look_into({n: block.column(n)[0] for n in block.schema.names}, 5000, 500_000)
    assert queries.best[0][3] == 3
    assert sum(scored) < 1000


def test_empty_tables(spark):
    assert found(spark, [], [("q", "word")]) == []
    assert found(spark, [(1, "word")], []) == []
    assert found(spark, [(1, None)], [("q", "word")]) == []


def test_repeated_queries_count_once(spark):
    once = found(spark, [(1, "a b"), (2, "b")], [("q", "a b")])
    assert found(spark, [(1, "a b"), (2, "b")], [("q", "a b"), ("q", "a b")]) == once
