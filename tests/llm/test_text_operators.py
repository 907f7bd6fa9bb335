"""Operators on texts against plain Python versions, on small made-up tables with odd rows."""

from __future__ import annotations

import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adlens.llm import line_dedup, simple8b
from adlens.llm.count_tree import linking_pairs
from adlens.llm.cuckoo import CuckooFilter
from adlens.llm.decontaminate import benchmark_overlap, without_passages
from adlens.llm.language import UNDETERMINED, fit, identified
from adlens.llm.line_dedup import LineIndex
from adlens.llm.packing import pack, pack_documents
from adlens.llm.passages import paragraph_starts, repeated_passages
from adlens.llm.set_join import similar_text_groups
from adlens.llm.shingles import shingles, words
from adlens.llm.token_store import read_token_files, write_token_files
from adlens.llm.tokens import tokenizer
from adlens.session import scratch_path

DOCS = "doc_id long, text string"


def made_up(seed: int, n: int, vocabulary: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCS)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], DOCS)


def jaccard_groups(texts, percent, size):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * max(1, len(sets[a] | sets[b])):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


def test_similar_texts_match_brute_force(spark, empty):
    base = [made_up(k, n) for k, n in enumerate([3, 12, 40, 200, 2000])]
    texts = [None, "", " \t", *base, *base]  # exact copies
    for t in base[1:]:
        parts = t.split()
        for share in (0.01, 0.03, 0.05, 0.2):  # near copies around the threshold
            rng = random.Random(share)
            texts.append(" ".join("x" if rng.random() < share else w for w in parts))
        texts.append(" ".join(parts[:int(0.85 * len(parts))]).upper())
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_text_groups(table(spark, texts), 85, 4).collect()}
    assert got == dict(enumerate(jaccard_groups(texts, 85, 4)))
    assert similar_text_groups(empty).count() == 0


@pytest.mark.parametrize("percent, size", [(85, 4), (80, 5)])
def test_short_similar_texts_match_brute_force(spark, percent, size):
    rng = random.Random(percent)
    texts = []
    for k in range(600):
        own = made_up(k, rng.randrange(5, 31)).split()
        at = rng.randrange(len(own))
        end = rng.choice([0, len(own)])
        texts += [own, own[:at] + ["x"] + own[at + 1:], own[:at] + own[at + 1:], own[:end] + ["y"] + own[end:]]
    texts = [" ".join(t) for t in texts]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_text_groups(table(spark, texts), percent, size).collect()}
    assert got == dict(enumerate(jaccard_groups(texts, percent, size)))


def test_a_run_hashes_alike_whatever_stands_beside_it():
    pair = words(pa.array(["a b"]))
    both = words(pa.array(["a b", made_up(1, 20)]))
    assert shingles(pair.hashes, pair.counts, 5)[0][0] == shingles(both.hashes, both.counts, 5)[0][0]


def test_count_tree_finds_every_link():
    rng = np.random.default_rng(3)
    core = rng.integers(0, 1 << 62, 300, dtype=np.uint64)
    sets = [np.unique(np.r_[core[:k], rng.integers(0, 1 << 62, n, dtype=np.uint64)]) for k, n in rng.integers(0, 300, (150, 2)) if k + n]
    root = list(range(len(sets)))
    for a, b in linking_pairs(sets, 60):
        root = [root[a] if r == root[b] else r for r in root]
    for a, b in itertools.combinations(range(len(sets)), 2):
        shared = len(np.intersect1d(sets[a], sets[b]))
        if 100 * shared >= 60 * (len(sets[a]) + len(sets[b]) - shared):
            assert root[a] == root[b]


def test_benchmark_passages_are_found_whole_or_not_at_all(spark, empty):
    item, short = made_up(1, 25), "one two three"
    items = spark.createDataFrame([(7, item), (8, short), (9, None), (10, "..."), (None, made_up(2, 12))], "item_id long, text string")
    parts = item.split()
    texts = [None, "", f"start, {item.upper()}! end", " ".join(parts[:9]), " - ".join(parts[3:13]), "zero one two, three four",
             made_up(3, 50), made_up(2, 12)]
    docs = table(spark, texts)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(docs, items).collect()}
    assert got == {0: (0, 0, []), 1: (0, 0, []), 2: (27, 25, ["7"]), 3: (9, 0, []), 4: (10, 10, ["7"]),
                   5: (5, 3, ["8"]), 6: (50, 0, []), 7: (12, 12, [])}
    assert {r.doc_id for r in without_passages(docs, items).collect()} == {0, 1, 3, 6}
    assert benchmark_overlap(empty, items).count() == 0
    assert benchmark_overlap(docs, items.where("item_id = 9")).where("n_hit > 0").count() == 0


def test_lines_come_back_when_their_first_holder_goes(spark, empty):
    shared = "A line that several hold"
    texts = [f"own line zero\n{shared}", f" {shared.upper()}\t\nown line one\nshort", f"{shared}\n{shared}\nshort", None, ""]
    docs = table(spark, texts)
    index = LineIndex.build(docs)
    lines = lambda x: {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in x.clean(docs).collect()}
    first = lines(index)
    assert first == {0: (texts[0], 2, 0), 1: ("own line one\nshort", 3, 1), 2: ("short", 3, 2), 3: (None, 1, 0), 4: ("", 1, 0)}
    without = index.remove(docs.where("doc_id = 0"))
    assert lines(without)[1] == (texts[1], 3, 0) and lines(without)[2] == ("short", 3, 2)
    assert lines(without.add(docs.where("doc_id = 0"))) == first
    assert lines(without.remove(docs.where("doc_id = 1")))[2] == (texts[2], 3, 0)
    assert LineIndex.build(empty).clean(empty).count() == 0


def test_lines_match_plain_python_while_the_index_grows(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 8)
    rng = random.Random(6)
    # Made-up lines: some that many documents hold, in other case or spacing, some short, some of long letters.
    pool = [f"{rng.choice(['', ' ', chr(9)])}{'Line' if k % 2 else 'line'} number {k // 2 % 60}" for k in range(200)] + ["short", "", "äöüäöüäöü", "äöüäöüäöüß"]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 12))) for _ in range(80)] + [None, "", "\n\n"]
    docs = table(spark, texts)
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))
    first = {}
    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), k)
    expected = {}
    for k, text in enumerate(texts):
        kept = [x for x in (text or "").split("\n") if len(key(x)) < 10 or first[key(x)] == k]
        expected[k] = None if text is None else "\n".join(kept)
    small = line_dedup.LineIndex.build(docs.where("doc_id < 4"))
    grown = small.add(docs.where("doc_id >= 4"))
    assert grown.shards > small.shards
    for index in (grown, line_dedup.LineIndex.build(docs)):
        assert {r.doc_id: r.text for r in index.clean(docs).collect()} == expected


def test_cuckoo_filter_keeps_what_is_not_deleted():
    keys = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 20_000)
    held = CuckooFilter.of(keys)
    assert held.contains(keys).all()
    held.delete(keys[:10_000])
    assert held.contains(keys[10_000:]).all() and held.contains(keys[:10_000]).mean() < 0.01


def test_passages_are_found_inside_other_text(spark, empty):
    passage = made_up(5, 60)
    texts = [f"{made_up(10 + k, 80)} {passage} {made_up(30 + k, 80)}" for k in range(4)] + [made_up(50 + k, 200) for k in range(4)] + [None, ""]
    rows = repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id for r in rows} == {0, 1, 2, 3}
    assert all(75 <= r.start and r.end <= 145 for r in rows)
    assert {r.doc_id for r in rows if r.n_surplus} == {1, 2, 3}
    assert repeated_passages(empty).count() == 0


def test_equal_texts_are_cut_alike_whatever_follows_them():
    for k in range(100):
        text = made_up(k, 20 + k % 16)
        alone = words(pa.array([text]))
        batch = words(pa.array([text, made_up(1000 + k, 5), "", text, None, text]))
        starts, first = paragraph_starts(batch.hashes, batch.counts), np.cumsum(batch.counts) - batch.counts
        for row in (0, 3, 5):
            own = starts[(starts >= first[row]) & (starts < first[row] + batch.counts[row])] - first[row]
            assert own.tolist() == paragraph_starts(alone.hashes, alone.counts).tolist()


def test_stretches_of_one_word_are_passages(spark):
    texts = [f"{made_up(50, 30)} {'la ' * 90}{made_up(51, 30)}", f"{made_up(52, 40)} {'la ' * 60}", "so " * 80]
    rows = repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id for r in rows} == {0, 1}
    assert all(r.n_words >= 50 for r in rows)


def test_languages_are_told_apart(spark, empty):
    # Made-up languages: each draws its words from letters of its own.
    letters = {"aa": "abcde", "bb": "éèfgh", "cc": "mnopq"}
    rng = random.Random(2)
    text = lambda lang, n: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(n))
    rows = [(k, text(lang, rng.randrange(5, 200)), lang) for k, lang in enumerate(sorted(letters) * 40)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !?", None), (902, "", "bb")], f"{DOCS}, lang string")
    model = fit(docs.where("doc_id % 4 != 1 or doc_id >= 900"))
    got = identified(docs, model).collect()
    held_out = [r for r in got if r.doc_id < 900 and r.doc_id % 4 == 1]
    assert np.mean([r.lang_pred == r.lang for r in held_out]) > 0.95
    assert {(r.lang_pred, r.score) for r in got if r.doc_id >= 900} == {(UNDETERMINED, 0.0)}
    assert fit(docs.where("lang is null")) is None
    assert identified(empty, model).count() == 0


ODD_TEXTS = ["", None, "İstanbul W̊. don't, it's 12.5,, ...", "<|endoftext|> a.b. É, ß \x1c y", "À B", "the The THE, the."]


def test_word_cache_encodes_as_the_tokenizer_does():
    own = tokenizer()
    for texts in (ODD_TEXTS, [made_up(1, 500)], ODD_TEXTS[:1]):
        ids, lengths = own.encode(pa.array(texts, pa.string()))
        expected = [e.ids for e in own._tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
        assert lengths.tolist() == [len(e) for e in expected] and ids.tolist() == sum(expected, [])


@pytest.mark.parametrize("ids", [[], [5], [0] * 256, [0] * 257, [1, 1 << 61, (1 << 64) - 1, 15 << 60, 3], list(range(5000))])
def test_simple8b_round_trip(ids):
    ids = np.array(ids, np.uint64)
    packed, blocks = simple8b.encode(ids)
    assert simple8b.decode(packed, blocks, len(ids)).tolist() == ids.tolist()


def expected_ids(texts, end):
    own = tokenizer()._tokenizer
    return [np.array([*own.encode(t or "", add_special_tokens=False).ids, end], "<u4") for t in texts]


def test_token_files_read_back_in_order(spark, empty):
    texts = [*ODD_TEXTS, made_up(3, 3000)]
    folder = scratch_path(spark, "test-tokens")
    write_token_files(table(spark, texts).repartition(3), folder)
    rows = read_token_files(spark, folder).orderBy("doc_id").collect()
    expected = expected_ids(texts, 1)
    assert [bytes(r.ids) for r in rows] == [e.tobytes() for e in expected]
    assert [r.start for r in rows] == np.cumsum([0, *map(len, expected)])[:-1].tolist()
    folder = scratch_path(spark, "test-tokens")
    write_token_files(empty, folder)
    assert read_token_files(spark, folder).count() == 0


def test_packing_places_every_piece_once_without_gaps(spark, empty):
    texts = [*ODD_TEXTS, *(made_up(k, n) for k, n in enumerate([700, 30, 5000, 300, 1, 900]))]
    rows = pack_documents(table(spark, texts)).orderBy("doc_id", "piece").collect()
    expected = [(d, p, p * 2048, len(ids[p * 2048:][:2048]), zlib.crc32(ids[p * 2048:][:2048].tobytes()))
                for d, ids in enumerate(expected_ids(texts, 0)) for p in range(-(-len(ids) // 2048))]
    assert [tuple(r)[:5] for r in rows] == expected
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        at = 0
        for r in own:
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert pack_documents(empty).count() == 0


def test_packing_is_close_to_the_least_number_of_sequences():
    lengths = np.clip(np.random.default_rng(4).lognormal(5.5, 1, 20_000).astype(int), 1, 2048)
    sequence, _ = pack(lengths)
    assert np.bincount(sequence, lengths).max() <= 2048
    assert sequence.max() + 1 <= -(-lengths.sum() // 2048) + 2


def test_packing_fills_sequences_with_three_and_more_pieces():
    for lengths in ([1000] * 20 + [350] * 20 + [349] * 40, [1001] * 50 + [300] * 100 + [149] * 150):
        sequence, _ = pack(np.array(lengths))
        assert np.bincount(sequence, lengths).max() <= 2048
        assert sequence.max() + 1 == -(-sum(lengths) // 2048)


def test_pipeline_stages_keep_all_columns(spark, tmp_dir):
    item = made_up(1, 30)
    texts = [made_up(k + 10, 150) for k in range(12)]
    texts += [texts[0] + " end", f"{texts[1][:100]} {item} more", None, "123", texts[2]]
    docs = table(spark, texts).withColumns({"lang": F.lit("aa"), "n_lines": F.lit(3), "score": F.lit("s"), "block": F.lit(None).cast("int")})
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, tmp_dir)
        assert kept.columns == docs.columns
    left = {r.doc_id: r.text for r in kept.collect()}
    assert set(left) >= set(range(12)) and not {12, 13, 14, 15} & set(left)
    assert corpus_pipeline.STAGES[-1][1](spark, kept, tmp_dir).where("length > 0").count() >= 12
