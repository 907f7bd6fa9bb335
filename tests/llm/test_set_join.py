"""Large clusters: real copies meet in blocks, texts chained by stock phrases by what they share."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adlens.llm import set_join
from adlens.llm.set_join import candidate_clusters, deal, shingle_profiles, similar_text_groups
from adlens.session import checkpoint_root, stored
from tests.conftest import shuffled_bytes
from tests.llm.test_text_operators import jaccard_groups, made_up, table


def stock_texts(n: int, share: float) -> list[str]:
    """Texts of which ``share`` are phrases that others use as well; no two are alike."""
    rng = random.Random(n)
    phrases = [made_up(10_000 + k, 8) for k in range(n // 5)]
    return [" ".join(rng.choice(phrases) if rng.random() < share else made_up(rng.randrange(10**9), 8, 10**6) for _ in range(12))
            for _ in range(n)]


def dealt_rows(spark, texts) -> int:
    profiles = shingle_profiles(table(spark, texts), 80, 5).checkpoint()
    clusters, keys = candidate_clusters(profiles, 80)
    sized = profiles.join(clusters, "set_key").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("cluster").alias("cluster"))
    return deal(sized, keys, 80).select(F.explode("tasks")).count()


@pytest.mark.parametrize("share", [0.6, 0.9])
def test_stock_phrases_send_texts_in_proportion(spark, monkeypatch, share):
    monkeypatch.setattr(set_join, "TASK_TEXTS", 16)
    few, many = (dealt_rows(spark, stock_texts(n, share)) for n in (500, 2000))
    assert many <= 6 * max(few, 500)


def test_both_ways_of_meeting_find_all_links(spark, monkeypatch):
    monkeypatch.setattr(set_join, "TASK_TEXTS", 16)
    rng = random.Random(1)
    texts = stock_texts(300, 0.8)
    for source in (texts[0], texts[1], made_up(5, 90)):  # a few near copies, and many of one text
        for _ in range(60 if source == texts[1] else 4):
            words = source.split()
            words[rng.randrange(len(words))] = "x"
            texts.append(" ".join(words))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_text_groups(table(spark, texts), 80, 5).collect()}
    assert got == dict(enumerate(jaccard_groups(texts, 80, 5)))


def test_frequent_shingles_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(set_join, "OFTEN", 2)
    texts = stock_texts(200, 0.8)
    texts += [text + " x" for text in texts[::3]] + texts[::7]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_text_groups(table(spark, texts), 80, 5).collect()}
    assert got == dict(enumerate(jaccard_groups(texts, 80, 5)))


def unlike_texts(spark, folder: str):
    table(spark, [made_up(k, 400, 10**6) for k in range(1000)]).repartition(4).write.parquet(folder)
    return spark.read.parquet(folder)


def test_scratch_data_is_small_beside_the_texts(spark, tmp_dir):
    docs = unlike_texts(spark, f"{tmp_dir}/docs")

    def scratch() -> int:
        return sum(f.stat().st_size for f in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet"))

    before = scratch()
    assert similar_text_groups(docs, 80, 5).count() == 1000
    assert scratch() - before < 200 * 1000


def test_documents_of_no_group_are_not_shuffled(spark, tmp_dir):
    docs = unlike_texts(spark, f"{tmp_dir}/docs")
    moved = shuffled_bytes(spark, lambda: corpus_pipeline.one_of_each_group(spark, docs, tmp_dir).write.parquet(f"{tmp_dir}/kept"))
    assert moved < 1000 * 1000
    assert spark.read.parquet(f"{tmp_dir}/kept").count() == 1000


def test_a_task_needs_one_python_worker(spark, monkeypatch):
    plans = []

    def noted(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, path)

    monkeypatch.setattr(set_join, "stored", noted)
    assert similar_text_groups(table(spark, [made_up(1, 40)] * 3), 80, 5).count() == 3
    assert max(plan.count(" MapInArrow ") for plan in plans) == 1
