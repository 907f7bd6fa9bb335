"""Estimates stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adlens.functions.device_ids import primary_user_id
from adlens.operators.funnel import win_condition
from adlens.operators.sketches import approx_heavy_keywords, keyword_items
from adlens.plans import queries
from tests.conftest import data_dir

SCALES = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_users_within_five_percent(spark, scale):
    base = data_dir(scale)
    log = spark.read.parquet(f"{base}/adlog.parquet")
    exact = {r.appid: r.n for r in log.groupBy("appid")
             .agg(F.count_distinct(primary_user_id()).alias("n")).collect()}
    est = {r.appid: r.users_est for r in queries.approx_distinct_users_by_app(spark, base).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


@pytest.mark.parametrize("scale", SCALES)
def test_price_quantiles_rank_within_one_percent(spark, scale):
    base = data_dir(scale)
    log = spark.read.parquet(f"{base}/adlog.parquet")
    values = {}
    for r in log.where(win_condition() & F.col("winprice").isNotNull())\
            .select("adplatformproviderid", (F.col("winprice") / 1000.0).alias("v")).collect():
        values.setdefault(r.adplatformproviderid, []).append(r.v)
    got = queries.approx_price_quantiles(spark, base).collect()
    assert {r.adplatformproviderid for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.adplatformproviderid])
        n = len(vs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, v
            assert min(abs(rank - q * n) for rank in ranks) <= max(0.01 * n, 1), (q, v)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_keywords_bounds(spark, scale):
    base = data_dir(scale)
    log = spark.read.parquet(f"{base}/adlog.parquet")
    counts = {r.word: r.n for r in keyword_items(log).groupBy("word")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r.word: r for r in approx_heavy_keywords(log).collect()}
    for w, n in counts.items():
        if n >= 0.002 * total:
            assert w in got, w
    for w, r in got.items():
        assert counts[w] >= 0.001 * total
        assert abs(r.n_est - counts[w]) <= 0.0005 * total
        assert math.isclose(r.share_est, r.n_est / total)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_keywords_error_with_few_tracked_items(spark, scale):
    log = spark.read.parquet(f"{data_dir(scale)}/adlog.parquet")
    counts = {r.word: r.n for r in keyword_items(log).groupBy("word")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    total, tracked = sum(counts.values()), 200
    got = {r.word: r.n_est for r in approx_heavy_keywords(log, report_share=0.02, tracked=tracked).collect()}
    for w, est in got.items():
        assert abs(est - counts[w]) <= 3.5 * total / tracked
    for w, n in counts.items():
        if n > (0.02 + 3.5 / tracked) * total:
            assert w in got


def test_heavy_keywords_exact_with_enough_tracked_items(spark):
    # Made-up keyword lists.
    rows = [("a|b|c",), ("a|a|d",), ("a||b|",), (None,)]
    log = spark.createDataFrame(rows, "keywords string")
    got = {r.word: r.n_est for r in approx_heavy_keywords(log, report_share=0.01, tracked=1000).collect()}
    assert got == {"a": 4, "b": 2, "c": 1, "d": 1}
