"""Streaming queries: after all rows arrive they equal the batch results,
and a restart from the checkpoint neither drops nor double-counts rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adlens.operators import funnel
from adlens.plans import queries
from adlens.streaming.funnel import run_hourly_app_funnel_stream, run_region_funnel_stream
from tests.conftest import assert_same_rows, data_dir, spark_rows


def _split_log(spark, base, folder):
    log = spark.read.parquet(f"{base}/adlog.parquet")
    early = log.where(F.substring("requestdate", 1, 10) <= "2026-03-03")
    late = log.where(F.substring("requestdate", 1, 10) > "2026-03-03")
    return log, early, late


def test_region_stream_resumes_without_double_counting(spark, tmp_dir):
    base = data_dir("odd")
    log, early, late = _split_log(spark, base, tmp_dir)
    src = os.path.join(tmp_dir, "incoming")
    out = os.path.join(tmp_dir, "out")
    ckpt = os.path.join(tmp_dir, "ckpt")
    early.write.parquet(os.path.join(src, "part=1"))
    first = run_region_funnel_stream(spark, src + "/part=1", out, ckpt)
    assert_same_rows(spark_rows(first), spark_rows(funnel.report_region(early)))
    # A restart over the same files with the same checkpoint adds nothing.
    again = run_region_funnel_stream(spark, src + "/part=1", out, ckpt)
    assert_same_rows(spark_rows(again), spark_rows(funnel.report_region(early)))


def test_region_stream_picks_up_new_files(spark, tmp_dir):
    base = data_dir("sf0.001")
    log, early, late = _split_log(spark, base, tmp_dir)
    src = os.path.join(tmp_dir, "incoming")
    out = os.path.join(tmp_dir, "out")
    ckpt = os.path.join(tmp_dir, "ckpt")
    early.coalesce(1).write.parquet(os.path.join(src, "a"))
    os.makedirs(os.path.join(src, "flat"))
    for name in os.listdir(os.path.join(src, "a")):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, "a", name), os.path.join(src, "flat", "early.parquet"))
    run_region_funnel_stream(spark, os.path.join(src, "flat"), out, ckpt, files_per_batch=1)
    late.coalesce(1).write.parquet(os.path.join(src, "b"))
    for name in os.listdir(os.path.join(src, "b")):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, "b", name), os.path.join(src, "flat", "late.parquet"))
    final = run_region_funnel_stream(spark, os.path.join(src, "flat"), out, ckpt, files_per_batch=1)
    assert_same_rows(spark_rows(final), spark_rows(funnel.report_region(log)))


def test_user_tag_stream_equals_batch_profiles(spark, tmp_dir):
    base = data_dir("sf0.001")
    streamed = queries.stream_user_tags(spark, base)
    batch = queries.daily_user_profiles(spark, base).drop("day")
    assert_same_rows(spark_rows(streamed), spark_rows(batch))


def test_hourly_app_stream_sums_to_totals(spark, tmp_dir):
    base = data_dir("sf0.001")
    got = run_hourly_app_funnel_stream(spark, f"{base}/adlog.parquet",
                                       os.path.join(tmp_dir, "o"), os.path.join(tmp_dir, "c"))
    totals = funnel.funnel_totals(spark.read.parquet(f"{base}/adlog.parquet")).first()
    sums = got.agg(*[F.sum(m).alias(m) for m in funnel.COUNT_METRICS]).first()
    for m in funnel.COUNT_METRICS:
        assert sums[m] == totals[m]


def test_hourly_stream_drops_rows_behind_the_watermark(spark, tmp_dir):
    from adlens.sources.schema import AD_LOG_SCHEMA
    names = [f.name for f in AD_LOG_SCHEMA.fields]

    def rows(dates):
        # Made-up impressions of one app at the given times.
        out = []
        for d in dates:
            r = {n: None for n in names}
            r.update(requestdate=d, appid="a1", requestmode=2, iseffective=1)
            out.append(tuple(r[n] for n in names))
        return spark.createDataFrame(out, AD_LOG_SCHEMA)

    src = os.path.join(tmp_dir, "in")
    rows(["2026-03-07 10:00:00", "2026-03-07 10:30:00"]).coalesce(1).write.parquet(src + "/b=1")
    out, ckpt = os.path.join(tmp_dir, "o"), os.path.join(tmp_dir, "c")
    flat = os.path.join(tmp_dir, "flat")
    os.makedirs(flat)
    for b in ("b=1",):
        name = [n for n in os.listdir(os.path.join(src, b)) if n.endswith(".parquet")][0]
        os.link(os.path.join(src, b, name), os.path.join(flat, "first.parquet"))
    run_hourly_app_funnel_stream(spark, flat, out, ckpt, files_per_batch=1, lateness="1 day")
    # A second file: one row within a day of the newest event, one six days late.
    rows(["2026-03-06 23:00:00", "2026-03-01 09:00:00"]).coalesce(1).write.parquet(src + "/b=2")
    name = [n for n in os.listdir(os.path.join(src, "b=2")) if n.endswith(".parquet")][0]
    os.link(os.path.join(src, "b=2", name), os.path.join(flat, "second.parquet"))
    got = run_hourly_app_funnel_stream(spark, flat, out, ckpt, files_per_batch=1, lateness="1 day")
    hours = {(r.window_start.strftime("%m-%d %H"), r.impressions) for r in got.collect()}
    assert hours == {("03-07 10", 2), ("03-06 23", 1)}


def test_user_tag_stream_resumes_across_files(spark, tmp_dir):
    from adlens.plans import queries as q
    from adlens.streaming.tags import run_user_tags_stream
    base = data_dir("sf0.001")
    log, early, late = _split_log(spark, base, tmp_dir)
    app_dict, stop = q._profile_app_dict(spark, base), q._stopwords(spark, base)
    cache = q._refreshed_cache(spark, base)
    flat = os.path.join(tmp_dir, "flat")
    out, ckpt = os.path.join(tmp_dir, "o"), os.path.join(tmp_dir, "c")
    os.makedirs(flat)

    def deliver(label, part):
        folder = os.path.join(tmp_dir, label)
        part.coalesce(1).write.parquet(folder)
        name = [n for n in os.listdir(folder) if n.endswith(".parquet")][0]
        os.link(os.path.join(folder, name), os.path.join(flat, f"{label}.parquet"))

    deliver("early", early)
    first = run_user_tags_stream(spark, flat, app_dict, stop, cache, out, ckpt)
    assert first.count() > 0
    deliver("late", late)
    final = run_user_tags_stream(spark, flat, app_dict, stop, cache, out, ckpt)
    expected = q.daily_user_profiles(spark, base).drop("day")
    assert_same_rows(spark_rows(final), spark_rows(expected))


def test_hourly_stream_sets_malformed_dates_aside(spark, tmp_dir):
    log = spark.read.parquet(f"{data_dir('odd')}/adlog.parquet").limit(50)
    bad = log.limit(2).withColumn("requestdate", F.lit("2026-13-99 zz"))
    log.unionByName(bad).write.parquet(f"{tmp_dir}/log")
    got = run_hourly_app_funnel_stream(spark, f"{tmp_dir}/log", f"{tmp_dir}/out", f"{tmp_dir}/ckpt", lateness="30 days")
    assert got.agg(F.sum("raw_requests")).first()[0] is not None
    assert spark.read.parquet(f"{tmp_dir}/out_quarantine").count() == 2
