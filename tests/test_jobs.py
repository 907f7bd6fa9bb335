"""Path-based jobs: what they write reads back as the query results."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from adlens.operators import funnel
from adlens.plans import jobs, queries
from adlens.sinks.component_store import read_components, update_day
from adlens.sinks.profile_store import read_store
from adlens.sources.tables import table_path
from tests.conftest import assert_same_rows, data_dir, spark_rows

BASE = "sf0.001"


def _write_lines(spark, df, path):
    df.orderBy("line_no").select("value").coalesce(1).write.text(path)


def test_report_job_writes_one_line_per_group(spark, tmp_dir):
    base = data_dir(BASE)
    out = os.path.join(tmp_dir, "region")
    jobs.report_job(spark, "region", table_path(base, "adlog"), out)
    lines = [r.value for r in spark.read.text(out).collect()]
    report = queries.region_funnel_report(spark, base)
    assert len(lines) == report.count()
    for line in lines:
        assert line.startswith("(")
        assert len(line.rsplit(")", 1)[1].split(",")) == 10
    totals = sum(float(line.rsplit(")", 1)[1].split(",")[1]) for line in lines)
    assert totals == report.agg(F.sum("raw_requests")).first()[0]


def test_app_report_job_reads_dictionary_file(spark, tmp_dir):
    base = data_dir(BASE)
    dict_path = os.path.join(tmp_dir, "dict")
    _write_lines(spark, spark.read.parquet(table_path(base, "app_dict_lines")), dict_path)
    out = os.path.join(tmp_dir, "app")
    jobs.report_job(spark, "app", table_path(base, "adlog"), out, dict_path)
    got = sorted(r.value.split(",")[0] for r in spark.read.text(out).collect())
    expected = sorted(r.app_name for r in queries.app_funnel_report(spark, base).collect())
    assert got == expected


def test_ingest_job_writes_log_and_quarantine(spark, tmp_dir):
    base = data_dir(BASE)
    raw = os.path.join(tmp_dir, "raw")
    _write_lines(spark, spark.read.parquet(table_path(base, "adlog_lines")), raw)
    out = os.path.join(tmp_dir, "adlog")
    jobs.ingest_job(spark, raw, out)
    assert spark.read.parquet(out).count() == queries.parse_ad_log(spark, base).count()
    quarantine = spark.read.parquet(jobs.quarantine_path_for(out))
    # Text files end lines at LF, CR or CRLF, so a trailing CR of a stored line
    # does not survive the trip through a text file; compare with the lines as read.
    from adlens.sources.adlog import ingest_rejects
    from adlens.sources.dictionaries import read_lines
    assert quarantine.count() == ingest_rejects(read_lines(spark, raw)).count()
    assert quarantine.count() >= queries.ingest_rejects(spark, base).count() - 1


def test_region_counts_json_job_round_trips(spark, tmp_dir):
    base = data_dir(BASE)
    out = os.path.join(tmp_dir, "json")
    jobs.region_counts_json_job(spark, table_path(base, "adlog"), out)
    back = spark.read.json(out)
    assert back.agg(F.sum("ct")).first()[0] == spark.read.parquet(table_path(base, "adlog")).count()
    assert back.count() == queries.region_counts_json(spark, base).count()


def test_profile_upsert_keeps_other_users_and_days(spark, tmp_dir):
    store = os.path.join(tmp_dir, "store")
    rows = [("u1", "A", 1), ("u1", "B", 2), ("u2", "A", 5)]
    day1 = spark.createDataFrame(rows, "user_id string, tag string, weight long")
    from adlens.sinks.profile_store import upsert_daily_profiles
    upsert_daily_profiles(spark, day1, "2026-03-01", store)
    upsert_daily_profiles(spark, day1, "20260302", store)
    rerun = spark.createDataFrame([("u1", "C", 7)], "user_id string, tag string, weight long")
    upsert_daily_profiles(spark, rerun, "2026-03-01", store)
    upsert_daily_profiles(spark, rerun, "2026-03-01", store)
    got = {(r.user_id, r.day): [(t.tag, t.weight) for t in r.tags]
           for r in read_store(spark, store).collect()}
    assert got == {
        ("u1", "2026-03-01"): [("C", 7)],
        ("u2", "2026-03-01"): [("A", 5)],
        ("u1", "20260302"): [("A", 1), ("B", 2)],
        ("u2", "20260302"): [("A", 5)],
    }


def test_daily_component_update_matches_full_build(spark, tmp_dir):
    base = data_dir(BASE)
    store = os.path.join(tmp_dir, "components")
    log = table_path(base, "adlog")
    jobs.daily_component_update_job(spark, log, store, "2026-03-04")
    jobs.daily_component_update_job(spark, log, store, "2026-03-05")
    got = spark_rows(read_components(spark, store, "2026-03-05"))
    expected = spark_rows(queries.identity_components_daily_update(spark, base, "2026-03-05"))
    assert_same_rows(got, expected)


def test_report_lines_print_metrics_as_decimals(spark):
    report = spark.createDataFrame(
        [("p", "c", 3, 2, 1, 0, 0, 0, 0, 1.5, 0.25)],
        "provincename string, cityname string, raw_requests long, valid_requests long, "
        "ad_requests long, impressions long, clicks long, bids long, wins long, "
        "win_spend double, ad_payment double")
    from adlens.sinks.reports import report_lines
    line = report_lines(report, ["provincename", "cityname"], funnel.METRICS).first().value
    assert line == "(p,c),3.0,2.0,1.0,0.0,0.0,0.0,0.0,1.5,0.25"


def test_report_decimals_have_no_exponents(spark):
    from adlens.sinks.reports import decimal_text
    rows = spark.createDataFrame([(0.0005,), (12345678.0,), (3.0,), (1.25,), (0.0,), (100.0,)], "m double")
    assert [r[0] for r in rows.select(decimal_text(F.col("m"))).collect()] == ["0.0005", "12345678.0", "3.0", "1.25", "0.0", "100.0"]


def test_auction_metrics_are_in_currency_units(spark, tmp_dir):
    log = spark.read.parquet(table_path(data_dir(BASE), "adlog"))
    won = {"sessionid": F.lit("s"), "iseffective": F.lit(1), "isbilling": F.lit(1), "isbid": F.lit(1), "iswin": F.lit(1),
           "adorderid": F.lit(5), "adplatformproviderid": F.lit(200_000), "winprice": F.lit(1500.0), "adpayment": F.lit(250.0)}
    log.limit(1).withColumns({k: v.cast(log.schema[k].dataType) for k, v in won.items()}).write.parquet(f"{tmp_dir}/adlog.parquet")
    row = queries.auction_metrics(spark, tmp_dir).first()
    assert (row.win_spend, row.ad_payment) == (1.5, 0.25)


def test_daily_components_include_late_rows_and_ignore_half_written_days(spark, tmp_dir):
    log = spark.read.parquet(table_path(data_dir(BASE), "adlog"))
    late = F.col("requestdate").startswith("2026-03-04") & (F.pmod(F.xxhash64("sessionid"), F.lit(3)) == 0)
    path, store = f"{tmp_dir}/adlog.parquet", f"{tmp_dir}/store"
    log.where(~late).write.parquet(path)
    jobs.daily_component_update_job(spark, path, store, "2026-03-04")
    log.where(late).write.mode("append").parquet(path)
    jobs.daily_component_update_job(spark, path, store, "2026-03-05")
    expected = spark_rows(queries.identity_components_daily_update(spark, data_dir(BASE), "2026-03-05"))
    assert_same_rows(spark_rows(read_components(spark, store, "2026-03-05")), expected)
    half = f"{tmp_dir}/half"
    spark.createDataFrame([("x", "y")], "id string, component string").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{half}/_versions/2026-03-04/1/components")
    jobs.daily_component_update_job(spark, path, half, "2026-03-05")
    assert_same_rows(spark_rows(read_components(spark, half, "2026-03-05")), expected)


def test_all_reports_job_writes_seven_folders(spark, tmp_dir):
    base = data_dir(BASE)
    dict_path = os.path.join(tmp_dir, "dict")
    _write_lines(spark, spark.read.parquet(table_path(base, "app_dict_lines")), dict_path)
    out = os.path.join(tmp_dir, "all")
    jobs.all_reports_job(spark, table_path(base, "adlog"), dict_path, out)
    back = spark.read.text(out)
    counts = {r.dimension: r["count"] for r in back.groupBy("dimension").count().collect()}
    assert set(counts) == {"region", "app", "carrier", "network", "media_type", "client", "device_type"}
    assert counts["region"] == queries.region_funnel_report(spark, base).count()
    region_lines = {r.value for r in back.where("dimension = 'region'").collect()}
    from adlens.sinks.reports import report_lines
    expected = {r.value for r in report_lines(queries.region_funnel_report(spark, base),
                                              ["provincename", "cityname"]).collect()}
    assert region_lines == expected


def _text_copy(spark, base, table, tmp_dir):
    path = os.path.join(tmp_dir, table)
    _write_lines(spark, spark.read.parquet(table_path(base, table)), path)
    return path


def test_daily_profiles_job_fills_the_store_and_writes_the_cache(spark, tmp_dir):
    base = data_dir(BASE)
    dict_path = _text_copy(spark, base, "app_dict_lines", tmp_dir)
    stop_path = _text_copy(spark, base, "stopword_lines", tmp_dir)
    cache_out = os.path.join(tmp_dir, "cache")
    store = os.path.join(tmp_dir, "store")
    jobs.daily_profiles_job(spark, table_path(base, "adlog"), dict_path, stop_path,
                            table_path(base, "geo_cache"), table_path(base, "geo_responses"),
                            cache_out, store, "2026-03-07")
    assert spark.read.parquet(cache_out).count() == queries.geo_cache_refresh(spark, base).count()
    stored = read_store(spark, store).select("user_id", "day", F.inline("tags"))
    expected = queries.daily_user_profiles(spark, base)
    assert_same_rows(spark_rows(stored.select("user_id", "day", "tag", "weight")), spark_rows(expected))


def test_unified_profiles_job_stores_components(spark, tmp_dir):
    base = data_dir(BASE)
    dict_path = _text_copy(spark, base, "app_dict_lines", tmp_dir)
    stop_path = _text_copy(spark, base, "stopword_lines", tmp_dir)
    store = os.path.join(tmp_dir, "store")
    jobs.unified_profiles_job(spark, table_path(base, "adlog"), dict_path, stop_path, store, "2026-03-07")
    stored = read_store(spark, store).select("user_id", "day", F.inline("tags"))
    expected = queries.unified_daily_profiles(spark, base)
    assert_same_rows(spark_rows(stored.select("user_id", "day", "tag", "weight")), spark_rows(expected))


def test_identity_and_geo_jobs_write_their_tables(spark, tmp_dir):
    base = data_dir(BASE)
    comps = os.path.join(tmp_dir, "components")
    jobs.identity_components_job(spark, table_path(base, "adlog"), comps)
    assert_same_rows(spark_rows(spark.read.parquet(comps)),
                     spark_rows(queries.identity_components(spark, base)))
    checked = os.path.join(tmp_dir, "checked")
    jobs.geo_response_validation_job(spark, table_path(base, "geo_responses"), checked)
    assert_same_rows(spark_rows(spark.read.parquet(checked)),
                     spark_rows(queries.geo_response_validation(spark, base)))
    quarantine = spark.read.parquet(jobs.quarantine_path_for(checked))
    assert quarantine.count() == spark.read.parquet(checked).where(~F.col("parsed")).count()


def test_day_partitioned_ingest_prunes_daily_reads(spark, tmp_dir):
    base = data_dir(BASE)
    raw = os.path.join(tmp_dir, "raw")
    _write_lines(spark, spark.read.parquet(table_path(base, "adlog_lines")), raw)
    out = os.path.join(tmp_dir, "adlog_by_day")
    jobs.ingest_job(spark, raw, out, partition_by_day=True)
    from adlens.operators.identity import rows_on_day
    log = spark.read.parquet(out)
    day = log.select("day").orderBy("day").first().day
    one_day = rows_on_day(log, day)
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert one_day.count() == log.where(F.substring("requestdate", 1, 10) == day).count()


def test_a_failed_upsert_leaves_the_store_as_it_was(spark, tmp_path):
    from adlens.sinks.profile_store import upsert_daily_profiles
    store, day = str(tmp_path / "store"), "2026-03-01"
    good = spark.createDataFrame([("IMa", "LC01", 1), ("IMb", "LC02", 2)], "user_id string, tag string, weight long")
    upsert_daily_profiles(spark, good, day, store)
    before = sorted(read_store(spark, store).collect())
    failing = good.withColumn("weight", F.expr("if(user_id = 'IMb', raise_error('stopped'), 7L)"))
    with pytest.raises(Exception, match="stopped"):
        upsert_daily_profiles(spark, failing, day, store)
    (tmp_path / "store" / "_days" / f"day_{day}" / "9").mkdir()  # what a killed job leaves
    assert sorted(read_store(spark, store).collect()) == before
    upsert_daily_profiles(spark, good.where("user_id = 'IMa'").withColumn("weight", F.lit(5)), day, store)
    assert {r.user_id: r.tags[0].weight for r in read_store(spark, store).collect()} == {"IMa": 5, "IMb": 2}


def test_component_updates_read_each_file_once(spark, tmp_dir):
    log = spark.read.parquet(table_path(data_dir(BASE), "adlog"))
    path, store = f"{tmp_dir}/adlog.parquet", f"{tmp_dir}/store"
    log.where("requestdate < '2026-03-04'").repartition(2).write.parquet(path)
    assert update_day(spark, path, store, "2026-03-02") == 2  # holds rows of the next day, too
    assert update_day(spark, path, store, "2026-03-03") == 0
    log.where("requestdate >= '2026-03-04'").coalesce(1).write.mode("append").parquet(path)
    assert update_day(spark, path, store, "2026-03-06") == 1
    for day in "2026-03-02", "2026-03-03", "2026-03-06":
        got = spark_rows(read_components(spark, store, day))
        assert_same_rows(got, spark_rows(queries.identity_components_daily_update(spark, data_dir(BASE), day)))


def test_old_versions_of_a_day_go_and_readers_keep_theirs(spark, tmp_dir):
    from adlens.sinks.profile_store import day_versions, upsert_daily_profiles
    store, day = f"{tmp_dir}/store", "2026-03-01"
    rows = lambda n: spark.createDataFrame([("IMa", "LC01", n)], "user_id string, tag string, weight long")
    upsert_daily_profiles(spark, rows(1), day, store)
    reading = read_store(spark, store)
    assert upsert_daily_profiles(spark, rows(2), day, store, keep=2) == []
    assert reading.first().tags[0].weight == 1  # a reader that started before the upsert
    upsert_daily_profiles(spark, rows(3), day, store, keep=2)
    versions = os.path.join(store, "_days", f"day_{day}")
    assert sorted(os.listdir(versions)) == ["2", "3"]
    assert read_store(spark, store).first().tags[0].weight == 3
    # What an earlier run wrote is named, not deleted.
    import adlens.session
    adlens.session._made.clear()
    assert upsert_daily_profiles(spark, rows(4), day, store, keep=1) == [f"{versions}/2", f"{versions}/3"]
    assert sorted(os.listdir(versions)) == ["2", "3", "4"]
    assert day_versions(spark, store).newest() == {day: f"{versions}/4"}
