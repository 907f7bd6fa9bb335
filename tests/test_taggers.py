"""Taggers on hand-built rows with odd values."""

from __future__ import annotations

from pyspark.sql import functions as F

from adlens.functions.device_ids import all_user_ids, primary_user_id
from adlens.operators.taggers import TableTagger, advertiser_tags, tag_rows, user_tag_weights
from adlens.sources.schema import AD_LOG_SCHEMA


def _rows(spark, rows):
    names = [f.name for f in AD_LOG_SCHEMA.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, AD_LOG_SCHEMA)


def _weights(df):
    return {(r.user_id, r.tag): r.weight for r in df.collect()}


def test_device_ids_skip_blanks_and_keep_values_untouched(spark):
    # Made-up device IDs, with tab, U+3000 and space blanks and an upper-case MAC.
    log = _rows(spark, [
        {"imei": "\t", "mac": "AA:BB", "idfa": "　", "imeimd5": "x1"},
        {"imei": " ", "androididsha1": "z9"},
        {},
    ])
    got = [(r.u, list(r.ids)) for r in log.select(primary_user_id().alias("u"),
                                                    all_user_ids().alias("ids")).collect()]
    assert got == [("MCAA:BB", ["MCAA:BB", "IMx1"]), ("ADz9", ["ADz9"]), ("其他", [])]


def test_ad_slot_channel_region_and_device_tags(spark):
    log = _rows(spark, [
        {"imei": "1", "adspacetype": 3, "adspacetypename": "top", "adplatformproviderid": 100003,
         "client": 2, "networkmannername": "WIFI", "ispname": "移动", "provincename": "P",
         "cityname": " "},
        {"imei": "1", "adspacetype": 123, "adspacetypename": "\t", "client": 9,
         "networkmannername": "4G", "ispname": None, "provincename": None, "cityname": "C"},
        {"imei": "1", "adspacetype": 0},
    ])
    got = _weights(user_tag_weights(log, ["ad_slot", "channel", "region", "device"], primary_user_id()))
    assert got == {
        ("IM1", "LC03"): 1, ("IM1", "LNtop"): 1, ("IM1", "LC123"): 1, ("IM1", "CN100003"): 1,
        ("IM1", "ZPP"): 1, ("IM1", "ZCC"): 1,
        ("IM1", "D00010002"): 1, ("IM1", "D00010004"): 2,
        ("IM1", "D00020005"): 2, ("IM1", "D00020002"): 1,
        ("IM1", "D00030001"): 1, ("IM1", "D00030004"): 2,
    }


def test_keyword_tags_length_stopwords_and_repeats(spark):
    # Made-up keyword lists: emoji, a trailing separator, spaces and repeats.
    log = _rows(spark, [
        {"mac": "m", "keywords": "abc|ab|abcdefghi|😀😀|abc|Stop|stop |中文字|"},
        {"mac": "m", "keywords": None},
    ])
    stop = spark.createDataFrame([("stop ",), ("中文字",)], "word string")
    got = _weights(user_tag_weights(log, ["keyword"], primary_user_id(), stopwords=stop))
    assert got == {("MCm", "Kabc"): 2, ("MCm", "K😀😀"): 1, ("MCm", "KStop"): 1}


def test_business_area_tags_skip_empty_names(spark):
    log = _rows(spark, [
        {"idfa": "i", "long": "116.397128", "lat": "39.916527"},
        {"idfa": "i", "long": " 116.397128", "lat": "39.916527"},
        {"idfa": "i", "long": "39.916527", "lat": "116.397128"},
        {"idfa": "i", "long": "n/a", "lat": "39.9"},
    ])
    cache = spark.createDataFrame([("wx4g0d", ["A", "", None, "A", "B "])],
                                  "cell string, areas array<string>")
    got = _weights(user_tag_weights(log, ["business_area"], primary_user_id(), geo_cache=cache))
    assert got == {("IDi", "A"): 4, ("IDi", "B "): 2}
    assert log.select(F.lit(1)).count() == 4


def test_tag_rows_keep_repeats_of_a_custom_tagger(spark):
    # Made-up rows of one user.
    log = spark.createDataFrame([("u", 7), ("u", 7)], "user string, adplatformproviderid int")
    custom = [F.array(F.lit("same"), F.lit("same"))]
    rows = [r.tag for r in tag_rows(log, ["channel"], F.col("user"), custom=custom).collect()]
    assert sorted(rows) == ["CN7", "CN7", "same", "same", "same", "same"]


def test_user_written_taggers_set_weights(spark):
    # Made-up rows; one tagger is a Column, the other a table function.
    log = spark.createDataFrame([("u", 2, 7), ("u", 2, 7), ("v", 5, None)], "user string, n int, adplatformproviderid int")

    @F.udtf(returnType="tag string, weight long")
    class Halves:
        def eval(self, n: int):
            if n != 5:
                yield "half", n // 2
                yield None, 9
                yield "none", None

    own = F.array(F.struct(F.lit("n").alias("tag"), F.col("n").alias("weight")))
    rows = tag_rows(log, ["channel"], F.col("user"), custom=[own, TableTagger(Halves, ("n",))])
    assert sorted(tuple(r) for r in rows.collect()) == sorted(
        [("u", "CN7", 1), ("u", "n", 2), ("u", "half", 1), ("u", "none", 0)] * 2 + [("v", "n", 5)])
    totals = _weights(user_tag_weights(log, ["channel"], F.col("user"), custom=[own, TableTagger(Halves, ("n",))]))
    assert totals == {("u", "CN7"): 2, ("u", "n"): 4, ("u", "half"): 2, ("u", "none"): 0, ("v", "n"): 5}


def test_advertiser_tags(spark):
    log = _rows(spark, [
        {"imei": "1", "iseffective": 1, "advertisersid": 3, "requestmode": 2},
        {"imei": "1", "iseffective": 1, "advertisersid": 3, "requestmode": 3},
        {"imei": "1", "iseffective": 1, "advertisersid": 0, "requestmode": 3},
        {"imei": "1", "iseffective": 0, "advertisersid": 4, "requestmode": 3},
        {"imei": "1", "iseffective": 1, "advertisersid": 4, "requestmode": 1},
        {"iseffective": 1, "advertisersid": 4, "requestmode": 2},
    ])
    got = _weights(user_tag_weights(log, [], primary_user_id(), custom=[advertiser_tags(2, 7)]))
    assert got == {("IM1", "AV3"): 9, ("其他", "AV4"): 2}


def test_areas_are_looked_up_once_per_log_row(spark):
    log = _rows(spark, [{"idfa": "i", "long": "116.397128", "lat": "39.916527", "keywords": "abc|abcd"}] * 50)
    cache = spark.createDataFrame([("wx4g0d", ["A"])], "cell string, areas array<string>")
    stop = spark.createDataFrame([("stop",)], "word string")
    rows = tag_rows(log, ["keyword", "device", "business_area"], primary_user_id(), stop, cache)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate inline") < plan.index("_cached")  # the look-up lies below the step that takes rows apart
    assert rows.count() == 50 * 6
