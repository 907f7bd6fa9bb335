"""Profile laws: weights add up across tag families, components conserve weight."""

from __future__ import annotations

from pyspark.sql import functions as F

from adlens.plans import queries
from tests.conftest import data_dir

FAMILY_QUERIES = ["ad_slot_tag_listing", "channel_tag_listing", "device_tags", "keyword_tags",
                  "region_tags"]


def test_unified_weight_equals_tag_count_of_rows_with_ids(spark):
    base = data_dir("odd")
    unified = queries.unified_daily_profiles(spark, base)
    total = unified.agg(F.sum("weight")).first()[0]
    ids = queries.identity_components(spark, base)
    from adlens.functions.device_ids import primary_user_id
    from adlens.operators import apps, taggers
    from adlens.sources import dictionaries
    log = spark.read.parquet(f"{base}/adlog.parquet").where(primary_user_id(None).isNotNull())
    app_dict = dictionaries.app_dictionary(spark.read.parquet(f"{base}/app_dict_lines.parquet"), False)
    stop = dictionaries.stopword_set(spark.read.parquet(f"{base}/stopword_lines.parquet"))
    named = apps.resolve_app_name(log, app_dict, apps.PROFILE_UNKNOWN_APP)
    per_row = taggers.user_tag_weights(named, taggers.UNIFIED_FAMILIES, primary_user_id(None), stop)
    assert total == per_row.agg(F.sum("weight")).first()[0]
    id_tags = unified.where(F.col("weight") == 0).join(ids, unified["tag"] == ids["id"])
    assert id_tags.select("tag").distinct().count() == ids.count()


def test_user_tiering_orders_tiers_by_score(spark):
    got = queries.user_tiering(spark, data_dir("sf0.01"))
    stats = {r.tier: (r.lo, r.hi) for r in got.groupBy("tier")
             .agg(F.min("score").alias("lo"), F.max("score").alias("hi")).collect()}
    assert set(stats) <= {"high", "medium", "low"}
    if "high" in stats and "low" in stats:
        assert stats["low"][1] <= stats["high"][0]
    assert got.where(F.col("user_id") == "其他").count() == 0
    assert got.select("user_id").distinct().count() == got.count()


def test_user_written_tagger_adds_tags(spark):
    from adlens.functions.device_ids import primary_user_id
    from adlens.operators.taggers import user_tag_weights
    log = spark.read.parquet(f"{data_dir('sf0.001')}/adlog.parquet")
    hour_tag = F.array(F.concat(F.lit("H"), F.substring("requestdate", 12, 2)))
    got = user_tag_weights(log, ["channel"], primary_user_id(), custom=[hour_tag])
    hours = got.where(F.col("tag").startswith("H")).agg(F.sum("weight")).first()[0]
    channels = got.where(F.col("tag").startswith("CN")).agg(F.sum("weight")).first()[0]
    assert hours == log.count()
    assert channels == log.where(F.col("adplatformproviderid").isNotNull()).count()
