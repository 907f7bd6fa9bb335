"""Named queries over a data folder.

Each function takes a session and the folder holding the tables (one
``<table>.parquet`` dataset per table) and returns the query's DataFrame.
They compose the operators of :mod:`adlens.operators`; nothing is collected
to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlens.functions.device_ids import primary_user_id
from adlens.operators import (
    activity, apps, explore, friends, funnel, geo, identity, poi, profile_store, profiles, sketches, taggers, tiering,
)
from adlens.operators.graph import component_members, connected_components
from adlens.plans.jobs import geo_cache_refresh_job
from adlens.sinks import component_store, deliveries, reports
from adlens.sinks.profile_store import merge_day
from adlens.sources import adlog as adlog_source
from adlens.sources import dictionaries
from adlens.session import scratch_path, stored
from adlens.sources.tables import read_table, table_path
from adlens.streaming import funnel as stream_funnel
from adlens.streaming import tags as stream_tags

# Default day labels and ranges of the dated queries.
PROFILE_DAY = "2026-03-07"
SEED_TAG = "LN激励视频"
UPSERT_DAY = "2026-03-03"
COMPONENT_UPDATE_DAY = "2026-03-05"
ROLLUP_FIRST_DAY = "2026-02-26"
ROLLUP_LAST_DAY = "2026-03-02"


def _log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "adlog")


def _app_names(spark: SparkSession, base: str, keep_trailing_empty: bool) -> DataFrame:
    # Stored before the join with the log, so that a hot app can be split if the dictionary is large.
    names = dictionaries.app_dictionary(read_table(spark, base, "app_dict_lines"), keep_trailing_empty)
    return stored(names, scratch_path(spark, "app-dictionary"))


def _report_app_dict(spark: SparkSession, base: str) -> DataFrame:
    return _app_names(spark, base, keep_trailing_empty=True)


# ---------------------------------------------------------------- funnel reports

def region_funnel_report(spark: SparkSession, base: str) -> DataFrame:
    """Funnel per (provincename, cityname)."""
    return funnel.report_region(_log(spark, base))


def carrier_funnel_report(spark: SparkSession, base: str) -> DataFrame:
    """Funnel per (ispname, ispid)."""
    return funnel.report_carrier(_log(spark, base))


def network_funnel_report(spark: SparkSession, base: str) -> DataFrame:
    """Funnel per (networkmannername, networkmannerid)."""
    return funnel.report_network(_log(spark, base))


def media_type_funnel_report(spark: SparkSession, base: str) -> DataFrame:
    """Funnel per media type code and label."""
    return funnel.report_media_type(_log(spark, base))


def client_os_funnel_report(spark: SparkSession, base: str) -> DataFrame:
    """Funnel per client operating system code and label."""
    return funnel.report_client_os(_log(spark, base))


def device_type_funnel_report(spark: SparkSession, base: str) -> DataFrame:
    """Funnel per device type code and label."""
    return funnel.report_device_type(_log(spark, base))


def app_funnel_report(spark: SparkSession, base: str) -> DataFrame:
    """Funnel per app name, resolving blank names through the app dictionary."""
    named = apps.resolve_app_name(_log(spark, base), _report_app_dict(spark, base),
                                  fallback=apps.REPORT_UNKNOWN_APP)
    return funnel.report_app(named)


def all_dimensions_funnel(spark: SparkSession, base: str) -> DataFrame:
    """All seven dimension reports from one scan and one aggregation."""
    named = apps.resolve_app_name(_log(spark, base), _report_app_dict(spark, base),
                                  fallback=apps.REPORT_UNKNOWN_APP)
    return funnel.all_dimensions_funnel(named)


def funnel_totals(spark: SparkSession, base: str) -> DataFrame:
    """The nine metrics over the whole log, with the row count."""
    return funnel.funnel_totals(_log(spark, base))


def daily_app_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Funnel per calendar day (first ten characters of requestdate) and appid.

    Late rows count on their own day.
    """
    return funnel.daily_app_funnel(_log(spark, base))


def hourly_region_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Funnel per hour (first thirteen characters of requestdate) and province, for intraday monitoring."""
    return funnel.hourly_region_funnel(_log(spark, base))


def provider_win_rate(spark: SparkSession, base: str) -> DataFrame:
    """Bids, wins, win rate and win spend per ad platform provider."""
    return funnel.provider_win_rate(_log(spark, base))


def advertiser_daily_spend(spark: SparkSession, base: str) -> DataFrame:
    """Won impressions, spend and payments per advertiser and day."""
    return funnel.advertiser_daily_spend(_log(spark, base))


def top_apps_per_province(spark: SparkSession, base: str) -> DataFrame:
    """The three appids with most impressions in each province."""
    return funnel.top_apps_per_province(_log(spark, base), k=3)


def region_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row count per province and city."""
    return funnel.region_counts(_log(spark, base))


def region_counts_to_database(spark: SparkSession, base: str) -> DataFrame:
    """Row counts per province and city, as appended to a database table by
    :func:`adlens.plans.jobs.region_counts_to_database_job`."""
    return funnel.region_counts(_log(spark, base))


def region_counts_json(spark: SparkSession, base: str) -> DataFrame:
    """Row counts per province and city, as written to partitioned JSON by
    :func:`adlens.plans.jobs.region_counts_json_job`."""
    return funnel.region_counts(_log(spark, base))


# ---------------------------------------------------------------- reference data

def _profile_app_dict(spark: SparkSession, base: str) -> DataFrame:
    return _app_names(spark, base, keep_trailing_empty=False)


def _stopwords(spark: SparkSession, base: str) -> DataFrame:
    return dictionaries.stopword_set(read_table(spark, base, "stopword_lines"))


def app_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """The app dictionary file as a clean appid-to-name table."""
    return dictionaries.app_dictionary(read_table(spark, base, "app_dict_lines"))


def stopword_set(spark: SparkSession, base: str) -> DataFrame:
    """The stop word file as a set of words."""
    return _stopwords(spark, base)


# ---------------------------------------------------------------- ingest

def parse_ad_log(spark: SparkSession, base: str) -> DataFrame:
    """Raw log lines parsed into the typed 85-column log."""
    return adlog_source.parse_ad_log(read_table(spark, base, "adlog_lines"))


def ingest_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines that ingest drops or whose numbers it turns into zero."""
    return adlog_source.ingest_rejects(read_table(spark, base, "adlog_lines"))


def log_delivery_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The raw lines taken into a log store as one delivery, twice; lines and rows per day."""
    store = scratch_path(spark, "log-store")
    lines = read_table(spark, base, "adlog_lines")
    deliveries.take_in(lines, store)
    deliveries.take_in(lines, store)  # it is there already
    return deliveries.daily_totals(spark, store)


# ---------------------------------------------------------------- taggers

def _listing(spark: SparkSession, base: str, family: str) -> DataFrame:
    log = _log(spark, base)
    if family == "app":
        log = apps.resolve_app_name(log, _report_app_dict(spark, base), apps.REPORT_UNKNOWN_APP)
    stop = _stopwords(spark, base) if family == "keyword" else None
    cache = read_table(spark, base, "geo_cache") if family == "business_area" else None
    return taggers.user_tag_weights(log, [family], primary_user_id(), stop, cache)


def ad_slot_tag_listing(spark: SparkSession, base: str) -> DataFrame:
    """Per user: ``LC`` ad slot type and ``LN`` slot name tags with their counts."""
    return _listing(spark, base, "ad_slot")


def channel_tag_listing(spark: SparkSession, base: str) -> DataFrame:
    """Per user: ``CN`` ad platform provider tags with their counts."""
    return _listing(spark, base, "channel")


def app_tag_listing(spark: SparkSession, base: str) -> DataFrame:
    """Per user: ``APP`` app name tags (names resolved through the dictionary, fallback ``unknow``)."""
    return _listing(spark, base, "app")


def device_tags(spark: SparkSession, base: str) -> DataFrame:
    """Per user: operating system, network and carrier code tags."""
    return _listing(spark, base, "device")


def keyword_tags(spark: SparkSession, base: str) -> DataFrame:
    """Per user: ``K`` keyword tags of 3 to 8 UTF-16 units that are not stop words."""
    return _listing(spark, base, "keyword")


def region_tags(spark: SparkSession, base: str) -> DataFrame:
    """Per user: ``ZP`` province and ``ZC`` city tags."""
    return _listing(spark, base, "region")


def business_area_tags(spark: SparkSession, base: str) -> DataFrame:
    """Per user: the cached business areas of the geohash cells of their in-bounds rows."""
    return _listing(spark, base, "business_area")


# ---------------------------------------------------------------- geo

def _refreshed_cache(spark: SparkSession, base: str) -> DataFrame:
    return geo.refresh_geo_cache(read_table(spark, base, "geo_cache"),
                                 read_table(spark, base, "geo_responses"))


def business_area_listing(spark: SparkSession, base: str) -> DataFrame:
    """Per in-bounds log row with cached areas: the user and ``name=1`` items joined by ``|``."""
    return geo.business_area_listing(_log(spark, base), read_table(spark, base, "geo_cache"))


def log_geohash_cells(spark: SparkSession, base: str) -> DataFrame:
    """Rows per geohash cell of in-bounds coordinates, and whether the area cache holds the cell."""
    return geo.log_geohash_cells(_log(spark, base), read_table(spark, base, "geo_cache"))


def geo_cache_misses(spark: SparkSession, base: str) -> DataFrame:
    """Cells the log needs that the area cache lacks, with one coordinate each to geocode."""
    return geo.geo_cache_misses(_log(spark, base), read_table(spark, base, "geo_cache"))


def geo_cache_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The area cache plus areas from stored geocoder answers for cells it lacks."""
    return _refreshed_cache(spark, base)


def geo_cache_refresh_twice(spark: SparkSession, base: str) -> DataFrame:
    """The area cache after two refreshes with the same answers, and the pass that added each cell."""
    first, second = (scratch_path(spark, "refreshed-cache") for _ in range(2))
    known, answers = read_table(spark, base, "geo_cache"), table_path(base, "geo_responses")
    once = geo_cache_refresh_job(spark, table_path(base, "geo_cache"), answers, first)
    twice = geo_cache_refresh_job(spark, first, answers, second)
    marked = twice.join(once.select("cell", F.lit(True).alias("_once")), "cell", "left")\
        .join(known.select("cell", F.lit(True).alias("_known")), "cell", "left")
    added = F.when(F.col("_known"), 0).when(F.col("_once"), 1).otherwise(2)
    return marked.select("cell", "areas", added.alias("added_in_pass"))


def geo_response_validation(spark: SparkSession, base: str) -> DataFrame:
    """Per stored geocoder answer: does it parse, its status, and is it usable."""
    return geo.geo_response_validation(read_table(spark, base, "geo_responses"))


def poi_business_area_counts(spark: SparkSession, base: str) -> DataFrame:
    """Points of interest per business area over all usable answers."""
    return poi.poi_business_area_counts(read_table(spark, base, "geo_responses"))


def poi_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Within each answer, how often each ``;``-separated POI type token occurs."""
    return poi.poi_type_counts(read_table(spark, base, "geo_responses"))


def poi_type_tags(spark: SparkSession, base: str) -> DataFrame:
    """``TYPE`` + the whole POI type string, totalled over all answers."""
    return poi.poi_type_tags(read_table(spark, base, "geo_responses"))


# ---------------------------------------------------------------- profiles

def _user_profiles(spark: SparkSession, base: str) -> DataFrame:
    # The refreshed cache is materialized once, as the profile job writes it:
    # its size then lets Spark choose the join.
    cache = stored(_refreshed_cache(spark, base), scratch_path(spark, "geo-cache"))
    return profiles.user_profiles(
        _log(spark, base), _profile_app_dict(spark, base), _stopwords(spark, base), cache,
    )


def daily_user_profiles(spark: SparkSession, base: str, day: str = PROFILE_DAY) -> DataFrame:
    """Every user's tags from the whole log, labelled with one day."""
    return profiles.with_day(_user_profiles(spark, base), day)


def rendered_user_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Each user's profile packed into one row with its text form."""
    return profiles.render_profiles(_user_profiles(spark, base))


def profile_store_upsert(spark: SparkSession, base: str, day: str = UPSERT_DAY) -> DataFrame:
    """The stored profiles after upserting the day's newly built profiles."""
    return merge_day(read_table(spark, base, "profile_days"), _user_profiles(spark, base), day)


def top_tags_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Each stored user's five heaviest tags over all stored days."""
    return profile_store.top_tags_per_user(read_table(spark, base, "profile_days"), k=5)


def tag_reach(spark: SparkSession, base: str) -> DataFrame:
    """Per stored tag: users carrying it at a positive weight, and its total weight."""
    return profile_store.tag_reach(read_table(spark, base, "profile_days"))


def profile_rollup_over_days(spark: SparkSession, base: str) -> DataFrame:
    """Stored tag weights per user summed over a range of days, with the days each appears on."""
    return profile_store.profile_rollup_over_days(
        read_table(spark, base, "profile_days"), ROLLUP_FIRST_DAY, ROLLUP_LAST_DAY)


def latest_profile_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Each stored user's most recent valid day with that day's rows merged."""
    return profile_store.latest_profile_per_user(read_table(spark, base, "profile_days"))


def user_tiering(spark: SparkSession, base: str) -> DataFrame:
    """Users scored from log activity and stored profiles, in high, medium and low tiers."""
    return tiering.user_tiering(_log(spark, base), read_table(spark, base, "profile_days"))


def lookalike_users(spark: SparkSession, base: str, seed_tag: str = SEED_TAG) -> DataFrame:
    """Stored users scored by how closely their tags resemble those of the users with a given tag."""
    return profile_store.lookalike_users(read_table(spark, base, "profile_days"), seed_tag)


def audience_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How far the stored audiences of each two tags overlap."""
    return profile_store.audience_overlap(read_table(spark, base, "profile_days"))


def retargeting_tags(spark: SparkSession, base: str) -> DataFrame:
    """Per user: the advertisers whose ads they saw or clicked, a click weighing as much as five views."""
    return taggers.user_tag_weights(_log(spark, base), [], primary_user_id(),
                                    custom=[taggers.advertiser_tags(impression_points=1, click_points=5)])


# ---------------------------------------------------------------- activity

def user_visit_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Per user: active days, and the longest run of days in a row."""
    return activity.visit_streaks(_log(spark, base))


def user_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the users first seen on a day, how many came back how many days later."""
    return activity.retention(_log(spark, base))


def ad_order_reach(spark: SparkSession, base: str) -> DataFrame:
    """Per ad order: impressions, the different users who saw them, and how often on average."""
    return activity.order_reach(_log(spark, base))


def click_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Per click: the last impression that the user had from the same advertiser before it."""
    return activity.click_attribution(_log(spark, base))


# ---------------------------------------------------------------- identity

def hashed_id_matches(spark: SparkSession, base: str) -> DataFrame:
    """Per hashed device ID: its log rows, and the plain ID behind it if the log has that."""
    return identity.hashed_id_matches(_log(spark, base))


def identity_edges(spark: SparkSession, base: str) -> DataFrame:
    """Identity graph links: each row's first device ID to each of its IDs."""
    return identity.identity_edges(_log(spark, base))


def identity_components(spark: SparkSession, base: str) -> DataFrame:
    """Every device ID with the smallest ID of its connected set."""
    return identity.identity_components(_log(spark, base))


def identity_component_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Member IDs and log rows per identity component, to spot giant components."""
    log = _log(spark, base)
    # The components feed two branches; materialize them once.
    comps = identity.identity_components(log).checkpoint()
    return identity.identity_component_sizes(log, comps)


def shared_device_ids(spark: SparkSession, base: str) -> DataFrame:
    """Device IDs seen with at least 20 distinct other IDs: likely shared placeholders."""
    return identity.shared_device_ids(_log(spark, base), min_partners=20)


def device_id_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Fill rate and distinct values of each of the fifteen device ID columns."""
    return identity.device_id_coverage(_log(spark, base))


def identity_components_daily_update(spark: SparkSession, base: str,
                                     day: str = COMPONENT_UPDATE_DAY) -> DataFrame:
    """Components as of the end of ``day``: those stored for the day before, updated with
    the rows dated ``day``."""
    store, log = scratch_path(spark, "component-store"), table_path(base, "adlog")
    before = (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()
    component_store.update_day(spark, log, store, before)
    component_store.update_day(spark, log, store, day)
    return component_store.read_components(spark, store, day)


def unified_daily_profiles(spark: SparkSession, base: str, day: str = PROFILE_DAY) -> DataFrame:
    """One tag profile per identity component, labelled with one day."""
    log = _log(spark, base)
    # The components feed two branches (tag owners and member tags); materialize them once.
    comps = identity.identity_components(log).checkpoint()
    merged = profiles.unified_profiles(log, _profile_app_dict(spark, base),
                                       _stopwords(spark, base), comps)
    return merged.select("component", F.lit(day).alias("day"), "tag", "weight")


def friend_groups(spark: SparkSession, base: str) -> DataFrame:
    """Connected groups of friends with their members."""
    persons = read_table(spark, base, "persons")
    links = read_table(spark, base, "friendships")
    comps = connected_components(links, persons, vertex="id")
    return component_members(comps, persons.select("id", "name", "age"))\
        .select("component", "n_members", "members")


def friend_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Per person: the ten people with whom they share the most friends without being linked."""
    return friends.friend_suggestions(read_table(spark, base, "persons"), read_table(spark, base, "friendships"), k=10)


def friend_group_members(spark: SparkSession, base: str) -> DataFrame:
    """One row per person with its friend group: the long form of the group
    lists, which never gathers a large group into one row."""
    persons = read_table(spark, base, "persons")
    links = read_table(spark, base, "friendships")
    comps = connected_components(links, persons, vertex="id")
    return persons.join(comps, "id").select("component", "id", "name", "age")


# ---------------------------------------------------------------- persons

def _persons(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "persons")


def _friend_ids(spark: SparkSession, base: str) -> DataFrame:
    links = read_table(spark, base, "friendships")
    return links.select(F.explode(F.array("src", "dst")).alias("fid"))


def person_age_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample standard deviation and extremes of age."""
    return explore.describe_column(_persons(spark, base), "age")


def person_age_range_by_gender(spark: SparkSession, base: str) -> DataFrame:
    """Persons and age extremes per gender value."""
    return explore.group_min_max(_persons(spark, base), ["gender"], "age")


def person_name_self_join(spark: SparkSession, base: str) -> DataFrame:
    """Every ordered pair of persons with exactly the same name, themselves included."""
    p = _persons(spark, base)
    other = p.select("name", F.col("id").alias("other_id"), F.col("age").alias("other_age"),
                     F.col("gender").alias("other_gender"))
    return explore.equi_join(p, other, "name").select(
        "name", "id", "age", "gender", "other_id", "other_age", "other_gender")


def persons_without_friends(spark: SparkSession, base: str) -> DataFrame:
    """Persons in no friendship link."""
    return explore.anti_join(_persons(spark, base), _friend_ids(spark, base), "id", "fid")


def persons_with_friends(spark: SparkSession, base: str) -> DataFrame:
    """Persons in at least one friendship link, once each."""
    return explore.semi_join(_persons(spark, base), _friend_ids(spark, base), "id", "fid")


def first_persons_by_id(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The first ``n`` persons in id order."""
    return explore.limit_rows(_persons(spark, base), n, [F.col("id")])


def persons_sorted_by_age(spark: SparkSession, base: str) -> DataFrame:
    """All persons with their 1-based position by age (nulls first), then id."""
    return explore.with_position(_persons(spark, base),
                                 [F.col("age").asc_nulls_first(), F.col("id").asc()])


def person_projection(spark: SparkSession, base: str) -> DataFrame:
    """Person columns selected, computed (age + 1), renamed (gender as gd) and copied (name as add)."""
    p = _persons(spark, base)
    return p.select("id", "name", (F.col("age") + 1).alias("age_plus_one"),
                    F.col("gender").alias("gd"), F.col("name").alias("add"))


def person_age_filter(spark: SparkSession, base: str) -> DataFrame:
    """Persons strictly older than 18 and younger than 30."""
    p = _persons(spark, base)
    return p.where((F.col("age") > 18) & (F.col("age") < 30)).select("id", "name", "age")


# ---------------------------------------------------------------- estimates

def approx_distinct_users_by_app(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct users per appid (HyperLogLog, about 1% error)."""
    return sketches.approx_distinct_users(_log(spark, base), ["appid"])


def approx_distinct_users_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct users per province and city (HyperLogLog, about 1% error)."""
    return sketches.approx_distinct_users(_log(spark, base), ["provincename", "cityname"])


def approx_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of winning prices per provider."""
    return sketches.approx_price_quantiles(_log(spark, base))


def approx_heavy_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Keyword items with a noticeable share of all keyword occurrences, from mergeable summaries."""
    return sketches.approx_heavy_keywords(_log(spark, base))


def top_keywords(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent keyword items, ranked (ties by item)."""
    counts = sketches.keyword_items(_log(spark, base)).groupBy("word")\
        .agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    # The window runs over the k kept rows only.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word"))))
    return ranked.select("word", "n", F.col("rank").cast("int"))


# ---------------------------------------------------------------- streaming

def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    root = scratch_path(spark, purpose)
    return f"{root}/out", f"{root}/checkpoint"


def stream_region_funnel(spark: SparkSession, base: str) -> DataFrame:
    """The region funnel kept by a streaming query over the log, after all rows arrived."""
    out, ckpt = _stream_dirs(spark, "stream-region-funnel")
    return stream_funnel.run_region_funnel_stream(spark, table_path(base, "adlog"), out, ckpt)


def stream_hourly_app_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Hourly per-app funnel over event-time windows with a watermark."""
    out, ckpt = _stream_dirs(spark, "stream-hourly-app")
    return stream_funnel.run_hourly_app_funnel_stream(spark, table_path(base, "adlog"), out, ckpt)


def stream_user_tags(spark: SparkSession, base: str) -> DataFrame:
    """Every user's tag weights kept by a streaming query, after all rows arrived."""
    out, ckpt = _stream_dirs(spark, "stream-user-tags")
    return stream_tags.run_user_tags_stream(
        spark, table_path(base, "adlog"), _profile_app_dict(spark, base), _stopwords(spark, base),
        stored(_refreshed_cache(spark, base), scratch_path(spark, "geo-cache")), out, ckpt)


# ---------------------------------------------------------------- operator views
# Row-level views of single operators over the whole log, and sinks that write
# to a fresh scratch folder and return what they read back.

def scan_ad_log(spark: SparkSession, base: str) -> DataFrame:
    """The typed log as stored."""
    return adlog_source.scan_ad_log(spark, table_path(base, "adlog"))


def log_to_parquet(spark: SparkSession, base: str) -> DataFrame:
    """Parse the raw lines, write them as Snappy Parquet, and read them back."""
    out = scratch_path(spark, "log-to-parquet")
    adlog_source.write_ad_log(parse_ad_log(spark, base), out)
    return spark.read.parquet(out)


def request_flags(spark: SparkSession, base: str) -> DataFrame:
    """Per log row: the three request-stage flags."""
    flags = funnel.request_flags()
    return _log(spark, base).select(
        "sessionid", *[F.coalesce(c, F.lit(False)).alias(n) for n, c in flags.items()])


def engagement_flags(spark: SparkSession, base: str) -> DataFrame:
    """Per log row: the effective impression and click flags."""
    flags = funnel.engagement_flags()
    return _log(spark, base).select(
        "sessionid", *[F.coalesce(c, F.lit(False)).alias(n) for n, c in flags.items()])


def auction_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per log row: bid and win flags and the won amounts in currency units."""
    metrics = _log(spark, base).select("sessionid", *funnel.row_metrics()[5:])
    return metrics.withColumns({c: F.col(c) / 1000 for c in ("win_spend", "ad_payment")})


def primary_user_ids(spark: SparkSession, base: str) -> DataFrame:
    """Per log row: its user (first non-blank device ID, or the no-ID pool)."""
    return _log(spark, base).select("sessionid", primary_user_id().alias("user_id"))


def all_user_ids(spark: SparkSession, base: str) -> DataFrame:
    """Per log row: all of its device IDs in priority order."""
    from adlens.functions.device_ids import all_user_ids as ids
    return _log(spark, base).select("sessionid", ids().alias("user_ids"))


def filter_geo_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Log rows whose coordinates lie inside the bounding box."""
    return geo.filter_geo_bounds(_log(spark, base))


def assign_geohash(spark: SparkSession, base: str) -> DataFrame:
    """In-bounds log rows with parsed coordinates and their geohash cell."""
    return geo.log_points(_log(spark, base)).select(
        "sessionid", "lon", F.col("lat_value").alias("lat"), "cell")


def label_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Per log row: the media, client and device codes with their labels."""
    from adlens.functions.labels import client_label, device_label, media_label
    return _log(spark, base).select(
        "sessionid", "mediatype", media_label().alias("media_label"), "client",
        client_label().alias("client_label"), "devicetype", device_label().alias("device_label"))


def resolve_app_names(spark: SparkSession, base: str) -> DataFrame:
    """Per log row: the app name after the dictionary lookup."""
    named = apps.resolve_app_name(_log(spark, base), _report_app_dict(spark, base),
                                  apps.REPORT_UNKNOWN_APP)
    return named.select("sessionid", "appid", "appname", "app_name")


def remove_stopwords(spark: SparkSession, base: str) -> DataFrame:
    """Keyword items of taggable length that are not stop words, per log row."""
    items = _log(spark, base).select("sessionid", F.explode(taggers.keyword_candidates()).alias("word"))
    stop = _stopwords(spark, base)
    return items.join(stop, "word", "left_anti")


def lookup_business_areas(spark: SparkSession, base: str) -> DataFrame:
    """In-bounds log rows joined with the cached areas of their cell."""
    points = geo.log_points(_log(spark, base)).select("sessionid", "cell")
    return geo.lookup_business_areas(points, read_table(spark, base, "geo_cache"))\
        .select("sessionid", "cell", F.col("cached_areas").alias("areas"))


def extract_business_areas(spark: SparkSession, base: str) -> DataFrame:
    """Per geocoder answer: its cell and the business-area names it reports."""
    return geo.response_areas(read_table(spark, base, "geo_responses"))


def extract_poi_names(spark: SparkSession, base: str) -> DataFrame:
    """Per POI of a usable answer: its ``name`` field."""
    return poi.extract_poi_field(read_table(spark, base, "geo_responses"), "name")


def scan_geo_responses(spark: SparkSession, base: str) -> DataFrame:
    """Stored geocoder answers with their parsed status and usability."""
    return geo.geo_response_validation(read_table(spark, base, "geo_responses"))


def user_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Every user's ``(user_id, tag, weight)`` over all tag families."""
    return _user_profiles(spark, base)


def sort_persons_by_age(spark: SparkSession, base: str) -> DataFrame:
    """All persons in age order (nulls first), then id."""
    return explore.sort_rows(_persons(spark, base), [F.col("age").asc_nulls_first(), F.col("id")])


def write_report_text(spark: SparkSession, base: str) -> DataFrame:
    """The region report written as text lines, read back."""
    from adlens.sinks.reports import write_report_text as write
    out = scratch_path(spark, "report-text")
    write(funnel.report_region(_log(spark, base)), ["provincename", "cityname"], out)
    return spark.read.text(out)


def write_report_json(spark: SparkSession, base: str) -> DataFrame:
    """Region counts written as JSON folders by province and city, read back."""
    from adlens.sinks.reports import write_report_json as write
    out = scratch_path(spark, "report-json")
    write(funnel.region_counts(_log(spark, base)), out, ("provincename", "cityname"))
    return spark.read.json(out)


def upsert_daily_profiles(spark: SparkSession, base: str, day: str = UPSERT_DAY) -> DataFrame:
    """Store the stored profiles as a day-partitioned table, upsert the day's new
    profiles into it, and read the store back."""
    from adlens.sinks.profile_store import read_store
    from adlens.sinks.profile_store import upsert_daily_profiles as upsert
    store = scratch_path(spark, "profile-store")
    read_table(spark, base, "profile_days").select("user_id", "tags", "day")\
        .write.partitionBy("day").parquet(store)
    upsert(spark, _user_profiles(spark, base), day, store)
    return read_store(spark, store).select("user_id", "day", "tags")


def funnel_report_text(spark: SparkSession, base: str) -> DataFrame:
    """The lines of all seven funnel reports, written to one text output each and read back."""
    out = scratch_path(spark, "report-lines")
    lines = reports.dimension_lines(all_dimensions_funnel(spark, base))
    lines.withColumnRenamed("line", "value").write.partitionBy("dimension").text(out)
    return spark.read.text(out).select("dimension", F.col("value").alias("line"))


def poi_type_counts_fused(spark: SparkSession, base: str) -> DataFrame:
    """Type tokens per geocoder answer, counted over the joined text of its POIs."""
    return poi.poi_type_counts_fused(read_table(spark, base, "geo_responses"))


def poi_business_area_counts_with_placeholders(spark: SparkSession, base: str) -> DataFrame:
    """POIs per business area, with placeholders for failed answers and missing areas."""
    return poi.poi_business_area_counts_with_placeholders(read_table(spark, base, "geo_responses"))


def tagged_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every tag that every log row yields, repeats kept."""
    named = apps.resolve_app_name(_log(spark, base), _profile_app_dict(spark, base), apps.PROFILE_UNKNOWN_APP)
    return taggers.tag_rows(named, taggers.ALL_FAMILIES, primary_user_id(), _stopwords(spark, base),
                            read_table(spark, base, "geo_cache"))
