"""Taggers: each log row yields tags for its user, each with a weight.

Tag families (the prefix is part of the tag):

* ``ad_slot``: ``LC`` + ad slot type with at least two digits (only when
  positive), and ``LN`` + slot name when not blank.
* ``channel``: ``CN`` + ad platform provider id.
* ``app``: ``APP`` + the resolved app name.
* ``device``: three codes: operating system, network and carrier.
* ``keyword``: ``K`` + each ``|``-separated keyword of 3 to 8 UTF-16 units
  that is not a stop word.
* ``region``: ``ZP`` + province and ``ZC`` + city, when not blank.
* ``business_area``: each cached business area of the row's geohash cell.

Built-in tags weigh 1. Users add taggers of their own, which may set other weights:

* a Column giving a row's tags as ``array<string>``, each weighing 1, or as
  ``array<struct<tag: string, weight: bigint>>``;
* a :class:`TableTagger`, for what takes Python code.

Null tags count nowhere, null weights as 0. :func:`tag_rows` keeps every tag of
every row; :func:`user_tag_weights` sums them.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.udtf import UserDefinedTableFunction

from adlens.functions.geohash import in_china_bounds, with_geohash
from adlens.functions.numbers import parse_double_text
from adlens.functions.text import not_blank, utf16_length

ALL_FAMILIES = ("ad_slot", "channel", "app", "device", "keyword", "region", "business_area")
# Families merged into identity components (business areas are left out there).
UNIFIED_FAMILIES = ("ad_slot", "channel", "app", "device", "keyword", "region")

# Device codes: client operating system, network type and carrier name.
CLIENT_CODES = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
CLIENT_OTHER = "D00010004"
NETWORK_CODES = {"Wifi": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_OTHER = "D00020005"
CARRIER_CODES = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_OTHER = "D00030004"

KEYWORD_SEPARATOR = r"\|"

KEYWORD_MIN_UNITS = 3
KEYWORD_MAX_UNITS = 8


def ad_slot_tags() -> list[Column]:
    """``LC`` + slot type with at least two digits (positive types only), ``LN`` + slot name."""
    slot = F.col("adspacetype")
    return [
        F.when(slot > 0, F.format_string("LC%02d", slot)),
        F.when(not_blank("adspacetypename"), F.concat(F.lit("LN"), F.col("adspacetypename"))),
    ]


def channel_tags() -> list[Column]:
    """``CN`` + ad platform provider id."""
    provider = F.col("adplatformproviderid")
    return [F.when(provider.isNotNull(), F.concat(F.lit("CN"), provider.cast("string")))]


def app_tags(app_name: str = "app_name") -> list[Column]:
    """``APP`` + the resolved app name."""
    return [F.concat(F.lit("APP"), F.col(app_name))]


def _code(c: Column, codes: dict, other: str) -> Column:
    out = None
    for value, code in codes.items():
        out = F.when(c == value, code) if out is None else out.when(c == value, code)
    return out.otherwise(other)


def device_tags() -> list[Column]:
    """Operating system, network and carrier codes: always three tags."""
    return [
        _code(F.col("client"), CLIENT_CODES, CLIENT_OTHER),
        _code(F.col("networkmannername"), NETWORK_CODES, NETWORK_OTHER),
        _code(F.col("ispname"), CARRIER_CODES, CARRIER_OTHER),
    ]


def region_tags() -> list[Column]:
    """``ZP`` + province and ``ZC`` + city, each when not blank."""
    return [
        F.when(not_blank("provincename"), F.concat(F.lit("ZP"), F.col("provincename"))),
        F.when(not_blank("cityname"), F.concat(F.lit("ZC"), F.col("cityname"))),
    ]


def keyword_items() -> Column:
    """All ``|``-separated keyword items of the row (null when keywords is null)."""
    return F.split(F.col("keywords"), KEYWORD_SEPARATOR, -1)


def taggable_keyword(word: Column) -> Column:
    """Keyword items of 3 to 8 UTF-16 units can become tags."""
    return utf16_length(word).between(KEYWORD_MIN_UNITS, KEYWORD_MAX_UNITS)


def keyword_candidates() -> Column:
    """Keyword items of a length that can be tagged (stop words are removed later)."""
    return F.filter(keyword_items(), taggable_keyword)


def with_row_cell(log: DataFrame, out: str = "_cell") -> DataFrame:
    """Add the row's geohash cell when its coordinates are in bounds, else null."""
    parsed = log.withColumns({"_lon": parse_double_text("long"), "_lat": parse_double_text("lat")})
    inside = in_china_bounds("_lon", "_lat")
    parsed = parsed.withColumns({"_lon": F.when(inside, F.col("_lon")),
                                 "_lat": F.when(inside, F.col("_lat"))})
    return with_geohash(parsed, "_lon", "_lat", out, 6).drop("_lon", "_lat")


_COLUMN_TAGGERS = {
    "ad_slot": ad_slot_tags,
    "channel": channel_tags,
    "app": app_tags,
    "device": device_tags,
    "region": region_tags,
}


_CANDIDATES = "array<struct<value:string,weight:bigint,keyword:boolean>>"


class TableTagger(NamedTuple):
    """A user-written table function (``pyspark.sql.functions.udtf``) that yields the columns
    ``tag`` and ``weight`` for the values of ``columns`` of each log row."""

    function: UserDefinedTableFunction
    columns: tuple[str, ...]

    def rows(self, log: DataFrame, user: Column) -> DataFrame:
        """``(user_id, tag, weight)`` for all that the function yields."""
        names = [f"_{k}" for k in range(len(self.columns))]
        given = log.select(user.alias("user_id"), *(F.col(c).alias(n) for c, n in zip(self.columns, names)))
        found = given.lateralJoin(self.function(*(F.col(n).outer() for n in names)))
        return found.select("user_id", F.col("tag").cast("string").alias("tag"), F.col("weight").cast("long").alias("weight"))


def advertiser_tags(impression_points: int = 1, click_points: int = 5) -> Column:
    """``AV`` + advertiser of each effective impression and click, weighing as many points."""
    points = F.when(F.col("requestmode") == 2, impression_points).when(F.col("requestmode") == 3, click_points)
    tag = F.struct(F.concat(F.lit("AV"), F.col("advertisersid").cast("string")).alias("tag"), points.cast("long").alias("weight"))
    return F.when((F.col("iseffective") == 1) & (F.col("advertisersid") != 0) & points.isNotNull(), F.array(tag))


def _candidates(values: Column, keyword: bool = False) -> Column:
    """Candidates of weight 1 for every element of a string array, without a lambda function."""
    values = F.coalesce(values, F.array().cast("array<string>"))
    return F.arrays_zip(values, F.array_repeat(F.lit(1).cast("long"), F.size(values)),
                        F.array_repeat(F.lit(keyword), F.size(values))).cast(_CANDIDATES)


def _own_tags(log: DataFrame, tags: Column) -> Column:
    """Candidates of a user-written Column."""
    element = log.select(tags.alias("tags")).schema["tags"].dataType.elementType
    if not isinstance(element, T.StructType):
        return _candidates(tags)
    tags = F.coalesce(tags.cast("array<struct<tag:string,weight:bigint>>"), F.array().cast("array<struct<tag:string,weight:bigint>>"))
    return F.arrays_zip(tags["tag"], tags["weight"], F.array_repeat(F.lit(False), F.size(tags))).cast(_CANDIDATES)


def tag_rows(log: DataFrame, families: Iterable[str], user: Column,
             stopwords: DataFrame | None = None,
             geo_cache: DataFrame | None = None,
             custom: Iterable[Column | TableTagger] = ()) -> DataFrame:
    """``(user_id, tag, weight)`` for every tag that a log row yields, repeats kept.

    ``log`` must already carry ``app_name`` when the ``app`` family is used;
    ``custom`` adds user-written taggers, each :class:`TableTagger` at the price
    of a scan of its columns. All others share one scan, also when the log is a
    stream: business areas are looked up once per log row, and keywords, once
    each row is taken apart, in the stop words.

    Every family contributes fixed slots (null when it emits nothing) to one
    array, built without lambda functions so the whole step stays in
    generated code; empty slots and untaggable keywords are dropped after the
    explode.
    """
    families, custom = list(families), list(custom)
    unknown = set(families) - set(ALL_FAMILIES)
    if unknown:
        raise ValueError(f"unknown tag families: {sorted(unknown)}")
    taken = [t.rows(log, user) for t in custom if isinstance(t, TableTagger)]
    if "business_area" in families:
        if geo_cache is None:
            raise ValueError("the business_area family needs the geo cache")
        cache = geo_cache.select(F.col("cell").alias("_cached"), F.col("areas").alias("_areas"))
        log = with_row_cell(log).join(cache, F.col("_cell") == F.col("_cached"), "left")
    parts = [_own_tags(log, c) for c in custom if not isinstance(c, TableTagger)]
    slots = [tag for family in families if family in _COLUMN_TAGGERS for tag in _COLUMN_TAGGERS[family]()]
    if slots:
        own = [F.struct(t.alias("value"), F.lit(1).cast("long").alias("weight"), F.lit(False).alias("keyword")) for t in slots]
        parts.append(F.array(*own))
    if "business_area" in families:
        parts.append(_candidates(F.filter("_areas", lambda a: a != "")))
    if "keyword" in families:
        parts.append(_candidates(keyword_items(), keyword=True))
    if parts:
        rows = log.select(user.alias("user_id"), F.inline(F.concat(*parts))).where(F.col("value").isNotNull())
        tag = F.col("value")
        if "keyword" in families:
            if stopwords is None:
                raise ValueError("the keyword family needs the stop word table")
            stop = stopwords.select(F.col("word").alias("_stop")).distinct()
            rows = rows.where(~F.col("keyword") | taggable_keyword(F.col("value")))
            rows = rows.join(stop, F.col("keyword") & (F.col("value") == F.col("_stop")), "left").where(F.col("_stop").isNull())
            tag = F.when(F.col("keyword"), F.concat(F.lit("K"), tag)).otherwise(tag)
        taken.insert(0, rows.select("user_id", tag.alias("tag"), "weight"))
    out = taken[0]
    for other in taken[1:]:
        out = out.unionByName(other)
    return out.where(F.col("tag").isNotNull()).withColumn("weight", F.coalesce("weight", F.lit(0).cast("long")))


def user_tag_weights(log: DataFrame, families: Iterable[str], user: Column,
                     stopwords: DataFrame | None = None,
                     geo_cache: DataFrame | None = None,
                     custom: Iterable[Column | TableTagger] = ()) -> DataFrame:
    """The weights of :func:`tag_rows` summed per ``(user_id, tag)``.

    They are summed within each task first, so a hot user (such as the
    no-ID pool) sends one row per tag and task over the network.
    """
    return tag_rows(log, families, user, stopwords, geo_cache, custom)\
        .groupBy("user_id", "tag").agg(F.sum("weight").alias("weight"))
