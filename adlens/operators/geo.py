"""Log coordinates, geohash cells and the business-area cache.

The cache stores, per 6-character geohash cell, the business areas a
reverse geocoder reported around it. Instead of calling a remote service per
log row, the jobs here work on tables: they list the cells the log needs and
the cache lacks (:func:`geo_cache_misses`), fold stored geocoder answers into
the cache (:func:`refresh_geo_cache`) and look cells up with a join
(:func:`lookup_business_areas`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions import geojson
from adlens.functions.device_ids import primary_user_id
from adlens.functions.geohash import CHINA_BOUNDS, in_china_bounds, with_geohash
from adlens.functions.numbers import parse_double_text

CELL_PRECISION = 6


def log_points(log: DataFrame, bounds=CHINA_BOUNDS) -> DataFrame:
    """In-bounds log rows with parsed ``lon``, ``lat`` and their ``cell``.

    ``long`` and ``lat`` are text; invalid text reads as 0 and falls out of
    the bounds. Keeps every other column of the log.
    """
    with_xy = log.withColumn("lon", parse_double_text("long"))\
        .withColumn("lat_value", parse_double_text("lat"))
    inside = with_xy.where(in_china_bounds("lon", "lat_value", bounds))
    return with_geohash(inside, "lon", "lat_value", "cell", CELL_PRECISION, assume_valid=True)


def filter_geo_bounds(log: DataFrame, bounds=CHINA_BOUNDS) -> DataFrame:
    """Log rows whose parsed coordinates lie inside the bounds."""
    lon = parse_double_text("long")
    lat = parse_double_text("lat")
    return log.where(in_china_bounds(lon, lat, bounds))


def log_geohash_cells(log: DataFrame, geo_cache: DataFrame) -> DataFrame:
    """Rows per cell of the in-bounds log, and whether the cache holds the cell."""
    counts = log_points(log).groupBy("cell").agg(F.count(F.lit(1)).alias("n_rows"))
    cached = geo_cache.select("cell").distinct().withColumn("cached", F.lit(True))
    return counts.join(cached, "cell", "left")\
        .select("cell", "n_rows", F.coalesce("cached", F.lit(False)).alias("cached"))


def geo_cache_misses(log: DataFrame, geo_cache: DataFrame) -> DataFrame:
    """Cells of in-bounds rows missing from the cache, with the smallest
    (lon, lat) of each to geocode and the rows it covers."""
    per_cell = (
        log_points(log)
        .groupBy("cell")
        .agg(
            F.min(F.struct(F.col("lon"), F.col("lat_value").alias("lat"))).alias("p"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    return per_cell.join(geo_cache.select("cell"), "cell", "left_anti")\
        .select("cell", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat"), "n_rows")


def response_areas(responses: DataFrame) -> DataFrame:
    """Per geocoder answer: its cell and the business-area names it reports."""
    located = responses.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()
                              & ~F.isnan("lon") & ~F.isnan("lat"))
    areas = geojson.with_answer(located).select("response_id", "lon", "lat",
                                                geojson.business_area_names(F.col("answer")).alias("areas"))
    return with_geohash(areas, "lon", "lat", "cell", CELL_PRECISION, assume_valid=True)


def refresh_geo_cache(geo_cache: DataFrame, responses: DataFrame) -> DataFrame:
    """The cache plus areas for cells it lacks.

    For each uncached cell, the answer with at least one area name and the
    smallest (lon, lat, response_id) supplies the areas. Existing entries are
    never replaced and empty answers are never stored, so refreshing again
    with the same answers adds nothing.
    """
    answers = response_areas(responses).where(F.size("areas") > 0)
    best = answers.groupBy("cell").agg(
        F.min_by("areas", F.struct("lon", "lat", "response_id")).alias("areas")
    )
    new_cells = best.join(geo_cache.select("cell"), "cell", "left_anti")
    return geo_cache.select("cell", "areas").unionByName(new_cells)


def lookup_business_areas(points: DataFrame, geo_cache: DataFrame) -> DataFrame:
    """Attach the cached ``areas`` of each point's ``cell`` (inner join).

    Spark broadcasts the cache if its bytes allow, and else shuffles both sides.
    """
    cache = geo_cache.select("cell", F.col("areas").alias("cached_areas"))
    return points.join(cache, "cell", "inner")


def non_empty_areas(areas_col: str = "cached_areas"):
    """The area names of a row that are neither null nor empty, in stored order."""
    return F.filter(F.col(areas_col), lambda a: a.isNotNull() & (a != ""))


def business_area_listing(log: DataFrame, geo_cache: DataFrame) -> DataFrame:
    """One row per in-bounds log row with cached areas: the user and the
    areas written ``name=1`` joined by ``|``."""
    points = log_points(log).select(primary_user_id().alias("user_id"), "cell")
    found = lookup_business_areas(points, geo_cache)\
        .select("user_id", non_empty_areas().alias("areas"))
    return found.where(F.size("areas") > 0).select(
        "user_id",
        F.array_join(F.transform("areas", lambda a: F.concat(a, F.lit("=1"))), "|")
        .alias("areas_text"),
    )


def geo_response_validation(responses: DataFrame) -> DataFrame:
    """Per stored answer: whether it parses as one JSON object, its status, usability."""
    v = F.col("answer")
    parsed = geojson.is_object(v)
    status = F.when(parsed, geojson.status_code(v))
    regeo_object = geojson.is_object(geojson.field(v, "$.regeocode"))
    usable = parsed & status.isNotNull() & (F.coalesce(status, F.lit(0)) != 0) & regeo_object
    return geojson.with_answer(responses).select(
        "response_id", parsed.alias("parsed"), status.alias("status"),
        F.coalesce(usable, F.lit(False)).alias("usable"),
    )
