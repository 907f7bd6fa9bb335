"""Points of interest (POIs) in stored reverse-geocoder answers.

A usable answer has a non-zero numeric ``status`` and an array
``regeocode.pois``; its POIs are the JSON-object items of that array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions import geojson


def extract_pois(responses: DataFrame) -> DataFrame:
    """One row per POI of a usable answer: ``response_id``, ``pos`` and the POI variant."""
    v = F.col("answer")
    pois = F.when(geojson.is_usable(v), geojson.object_items(v, "$.regeocode.pois"))
    return geojson.with_answer(responses).select("response_id", F.posexplode(pois).alias("pos", "poi"))


def extract_poi_field(responses: DataFrame, field: str) -> DataFrame:
    """``(response_id, pos, value)`` for every POI whose ``field`` is a JSON string."""
    path = f"$.{field}"
    pois = extract_pois(responses)
    value = F.try_variant_get("poi", path, "variant")
    return pois.where(geojson.is_string(value)).select(
        "response_id", "pos", F.try_variant_get("poi", path, "string").alias("value")
    )


def joined_field_pieces(responses: DataFrame, field: str, separator: str) -> DataFrame:
    """``(response_id, piece)``: one field of all POIs of an answer, joined with ``,`` and then split.

    This is how counts taken over an answer's joined text see it: the last piece
    of one POI and the first of the next may fuse. A missing value reads as
    ``null`` and a non-string as its JSON text. An answer that is a JSON object
    but unusable has the empty text, which gives one empty piece; other empty
    pieces at the end of a text are dropped.
    """
    v = F.col("answer")
    pois = geojson.object_items(v, "$.regeocode.pois")

    def text(p):
        value = F.try_variant_get(p, f"$.{field}", "variant")
        return F.when(geojson.is_string(value), F.try_variant_get(p, f"$.{field}", "string"))\
            .otherwise(F.coalesce(F.to_json(value), F.lit("null")))

    usable = geojson.is_usable(v) & pois.isNotNull()
    joined = geojson.with_answer(responses).where(geojson.is_object(v)).select(
        "response_id", F.when(usable, F.array_join(F.transform(pois, text), ",")).otherwise("").alias("text"))
    ended = F.regexp_replace("text", f"{separator}+$", "")
    pieces = F.when(F.col("text") == "", F.array(F.lit(""))).when(ended != "", F.split(ended, separator, -1))
    return joined.select("response_id", F.explode(pieces).alias("piece"))


def poi_business_area_counts(responses: DataFrame) -> DataFrame:
    """POIs per business area; a value holding several comma-separated areas counts for each."""
    areas = extract_poi_field(responses, "businessarea")
    pieces = areas.select(F.explode(F.split("value", ",", -1)).alias("businessarea"))
    return pieces.where(F.col("businessarea") != "")\
        .groupBy("businessarea").agg(F.count(F.lit(1)).alias("n"))


def poi_business_area_counts_with_placeholders(responses: DataFrame) -> DataFrame:
    """Business-area pieces over all answers, with placeholders for failed answers and missing areas."""
    pieces = joined_field_pieces(responses, "businessarea", ",")
    return pieces.groupBy(F.col("piece").alias("businessarea")).agg(F.count(F.lit(1)).alias("n"))


def poi_type_counts(responses: DataFrame) -> DataFrame:
    """Within each answer, how often each ``;``-separated type token occurs, POI by POI."""
    types = extract_poi_field(responses, "type")
    tokens = types.select("response_id", F.explode(F.split("value", ";", -1)).alias("type"))
    return tokens.where(F.col("type") != "")\
        .groupBy("response_id", "type").agg(F.count(F.lit(1)).alias("n"))


def poi_type_counts_fused(responses: DataFrame) -> DataFrame:
    """Type tokens of each answer's joined text, in which neighbouring POIs' tokens fuse."""
    pieces = joined_field_pieces(responses, "type", ";")
    return pieces.groupBy("response_id", F.col("piece").alias("type")).agg(F.count(F.lit(1)).alias("n"))


def poi_type_tags(responses: DataFrame) -> DataFrame:
    """``TYPE`` + the whole type string per POI, totalled over all answers."""
    types = extract_poi_field(responses, "type").where(F.col("value") != "")
    return types.groupBy(F.concat(F.lit("TYPE"), "value").alias("tag"))\
        .agg(F.count(F.lit(1)).alias("weight"))
