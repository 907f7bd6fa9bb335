"""Daily user profiles: every tag family summed per user."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.device_ids import primary_user_id
from adlens.operators.apps import PROFILE_UNKNOWN_APP, resolve_app_name
from adlens.operators.taggers import ALL_FAMILIES, UNIFIED_FAMILIES, user_tag_weights


def user_profiles(log: DataFrame, app_dict: DataFrame, stopwords: DataFrame,
                  geo_cache: DataFrame | None,
                  families: Iterable[str] = ALL_FAMILIES,
                  unknown_app: str = PROFILE_UNKNOWN_APP) -> DataFrame:
    """``(user_id, tag, weight)``: each user's tags from the whole log.

    The user is the row's first non-blank device ID; rows without one pool
    under the no-ID user. Repeated tags always merge into one weight.
    """
    families = list(families)
    if "app" in families:
        log = resolve_app_name(log, app_dict, fallback=unknown_app)
    return user_tag_weights(log, families, primary_user_id(), stopwords, geo_cache)


def with_day(profiles: DataFrame, day: str) -> DataFrame:
    """Label profile rows with a day string (``user_id, day, tag, weight``)."""
    return profiles.select("user_id", F.lit(day).alias("day"), "tag", "weight")


def render_profiles(profiles: DataFrame, key: str = "user_id") -> DataFrame:
    """Pack ``(key, tag, weight)`` rows into one row per key.

    ``tags`` lists ``(tag, weight)`` sorted by tag; ``tags_text`` writes them
    as ``(tag,weight)`` joined by commas, the stored text form.
    """
    packed = profiles.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("tag", "weight"))).alias("tags")
    )
    text = F.array_join(
        F.transform("tags", lambda t: F.concat(
            F.lit("("), t["tag"], F.lit(","), t["weight"].cast("string"), F.lit(")"))),
        ",",
    )
    return packed.select(key, "tags", text.alias("tags_text"))


def unified_profiles(log: DataFrame, app_dict: DataFrame, stopwords: DataFrame,
                     components: DataFrame,
                     families: Iterable[str] = UNIFIED_FAMILIES,
                     unknown_app: str = PROFILE_UNKNOWN_APP,
                     geo_cache: DataFrame | None = None) -> DataFrame:
    """``(component, tag, weight)``: tags of one person's devices merged.

    Only rows with a device ID take part. A row's tags count once and go to
    the component of its first ID; every member ID is also a tag of its
    component with weight 0. Tags are summed per first ID before the join
    with the components, so the join sees one row per (ID, tag). Business
    areas are left out by default; add ``business_area`` to ``families`` and
    pass ``geo_cache`` to include them.
    """
    families = list(families)
    with_id = log.where(primary_user_id(fallback=None).isNotNull())
    if "app" in families:
        with_id = resolve_app_name(with_id, app_dict, fallback=unknown_app)
    per_id = user_tag_weights(with_id, families, primary_user_id(fallback=None), stopwords, geo_cache)
    tagged = per_id.join(components, per_id["user_id"] == components["id"])\
        .select("component", "tag", "weight")
    members = components.select("component", F.col("id").alias("tag"), F.lit(0).cast("long").alias("weight"))
    return tagged.unionByName(members).groupBy("component", "tag")\
        .agg(F.sum("weight").cast("long").alias("weight"))
