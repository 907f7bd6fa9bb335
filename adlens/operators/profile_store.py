"""Analytics over the stored daily profiles ``(user_id, day, tags)``.

``tags`` is an array of ``(tag, weight)`` structs. Stored rows may repeat,
lists may be null or repeat a tag, and some days are written ``yyyyMMdd``
instead of ``yyyy-MM-dd``; these functions state how each case counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlens.operators.explore import top_k_per_group
from adlens.operators.pairs import pairs_in_groups
from adlens.session import scratch_path, stored


def normalized_day(day: Column | str = "day") -> Column:
    """The day as a DATE when written as a valid ``yyyy-MM-dd`` or ``yyyyMMdd``, else null."""
    day = F.col(day) if isinstance(day, str) else day
    return (
        F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(day, "yyyy-MM-dd"))
        .when(day.rlike(r"^[0-9]{8}\z"), F.try_to_date(day, "yyyyMMdd"))
    )


def profile_elements(store: DataFrame) -> DataFrame:
    """One row per stored list element: ``user_id, day, tag, weight`` (null lists add nothing)."""
    return store.select("user_id", "day", F.explode("tags").alias("t"))\
        .where(F.col("t").isNotNull())\
        .select("user_id", "day", F.col("t.tag").alias("tag"), F.col("t.weight").alias("weight"))


def top_tags_per_user(store: DataFrame, k: int = 5) -> DataFrame:
    """Each user's ``k`` heaviest tags over all stored rows (ties by tag)."""
    sums = profile_elements(store).groupBy("user_id", "tag")\
        .agg(F.sum("weight").alias("weight")).where(F.col("weight") > 0)
    top = top_k_per_group(sums, ["user_id"], [F.desc("weight"), F.asc("tag")], k, spread_by="tag")
    return top.select("user_id", F.col("rank").cast("int"), "tag", F.col("weight").cast("long"))


def tag_reach(store: DataFrame) -> DataFrame:
    """Per tag: users carrying it at a positive weight, and its total weight."""
    per_user = profile_elements(store).groupBy("tag", "user_id").agg(
        F.sum("weight").alias("w"), F.max(F.col("weight") > 0).alias("positive")
    )
    return per_user.groupBy("tag").agg(
        F.count_if("positive").alias("n_users"),
        F.sum("w").cast("long").alias("total_weight"),
    )


def profile_rollup_over_days(store: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Per (user, tag): weight summed over a range of days, and the days it appears on."""
    in_range = store.withColumn("d", normalized_day("day"))\
        .where(F.col("d").between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))))
    elems = in_range.select("user_id", "d", F.explode("tags").alias("t")).where(F.col("t").isNotNull())
    return elems.groupBy("user_id", F.col("t.tag").alias("tag")).agg(
        F.sum("t.weight").cast("long").alias("weight"),
        F.count_distinct("d").cast("int").alias("n_days"),
    )


def latest_profile_per_user(store: DataFrame) -> DataFrame:
    """Each user's most recent valid day, with all that day's rows merged."""
    dated = store.withColumn("d", normalized_day("day")).where(F.col("d").isNotNull())
    elems = dated.select("user_id", "d", F.explode_outer("tags").alias("t"))
    per_tag = elems.groupBy("user_id", "d", F.col("t.tag").alias("tag"))\
        .agg(F.sum("t.weight").alias("weight"), F.count("t").alias("n"))
    latest = per_tag.withColumn("latest", F.max("d").over(Window.partitionBy("user_id")))\
        .where(F.col("d") == F.col("latest"))
    entries = F.when(F.col("n") > 0, F.struct(F.col("tag"), F.col("weight").cast("long").alias("weight")))
    return latest.groupBy("user_id", "d").agg(
        F.sort_array(F.collect_list(entries)).alias("tags")
    ).select("user_id", F.date_format("d", "yyyy-MM-dd").alias("day"), "tags")


def lookalike_users(store: DataFrame, seed_tag: str) -> DataFrame:
    """``(user_id, score)``: how closely each user's tags resemble those of the users with ``seed_tag``.

    Seeds are the users who have the tag at a positive total weight. Their other tags, scaled to
    length 1 per user, add up to a profile; a user's score is the cosine between that and their own
    other tags. Seeds themselves and users without other weights get no row, and without seeds
    nobody does. Multiplying all of a user's weights by a positive number changes no score.

    Only totals per tag are joined with the users' weights. They are stored first, so that
    adaptive execution can split a tag that nearly everyone has.
    """
    spark = store.sparkSession
    weights = profile_elements(store).where("tag is not null and weight is not null")\
        .groupBy("user_id", "tag").agg(F.sum("weight").cast("double").alias("weight"))
    weights = stored(weights, scratch_path(spark, "tag-weights"))
    other = F.col("tag") != seed_tag
    length = F.sqrt(F.sum(F.when(other, F.col("weight") ** 2)))
    is_seed = F.coalesce(F.max(~other & (F.col("weight") > 0)), F.lit(False))
    seeds = weights.groupBy("user_id").agg(length.alias("length"), is_seed.alias("seed")).where("seed and length > 0")
    profile = weights.where(other).join(seeds, "user_id").groupBy("tag").agg(F.sum(F.col("weight") / F.col("length")).alias("common"))
    profile = stored(profile, scratch_path(spark, "seed-profile"))
    size = profile.agg(F.sqrt(F.sum(F.col("common") ** 2))).first()[0]
    scored = weights.join(profile, "tag", "left").groupBy("user_id").agg(
        F.sum(F.when(other, F.col("weight") * F.coalesce("common", F.lit(0.0)))).alias("shared"), length.alias("length"), is_seed.alias("seed"))
    kept = scored.where("not seed and length > 0") if size is not None else scored.limit(0)
    return kept.select("user_id", (F.col("shared") / (F.col("length") * F.lit(size or 1.0))).alias("score"))


def audience_overlap(store: DataFrame) -> DataFrame:
    """Per two tags with users in common: ``shared_users``, and ``overlap``, their share of all users of either.

    A tag's users are those who have it at a weight above 0 in any stored row. Null users, tags and
    weights add nothing. Tags compare in binary order, the smaller being ``tag_a``.
    """
    spark = store.sparkSession
    users = profile_elements(store).where("user_id is not null and tag is not null and weight > 0").select("user_id", "tag").distinct()
    users = stored(users, scratch_path(spark, "tag-users"))
    sizes = stored(users.groupBy("tag").agg(F.count("*").alias("users")), scratch_path(spark, "audiences"))
    shared = pairs_in_groups(users, "user_id", "tag").groupBy(F.col("a").alias("tag_a"), F.col("b").alias("tag_b")).agg(F.count("*").alias("shared_users"))
    first, second = (sizes.select(F.col("tag").alias(tag), F.col("users").alias(n)) for tag, n in (("tag_a", "n_a"), ("tag_b", "n_b")))
    return shared.join(first, "tag_a").join(second, "tag_b").select(
        "tag_a", "tag_b", "shared_users", (F.col("shared_users") / (F.col("n_a") + F.col("n_b") - F.col("shared_users"))).alias("overlap"))
