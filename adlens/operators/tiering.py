"""User value tiers from log activity and stored profiles.

A user's score blends what they did in the log (impressions, clicks, won
auctions) with how rich their stored profile is (total tag weight and the
number of days it was written):

    score = ln(1 + impressions) + 3 ln(1 + clicks) + 2 ln(1 + wins)
            + ln(1 + profile_weight) + 0.5 * profile_days

Tiers cut the score distribution at approximate quantiles: ``high`` for the
top 10%, ``medium`` for the next 40%, ``low`` for the rest. The no-ID pool is
not a person and is not tiered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.device_ids import primary_user_id
from adlens.operators.funnel import engagement_flags, win_condition
from adlens.operators.profile_store import normalized_day
from adlens.session import checkpoint_root
from adlens.sources.schema import NO_ID_USER

HIGH_QUANTILE = 0.9
MEDIUM_QUANTILE = 0.5


def user_scores(log: DataFrame, store: DataFrame) -> DataFrame:
    """Per user: activity counts, profile size and the blended ``score``."""
    flags = engagement_flags()
    activity = log.select(primary_user_id().alias("user_id"), "requestmode", "iseffective",
                          "isbilling", "isbid", "iswin", "adorderid")\
        .groupBy("user_id").agg(
            F.count_if(flags["impressions"]).alias("impressions"),
            F.count_if(flags["clicks"]).alias("clicks"),
            F.count_if(win_condition()).alias("wins"),
        )
    tags = F.coalesce("tags", F.array().cast("array<struct<tag:string,weight:bigint>>"))
    row_weight = F.aggregate(tags, F.lit(0).cast("long"),
                             lambda acc, t: acc + F.coalesce(t["weight"], F.lit(0)))
    profile = store.select("user_id", normalized_day("day").alias("d"), row_weight.alias("w"))\
        .groupBy("user_id").agg(
            F.sum("w").alias("profile_weight"),
            F.count_distinct("d").alias("profile_days"),
        )
    joined = activity.join(profile, "user_id", "full").where(F.col("user_id") != NO_ID_USER)
    filled = joined.fillna(0, ["impressions", "clicks", "wins", "profile_weight", "profile_days"])
    score = (
        F.log1p("impressions") + 3 * F.log1p("clicks") + 2 * F.log1p("wins")
        + F.log1p(F.greatest(F.col("profile_weight"), F.lit(0))) + 0.5 * F.col("profile_days")
    )
    return filled.withColumn("score", score)


def user_tiering(log: DataFrame, store: DataFrame) -> DataFrame:
    """``user_id, score, tier`` plus the activity and profile figures behind the score."""
    # Scores are materialized once: the tier cuts and the tiering read the same pass.
    checkpoint_root(log.sparkSession)
    scores = user_scores(log, store).checkpoint()
    cuts = scores.agg(
        F.percentile_approx("score", [MEDIUM_QUANTILE, HIGH_QUANTILE], 10_000).alias("q")
    ).first()["q"]
    medium_cut, high_cut = (cuts or [0.0, 0.0])
    tier = F.when(F.col("score") >= high_cut, "high")\
        .when(F.col("score") >= medium_cut, "medium").otherwise("low")
    return scores.select(
        "user_id", "impressions", "clicks", "wins",
        F.col("profile_weight").cast("long"), F.col("profile_days").cast("long"),
        "score", tier.alias("tier"),
    )
