"""Suggestions of new friends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.explore import top_k_per_group
from adlens.operators.pairs import pairs_in_groups
from adlens.session import scratch_path, stored


def friend_suggestions(persons: DataFrame, links: DataFrame, k: int = 10) -> DataFrame:
    """Per person (``id``): the ``k`` others with whom they share the most friends but no link.

    ``links`` (``src``, ``dst``) count both ways; repeats, self links and nulls add nothing. Ties
    go to the smaller id. Friends in common needn't be among ``persons``. Someone with n friends
    brings n * n / 2 pairs of people together, which many tasks share.
    """
    ends = links.where("src <> dst").select(F.inline(F.array(
        F.struct(F.col("src").alias("common"), F.col("dst").alias("id")), F.struct(F.col("dst").alias("common"), F.col("src").alias("id")))))
    ends = stored(ends.distinct(), scratch_path(persons.sparkSession, "friends"))
    shared = pairs_in_groups(ends.join(persons, "id", "left_semi"), "common", "id").groupBy("a", "b").agg(F.count("*").alias("common_friends"))
    linked = ends.select(F.col("common").alias("a"), F.col("id").alias("b"))
    both = shared.join(linked, ["a", "b"], "left_anti").select("common_friends", F.inline(F.array(
        F.struct(F.col("a").alias("id"), F.col("b").alias("suggested_id")), F.struct(F.col("b").alias("id"), F.col("a").alias("suggested_id")))))
    top = top_k_per_group(both, ["id"], [F.desc("common_friends"), F.asc("suggested_id")], k, spread_by="suggested_id")
    return top.select("id", "suggested_id", "common_friends", F.col("rank").cast("int"))
