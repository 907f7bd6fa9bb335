"""Pairs of values that occur in the same group, whatever the size of the groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import scratch_path, stored

#: Values of a group that meet in one row, on either side.
BLOCK = 256


def pairs_in_groups(rows: DataFrame, group: str, value: str, block: int = BLOCK) -> DataFrame:
    """``(a, b)`` with ``a < b`` for each two values of a group, once per group that holds both.

    ``rows`` has distinct, non-null groups and values. The values of a large group are dealt out
    in blocks that meet two by two, each meeting in a row of its own, so tasks share its pairs.
    """
    large = rows.groupBy(group).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    large = stored(large, scratch_path(rows.sparkSession, "large-groups"))
    dealt = rows.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64(value), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    # With a fixed number, adaptive execution won't merge partitions that are small until they turn into pairs.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = dealt.repartition(parts, group, "low", "high").groupBy(group, "low", "high").agg(
        F.collect_list(F.when(F.col("own") == F.col("low"), F.col(value))).alias("first"),
        F.collect_list(F.when(F.col("own") == F.col("high"), F.col(value))).alias("second"))
    pairs = met.select("low", "high", F.explode("first").alias("x"), "second").select("low", "high", "x", F.explode("second").alias("y"))
    return pairs.where("low < high or x < y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
