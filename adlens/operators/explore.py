"""General DataFrame operations: describe, group extremes, joins, limits and ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlens.session import checkpoint_root


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of one numeric column (nulls skipped)."""
    c = F.col(column)
    return df.agg(
        F.count(c).alias("n"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("stddev"),
        F.min(c).alias(f"min_{column}"), F.max(c).alias(f"max_{column}"),
    )


def group_min_max(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Per group: row count and the extremes of ``column``."""
    c = F.col(column)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min(c).alias(f"min_{column}"), F.max(c).alias(f"max_{column}")
    )


def equi_join(left: DataFrame, right: DataFrame, on: list[str] | str,
              how: str = "inner") -> DataFrame:
    """Join on equal key columns."""
    return left.join(right, on, how)


def anti_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left rows whose key has no match on the right."""
    return left.join(right, left[left_key] == right[right_key], "left_anti")


def semi_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left rows whose key has a match on the right, each once."""
    return left.join(right, left[left_key] == right[right_key], "left_semi")


def limit_rows(df: DataFrame, n: int, order_by: list[Column | str]) -> DataFrame:
    """The first ``n`` rows in the given order (a top-k: each task keeps only its best ``n``)."""
    return df.orderBy(*order_by).limit(n)


def sort_rows(df: DataFrame, order_by: list[Column | str]) -> DataFrame:
    """All rows in the given order (a range-partitioned, distributed sort)."""
    return df.orderBy(*order_by)


def with_position(df: DataFrame, order_by: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in a total order, without a single-task window.

    The rows are range-partitioned and sorted; each row gets its index within
    its partition, and each partition the number of rows in the partitions
    before it. Only one count per partition meets in one place. The sorted
    rows are checkpointed first so both uses see the same partitions.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = df.orderBy(*order_by).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint()
    counts = sorted_rows.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    )
    offsets = counts.select(
        "_part", "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    )
    # One row per partition of the sort: bounded by the shuffle partition
    # count, not by the data.
    out = sorted_rows.join(F.broadcast(offsets), "_part")
    position = F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_mono") - F.col("_first")) + 1
    return out.withColumn(name, position.cast("long")).drop("_part", "_mono", "_first", "_before")


def top_k_per_group(df: DataFrame, group: list[str], order_by: list[Column], k: int,
                    spread_by: str, rank: str = "rank", buckets: int = 32) -> DataFrame:
    """The first ``k`` rows of each group in a total order, with their 1-based rank.

    Two stages keep a hot group from landing whole in one task: rows are
    first ranked within (group, bucket of ``spread_by``) and only the top
    ``k`` of each bucket survive; the final ranking then sees at most
    ``buckets * k`` rows per group. The order must be total (end it with a
    unique column) for ranks to be deterministic.
    """
    bucket = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
    staged = df.withColumn("_bucket", bucket)
    first = Window.partitionBy(*group, "_bucket").orderBy(*order_by)
    kept = staged.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)\
        .drop("_r", "_bucket")
    final = Window.partitionBy(*group).orderBy(*order_by)
    return kept.withColumn(rank, F.row_number().over(final)).where(F.col(rank) <= k)
