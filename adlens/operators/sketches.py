"""Bounded-error estimates: distinct users, price quantiles and heavy keywords.

Each estimate keeps a fixed-size summary per group and merges summaries
across tasks, so memory does not grow with the data:

* distinct counts use HyperLogLog sketches, which stay small for small groups
  and have a relative standard error of 0.8%;
* quantiles use Spark's mergeable quantile summary (``percentile_approx``)
  with rank error at most n / accuracy;
* heavy keywords use Spark's frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.device_ids import primary_user_id
from adlens.operators.funnel import win_condition

SKETCH_LOG_SIZE = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct_users(log: DataFrame, keys: list[str]) -> DataFrame:
    """Estimated distinct users (first device ID, or the no-ID pool) per group."""
    return log.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(primary_user_id(), SKETCH_LOG_SIZE)).cast("double").alias("users_est")
    )


def approx_price_quantiles(log: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Median, 90th and 99th percentile of winning prices per provider."""
    values = log.where(win_condition() & F.col("winprice").isNotNull())\
        .select("adplatformproviderid", (F.col("winprice") / 1000.0).alias("v"))
    agg = values.groupBy("adplatformproviderid").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", list(quantiles), QUANTILE_ACCURACY).alias("q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select("adplatformproviderid", "n",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def keyword_items(log: DataFrame) -> DataFrame:
    """Every non-empty ``|``-separated keyword item, repeats kept."""
    return log.select(F.explode(F.split("keywords", r"\|", -1)).alias("word"))\
        .where(F.col("word") != "")


def approx_heavy_keywords(log: DataFrame, report_share: float = 0.0015,
                          tracked: int = 50_000) -> DataFrame:
    """Keyword items whose estimated share of all items is at least ``report_share``.

    With ``tracked`` items the estimate is off by a few N / ``tracked``, so every item with a
    share of 0.2% or more is reported and none under 0.1% is.
    """
    most = int(1 / report_share) + 1  # no more items can have that share
    found = keyword_items(log).agg(F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return found.select("total", F.inline("top")).where(F.col("count") >= report_share * F.col("total")).select(
        F.col("item").alias("word"), F.col("count").alias("n_est"), (F.col("count") / F.col("total")).alias("share_est"))
