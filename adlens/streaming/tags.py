"""Streaming user tags: every user's tag weights kept current as rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.device_ids import primary_user_id
from adlens.operators.apps import PROFILE_UNKNOWN_APP, resolve_app_name
from adlens.operators.taggers import ALL_FAMILIES, tag_rows
from adlens.streaming.funnel import read_log_stream, start_update_stream
from adlens.streaming.tables import read_current, run_to_completion

TAG_KEYS = ["user_id", "tag"]


def user_tags_stream(log_stream: DataFrame, app_dict: DataFrame, stopwords: DataFrame,
                     geo_cache: DataFrame) -> DataFrame:
    """Running ``(user_id, tag, weight)`` totals over a stream of log rows.

    The reference tables are static; each row's tags come from stream-static
    joins, and one stateful aggregation sums them.
    """
    named = resolve_app_name(log_stream, app_dict, fallback=PROFILE_UNKNOWN_APP)
    rows = tag_rows(named, ALL_FAMILIES, primary_user_id(), stopwords, geo_cache)
    return rows.groupBy("user_id", "tag").agg(F.sum("weight").alias("weight"))


def run_user_tags_stream(spark: SparkSession, log_path: str, app_dict: DataFrame,
                         stopwords: DataFrame, geo_cache: DataFrame, out_path: str,
                         checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every log file available now, then return the current tag weights."""
    stream = read_log_stream(spark, log_path, files_per_batch)
    q = start_update_stream(user_tags_stream(stream, app_dict, stopwords, geo_cache),
                            out_path, checkpoint)
    run_to_completion(q)
    return read_current(spark, out_path, TAG_KEYS)
