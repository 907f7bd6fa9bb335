"""Reading the named Parquet tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AD_TABLES = (
    "adlog", "adlog_lines", "app_dict_lines", "stopword_lines", "geo_cache",
    "geo_responses", "profile_days", "persons", "friendships",
)


def table_path(base_dir: str, name: str) -> str:
    """The path of one named table in a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))

