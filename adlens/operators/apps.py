"""App name resolution through the app dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import not_blank

# Name used when neither the log nor the dictionary names the app: reports and
# the stand-alone app tagger use "unknow" (spelled so), profiles use "其他".
REPORT_UNKNOWN_APP = "unknow"
PROFILE_UNKNOWN_APP = "其他"


def resolve_app_name(log: DataFrame, app_dict: DataFrame,
                     fallback: str = REPORT_UNKNOWN_APP, out: str = "app_name") -> DataFrame:
    """Add ``out``: ``appname`` when not blank, else the dictionary name of
    ``appid``, else ``fallback``.

    The dictionary has one row per appid. Spark broadcasts it if its bytes
    allow. A larger one should be stored first: then the join is a plain
    shuffle, whose hot appids adaptive execution splits.
    """
    d = app_dict.select(F.col("appid").alias("_dict_appid"), F.col("appname").alias("_dict_name"))
    joined = log.join(d, log["appid"] == d["_dict_appid"], "left")
    name = F.when(not_blank("appname"), F.col("appname"))\
        .otherwise(F.coalesce(F.col("_dict_name"), F.lit(fallback)))
    return joined.withColumn(out, name).drop("_dict_appid", "_dict_name")
