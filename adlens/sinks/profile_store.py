"""The day-partitioned profile store and its upsert.

The store holds ``(user_id, tags, day)`` rows as Parquet, partitioned by
``day``. Writing one day's new profiles replaces, for that day only, the rows
of the users that have a new profile; every other user and day survives.
Only the written day is read and rewritten, as a new version in a folder of its
own under ``_days``. Readers take each day's newest finished version, so a write
that fails half-way changes nothing. Upserts can limit how many versions of a day stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from adlens.sinks.versions import Versions, path_exists, write_part

TAG_LIST = T.ArrayType(T.StructType([
    T.StructField("tag", T.StringType()), T.StructField("weight", T.LongType()),
]))
STORE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("tags", TAG_LIST),
    T.StructField("day", T.StringType()),
])


def pack_profiles(profiles: DataFrame, day: str, key: str = "user_id") -> DataFrame:
    """One row per user: ``user_id, day, tags`` with tags sorted by tag."""
    packed = profiles.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("tag", F.col("weight").cast("long").alias("weight"))))
        .alias("tags")
    )
    return packed.select(F.col(key).alias("user_id"), F.lit(day).alias("day"), "tags")


def merge_day(store: DataFrame, profiles: DataFrame, day: str, key: str = "user_id") -> DataFrame:
    """The store after upserting ``profiles`` (``key, tag, weight`` rows) for ``day``.

    Rows of other days are kept as stored; rows of ``day`` (compared as exact
    text) are kept unless their user has a new profile. Running the merge
    twice gives the same store.
    """
    new = pack_profiles(profiles, day, key).withColumn("_new", F.lit(True))
    other_days = store.where(~F.coalesce(F.col("day") == day, F.lit(False)))
    same_day = store.where(F.col("day") == day).select("user_id", "day", "tags")\
        .withColumn("_new", F.lit(False))
    # Within the day, a user's stored rows give way when the user has a new row.
    per_user = Window.partitionBy("user_id")
    day_rows = same_day.unionByName(new)\
        .withColumn("_replaced", F.max("_new").over(per_user))\
        .where(F.col("_new") | ~F.col("_replaced"))
    return other_days.select("user_id", "day", "tags")\
        .unionByName(day_rows.select("user_id", "day", "tags"))


def day_versions(spark: SparkSession, path: str) -> Versions:
    """The versions of each day of a store."""
    return Versions(spark, path, folder="_days/day_")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the store with its fixed schema, so ``day`` stays text."""
    reader = spark.read.schema(STORE_SCHEMA)
    newest = day_versions(spark, path).newest()
    loaded = reader.parquet(path)
    if not newest:
        return loaded
    others = loaded.where(~F.coalesce(F.col("day").isin(list(newest)), F.lit(False)))
    return others.unionByName(reader.parquet(*newest.values()))


def upsert_daily_profiles(spark: SparkSession, profiles: DataFrame, day: str, path: str,
                          key: str = "user_id", keep: int | None = None) -> list[str]:
    """Create the store if absent, then replace each written ``(user, day)``.

    The merged day is a new version, which counts once Spark has marked it
    finished. Until then readers see the previous one. With ``keep``, older
    versions than the newest ``keep`` of a day go if this process wrote them;
    the folders of those from earlier runs are returned, for the store's owner to
    remove. Keep two or more while others read.
    """
    rows = pack_profiles(profiles, day, key)
    if path_exists(spark, path):
        rows = merge_day(read_store(spark, path).where(F.col("day") == day), profiles, day, key)
    versions = day_versions(spark, path)
    write_part(rows.select("user_id", "tags", "day"), versions.start(day))
    return [] if keep is None else versions.prune(keep)
