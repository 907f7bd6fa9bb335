"""What users do over time: active days, streaks, retention, ad reach and clicks.

A user is a row's first non-blank device ID; rows without one are nobody's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlens.functions.device_ids import primary_user_id


def request_day(column: str = "requestdate") -> Column:
    """The date that a text begins with, as ``yyyy-MM-dd``; null if that is no valid date."""
    text = F.substring(column, 1, 10)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def active_days(log: DataFrame) -> DataFrame:
    """``(user_id, days)``: the distinct dates of each user's rows, in order.

    Tasks collect distinct dates before the shuffle, so a user costs a row per task
    however often they come. A list is as long as the log has days at most.
    """
    rows = log.select(primary_user_id(fallback=None).alias("user_id"), request_day().alias("day"))
    return rows.where("user_id is not null and day is not null")\
        .groupBy("user_id").agg(F.array_sort(F.collect_set("day")).alias("days"))


def visit_streaks(log: DataFrame) -> DataFrame:
    """Per user: number of active days, and length and start of the longest run of days in a row.

    Of equally long runs the earliest counts.
    """
    # A day less its place in the list is the same for all days of a run.
    runs = F.transform("days", lambda day, place: F.date_sub(day, place))
    runs = active_days(log).select("user_id", "days", runs.alias("runs"))
    sizes = F.transform(F.array_distinct("runs"), lambda run: F.struct(
        F.size(F.filter("runs", lambda other: other == run)).alias("length"),
        (-F.array_position("runs", run)).alias("before")))
    longest = F.array_max(sizes)
    start = F.element_at("days", (-longest["before"]).cast("int"))
    return runs.select("user_id", F.size("days").cast("long").alias("active_days"),
                       longest["length"].cast("long").alias("longest_streak"), start.cast("string").alias("streak_start"))


def retention(log: DataFrame) -> DataFrame:
    """Per first day of users and number of days later: how many of them were active then, and their share."""
    first = F.col("days")[0]
    later = active_days(log).select(first.alias("first_day"), F.explode("days").alias("day"))
    counts = later.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count("*").alias("users"))
    # The window spans one row per day since the first.
    everyone = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("first_day"))
    return counts.select(F.col("first_day").cast("string"), "days_later", "users", (F.col("users") / everyone).alias("share"))


def order_reach(log: DataFrame) -> DataFrame:
    """Per ad order: impressions, the users who saw them, and impressions per such user.

    Impressions are counted per order and user first, which spreads an order with most
    of the log over all tasks.
    """
    seen = log.where("requestmode = 2 and iseffective = 1 and adorderid <> 0")
    per_user = seen.groupBy("adorderid", primary_user_id(fallback=None).alias("user_id")).agg(F.count("*").alias("n"))
    known = F.col("user_id").isNotNull()
    reach, seen_by_users = F.count_if(known), F.sum(F.when(known, F.col("n")))
    return per_user.groupBy("adorderid").agg(
        F.sum("n").alias("impressions"), reach.alias("reach"), (seen_by_users / F.nullif(reach, F.lit(0))).alias("frequency"))


def click_attribution(log: DataFrame) -> DataFrame:
    """Per effective click: the latest effective impression at or before it of the same user and
    advertiser, and the seconds between them; both null if there is none.

    Users and advertisers with many rows are split by the hour: each hour starts with the last
    impression before it. Of impressions in one second the smallest session counts.
    """
    date = F.col("requestdate")
    seconds = F.when(date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
                     F.unix_timestamp(F.try_to_timestamp(F.concat(date, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssxxx"))))
    rows = log.where("requestmode in (2, 3) and iseffective = 1 and advertisersid <> 0").select(
        primary_user_id(fallback=None).alias("user_id"), "advertisersid", seconds.alias("at"), "requestmode", "sessionid", "requestdate")
    rows = rows.where("user_id is not null and at is not null").withColumn("hour", F.expr("at div 3600"))
    impression = F.when(F.col("requestmode") == 2, F.struct((-F.col("at")).alias("before"), F.col("sessionid").alias("session")))
    rows = rows.withColumn("latest", impression)  # the least of these is the latest
    key = ["user_id", "advertisersid"]
    hours = rows.groupBy(*key, "hour").agg(F.min("latest").alias("latest"), F.max("requestmode").alias("mode"))
    earlier = Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.withColumn("latest", F.min("latest").over(earlier)).where("latest is not null and mode = 3")
    carried = carried.select(*key, "hour", (-F.col("latest.before")).alias("at"), "latest")
    so_far = Window.partitionBy(*key, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.unionByName(carried, allowMissingColumns=True).withColumn("latest", F.min("latest").over(so_far))
    return found.where("requestmode = 3").select(
        F.col("sessionid").alias("click_session"), *key, F.col("requestdate").alias("clicked_at"),
        F.col("latest.session").alias("impression_session"), (F.col("at") + F.col("latest.before")).alias("lag_seconds"))
