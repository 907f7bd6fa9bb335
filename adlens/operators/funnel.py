"""The nine-metric request-to-spend funnel and its reports.

Every log row contributes to some of nine metrics, in this order:

===============  ==============================================================
raw_requests     requestmode = 1 and processnode in (1, 2, 3)
valid_requests   requestmode = 1 and processnode in (2, 3)
ad_requests      requestmode = 1 and processnode = 3
impressions      requestmode = 2 and iseffective = 1
clicks           requestmode = 3 and iseffective = 1
bids             iseffective = 1 and isbilling = 1 and isbid = 1 (any requestmode)
wins             the bid condition and iswin = 1 and adorderid <> 0
win_spend        sum of winprice over win rows, divided by 1000
ad_payment       sum of adpayment over win rows, divided by 1000
===============  ==============================================================

Null flags and codes count as 0. Counters are exact ``bigint`` values and
money is summed before it is divided, so totals do not drift. A report groups
by its keys (null and empty keys are groups of their own) and keeps every
group, even one whose metrics are all zero.

All reports are one partial-then-final hash aggregation over a pruned scan:
each task pre-aggregates its rows, so only one row per key and task crosses
the shuffle, however skewed a key is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.labels import client_label, device_label, media_label
from adlens.functions.text import not_blank

METRICS = [
    "raw_requests", "valid_requests", "ad_requests", "impressions", "clicks",
    "bids", "wins", "win_spend", "ad_payment",
]
COUNT_METRICS = METRICS[:7]
MONEY_METRICS = METRICS[7:]
# The columns the nine metrics read.
METRIC_INPUTS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
    "adorderid", "winprice", "adpayment",
]
MONEY_SCALE = 1000.0


def _c(name: str) -> Column:
    return F.col(name)


def request_flags() -> dict[str, Column]:
    """Metrics 1-3: the request stages."""
    request = _c("requestmode") == 1
    return {
        "raw_requests": request & _c("processnode").isin(1, 2, 3),
        "valid_requests": request & _c("processnode").isin(2, 3),
        "ad_requests": request & (_c("processnode") == 3),
    }


def engagement_flags() -> dict[str, Column]:
    """Metrics 4-5: effective impressions and clicks."""
    effective = _c("iseffective") == 1
    return {
        "impressions": (_c("requestmode") == 2) & effective,
        "clicks": (_c("requestmode") == 3) & effective,
    }


def bid_condition() -> Column:
    """An effective, billed bid."""
    return (_c("iseffective") == 1) & (_c("isbilling") == 1) & (_c("isbid") == 1)


def win_condition() -> Column:
    """A won bid with an ad order: the rows that carry spend."""
    return bid_condition() & (_c("iswin") == 1) & (_c("adorderid") != 0)


def auction_flags() -> dict[str, Column]:
    """Metrics 6-7: bids and wins."""
    return {"bids": bid_condition(), "wins": win_condition()}


def metric_conditions() -> dict[str, Column]:
    """The seven counting conditions, by metric name (null counts as false)."""
    return {**request_flags(), **engagement_flags(), **auction_flags()}


def row_metrics() -> list[Column]:
    """The nine per-row metric values (0/1 counters and the two money amounts)."""
    cols = [
        F.coalesce(cond, F.lit(False)).cast("long").alias(name)
        for name, cond in metric_conditions().items()
    ]
    win = F.coalesce(win_condition(), F.lit(False))
    cols.append(F.when(win, F.coalesce(_c("winprice"), F.lit(0.0))).otherwise(0.0).alias("win_spend"))
    cols.append(F.when(win, F.coalesce(_c("adpayment"), F.lit(0.0))).otherwise(0.0).alias("ad_payment"))
    return cols


def metric_aggregates() -> list[Column]:
    """The nine aggregate expressions over raw log rows."""
    aggs = [F.count_if(cond).alias(name) for name, cond in metric_conditions().items()]
    win = win_condition()
    aggs.append((F.sum(F.when(win, F.coalesce(_c("winprice"), F.lit(0.0))).otherwise(0.0))
                 / MONEY_SCALE).alias("win_spend"))
    aggs.append((F.sum(F.when(win, F.coalesce(_c("adpayment"), F.lit(0.0))).otherwise(0.0))
                 / MONEY_SCALE).alias("ad_payment"))
    return aggs


def sum_row_metrics() -> list[Column]:
    """Aggregates over rows that already carry :func:`row_metrics` columns."""
    aggs = [F.sum(name).cast("long").alias(name) for name in COUNT_METRICS]
    aggs += [(F.sum(name) / MONEY_SCALE).alias(name) for name in MONEY_METRICS]
    return aggs


def funnel_report(log: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Sum the nine metrics per key; returns the keys followed by the metrics."""
    return log.groupBy(*keys).agg(*metric_aggregates())


def funnel_totals(log: DataFrame) -> DataFrame:
    """One row: the log's row count and the nine metrics over all rows."""
    return log.agg(F.count(F.lit(1)).alias("rows"), *metric_aggregates())


def report_region(log: DataFrame) -> DataFrame:
    """Funnel per province and city."""
    return funnel_report(log, ["provincename", "cityname"])


def report_carrier(log: DataFrame) -> DataFrame:
    """Funnel per carrier name and id."""
    return funnel_report(log, ["ispname", "ispid"])


def report_network(log: DataFrame) -> DataFrame:
    """Funnel per network name and id (names compared exactly)."""
    return funnel_report(log, ["networkmannername", "networkmannerid"])


def report_media_type(log: DataFrame) -> DataFrame:
    """Funnel per media type code and its label."""
    return funnel_report(log, ["mediatype", media_label().alias("media_label")])


def report_client_os(log: DataFrame) -> DataFrame:
    """Funnel per client operating system code and its label."""
    return funnel_report(log, ["client", client_label().alias("client_label")])


def report_device_type(log: DataFrame) -> DataFrame:
    """Funnel per device type code and its label."""
    return funnel_report(log, ["devicetype", device_label().alias("device_label")])


def report_app(log_with_app_name: DataFrame) -> DataFrame:
    """Funnel by resolved ``app_name`` (see :func:`adlens.operators.apps.resolve_app_name`)."""
    return funnel_report(log_with_app_name, ["app_name"])


# The seven report dimensions: name and the (first, second) key expressions.
def _text(name: str) -> Column:
    return F.col(name).cast("string")


def _dimension_keys() -> list[tuple[str, Column, Column]]:
    text = _text
    return [
        ("region", text("provincename"), text("cityname")),
        ("app", text("app_name"), F.lit(None).cast("string")),
        ("carrier", text("ispname"), text("ispid")),
        ("network", text("networkmannername"), text("networkmannerid")),
        ("media_type", text("mediatype"), media_label()),
        ("client", text("client"), client_label()),
        ("device_type", text("devicetype"), device_label()),
    ]


def all_dimensions_funnel(log_with_app_name: DataFrame) -> DataFrame:
    """All seven dimension reports in one pass over the log.

    Each row is expanded into one ``(dimension, key1, key2)`` entry per
    dimension, carrying its metric values; one aggregation then sums all
    seven reports. Integer keys appear as decimal text.
    """
    entries = F.array(*[
        F.struct(F.lit(name).alias("dimension"), k1.alias("key1"), k2.alias("key2"))
        for name, k1, k2 in _dimension_keys()
    ])
    expanded = log_with_app_name.select(F.explode(entries).alias("d"), *row_metrics())
    return (
        expanded.groupBy(
            F.col("d.dimension").alias("dimension"),
            F.col("d.key1").alias("key1"),
            F.col("d.key2").alias("key2"),
        ).agg(*sum_row_metrics())
    )


def daily_app_funnel(log: DataFrame) -> DataFrame:
    """Funnel per calendar day (first 10 characters of requestdate) and appid."""
    return funnel_report(log, [F.substring("requestdate", 1, 10).alias("day"), "appid"])


def hourly_region_funnel(log: DataFrame) -> DataFrame:
    """Funnel per hour (first 13 characters of requestdate) and province."""
    return funnel_report(log, [F.substring("requestdate", 1, 13).alias("hour"), "provincename"])


def provider_win_rate(log: DataFrame) -> DataFrame:
    """Bids, wins, win rate and win spend per ad platform provider."""
    return (
        log.groupBy("adplatformproviderid")
        .agg(
            F.count_if(bid_condition()).alias("bids"),
            F.count_if(win_condition()).alias("wins"),
            (F.sum(F.when(win_condition(), F.coalesce(_c("winprice"), F.lit(0.0))).otherwise(0.0))
             / MONEY_SCALE).alias("win_spend"),
        )
        .select(
            "adplatformproviderid", "bids", "wins",
            F.when(F.col("bids") > 0, F.col("wins") / F.col("bids")).alias("win_rate"),
            "win_spend",
        )
    )


def advertiser_daily_spend(log: DataFrame) -> DataFrame:
    """Won impressions, spend and payments per advertiser and day.

    The win filter runs before the shuffle, so only win rows are exchanged.
    """
    wins = log.where(win_condition() & (_c("advertisersid") != 0))
    return (
        wins.groupBy("advertisersid", F.substring("requestdate", 1, 10).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("wins"),
            (F.sum(F.coalesce(_c("winprice"), F.lit(0.0))) / MONEY_SCALE).alias("win_spend"),
            (F.sum(F.coalesce(_c("adpayment"), F.lit(0.0))) / MONEY_SCALE).alias("ad_payment"),
        )
    )


def top_apps_per_province(log: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` appids with most impressions in each province.

    Impressions are first summed per (province, appid) with partial
    aggregation, and the ranking runs in two stages so a province with very
    many apps is spread over several tasks.
    """
    counted = (
        log.where(not_blank("provincename") & not_blank("appid"))
        .groupBy("provincename", "appid")
        .agg(F.count_if(engagement_flags()["impressions"]).alias("impressions"))
        .where(F.col("impressions") > 0)
    )
    from adlens.operators.explore import top_k_per_group

    top = top_k_per_group(counted, ["provincename"], [F.desc("impressions"), F.asc("appid")], k,
                          spread_by="appid")
    return top.select("provincename", F.col("rank").cast("int"), "appid", "impressions")


def region_counts(log: DataFrame) -> DataFrame:
    """Row count per province and city (``ct`` first, then the keys)."""
    return log.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("ct"))\
        .select("ct", "provincename", "cityname")
