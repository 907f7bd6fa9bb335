"""Path-based jobs: read files, run a plan, write results.

Each job takes a session and paths (text files, Parquet folders, a JDBC URL)
and writes its output; connection settings and days are arguments. The
``python -m adlens`` command line runs them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import apps, funnel, geo, identity, profiles
from adlens.session import discard, scratch_path, stored
from adlens.sinks import component_store, deliveries, reports
from adlens.sinks.profile_store import upsert_daily_profiles
from adlens.sources import adlog as adlog_source
from adlens.sources import dictionaries

logger = logging.getLogger(__name__)

# Report dimensions written by the text report job, with their key columns.
REPORT_KEYS = {
    "region": (funnel.report_region, ["provincename", "cityname"]),
    "carrier": (funnel.report_carrier, ["ispname", "ispid"]),
    "network": (funnel.report_network, ["networkmannername", "networkmannerid"]),
    "media_type": (funnel.report_media_type, ["mediatype", "media_label"]),
    "client": (funnel.report_client_os, ["client", "client_label"]),
    "device_type": (funnel.report_device_type, ["devicetype", "device_label"]),
}


def quarantine_path_for(out_path: str) -> str:
    """The quarantine folder that sits beside an output folder."""
    return out_path.rstrip("/") + "_quarantine"


def ingest_job(spark: SparkSession, raw_path: str, out_path: str,
               quarantine_path: str | None = None, partition_by_day: bool = False) -> None:
    """Parse raw log text into typed Parquet at ``out_path``; list the lines
    that were dropped or zeroed in a quarantine folder beside it.

    With ``partition_by_day`` the log is stored in ``day=<yyyy-MM-dd>`` folders
    (the first ten characters of ``requestdate``), so daily jobs read only the
    days they need.
    """
    # Each line is parsed once; both outputs come from the stored result. For text files
    # ``line_no`` is the (file, split offset, position) of the line.
    scratch = scratch_path(spark, "parsed-lines")
    checked = stored(adlog_source.checked_lines(dictionaries.read_lines(spark, raw_path)), scratch)
    parsed = adlog_source.kept_rows(checked)
    if partition_by_day:
        parsed.withColumn("day", F.substring("requestdate", 1, 10))\
            .write.mode("errorifexists").partitionBy("day").parquet(out_path)
    else:
        adlog_source.write_ad_log(parsed, out_path)
    adlog_source.rejected_lines(checked).write.mode("errorifexists").parquet(quarantine_path or quarantine_path_for(out_path))
    discard(spark, scratch)


def delivery_job(spark: SparkSession, raw_path: str, store_path: str) -> None:
    """Take a delivery of raw log text into a log store; one that is there already adds nothing."""
    deliveries.take_in(dictionaries.read_lines(spark, raw_path), store_path)


def report_job(spark: SparkSession, dimension: str, log_path: str, out_path: str,
               app_dict_path: str | None = None) -> None:
    """Write one funnel report as text lines: the key, then the nine metrics."""
    log = spark.read.parquet(log_path)
    if dimension == "app":
        if app_dict_path is None:
            raise ValueError("the app report needs the app dictionary file")
        app_dict = dictionaries.app_dictionary(dictionaries.read_lines(spark, app_dict_path))
        report = funnel.report_app(apps.resolve_app_name(log, app_dict, apps.REPORT_UNKNOWN_APP))
        keys = ["app_name"]
    else:
        build, keys = REPORT_KEYS[dimension]
        report = build(log)
    reports.write_report_text(report, keys, out_path)


def all_reports_job(spark: SparkSession, log_path: str, app_dict_path: str, out_path: str) -> None:
    """Write all seven funnel reports from one scan and one aggregation.

    Lines go to ``out_path/dimension=<name>/``, each the key (one value or
    ``(a,b)``) followed by the nine metrics printed as decimals.
    """
    log = spark.read.parquet(log_path)
    app_dict = dictionaries.app_dictionary(dictionaries.read_lines(spark, app_dict_path))
    report = funnel.all_dimensions_funnel(apps.resolve_app_name(log, app_dict, apps.REPORT_UNKNOWN_APP))
    lines = reports.dimension_lines(report).withColumnRenamed("line", "value")
    lines.write.mode("errorifexists").partitionBy("dimension").text(out_path)


def region_counts_to_database_job(spark: SparkSession, log_path: str, url: str, table: str,
                                  properties: dict[str, str] | None = None) -> None:
    """Append row counts per province and city to a relational table."""
    counts = funnel.region_counts(spark.read.parquet(log_path))
    reports.write_report_jdbc(counts, url, table, properties)


def region_counts_json_job(spark: SparkSession, log_path: str, out_path: str) -> None:
    """Write row counts per province and city as JSON folders by province, then city."""
    counts = funnel.region_counts(spark.read.parquet(log_path))
    reports.write_report_json(counts, out_path, ("provincename", "cityname"))


def geo_cache_refresh_job(spark: SparkSession, cache_path: str, responses_path: str,
                          out_path: str) -> DataFrame:
    """Write the refreshed business-area cache to ``out_path`` (a new folder).

    Existing cells are copied unchanged; only uncached cells are added.
    """
    refreshed = geo.refresh_geo_cache(spark.read.parquet(cache_path),
                                      spark.read.parquet(responses_path))
    refreshed.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def geo_response_validation_job(spark: SparkSession, responses_path: str, out_path: str,
                                quarantine_path: str | None = None) -> None:
    """Write the validation of every answer; copy unparseable answers to quarantine."""
    responses = spark.read.parquet(responses_path)
    checked = geo.geo_response_validation(responses)
    checked.write.mode("errorifexists").parquet(out_path)
    bad = responses.join(spark.read.parquet(out_path).where(~F.col("parsed")), "response_id", "left_semi")
    bad.write.mode("errorifexists").parquet(quarantine_path or quarantine_path_for(out_path))


def _reference(spark: SparkSession, app_dict_path: str, stopwords_path: str,
               keep_trailing_empty: bool) -> tuple[DataFrame, DataFrame]:
    app_dict = dictionaries.app_dictionary(dictionaries.read_lines(spark, app_dict_path),
                                           keep_trailing_empty=keep_trailing_empty)
    stop = dictionaries.stopword_set(dictionaries.read_lines(spark, stopwords_path))
    return app_dict, stop


def daily_profiles_job(spark: SparkSession, log_path: str, app_dict_path: str,
                       stopwords_path: str, cache_path: str, responses_path: str,
                       refreshed_cache_path: str, store_path: str, day: str) -> None:
    """Build every user's profile from the log and upsert it into the store for ``day``.

    The business-area cache is first refreshed from the geocoder answers and
    written to ``refreshed_cache_path``; tagging then uses the refreshed cache.
    """
    cache = geo_cache_refresh_job(spark, cache_path, responses_path, refreshed_cache_path)
    app_dict, stop = _reference(spark, app_dict_path, stopwords_path, keep_trailing_empty=False)
    built = profiles.user_profiles(spark.read.parquet(log_path), app_dict, stop, cache)
    upsert_daily_profiles(spark, built, day, store_path)


def unified_profiles_job(spark: SparkSession, log_path: str, app_dict_path: str,
                         stopwords_path: str, store_path: str, day: str) -> None:
    """Build one profile per identity component and upsert it into the store for ``day``."""
    log = spark.read.parquet(log_path)
    app_dict, stop = _reference(spark, app_dict_path, stopwords_path, keep_trailing_empty=False)
    comps = identity.identity_components(log).checkpoint()
    merged = profiles.unified_profiles(log, app_dict, stop, comps)
    upsert_daily_profiles(spark, merged.withColumnRenamed("component", "user_id"), day, store_path)


def identity_components_job(spark: SparkSession, log_path: str, out_path: str) -> None:
    """Write the ID-to-component table of the whole log."""
    identity.identity_components(spark.read.parquet(log_path))\
        .write.mode("errorifexists").parquet(out_path)


def daily_component_update_job(spark: SparkSession, log_path: str, store_path: str,
                               day: str) -> None:
    """Store the components of all log rows dated up to ``day``, from those of the last day stored
    before it and the log files that have come since (see :mod:`adlens.sinks.component_store`)."""
    component_store.update_day(spark, log_path, store_path, day)
    logger.info("identity components for %s written to %s", day, store_path)
