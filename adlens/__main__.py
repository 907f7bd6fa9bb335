"""Command line: ``python -m adlens <job> [arguments]``.

Jobs: ingest, ingest-delivery, report, all-reports, region-counts-json, region-counts-jdbc, refresh-geo-cache,
validate-geo-responses, daily-profiles, unified-profiles, identity-components,
update-identity-components, stream-region-funnel, stream-hourly-app-funnel,
stream-user-tags.
"""

from __future__ import annotations

import argparse
import json

from adlens.plans import jobs
from adlens.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="adlens", description=__doc__)
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    p.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                   help="extra Spark setting, repeatable (e.g. spark.checkpoint.dir=hdfs:///tmp/ckpt)")
    sub = p.add_subparsers(dest="job", required=True)
    s = sub.add_parser("ingest", help="raw log text -> typed Parquet + quarantine")
    s.add_argument("raw"), s.add_argument("out")
    s.add_argument("--by-day", action="store_true", help="store the log in day=<yyyy-MM-dd> folders")
    s = sub.add_parser("ingest-delivery", help="raw log text -> log store, once per delivery")
    s.add_argument("raw"), s.add_argument("store")
    s = sub.add_parser("report", help="funnel report as text lines")
    s.add_argument("dimension", choices=sorted([*jobs.REPORT_KEYS, "app"]))
    s.add_argument("log"), s.add_argument("out"), s.add_argument("--app-dict")
    s = sub.add_parser("all-reports", help="all seven funnel reports from one pass")
    s.add_argument("log"), s.add_argument("app_dict"), s.add_argument("out")
    s = sub.add_parser("region-counts-json")
    s.add_argument("log"), s.add_argument("out")
    s = sub.add_parser("region-counts-jdbc")
    s.add_argument("log"), s.add_argument("url"), s.add_argument("table")
    s.add_argument("--properties", default="{}", help="JSON object of connection properties")
    s = sub.add_parser("refresh-geo-cache")
    s.add_argument("cache"), s.add_argument("responses"), s.add_argument("out")
    s = sub.add_parser("validate-geo-responses")
    s.add_argument("responses"), s.add_argument("out")
    s = sub.add_parser("daily-profiles")
    for a in ("log", "app_dict", "stopwords", "cache", "responses", "refreshed_cache", "store", "day"):
        s.add_argument(a)
    s = sub.add_parser("unified-profiles")
    for a in ("log", "app_dict", "stopwords", "store", "day"):
        s.add_argument(a)
    s = sub.add_parser("identity-components")
    s.add_argument("log"), s.add_argument("out")
    s = sub.add_parser("update-identity-components")
    s.add_argument("log"), s.add_argument("store"), s.add_argument("day")
    s = sub.add_parser("stream-region-funnel")
    s.add_argument("log"), s.add_argument("out"), s.add_argument("checkpoint")
    s = sub.add_parser("stream-hourly-app-funnel")
    s.add_argument("log"), s.add_argument("out"), s.add_argument("checkpoint")
    s.add_argument("--lateness", default="3 days")
    s = sub.add_parser("stream-user-tags")
    for a in ("log", "app_dict", "stopwords", "cache", "out", "checkpoint"):
        s.add_argument(a)
    return p


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job in a new session, then stop it."""
    args = _parser().parse_args(argv)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session("adlens-" + args.job, master=args.master, conf=conf)
    if args.job == "ingest":
        jobs.ingest_job(spark, args.raw, args.out, partition_by_day=args.by_day)
    elif args.job == "ingest-delivery":
        jobs.delivery_job(spark, args.raw, args.store)
    elif args.job == "report":
        jobs.report_job(spark, args.dimension, args.log, args.out, args.app_dict)
    elif args.job == "all-reports":
        jobs.all_reports_job(spark, args.log, args.app_dict, args.out)
    elif args.job == "region-counts-json":
        jobs.region_counts_json_job(spark, args.log, args.out)
    elif args.job == "region-counts-jdbc":
        jobs.region_counts_to_database_job(spark, args.log, args.url, args.table,
                                           json.loads(args.properties))
    elif args.job == "refresh-geo-cache":
        jobs.geo_cache_refresh_job(spark, args.cache, args.responses, args.out)
    elif args.job == "validate-geo-responses":
        jobs.geo_response_validation_job(spark, args.responses, args.out)
    elif args.job == "daily-profiles":
        jobs.daily_profiles_job(spark, args.log, args.app_dict, args.stopwords, args.cache,
                                args.responses, args.refreshed_cache, args.store, args.day)
    elif args.job == "unified-profiles":
        jobs.unified_profiles_job(spark, args.log, args.app_dict, args.stopwords, args.store, args.day)
    elif args.job == "identity-components":
        jobs.identity_components_job(spark, args.log, args.out)
    elif args.job == "update-identity-components":
        jobs.daily_component_update_job(spark, args.log, args.store, args.day)
    elif args.job == "stream-region-funnel":
        from adlens.streaming.funnel import run_region_funnel_stream
        run_region_funnel_stream(spark, args.log, args.out, args.checkpoint)
    elif args.job == "stream-hourly-app-funnel":
        from adlens.streaming.funnel import run_hourly_app_funnel_stream
        run_hourly_app_funnel_stream(spark, args.log, args.out, args.checkpoint,
                                     lateness=args.lateness)
    elif args.job == "stream-user-tags":
        from adlens.sources import dictionaries
        from adlens.streaming.tags import run_user_tags_stream
        app_dict = dictionaries.app_dictionary(dictionaries.read_lines(spark, args.app_dict),
                                               keep_trailing_empty=False)
        stop = dictionaries.stopword_set(dictionaries.read_lines(spark, args.stopwords))
        run_user_tags_stream(spark, args.log, app_dict, stop, spark.read.parquet(args.cache),
                             args.out, args.checkpoint)
    spark.stop()


if __name__ == "__main__":
    main()
