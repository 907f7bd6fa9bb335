"""Deletion requests on made-up rows: what goes, what stays, and that a second run finds nothing."""

from __future__ import annotations

import hashlib

from adlens.sinks.erasure import erase_devices, outdated, read_kept
from adlens.sinks.profile_store import STORE_SCHEMA
from tests.conftest import shuffled_bytes, spark_rows
from tests.test_activity import log_of


def test_rows_of_requested_devices_go(spark, tmp_dir):
    md5, sha1 = hashlib.md5(b"a1").hexdigest(), hashlib.sha1(b"a1").hexdigest()
    # Made-up device IDs: plain, hashed in either case, of another kind, shared and blank.
    log = log_of(spark, [
        {"sessionid": "plain", "imei": "a1"}, {"sessionid": "plain", "imei": "a1"}, {"sessionid": "md5", "imeimd5": md5.upper()},
        {"sessionid": "sha1", "imei": "x", "imeisha1": sha1}, {"sessionid": "all", "imei": "a1", "imeimd5": md5, "mac": "b2"},
        {"sessionid": "case", "imei": "A1"}, {"sessionid": "kind", "mac": "a1"}, {"sessionid": "none"}, {"sessionid": "blank", "imei": " "}])
    profiles = spark.createDataFrame([("IMa1", None, "1"), ("IMa1", None, "1"), ("IM" + md5, None, "2"), (None, None, "3"), ("MCa1", [("t", 1)], "4")], STORE_SCHEMA)
    requests = spark.createDataFrame([("IMa1",), ("IMa1",), ("MCb2",), ("IMzz",), (None,)], "user_id string")
    assert spark_rows(erase_devices(log, profiles, requests, tmp_dir)) == [("IMa1", 5, 3), ("IMzz", 0, 0), ("MCb2", 1, 0)]
    kept_log, kept_profiles = read_kept(spark, tmp_dir, "log"), read_kept(spark, tmp_dir, "profile")
    assert spark_rows(kept_log) == spark_rows(log.where("sessionid in ('case', 'kind', 'none', 'blank')"))
    assert spark_rows(kept_profiles) == spark_rows(profiles.where("day in ('3', '4')"))
    again = erase_devices(kept_log, kept_profiles, requests, tmp_dir)
    assert spark_rows(again) == [("IMa1", 0, 0), ("IMzz", 0, 0), ("MCb2", 0, 0)]
    assert read_kept(spark, tmp_dir, "log").count() == 4 and len(outdated(spark, tmp_dir)) == 2


def test_no_requests_and_no_rows(spark, tmp_dir):
    log, profiles = log_of(spark, []), spark.createDataFrame([], STORE_SCHEMA)
    requests = spark.createDataFrame([], "user_id string")
    assert erase_devices(log, profiles, requests, tmp_dir).count() == 0
    assert read_kept(spark, tmp_dir, "log").count() == 0


def test_rows_that_stay_are_not_shuffled(spark, tmp_dir):
    # Made-up device IDs, one per row.
    log = log_of(spark, [{"sessionid": hashlib.sha512(b"%d" % k).hexdigest() * 4, "imei": f"a{k}"} for k in range(4000)])
    log.repartition(4).write.parquet(f"{tmp_dir}/log")
    log, profiles = spark.read.parquet(f"{tmp_dir}/log"), spark.createDataFrame([], STORE_SCHEMA)
    requests = spark.createDataFrame([("IMa1",)], "user_id string")
    assert shuffled_bytes(spark, lambda: erase_devices(log, profiles, requests, f"{tmp_dir}/store")) < 4000 * 80
    assert read_kept(spark, f"{tmp_dir}/store", "log").count() == 3999
