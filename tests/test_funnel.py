"""Every branch of the nine funnel metrics and the code labels, on hand-built rows."""

from __future__ import annotations

import pytest

from adlens.operators import funnel
from adlens.sources.schema import AD_LOG_SCHEMA

NAMES = [f.name for f in AD_LOG_SCHEMA.fields]


def _log(spark, rows):
    full = []
    for r in rows:
        d = {n: None for n in NAMES}
        d.update(r)
        full.append(tuple(d[n] for n in NAMES))
    return spark.createDataFrame(full, AD_LOG_SCHEMA)


CASES = [
    ({"requestmode": 1, "processnode": 1}, {"raw_requests": 1}),
    ({"requestmode": 1, "processnode": 2}, {"raw_requests": 1, "valid_requests": 1}),
    ({"requestmode": 1, "processnode": 3}, {"raw_requests": 1, "valid_requests": 1, "ad_requests": 1}),
    ({"requestmode": 1, "processnode": 4}, {}),
    ({"requestmode": 1, "processnode": None}, {}),
    ({"requestmode": 2, "iseffective": 1}, {"impressions": 1}),
    ({"requestmode": 2, "iseffective": None}, {}),
    ({"requestmode": 3, "iseffective": 1}, {"clicks": 1}),
    ({"requestmode": 0, "iseffective": 1, "isbilling": 1, "isbid": 1}, {"bids": 1}),
    ({"requestmode": 4, "iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": 1, "adorderid": 7,
      "winprice": 2500.0, "adpayment": None},
     {"bids": 1, "wins": 1, "win_spend": 2.5}),
    ({"iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": 1, "adorderid": 0, "winprice": 900.0}, {"bids": 1}),
    ({"iseffective": 1, "isbilling": 0, "isbid": 1, "iswin": 1, "adorderid": 3}, {}),
    ({"iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": 1, "adorderid": 3, "winprice": None,
      "adpayment": 1500.0}, {"bids": 1, "wins": 1, "ad_payment": 1.5}),
]


@pytest.mark.parametrize("row,expected", CASES)
def test_metric_branches(spark, row, expected):
    got = funnel.funnel_totals(_log(spark, [row])).first()
    assert got.rows == 1
    for m in funnel.METRICS:
        assert got[m] == expected.get(m, 0), m


def test_groups_with_null_and_empty_keys_stay_apart(spark):
    rows = [{"provincename": None, "cityname": "c"}, {"provincename": "", "cityname": "c"},
            {"provincename": " ", "cityname": "c"}, {"provincename": None, "cityname": "c"}]
    got = {(r.provincename, r.cityname): r.raw_requests
           for r in funnel.report_region(_log(spark, rows)).collect()}
    assert got == {(None, "c"): 0, ("", "c"): 0, (" ", "c"): 0}


def test_labels_keep_unknown_codes_apart(spark):
    rows = [{"mediatype": 1}, {"mediatype": 7}, {"mediatype": 8}, {"mediatype": None},
            {"client": 3}, {"devicetype": 2}]
    media = {(r.mediatype, r.media_label) for r in funnel.report_media_type(_log(spark, rows)).collect()}
    assert media == {(1, "长尾媒体"), (7, "其他"), (8, "其他"), (None, "其他")}
    client = {(r.client, r.client_label) for r in funnel.report_client_os(_log(spark, rows)).collect()}
    assert (3, "wp") in client and (None, "other") in client
    device = {(r.devicetype, r.device_label) for r in funnel.report_device_type(_log(spark, rows)).collect()}
    assert (2, "平板") in device and (None, "other") in device


def test_money_is_summed_before_dividing(spark):
    rows = [{"iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": 1, "adorderid": 1, "winprice": 1.0}] * 3
    got = funnel.funnel_totals(_log(spark, rows)).first()
    assert got.win_spend == 3.0 / 1000
    assert got.wins == 3
