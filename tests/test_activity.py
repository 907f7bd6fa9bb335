"""Streaks, retention, reach, clicks and lookalikes against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adlens.operators import activity
from adlens.operators.identity import hashed_id_matches
from adlens.operators.profile_store import lookalike_users
from adlens.sinks import deliveries
from adlens.sources.schema import AD_LOG_FIELDS, AD_LOG_SCHEMA
from tests.conftest import spark_rows

START = dt.datetime(2026, 2, 26, 22)


def log_of(spark, rows):
    names = [f.name for f in AD_LOG_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], AD_LOG_SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    """A made-up log around a month's end, with a hot user and odd dates."""
    rng = random.Random(4)
    out = []
    for _ in range(1500):
        at = START + dt.timedelta(hours=rng.randrange(200), seconds=rng.choice([0, 0, 1, 59]))
        out.append({"imei": rng.choice(["hot"] * 5 + list("abcdefghij") + ["", " ", None]), "requestdate": str(at),
                    "requestmode": rng.choice([1, 2, 2, 2, 3]), "iseffective": rng.choice([1, 1, 1, 0]), "sessionid": f"s{rng.randrange(900)}",
                    "advertisersid": rng.choice([0, 7, 7, 8]), "adorderid": rng.choice([0, None, 1, 1, 1, 2, 3])})
    return out + [{"imei": "a", "requestdate": d, "requestmode": 3, "iseffective": 1, "advertisersid": 7, "sessionid": "odd"}
                  for d in ("2026-02-30 10:00:00", "20260301", "", "2026-03-01", "2026-03-01 25:00:00")]


def days_by_user(rows):
    days = defaultdict(set)
    for r in rows:
        try:
            day = dt.datetime.strptime(r["requestdate"][:10], "%Y-%m-%d").date()
        except ValueError:
            continue
        if (r["imei"] or "").strip() and len(r["requestdate"]) >= 10:
            days["IM" + r["imei"]].add(day)
    return days


def test_streaks(spark, rows):
    expected = []
    for user, days in days_by_user(rows).items():
        runs = [(sum(1 for _ in iter(lambda c=iter(range(99)): day + dt.timedelta(next(c)) in days, False)), day)
                for day in days if day - dt.timedelta(1) not in days]
        length, start = min((-n, day) for n, day in runs)
        expected.append((user, len(days), -length, str(start)))
    assert spark_rows(activity.visit_streaks(log_of(spark, rows))) == sorted(expected)


def test_retention(spark, rows):
    days = days_by_user(rows)
    counts = Counter((min(own), (day - min(own)).days) for own in days.values() for day in own)
    expected = {(str(first), later): (n, n / counts[first, 0]) for (first, later), n in counts.items()}
    got = {(r.first_day, r.days_later): (r.users, r.share) for r in activity.retention(log_of(spark, rows)).collect()}
    assert got == expected
    assert sum(n for (_, later), (n, _) in got.items() if later == 0) == len(days)


def test_reach(spark, rows):
    seen = defaultdict(list)
    for r in rows:
        if r["requestmode"] == 2 and r["iseffective"] == 1 and r.get("adorderid"):
            seen[r["adorderid"]].append((r["imei"] or "").strip())
    seen[9] = [""] * 3
    extra = [{"requestmode": 2, "iseffective": 1, "adorderid": 9, "requestdate": ""}] * 3
    got = {r.adorderid: (r.impressions, r.reach, r.frequency) for r in activity.order_reach(log_of(spark, rows + extra)).collect()}
    assert got == {k: (len(v), len(set(v) - {""}), sum(map(bool, v)) / len(set(v) - {""}) if any(v) else None) for k, v in seen.items()}


def test_clicks_go_to_the_last_impression(spark, rows):
    def valid(r):
        try:
            at = dt.datetime.strptime(r["requestdate"], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        return at if r["iseffective"] == 1 and r["advertisersid"] and (r["imei"] or "").strip() else None

    events = [(r, at) for r in rows if (at := valid(r))]
    expected = []
    for click, at in events:
        if click["requestmode"] == 3:
            before = [(at - t, r["sessionid"]) for r, t in events if r["requestmode"] == 2 and t <= at
                      and (r["imei"], r["advertisersid"]) == (click["imei"], click["advertisersid"])]
            lag, session = min(before, default=(None, None))
            expected.append((click["sessionid"], "IM" + click["imei"], click["advertisersid"], click["requestdate"], session,
                             lag and int(lag.total_seconds()) if lag is None or lag else 0))
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, activity.click_attribution(log_of(spark, rows)).collect()), key=key) == sorted(expected, key=key)


def test_hashed_ids_find_their_plain_form(spark):
    import hashlib
    digest = hashlib.md5(b"Ab ").hexdigest()
    log = log_of(spark, [{"imei": "Ab "}, {"imeimd5": digest.upper()}, {"imeimd5": digest}, {"macmd5": digest}, {"imeisha1": "\t"}])
    assert spark_rows(hashed_id_matches(log)) == [("imei", "md5", digest, 2, "Ab "), ("mac", "md5", digest, 1, None)]


def test_lookalikes(spark):
    rng = random.Random(8)
    stored = [(f"u{rng.randrange(60)}", [(rng.choice(["seed", "a", "b", "c", "d", None]), rng.choice([0, 1, 2, 9, None])) for _ in range(3)])
              for _ in range(150)] + [("void", None), ("only-seed", [("seed", 4)]), ("zero", [("a", 0)])]
    frame = lambda rows: spark.createDataFrame([(u, "d", t) for u, t in rows], "user_id string, day string, tags array<struct<tag:string,weight:long>>")
    totals = defaultdict(Counter)
    for user, tags in stored:
        for tag, weight in tags or []:
            if tag and weight is not None:
                totals[user][tag] += weight
    seeds = {u for u, c in totals.items() if c["seed"] > 0}
    scaled = {}
    for user, counter in totals.items():
        length = math.sqrt(sum(w * w for t, w in counter.items() if t != "seed"))
        if length:
            scaled[user] = {t: w / length for t, w in counter.items() if t != "seed"}
    mean = Counter()
    for user in seeds & set(scaled):
        mean.update(scaled[user])
    size = math.sqrt(sum(x * x for x in mean.values()))
    expected = {u: sum(x * mean[t] for t, x in own.items()) / size for u, own in scaled.items() if u not in seeds}
    got = {r.user_id: r.score for r in lookalike_users(frame(stored), "seed").collect()}
    assert got == pytest.approx(expected)
    some = next(iter(expected))
    rescaled = [(u, t and [(tag, w and w * 7) for tag, w in t] if u == some else t) for u, t in stored]
    assert {r.user_id: r.score for r in lookalike_users(frame(rescaled), "seed").collect()} == pytest.approx(expected)
    assert lookalike_users(frame(stored), "nobody has this").collect() == []


def test_deliveries_are_taken_in_once(spark, tmp_dir):
    # Made-up lines: two days, a short line, an invalid number, an invalid date, and a copy.
    def line(day, **fields):
        return ",".join(str(fields.get(n, day if n == "requestdate" else 0 if kind != "string" else "x")) for n, kind in AD_LOG_FIELDS)

    first = [(1, line("2026-03-01 10:00:00")), (2, line("2026-03-01 11:00:00", winprice="inf")), (2, line("2026-03-01 11:00:00", winprice="inf")),
             (3, "a,b"), (4, ",".join(["x"] * 11 + ["2026-03-02 "])), (5, line("2026-02-30 00:00:00"))]
    second = [(1, line("2026-03-01 23:00:00")), (2, line("2026-03-03 00:00:00"))]
    frame = lambda rows: spark.createDataFrame(rows, "line_no long, value string")
    store = f"{tmp_dir}/store"
    assert deliveries.daily_totals(spark, store).collect() == []
    name = deliveries.take_in(frame(first), store)
    expected = {None: (2, 1, 1, 0), "2026-03-01": (2, 0, 2, 1), "2026-03-02": (1, 1, 0, 0)}
    totals = lambda: {r.day: tuple(r)[1:] for r in deliveries.daily_totals(spark, store).collect()}
    assert totals() == expected
    assert deliveries.take_in(frame(first[::-1]), store) == name and totals() == expected
    deliveries.take_in(frame(second), store)
    assert totals() == expected | {"2026-03-01": (3, 0, 3, 1), "2026-03-03": (1, 0, 1, 0)}
    log = deliveries.read_log(spark, store)
    assert {r.day: r["count"] for r in log.groupBy("day").count().collect()} == {None: 1, "2026-03-01": 3, "2026-03-03": 1}
    assert log.where("winprice is null").count() == 0
    assert "PartitionFilters: [isnotnull(day" in log.where(F.col("day") == "2026-03-01")._jdf.queryExecution().executedPlan().toString()
