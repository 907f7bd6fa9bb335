"""Laws the queries must keep: totals agree across dimensions, partitioning
changes nothing, sizes add up, and hot keys do not change results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from adlens.operators import funnel, identity
from adlens.plans import queries
from adlens.sources.schema import AD_LOG_SCHEMA
from tests.conftest import data_dir, spark_rows
from tests.test_graph import union_find_components

SCALES = ("sf0.001", "odd")


@pytest.mark.parametrize("scale", SCALES)
def test_every_dimension_adds_up_to_the_totals(spark, scale):
    base = data_dir(scale)
    totals = queries.funnel_totals(spark, base).first()
    sums = queries.all_dimensions_funnel(spark, base).groupBy("dimension")\
        .agg(*[F.sum(m).alias(m) for m in funnel.METRICS]).collect()
    assert len(sums) == 7
    for row in sums:
        for m in funnel.COUNT_METRICS:
            assert row[m] == totals[m], (row.dimension, m)
        for m in funnel.MONEY_METRICS:
            assert abs(row[m] - totals[m]) < 1e-6, (row.dimension, m)


@pytest.mark.parametrize("scale", SCALES)
def test_funnel_stages_narrow(spark, scale):
    for r in queries.region_funnel_report(spark, data_dir(scale)).collect():
        assert r.raw_requests >= r.valid_requests >= r.ad_requests
        assert r.bids >= r.wins


def test_repartitioning_changes_nothing(spark):
    log = spark.read.parquet(f"{data_dir('odd')}/adlog.parquet")
    a = spark_rows(funnel.report_region(log))
    b = spark_rows(funnel.report_region(log.repartition(13, "sessionid")))
    assert a == b
    c1 = spark_rows(identity.identity_components(log))
    c2 = spark_rows(identity.identity_components(log.repartition(5)))
    assert c1 == c2


@pytest.mark.parametrize("scale", SCALES)
def test_component_sizes_add_up(spark, scale):
    base = data_dir(scale)
    sizes = queries.identity_component_sizes(spark, base)
    comps = queries.identity_components(spark, base)
    agg = sizes.agg(F.sum("n_ids").alias("ids"), F.sum("n_rows").alias("rows")).first()
    assert agg.ids == comps.count()
    from adlens.functions.device_ids import primary_user_id
    with_id = spark.read.parquet(f"{base}/adlog.parquet").where(primary_user_id(None).isNotNull())
    assert agg.rows == with_id.count()


def test_persons_with_and_without_friends_partition_persons(spark):
    base = data_dir("odd")
    a = {r.id for r in queries.persons_with_friends(spark, base).collect()}
    b = {r.id for r in queries.persons_without_friends(spark, base).collect()}
    everyone = {r.id for r in spark.read.parquet(f"{base}/persons.parquet").collect()}
    assert not a & b and a | b == everyone


def _made_up_log(spark, n=3000):
    # Made-up log rows: one app holds a third of the rows and one placeholder
    # IMEI appears on a third of the rows next to each user's own MAC.
    rng = random.Random(11)
    names = [f.name for f in AD_LOG_SCHEMA.fields]
    rows = []
    for i in range(n):
        r = {name: None for name in names}
        hot = i % 3 == 0
        r.update(
            sessionid=f"s{i}", requestmode=rng.choice([1, 2, 3]), processnode=rng.choice([0, 1, 2, 3, 4]),
            iseffective=rng.choice([0, 1]), isbilling=1, isbid=rng.choice([0, 1]), iswin=rng.choice([0, 1]),
            adorderid=rng.choice([0, 5]), winprice=float(rng.randrange(0, 5000)), adpayment=1000.0,
            appid="hot-app" if hot else f"app{rng.randrange(50)}", appname="",
            provincename=rng.choice(["P1", "P2", ""]), cityname=rng.choice(["C1", "C2", None]),
            imei="000000000000000" if hot else "", mac=f"m{rng.randrange(400)}",
        )
        rows.append(tuple(r[name] for name in names))
    return spark.createDataFrame(rows, AD_LOG_SCHEMA)


def test_hot_keys_give_exact_results(spark):
    log = _made_up_log(spark)
    rows = log.collect()
    expected = {}
    for r in rows:
        key = (r.provincename, r.cityname)
        e = expected.setdefault(key, [0, 0])
        e[0] += int(r.requestmode == 2 and r.iseffective == 1)
        e[1] += int(r.iseffective == 1 and r.isbilling == 1 and r.isbid == 1 and r.iswin == 1 and r.adorderid != 0)
    got = {(r.provincename, r.cityname): [r.impressions, r.wins]
           for r in funnel.report_region(log).collect()}
    assert got == expected
    edges = []
    for r in rows:
        ids = ([f"IM{r.imei}"] if r.imei else []) + [f"MC{r.mac}"]
        edges += [(ids[0], x) for x in ids]
    comps = {r.id: r.component for r in identity.identity_components(log).collect()}
    assert comps == union_find_components(edges)
