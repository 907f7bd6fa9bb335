"""Connected components against a union-find, on built graphs and the test data."""

from __future__ import annotations

import os
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlens.operators import graph
from adlens.operators.graph import connected_components
from adlens.plans import queries
from adlens.session import checkpoint_root, scratch_path, stored
from tests.conftest import data_dir


def union_find_components(edges, vertices=()):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v in vertices:
        find(v)
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def run_components(spark, edges, vertices=None, kind="long"):
    e = spark.createDataFrame(edges, f"src {kind}, dst {kind}")
    v = spark.createDataFrame([(x,) for x in vertices], f"id {kind}") if vertices else None
    return {r.id: r.component for r in connected_components(e, v).collect()}


def test_long_chain_resolves(spark):
    n = 300
    order = list(range(n))
    random.Random(7).shuffle(order)
    edges = [(order[i], order[i + 1]) for i in range(n - 1)]
    got = run_components(spark, edges)
    assert set(got.values()) == {0}
    assert len(got) == n


def test_stars_cycles_self_links_and_isolated(spark):
    edges = [(1, 2), (2, 1), (3, 3), (10, 11), (11, 12), (12, 10), (20, 21), (20, 22), (20, 23)]
    got = run_components(spark, edges, vertices=[1, 3, 40])
    assert got == union_find_components(edges, [1, 3, 40])
    assert got[40] == 40 and got[3] == 3


def test_string_ids_use_binary_order(spark):
    # Made-up device IDs.
    edges = [("MCb", "IMz"), ("IMz", "ADq"), ("ID中", "ID~"), ("ODx", "ODx")]
    got = run_components(spark, edges, kind="string")
    assert got == union_find_components(edges)
    assert got["MCb"] == "ADq"
    assert got["ID中"] == "ID~"


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=60))
def test_random_graphs_match_union_find(spark, edges):
    assert run_components(spark, edges) == union_find_components(edges)


def test_identity_components_match_union_find(spark):
    base = data_dir("odd")
    edges = [(r.src, r.dst) for r in queries.identity_edges(spark, base).collect()]
    got = {r.id: r.component for r in queries.identity_components(spark, base).collect()}
    assert got == union_find_components(edges)


def test_friend_groups_cover_every_person_once(spark):
    base = data_dir("odd")
    groups = queries.friend_groups(spark, base).collect()
    members = [m.id for g in groups for m in g.members]
    persons = [r.id for r in spark.read.parquet(f"{base}/persons.parquet").select("id").collect()]
    assert sorted(members) == sorted(persons)
    for g in groups:
        assert g.n_members == len(g.members)
        assert all(g.component <= m.id for m in g.members)


def test_friend_group_members_agree_with_group_lists(spark):
    base = data_dir("odd")
    long = {(r.component, r.id) for r in queries.friend_group_members(spark, base).collect()}
    lists = {(g.component, m.id) for g in queries.friend_groups(spark, base).collect() for m in g.members}
    assert long == lists


def test_no_edges_leaves_every_vertex_alone(spark):
    edges = spark.createDataFrame([], "src long, dst long")
    vertices = spark.createDataFrame([(5,), (2,), (9,)], "id long")
    got = {r.id: r.component for r in connected_components(edges, vertices).collect()}
    assert got == {5: 5, 2: 2, 9: 9}


def test_hub_joins_split_skewed_partitions(spark):
    """A node that a third of all edges share is spread over several tasks in both steps."""
    hub = spark.range(1, 60_000).select(F.col("id").alias("a"), F.lit(0).cast("long").alias("b"))
    pairs = spark.range(1, 60_000).select((F.col("id") + 100_000).alias("a"), F.col("id").alias("b"))
    low = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
           "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in low}
    for k, v in low.items():
        spark.conf.set(k, v)
    try:
        edges = stored(hub.unionByName(pairs), scratch_path(spark, "test-hub"))
        mins = stored(graph._minima(edges), scratch_path(spark, "test-minima"))
        large = graph._large_star(edges, mins)
        large.collect()
        assert "skew=true" in large._jdf.queryExecution().executedPlan().toString()
        flipped = stored(edges.select(F.lit(200_000).cast("long").alias("a"), F.col("a").alias("b")), scratch_path(spark, "test-flipped"))
        small = graph._small_star(flipped, stored(graph._minima(flipped), scratch_path(spark, "test-minima")))
        small.collect()
        assert "skew=true" in small._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_finished_rounds_are_deleted(spark):
    """Only the last round of a chain that takes several stays in the checkpoint folder."""
    folder = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    run_components(spark, [(k, k + 1) for k in range(64)])
    assert len([f for f in set(os.listdir(folder)) - before if f.startswith("components-")]) == 1
