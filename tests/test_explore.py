"""Generic operations: two-stage top-k and positions in a total order."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlens.operators.explore import top_k_per_group, with_position


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2", "g3"]), st.integers(0, 5)),
                min_size=1, max_size=80))
def test_top_k_matches_sorting(spark, rows):
    data = [(g, v, f"k{i:03d}") for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, v int, key string")
    got = {(r.g, r.rank): r.key for r in
           top_k_per_group(df, ["g"], [F.desc("v"), F.asc("key")], 3, spread_by="key", buckets=4).collect()}
    expected = {}
    for g in {d[0] for d in data}:
        ordered = sorted((d for d in data if d[0] == g), key=lambda d: (-d[1], d[2]))
        for i, d in enumerate(ordered[:3]):
            expected[(g, i + 1)] = d[2]
    assert got == expected


def test_positions_follow_the_order_with_nulls_first(spark):
    rows = [(i, None if i % 7 == 0 else (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, age int").repartition(5)
    got = {r.id: r.position for r in
           with_position(df, [F.col("age").asc_nulls_first(), F.col("id")]).collect()}
    ordered = sorted(rows, key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(ordered)}
