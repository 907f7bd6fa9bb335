"""Every query with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from adlens.plans import oracles, queries
from tests.conftest import SCALES, assert_same_rows, data_dir, duckdb_rows, spark_rows


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", oracles.available())
def test_query_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    query = getattr(queries, name)
    df = query(spark, base)
    expected = duckdb_rows(oracles.reference_sql(name), base)
    assert_same_rows(spark_rows(df), expected)
