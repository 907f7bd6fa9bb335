"""Joins by absence keep exactly the rows that a plain join keeps."""

from __future__ import annotations

import pytest

from adlens.operators import absence
from tests.conftest import spark_rows


@pytest.mark.parametrize("bits", [64, 1 << 25])
def test_rows_equal_those_of_plain_joins(spark, monkeypatch, bits):
    monkeypatch.setattr(absence, "BITS", bits)  # with few bits, many rows only seem to match
    rows = spark.range(300).selectExpr("cast(nullif(id % 200, 7) as int) AS k", "id AS v")
    keys = spark.range(0, 400, 9).selectExpr("id AS k")
    assert spark_rows(absence.without(rows, keys, "k")) == spark_rows(rows.join(keys, "k", "left_anti"))
    assert spark_rows(absence.may_match(rows, keys, "k").join(keys, "k", "left_semi")) == spark_rows(rows.join(keys, "k", "left_semi"))
    assert absence.without(rows, keys.limit(0), "k").count() == 300
