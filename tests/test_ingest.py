"""Ingest against a plain-Python version of the parsing rules."""

from __future__ import annotations

import math
import re

import pytest

from adlens.plans import queries
from adlens.sources.adlog import ingest_rejects, parse_ad_log
from adlens.sources.schema import AD_LOG_FIELDS
from tests.conftest import SCALES, data_dir

INT_RE = re.compile(r"[+-]?\d+\Z")
DOUBLE_RE = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)\Z")


def py_int(s):
    if s is not None and INT_RE.match(s):
        v = int(s)
        if -2**31 <= v < 2**31:
            return v
    return None


def py_double(s):
    if s is None:
        return None
    core = re.sub(r"\A[\x00-\x20]+|[\x00-\x20]+\Z", "", s)
    if not DOUBLE_RE.match(core):
        return None
    if core.endswith("NaN"):
        return math.nan
    if core.endswith("Infinity"):
        return -math.inf if core.startswith("-") else math.inf
    return float(core.rstrip("dDfF"))


def py_parse(value):
    fields = value.split(",")
    if len(fields) < len(AD_LOG_FIELDS):
        return None, "too_few_fields", []
    row, bad = [], []
    for (name, kind), text in zip(AD_LOG_FIELDS, fields):
        if kind == "int":
            v = py_int(text)
            bad += [] if v is not None else [name]
            row.append(0 if v is None else v)
        elif kind == "double":
            v = py_double(text)
            bad += [] if v is not None else [name]
            row.append(0.0 if v is None else v)
        else:
            row.append(text)
    return tuple(row), ("bad_number" if bad else None), bad


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("scale", SCALES)
def test_parse_and_rejects_match_python_rules(spark, scale):
    lines = spark.read.parquet(f"{data_dir(scale)}/adlog_lines.parquet")
    raw = [(r.line_no, r.value) for r in lines.collect()]
    expected_rows, expected_rejects = [], []
    for line_no, value in raw:
        row, reason, bad = py_parse(value)
        if row is not None:
            expected_rows.append(_key(row))
        if reason:
            expected_rejects.append((line_no, reason, len(value.split(",")), tuple(bad)))
    got_rows = [_key(tuple(r)) for r in parse_ad_log(lines).collect()]
    assert sorted(got_rows, key=repr) == sorted(expected_rows, key=repr)
    got_rejects = [(r.line_no, r.reason, r.n_fields, tuple(r.bad_columns))
                   for r in ingest_rejects(lines).collect()]
    assert sorted(got_rejects) == sorted(expected_rejects)


def test_made_up_lines(spark):
    # Made-up raw lines: a short one, an empty one, one with odd numbers and extra fields.
    good = ["x"] * len(AD_LOG_FIELDS)
    for i, (_, kind) in enumerate(AD_LOG_FIELDS):
        if kind == "int":
            good[i] = "１２"
        elif kind == "double":
            good[i] = " 1e3d "
    odd = list(good)
    odd[1] = " 1"
    odd[9] = "inf"
    lines = spark.createDataFrame(
        [(1, ",".join(good)), (2, ",".join(odd) + ",extra,fields"), (3, "a,b"), (4, "")],
        "line_no long, value string")
    parsed = parse_ad_log(lines).collect()
    assert len(parsed) == 2
    assert parsed[0]["advertisersid"] == 12 and parsed[0]["adprice"] == 1000.0
    rejects = {r.line_no: (r.reason, list(r.bad_columns)) for r in ingest_rejects(lines).collect()}
    assert rejects == {2: ("bad_number", ["advertisersid", "adprice"]),
                       3: ("too_few_fields", []), 4: ("too_few_fields", [])}


def test_query_reads_the_lines_table(spark):
    base = data_dir("sf0.001")
    assert queries.parse_ad_log(spark, base).columns == [n for n, _ in AD_LOG_FIELDS]
