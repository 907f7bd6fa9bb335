"""Column helpers: strict numbers, blanks, geohash, UTF-16 lengths and splitting."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlens.functions.geohash import GEOHASH_ALPHABET, with_geohash
from adlens.functions.numbers import is_double_text, is_int_text, parse_double_text, parse_int_text
from adlens.functions.text import not_blank, split_keep_empty, utf16_length


def _one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


INT_CASES = [
    ("1", 1), ("+1", 1), ("-7", -7), (" 1", 0), ("1.0", 0), ("2147483647", 2147483647),
    ("2147483648", 0), ("１２", 12), ("abc", 0), ("", 0), (None, 0), ("5\r", 0), ("1e3", 0),
]


@pytest.mark.parametrize("text,expected", INT_CASES)
def test_parse_int_text(spark, text, expected):
    assert _one(spark, [text], parse_int_text) == [expected]
    assert _one(spark, [text], is_int_text) == [text is not None and expected != 0 or text in ("0",)]


DOUBLE_CASES = [
    ("1.5", 1.5), (" 2.5 ", 2.5), ("1e3", 1000.0), ("1.", 1.0), (".5", 0.5), ("1.5d", 1.5),
    ("2f", 2.0), ("-Infinity", float("-inf")), ("Infinity", float("inf")), ("abc", 0.0),
    ("inf", 0.0), ("nan", 0.0), ("", 0.0), (None, 0.0), ("\t3\n", 3.0), ("n/a", 0.0),
]


@pytest.mark.parametrize("text,expected", DOUBLE_CASES)
def test_parse_double_text(spark, text, expected):
    assert _one(spark, [text], parse_double_text) == [expected]


def test_nan_text_parses_to_nan(spark):
    value = _one(spark, ["NaN"], parse_double_text)[0]
    assert value != value
    assert _one(spark, ["NaN", "nan"], is_double_text) == [True, False]


def test_blank_covers_java_whitespace(spark):
    values = [None, "", " ", "\t", "　", " 　\t", "a", " a "]
    assert _one(spark, values, not_blank) == [False, False, False, False, False, False, True, True]


def test_utf16_length_counts_surrogate_pairs(spark):
    assert _one(spark, ["abc", "中文字", "😀", "a😀b"], utf16_length) == [3, 3, 2, 4]


def test_split_drops_trailing_empty_fields_like_java(spark):
    values = ["a b  ", "", "  ", "a  b"]
    keep = _one(spark, values, lambda c: split_keep_empty(c, " "))
    drop = _one(spark, values, lambda c: split_keep_empty(c, " ", drop_trailing_empty=True))
    assert keep == [["a", "b", "", ""], [""], ["", "", ""], ["a", "", "b"]]
    assert drop == [["a", "b"], [""], [], ["a", "", "b"]]


def bisection_geohash(lon, lat, precision=6):
    lo = [-180.0, -90.0]
    hi = [180.0, 90.0]
    bits, out, even = [], [], True
    while len(out) < precision:
        i = 0 if even else 1
        v = lon if even else lat
        mid = (lo[i] + hi[i]) / 2
        if v >= mid:
            bits.append(1)
            lo[i] = mid
        else:
            bits.append(0)
            hi[i] = mid
        even = not even
        if len(bits) == 5:
            out.append(GEOHASH_ALPHABET[int("".join(map(str, bits)), 2)])
            bits = []
    return "".join(out)


def test_geohash_matches_interval_bisection(spark):
    rng = random.Random(3)
    points = [(rng.uniform(73, 136), rng.uniform(3, 53)) for _ in range(2000)]
    points += [(116.397128, 39.916527), (-180.0, -90.0), (180.0, 90.0), (0.0, 0.0)]
    df = spark.createDataFrame(points, "lon double, lat double")
    got = [(r.lon, r.lat, r.cell) for r in with_geohash(df, "lon", "lat").collect()]
    for lon, lat, cell in got:
        assert cell == bisection_geohash(lon, lat), (lon, lat)


NUMBERISH = st.text(alphabet=list("0123456789+-.eEdDfF NaInity\t１٣x"), max_size=12)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(NUMBERISH, min_size=1, max_size=40))
def test_number_parsing_follows_plain_python_rules(spark, texts):
    from tests.test_ingest import py_double, py_int
    ints = _one(spark, texts, parse_int_text)
    doubles = _one(spark, texts, parse_double_text)
    for text, i, d in zip(texts, ints, doubles):
        expected_int = py_int(text)
        assert i == (0 if expected_int is None else expected_int), text
        expected = py_double(text)
        expected = 0.0 if expected is None else expected
        assert (d != d and expected != expected) or d == expected, text
