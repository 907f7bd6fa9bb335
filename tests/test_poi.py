"""Geocoder answers: usability, object-only items and type token splitting."""

from __future__ import annotations

import json

from adlens.operators.geo import geo_response_validation, refresh_geo_cache
from adlens.operators.poi import (
    poi_business_area_counts,
    poi_business_area_counts_with_placeholders,
    poi_type_counts,
    poi_type_counts_fused,
    poi_type_tags,
)


def _answers(spark):
    # Made-up geocoder answers, including broken and unusable ones.
    good = {"status": "1", "regeocode": {
        "addressComponent": {"businessAreas": [{"name": "A1"}, [], {"name": "A2"}, {"id": 3}]},
        "pois": [{"type": "a;b", "businessarea": "X,Y"}, [], {"type": "c;d", "businessarea": []},
                 {"type": "", "businessarea": "X"}]}}
    numeric = {"status": 1, "regeocode": {"addressComponent": {"businessAreas": []},
                                          "pois": [{"type": "a", "businessarea": "Z"}]}}
    zero = {"status": "0", "regeocode": {"pois": [{"type": "q"}]}}
    rows = [(1, 116.0, 39.0, json.dumps(good)), (2, 116.0, 39.0, json.dumps(numeric)),
            (3, 100.0, 30.0, json.dumps(zero)), (4, 100.0, 30.0, '{"status": "1", "regeocode": {'),
            (5, 100.0, 30.0, json.dumps({"status": "1"}))]
    return spark.createDataFrame(rows, "response_id long, lon double, lat double, body string")


def test_validation_flags(spark):
    got = {r.response_id: (r.parsed, r.status, r.usable)
           for r in geo_response_validation(_answers(spark)).collect()}
    assert got == {1: (True, 1, True), 2: (True, 1, True), 3: (True, 0, False),
                   4: (False, None, False), 5: (True, 1, False)}


def test_poi_counts_skip_non_objects_and_non_strings(spark):
    areas = {r.businessarea: r.n for r in poi_business_area_counts(_answers(spark)).collect()}
    assert areas == {"X": 2, "Y": 1, "Z": 1}
    tags = {r.tag: r.weight for r in poi_type_tags(_answers(spark)).collect()}
    assert tags == {"TYPEa;b": 1, "TYPEc;d": 1, "TYPEa": 1}


def test_type_tokens_split_per_poi_or_fused(spark):
    per_poi = {(r.response_id, r.type): r.n for r in poi_type_counts(_answers(spark)).collect()}
    assert per_poi == {(1, "a"): 1, (1, "b"): 1, (1, "c"): 1, (1, "d"): 1, (2, "a"): 1}
    fused = {(r.response_id, r.type): r.n
             for r in poi_type_counts_fused(_answers(spark)).collect()}
    # Answers 3 and 5 are objects without usable POIs; answer 4 is no JSON.
    assert fused == {(1, "a"): 1, (1, "b,c"): 1, (1, "d,"): 1, (2, "a"): 1, (3, ""): 1, (5, ""): 1}


def test_cache_refresh_keeps_existing_cells_and_is_idempotent(spark):
    answers = _answers(spark)
    cache = spark.createDataFrame([("wwfmze", ["kept"])], "cell string, areas array<string>")
    once = refresh_geo_cache(cache, answers)
    twice = refresh_geo_cache(once, answers)
    a = sorted((r.cell, tuple(r.areas)) for r in once.collect())
    b = sorted((r.cell, tuple(r.areas)) for r in twice.collect())
    assert a == b
    assert ("wwfmze", ("kept",)) in a
    assert ("wwfmze", ("A1", "A2")) not in a
    assert all(len(areas) > 0 for _, areas in a)
    # Answer 1 is usable but its cell is already cached; answer 2 has no names.
    assert len(a) == 1


def test_only_one_complete_object_parses(spark):
    # Made-up answer bodies: trailing junk, two objects, a boolean status.
    rows = [(1, 0.0, 0.0, '{"status": "1", "regeocode": {}} junk'),
            (2, 0.0, 0.0, '{"status": 1}{"status": 2}'),
            (3, 0.0, 0.0, '{"status": true, "regeocode": {}}'),
            (4, 0.0, 0.0, '  {"status": 2, "regeocode": {}}  '),
            (5, 0.0, 0.0, '{"status": 1, "regeocode": {}}}'),
            (6, 0.0, 0.0, '{"status": 1},{"status": 2}')]
    df = spark.createDataFrame(rows, "response_id long, lon double, lat double, body string")
    got = {r.response_id: (r.parsed, r.status, r.usable) for r in geo_response_validation(df).collect()}
    assert got[1] == (False, None, False)
    assert got[2] == got[5] == got[6] == (False, None, False)
    assert got[3] == (True, None, False)
    assert got[4] == (True, 2, True)


def test_placeholders_count_failed_answers_and_odd_values(spark):
    got = {r.businessarea: r.n for r in poi_business_area_counts_with_placeholders(_answers(spark)).collect()}
    # Answers 3 and 5 are unusable; answer 1 has an empty-array value; answer 4 is no JSON.
    assert got == {"X": 2, "Y": 1, "Z": 1, "[]": 1, "": 2}


def test_any_number_but_zero_makes_an_answer_usable(spark):
    # Made-up answers with fractional, large and zero statuses.
    statuses = ["0.5", '"1.5"', "10000000000", "0", '"0"', '"x"', "null"]
    rows = [(i, f'{{"status": {x}, "regeocode": {{"pois": [{{"type": "t"}}]}}}}') for i, x in enumerate(statuses)]
    df = spark.createDataFrame(rows, "response_id long, body string")
    assert {r.response_id for r in poi_type_counts(df).collect()} == {0, 1, 2}
