"""Dictionary and stop-word loading from line tables and text files."""

from __future__ import annotations

import os

from adlens.sources.dictionaries import app_dictionary, read_lines, stopword_set


def _lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_no long, value string")


def test_app_dictionary_split_rules(spark):
    # Made-up dictionary lines: tabs, doubled separators, a U+3000 inside a name,
    # trailing separators, a short line and a repeated app id.
    lines = _lines(spark, [
        "1\tAlpha\tx\tv1\tA1\tpkg",
        "2 Beta  x v1 A2",
        "3\tGam　ma\tx\tv1\tA3",
        "4\tDelta\tx\tv1\t",
        "5 short line",
        "6\tAlpha2\tx\tv1\tA1\t",
        "",
    ])
    keep = {r.appid: r.appname for r in app_dictionary(lines, keep_trailing_empty=True).collect()}
    assert keep == {"A1": "Alpha2", "v1": "Beta", "A3": "Gam　ma", "": "Delta"}
    drop = {r.appid: r.appname for r in app_dictionary(lines, keep_trailing_empty=False).collect()}
    assert drop == {"A1": "Alpha2", "v1": "Beta", "A3": "Gam　ma"}


def test_stopwords_are_exact(spark):
    words = {r.word for r in stopword_set(_lines(spark, ["ab", "ab ", "AB", "ab", ""])).collect()}
    assert words == {"ab", "ab ", "AB", ""}


def test_read_lines_orders_lines_by_position(spark, tmp_dir):
    path = os.path.join(tmp_dir, "dict.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("1\tOld\tx\tv\tA9\n2\tNew\tx\tv\tA9\n")
    got = {r.appid: r.appname for r in app_dictionary(read_lines(spark, path)).collect()}
    assert got == {"A9": "New"}
