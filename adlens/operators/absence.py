"""Joins that leave the rows in place whose key the other side surely lacks.

A shuffle join moves every row, though most may have no partner. Here the keys of the other
side first become a bitmap of bounded size that all tasks get. Only rows whose bit is set are
moved and joined exactly, so the bitmap never changes a result; where the keys are too many
for it, more rows move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map; 64 of them lie in a row.
BITS = 1 << 25


def _place(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def _marked(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``_maybe``, which is false if ``keys`` lack the value of ``column``."""
    place = F.col("_place")
    words = keys.select(_place(F.col(column)).alias("_place")).groupBy(F.shiftright(place, 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_place & 63 as int))")).alias("_bits"))
    # Equal values of unlike types have unlike hashes.
    own = _place(F.col(column).cast(keys.schema[column].dataType))
    found = rows.withColumn("_place", own).withColumn("_word", F.shiftright(place, 6)).join(F.broadcast(words), "_word", "left")
    return found.withColumn("_maybe", F.coalesce(F.expr("getbit(_bits, cast(_place & 63 as int)) = 1"), F.lit(False)))


def may_match(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` may be among those of ``keys``: all that are, and few others."""
    return _marked(rows, keys, column).where("_maybe").select(rows.columns)


def without(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` is not among those of ``keys``. ``rows`` is read twice, and so are ``keys``, which are best stored."""
    marked = _marked(rows, keys, column)
    absent = marked.where("not _maybe").select(rows.columns)
    checked = marked.where("_maybe").select(rows.columns).join(keys.select(column), column, "left_anti")
    return absent.unionByName(checked.select(rows.columns))
