"""Ingest of raw ad-log lines into the typed 85-column log.

A raw line holds 85 comma-separated fields with no quoting. Lines with fewer
fields are dropped; fields beyond the 85th are ignored. Text fields are kept
as they are; numeric fields are parsed strictly and become 0 when invalid
(see :mod:`adlens.functions.numbers`). Lines that are dropped, or that have an
invalid numeric field, are listed by :func:`ingest_rejects` for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.numbers import (
    is_double_text, is_int_text, parse_double_text, parse_int_text,
)
from adlens.sources.schema import AD_LOG_FIELD_COUNT, AD_LOG_FIELDS, AD_LOG_SCHEMA

FIELD_SEPARATOR = ","


def _fields(value: Column | str = "value") -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.split(value, FIELD_SEPARATOR, -1)


def _typed(field: Column, kind: str) -> Column:
    if kind == "int":
        return parse_int_text(field)
    if kind == "double":
        return parse_double_text(field)
    return field


def parse_ad_log(lines: DataFrame) -> DataFrame:
    """Turn raw lines (a ``value`` column) into the typed ad log."""
    split = lines.select(_fields().alias("f")).where(F.size("f") >= AD_LOG_FIELD_COUNT)
    return split.select(
        *[_typed(F.get(F.col("f"), i), kind).alias(name)
          for i, (name, kind) in enumerate(AD_LOG_FIELDS)]
    )


def _invalid_numbers(f: Column) -> Column:
    """Names of the numeric fields whose text is not valid for their type, in schema order."""
    checks = []
    for i, (name, kind) in enumerate(AD_LOG_FIELDS):
        if kind == "int":
            checks.append(F.when(~is_int_text(F.get(f, i)), F.lit(name)))
        elif kind == "double":
            checks.append(F.when(~is_double_text(F.get(f, i)), F.lit(name)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


REJECT_COLUMNS = ("line_no", "reason", "n_fields", "bad_columns")


def checked_lines(lines: DataFrame, *also: str) -> DataFrame:
    """Each line parsed once: the typed log columns, null for dropped lines, and those that
    :func:`ingest_rejects` lists, whose ``reason`` is null for good lines. Columns named in
    ``also`` stay."""
    f, n_fields = F.col("f"), F.size("f")
    whole = n_fields >= AD_LOG_FIELD_COUNT
    bad = F.when(whole, _invalid_numbers(f)).otherwise(F.array().cast("array<string>"))
    parsed = lines.select("line_no", *also, _fields().alias("f")).select(
        "line_no", *also, n_fields.alias("n_fields"), bad.alias("bad_columns"),
        *[F.when(whole, _typed(F.get(f, i), kind)).alias(name) for i, (name, kind) in enumerate(AD_LOG_FIELDS)])
    reason = F.when(F.col("n_fields") < AD_LOG_FIELD_COUNT, "too_few_fields").when(F.size("bad_columns") > 0, "bad_number")
    return parsed.withColumn("reason", reason)


def kept_rows(checked: DataFrame, *also: str) -> DataFrame:
    """The typed log in the result of :func:`checked_lines`, with further columns if named."""
    return checked.where(F.col("n_fields") >= AD_LOG_FIELD_COUNT).select(*(n for n, _ in AD_LOG_FIELDS), *also)


def rejected_lines(checked: DataFrame) -> DataFrame:
    """The lines to quarantine in the result of :func:`checked_lines`."""
    return checked.where("reason is not null").select(*REJECT_COLUMNS)


def ingest_rejects(lines: DataFrame) -> DataFrame:
    """Lines that ingest drops or silently zeroes, one row per input line.

    ``reason`` is ``too_few_fields`` for lines under 85 fields and
    ``bad_number`` for lines where a numeric field is not valid text for its
    type; ``bad_columns`` names those fields in schema order.
    """
    f = F.col("f")
    bad = _invalid_numbers(f)
    n_fields = F.size(f)
    short = n_fields < AD_LOG_FIELD_COUNT
    return (
        lines.select("line_no", _fields().alias("f"))
        .select(
            "line_no",
            n_fields.alias("n_fields"),
            F.when(short, F.array().cast("array<string>")).otherwise(bad).alias("bad_columns"),
        )
        .select(
            "line_no",
            F.when(F.col("n_fields") < AD_LOG_FIELD_COUNT, F.lit("too_few_fields"))
            .when(F.size("bad_columns") > 0, F.lit("bad_number"))
            .alias("reason"),
            "n_fields",
            "bad_columns",
        )
        .where(F.col("reason").isNotNull())
    )


def scan_ad_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed ad log from Parquet."""
    return spark.read.parquet(path)


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Read raw log text files as a ``value`` column."""
    return spark.read.text(path)


def write_ad_log(log: DataFrame, out_path: str) -> None:
    """Write the typed log as Snappy Parquet; fails if the path already exists."""
    log.select([F.col(f.name).cast(f.dataType) for f in AD_LOG_SCHEMA.fields])\
        .write.mode("errorifexists").option("compression", "snappy").parquet(out_path)
