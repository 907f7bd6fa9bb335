"""A log store that takes in deliveries of raw lines, each once.

A delivery is known by its content: the same lines, in any order and with any copies, make the
same delivery, and taking it in again adds nothing. Each delivery has a folder of its own with

* ``output=log``: its rows, stored by request day;
* ``output=quarantine``: the lines that were dropped or had invalid numbers;
* ``output=totals``: lines per day, written last. It marks the delivery as taken in.

So earlier deliveries are never touched, and one that failed half-way is invisible.
Days are those that ``requestdate`` begins with, null where that is no valid date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.activity import request_day
from adlens.session import discard, scratch_path, stored
from adlens.sinks.versions import Versions, write_part
from adlens.sources.adlog import checked_lines, kept_rows, rejected_lines
from adlens.sources.schema import AD_LOG_FIELDS, AD_LOG_SCHEMA

_DATE_FIELD = [name for name, _ in AD_LOG_FIELDS].index("requestdate")
_TOTALS = "day string, lines long, dropped_lines long, stored_rows long, zeroed_rows long"


def _deliveries(spark: SparkSession, store: str) -> Versions:
    return Versions(spark, store, last="output=totals", folder="_deliveries/delivery=", number="attempt=")


def take_in(lines: DataFrame, store: str) -> str:
    """Store a delivery (``line_no``, ``value``; rows of one ``line_no`` are copies) and return its name."""
    spark = lines.sparkSession
    lines = lines.select("line_no", "value").dropDuplicates(["line_no"])
    hashes = [F.sum(h.cast("decimal(20,0)")) for h in (F.xxhash64("value"), F.xxhash64(F.lit(1), "value"))]
    n, *sums = lines.agg(F.count("*"), *hashes).first()
    name = f"{n}-" + "".join(f"{int(x or 0) % 2**64:016x}" for x in sums)
    deliveries = _deliveries(spark, store)
    if name in deliveries.newest():
        return name
    date = F.get(F.split("value", ",", -1), F.lit(_DATE_FIELD))
    dated = lines.select("line_no", "value", date.alias("date"))
    scratch = scratch_path(spark, "delivery")
    # The date of dropped lines counts as well, so it is taken from the line itself.
    checked = stored(checked_lines(dated, "date").withColumn("day", request_day("date").cast("string")), scratch)
    folder = deliveries.start(name)
    write_part(kept_rows(checked, "day"), f"{folder}/output=log", ("day",))
    write_part(rejected_lines(checked), f"{folder}/output=quarantine")
    totals = checked.groupBy("day").agg(
        F.count("*").alias("lines"), F.count_if(F.col("reason").eqNullSafe("too_few_fields")).alias("dropped_lines"),
        F.count_if(~F.col("reason").eqNullSafe("too_few_fields")).alias("stored_rows"),
        F.count_if(F.col("reason").eqNullSafe("bad_number")).alias("zeroed_rows"))
    write_part(totals, f"{folder}/output=totals")
    discard(spark, scratch)
    return name


def _read(spark: SparkSession, store: str, output: str, schema: str) -> DataFrame:
    folders = [f"{folder}/output={output}" for folder in _deliveries(spark, store).newest().values()]
    empty = spark.createDataFrame([], schema)
    if not folders:
        return empty
    return spark.read.schema(schema).option("basePath", f"{store.rstrip('/')}/_deliveries").parquet(*folders).select(empty.columns)


def read_log(spark: SparkSession, store: str) -> DataFrame:
    """The typed log of all deliveries, with the column ``day`` by which readers can prune it."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in AD_LOG_SCHEMA.fields)
    return _read(spark, store, "log", f"{columns}, day string")


def daily_totals(spark: SparkSession, store: str) -> DataFrame:
    """Per day: lines delivered, dropped, stored, and stored with invalid numbers set to 0."""
    counts = ("lines", "dropped_lines", "stored_rows", "zeroed_rows")
    return _read(spark, store, "totals", _TOTALS).groupBy("day").agg(*(F.sum(c).alias(c) for c in counts))
