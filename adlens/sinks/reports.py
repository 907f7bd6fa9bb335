"""Writing reports out: text lines, JSON folders and relational tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.funnel import METRICS


def _key_text(keys: list[str]) -> Column:
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys]
    if len(parts) == 1:
        return parts[0]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def decimal_text(metric: Column) -> Column:
    """A number as a plain decimal with at least one digit behind the point: ``3.0``, ``0.05``."""
    return F.regexp_replace(metric.cast("decimal(38,6)").cast("string"), r"(\.\d+?)0+$", "$1")


def report_lines(report: DataFrame, keys: list[str], metrics: list[str] = METRICS) -> DataFrame:
    """One text line per group: the key, then every metric printed as a decimal.

    A single key prints as itself, several keys as ``(a,b)``; null prints as
    ``null``. A count of 3 reads ``3.0``.
    """
    values = [decimal_text(F.col(m)) for m in metrics]
    return report.select(F.concat_ws(",", _key_text(keys), *values).alias("value"))


def dimension_lines(report: DataFrame, metrics: list[str] = METRICS) -> DataFrame:
    """``dimension`` and ``line`` for each row of a report over several dimensions.

    The app's key is its name; any other is the pair ``(key1,key2)``.
    """
    first, second = (F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in ("key1", "key2"))
    key = F.when(F.col("dimension") == "app", first).otherwise(F.concat(F.lit("("), first, F.lit(","), second, F.lit(")")))
    return report.select("dimension", F.concat_ws(",", key, *(decimal_text(F.col(m)) for m in metrics)).alias("line"))


def write_report_text(report: DataFrame, keys: list[str], path: str,
                      metrics: list[str] = METRICS) -> None:
    """Write :func:`report_lines` as text files; fails if ``path`` exists."""
    report_lines(report, keys, metrics).write.mode("errorifexists").text(path)


def write_report_json(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write JSON lines, optionally in folders partitioned by the given columns.

    Reports hold one row per group, so rows are first clustered by the
    partition columns and each folder gets one file instead of one per task.
    An empty-string partition value is stored as Hive's default partition and
    reads back as null.
    """
    if partition_by:
        df.repartition(*partition_by).write.mode("errorifexists")\
            .partitionBy(*partition_by).json(path)
    else:
        df.write.mode("errorifexists").json(path)


def write_report_jdbc(df: DataFrame, url: str, table: str,
                      properties: dict[str, str] | None = None,
                      max_connections: int = 8) -> None:
    """Append the rows to a relational table; existing rows stay.

    Connection settings (user, password, driver class) come from the caller.
    At most ``max_connections`` tasks write at once, each in batches within
    its own transaction, so a wide shuffle does not open hundreds of
    connections to the database.
    """
    props = {"numPartitions": str(max_connections), "batchsize": "1000", **(properties or {})}
    df.write.mode("append").jdbc(url=url, table=table, properties=props)
