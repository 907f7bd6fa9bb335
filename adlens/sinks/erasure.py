"""Deletion requests: the log and the profiles without the rows of certain devices.

A row belongs to a requested device ID if it bears that ID, or the same ID with the text after its
two-letter prefix hashed by md5 or sha1. Both tables are written as new versions beside the old
ones, and readers change over once a version is whole. A run that fails half-way can be repeated.
Older versions still hold the removed rows; ``outdated`` names their folders for the owner to delete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.device_ids import all_user_ids
from adlens.operators.absence import without
from adlens.session import scratch_path, stored
from adlens.sinks.versions import Versions, write_part


def _form(hashed: bool, prefix: Column, rest: Column) -> Column:
    return F.struct(F.lit(hashed).alias("hashed"), F.concat(prefix, rest).alias("value"))


def _split(device_id: str) -> tuple[Column, Column]:
    return F.substring(device_id, 1, 2), F.substr(F.col(device_id), F.lit(3))


def _requested_forms(requests: DataFrame) -> DataFrame:
    """``(user_id, form)``: each requested ID as it stands and hashed."""
    prefix, rest = _split("user_id")
    data = rest.cast("binary")
    forms = F.array(_form(False, prefix, rest), _form(True, prefix, F.md5(data)), _form(True, prefix, F.sha1(data)))
    return requests.where("user_id is not null").select("user_id").distinct().select("user_id", F.explode(forms).alias("form"))


def _belonging(marked: DataFrame, forms: DataFrame) -> DataFrame:
    """``(_ids, n, user_id)``: sets of device IDs, the number of rows with each, and the requests they belong to.

    Rows with the same IDs count as one from the start, so an ID on very many rows costs little.
    """
    sets = marked.where("size(_ids) > 0").groupBy("_ids").agg(F.count("*").alias("n"))
    prefix, rest = _split("id")
    own = F.array(_form(False, prefix, rest), _form(True, prefix, F.lower(rest)))
    each = sets.select("_ids", "n", F.explode("_ids").alias("id")).select("_ids", "n", F.explode(own).alias("form"))
    return each.join(forms, "form").select("_ids", "n", "user_id").distinct()


def erase_devices(log: DataFrame, profiles: DataFrame, requests: DataFrame, store: str) -> DataFrame:
    """Write both tables to ``store`` without the rows of the ``user_id`` in ``requests``.

    Returns ``user_id, log_rows, profile_rows`` per requested ID: the rows removed for it. A row that
    belongs to several requests counts for each. Null requests ask for nothing; rows without an ID stay.
    """
    spark = log.sparkSession
    scratch = scratch_path(spark, "erasure")
    forms = stored(_requested_forms(requests), f"{scratch}/forms")
    report = forms.select("user_id").distinct()
    for table, rows, ids in (("log", log, all_user_ids()), ("profile", profiles, F.array_compact(F.array("user_id")))):
        marked = rows.withColumn("_ids", ids)
        found = stored(_belonging(marked, forms), f"{scratch}/{table}-found")
        gone = stored(found.select("_ids").distinct(), f"{scratch}/{table}-gone")
        write_part(without(marked, gone, "_ids").select(rows.columns), Versions(spark, store).start(table))
        removed = found.groupBy("user_id").agg(F.sum("n").alias(f"{table}_rows"))
        report = report.join(removed, "user_id", "left")
    return report.select("user_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("log_rows", "profile_rows")))


def read_kept(spark: SparkSession, store: str, table: str) -> DataFrame:
    """The newest whole version of the ``log`` or ``profile`` table."""
    return spark.read.parquet(Versions(spark, store).newest()[table])


def outdated(spark: SparkSession, store: str) -> list[str]:
    """Folders of older versions, which still hold removed rows."""
    return Versions(spark, store).outdated(keep=1)
