"""Durable result tables for streaming aggregations.

A streaming aggregation in update mode emits, per micro-batch, the groups
whose totals changed, each with its full running total (the totals live in
Spark's checkpointed state store). :func:`write_epochs` stores each
micro-batch under its own ``epoch=<id>`` folder; replaying a batch after a
failure overwrites that folder, so no change is applied twice.
:func:`read_current` reads the table as of the newest epoch: for each key,
the row from the latest epoch that touched it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_epochs(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path/epoch=<id>``."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")
    return write


def read_current(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The latest row per key over all stored epochs."""
    changes = spark.read.parquet(path)
    values = [c for c in changes.columns if c not in keys and c != "epoch"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_to_completion(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
