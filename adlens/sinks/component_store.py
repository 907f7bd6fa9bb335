"""Identity components kept up to date day by day.

Each day's folder holds

* ``files``: the log files that its components take in, by path, size and time;
* ``waiting``: links of rows in these files that are dated later;
* ``components``: every device ID with its component, written last.

An update reads only files that the last stored day before it had not seen, whatever dates their
rows bear, so late rows count too. It adds the links that were waiting for this day. The result
is that of a full build, as components only grow or merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.device_ids import all_user_ids
from adlens.operators.graph import connected_components
from adlens.session import scratch_path, stored
from adlens.sinks.versions import Versions, write_part

_FILES = "path string, length long, modificationTime timestamp"
_LINKS = "src string, dst string, day string"


def _days(spark: SparkSession, store: str) -> Versions:
    return Versions(spark, store, last="components")


def dated_links(log: DataFrame) -> DataFrame:
    """``(src, dst, day)``: each row's first device ID linked to each of its IDs, with the earliest day of the link."""
    ids = log.select(all_user_ids().alias("ids"), F.substring("requestdate", 1, 10).alias("day"))
    links = ids.where("size(ids) > 0 and day is not null").select(F.col("ids")[0].alias("src"), F.explode("ids").alias("dst"), "day")
    return links.groupBy("src", "dst").agg(F.min("day").alias("day"))


def read_components(spark: SparkSession, store: str, day: str) -> DataFrame:
    """``(id, component)`` as of the end of ``day``."""
    return spark.read.schema("id string, component string").parquet(f"{_days(spark, store).newest()[day]}/components")


def update_day(spark: SparkSession, log_path: str, store: str, day: str) -> int:
    """Store the components of all log rows dated up to ``day`` and return the number of files read."""
    days = _days(spark, store)
    before = max((d for d in days.newest() if d < day), default=None)
    folder = days.start(day)
    # Listing the files this way reads none of them.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(log_path).select("path", "length", "modificationTime")
    fresh, links, known = files, [], []
    if before is not None:
        last = days.newest()[before]
        seen = spark.read.schema(_FILES).parquet(f"{last}/files")
        fresh = files.join(seen, ["path", "length", "modificationTime"], "left_anti")
        known = [read_components(spark, store, before).select(F.col("id").alias("src"), F.col("component").alias("dst"))]
        links = [spark.read.schema(_LINKS).parquet(f"{last}/waiting")]
    paths = [row["path"] for row in fresh.select("path").collect()]  # names only
    if paths:
        links.append(dated_links(spark.read.parquet(*paths)))
    every = spark.createDataFrame([], _LINKS)
    for part in links:
        every = every.unionByName(part)
    every = stored(every, scratch_path(spark, "identity-links"))
    write_part(files, f"{folder}/files")
    write_part(every.where(F.col("day") > day), f"{folder}/waiting")
    edges = every.where(F.col("day") <= day).select("src", "dst")
    for part in known:
        edges = edges.unionByName(part)
    write_part(connected_components(edges), f"{folder}/components")
    return len(paths)
