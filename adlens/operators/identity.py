"""Identity resolution over device IDs.

IDs seen in the same log row belong to the same person. Each row links its
first ID to all of its IDs (a star, k edges for k IDs rather than all
pairs), and connected components over those links merge the IDs of one
person. A component is named by its smallest ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlens.functions.device_ids import all_user_ids, primary_user_id
from adlens.functions.text import not_blank
from adlens.operators.graph import connected_components
from adlens.sources.schema import DEVICE_ID_COLUMNS


def identity_edges(log: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)``: each row's first ID linked to each of its IDs, itself included."""
    ids = log.select(all_user_ids().alias("ids")).where(F.size("ids") > 0)
    return ids.select(F.col("ids")[0].alias("src"), F.explode("ids").alias("dst")).distinct()


def identity_components(log: DataFrame) -> DataFrame:
    """``(id, component)`` for every device ID of the log."""
    return connected_components(identity_edges(log))


def update_identity_components(previous: DataFrame, new_log: DataFrame) -> DataFrame:
    """Bring stored ``(id, component)`` rows up to date with more log rows.

    The stored rows already form stars (each ID points at its component), so
    they enter as edges next to the new rows' links and the algorithm
    converges in a few rounds. Components only grow or merge.
    """
    old = previous.select(F.col("id").alias("src"), F.col("component").alias("dst"))
    return connected_components(old.unionByName(identity_edges(new_log)))


def _row_day(log: DataFrame):
    # A log stored in day folders carries the day as a partition column, and a
    # filter on it reads only the matching folders.
    return F.col("day") if "day" in log.columns else F.substring("requestdate", 1, 10)


def rows_up_to_day(log: DataFrame, day: str) -> DataFrame:
    """Log rows whose ``requestdate`` date (first 10 characters) is on or before ``day``."""
    return log.where(_row_day(log) <= day)


def rows_on_day(log: DataFrame, day: str) -> DataFrame:
    """Log rows dated ``day`` (first 10 characters of ``requestdate``)."""
    return log.where(_row_day(log) == day)


def rows_before_day(log: DataFrame, day: str) -> DataFrame:
    """Log rows dated before ``day``."""
    return log.where(_row_day(log) < day)


def identity_component_sizes(log: DataFrame, components: DataFrame) -> DataFrame:
    """Per component: distinct member IDs and the log rows whose IDs lie in it.

    Rows are first counted per first ID, so the join with the components sees
    one row per ID rather than one per log row.
    """
    n_ids = components.groupBy("component").agg(F.count(F.lit(1)).alias("n_ids"))
    per_first = log.select(primary_user_id(fallback=None).alias("first_id"))\
        .where(F.col("first_id").isNotNull())\
        .groupBy("first_id").agg(F.count(F.lit(1)).alias("n"))
    rows = per_first.join(components, per_first["first_id"] == components["id"])\
        .groupBy("component").agg(F.sum("n").alias("n_rows"))
    return n_ids.join(rows, "component", "left")\
        .select("component", "n_ids", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def shared_device_ids(log: DataFrame, min_partners: int = 20) -> DataFrame:
    """IDs found together with at least ``min_partners`` distinct other IDs.

    Rows are first reduced to their distinct ID sets (with a row count), so a
    placeholder ID seen on millions of rows costs one entry per distinct set.
    Pairs are formed only inside a row's set, at most 15 x 14 per set.
    """
    sets = log.select(F.array_sort(F.array_distinct(all_user_ids())).alias("s"))\
        .where(F.size("s") > 0).groupBy("s").agg(F.count(F.lit(1)).alias("c"))
    pairs = sets.select(F.explode("s").alias("id"), "s", "c")\
        .select("id", F.explode("s").alias("other"), "c")
    return pairs.groupBy("id").agg(
        F.count_distinct(F.when(F.col("other") != F.col("id"), F.col("other"))).alias("n_partners"),
        F.sum(F.when(F.col("other") == F.col("id"), F.col("c"))).cast("long").alias("n_rows"),
    ).where(F.col("n_partners") >= min_partners)


def device_id_coverage(log: DataFrame) -> DataFrame:
    """Per device ID column: rows where it is filled, its distinct values and fill share.

    Each row emits one entry per filled ID column plus one marker that counts
    the row, so the mostly empty ID columns add nothing to the aggregation.
    The per-column results (at most sixteen rows) are then completed with
    zero rows for columns never filled.
    """
    spark = log.sparkSession
    entries = F.array(
        F.struct(F.lit(None).cast("string").alias("id_column"), F.lit(None).cast("string").alias("value")),
        *[F.when(not_blank(c), F.struct(F.lit(c).alias("id_column"), F.col(c).alias("value")))
          for c, _ in DEVICE_ID_COLUMNS],
    )
    stacked = log.select(F.inline(F.array_compact(entries)))
    counted = stacked.groupBy("id_column").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("value").alias("d"))
    zeros = spark.createDataFrame([(c, 0, 0) for c, _ in DEVICE_ID_COLUMNS],
                                  "id_column string, n long, d long")
    per_column = counted.unionByName(zeros).groupBy("id_column")\
        .agg(F.sum("n").alias("n"), F.sum("d").alias("d"))
    # The window spans the sixteen aggregated rows only.
    with_total = per_column.withColumn(
        "total", F.max(F.when(F.col("id_column").isNull(), F.col("n"))).over(Window.partitionBy()))
    return with_total.where(F.col("id_column").isNotNull()).select(
        "id_column", F.col("n").cast("long").alias("filled_rows"),
        F.col("d").cast("long").alias("distinct_values"),
        (F.col("n") / F.col("total")).alias("share"),
    )


def hashed_id_matches(log: DataFrame) -> DataFrame:
    """Per hashed device ID: its rows, and the plain ID of the log that it is the hash of.

    Hashes are compared in lower case, plain IDs are hashed as they stand. Both sides are
    reduced to distinct values before they meet.
    """
    plain = [c for c, _ in DEVICE_ID_COLUMNS if not c.endswith(("md5", "sha1"))]

    def listed(columns: list[tuple[str, str, str]]) -> DataFrame:
        entries = [F.when(not_blank(c), F.struct(F.lit(kind).alias("id_type"), F.lit(how).alias("algorithm"), F.col(c).alias("value")))
                   for c, kind, how in columns]
        return log.select(F.inline(F.array_compact(F.array(*entries))))

    hashed = listed([(c + how, c, how) for c in plain for how in ("md5", "sha1")])\
        .groupBy("id_type", "algorithm", F.translate("value", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("hashed"))\
        .agg(F.count("*").alias("n_rows"))
    known = listed([(c, c, "") for c in plain]).select("id_type", "value").distinct()
    value = F.col("value").cast("binary")
    hashes = F.array(F.struct(F.lit("md5").alias("algorithm"), F.md5(value).alias("hashed")),
                     F.struct(F.lit("sha1").alias("algorithm"), F.sha1(value).alias("hashed")))
    known = known.select("id_type", F.col("value").alias("plain"), F.inline(hashes))
    return hashed.join(known, ["id_type", "algorithm", "hashed"], "left").select("id_type", "algorithm", "hashed", "n_rows", "plain")
