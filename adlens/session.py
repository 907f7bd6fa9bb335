"""Session setup and the shared folders that jobs write scratch data to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every adlens job relies on. Adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes and splits skewed join
# partitions (the log has hot apps and a placeholder device ID).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming aggregations keep one state entry per group (per user and tag
    # for the running profiles); RocksDB keeps that state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "adlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the adlens defaults (explicit ``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors must share.

    Only a session within one process (master ``local`` or ``local[n]``) gets a
    temporary folder if none is set.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = sc.getConf().get("spark.checkpoint.dir")
        if not configured and sc.master.partition("[")[0] == "local":
            configured = tempfile.mkdtemp(prefix="adlens-checkpoint-")
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


_made: set[str] = set()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's scratch data."""
    return own_path(f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}")


def own_path(path: str) -> str:
    """Note that this process makes the new folder ``path``, and may delete it."""
    _made.add(path)
    return path


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back.

    This cuts the lineage: a lost executor costs the steps since, not those before.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process made; others stay."""
    if path in _made:
        _made.remove(path)
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
