"""Shared fixtures: one local Spark session and the test data folders.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` data
sets comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

from adlens.sources.tables import AD_TABLES

SCALES = ("sf0.001", "odd")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("adlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="adlens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="adlens-test-")


def shuffled_bytes(spark, work) -> int:
    """The size of the shuffle files that calling ``work`` leaves if no table is small enough to go to all tasks unasked."""
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def files() -> dict[Path, int]:
        return {f: f.stat().st_size for folder in folders for f in Path(folder).rglob("shuffle_*.data")}

    before = files()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        work()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return sum(size for file, size in files().items() if file not in before)


def normalize(value):
    """Turn Spark and DuckDB values into comparable plain Python values."""
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    return value


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def spark_rows(df):
    return sorted((normalize(r) for r in df.collect()), key=sort_key)


def duckdb_rows(sql: str, base: str):
    con = duckdb.connect()
    for name in AD_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return sorted((normalize(r) for r in rows), key=sort_key)


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"row differs:\n  got      {a}\n  expected {e}"
