"""Helpers around reading and writing: JSON folders."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adlens.sinks.reports import write_report_json


def test_json_folders_by_partition_read_back(spark, tmp_dir):
    rows = [(3, "P", "C"), (2, "", "C"), (1, "P", None)]
    df = spark.createDataFrame(rows, "ct long, provincename string, cityname string")
    out = os.path.join(tmp_dir, "json")
    write_report_json(df, out, ("provincename", "cityname"))
    back = {(r.ct, r.provincename, r.cityname) for r in spark.read.json(out).collect()}
    # An empty partition value is stored as the default partition and reads back as null.
    assert back == {(3, "P", "C"), (2, None, "C"), (1, "P", None)}
    folders = [d for d in os.listdir(out) if d.startswith("provincename=")]
    assert len(folders) == 2
