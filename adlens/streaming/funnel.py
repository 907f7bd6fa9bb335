"""Streaming funnel reports over an ad log folder that keeps receiving files.

The running totals live in the state store under the checkpoint location, so
a stopped query resumes where it left off: files already processed are not
read again and no row is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import funnel
from adlens.streaming.tables import read_current, run_to_completion, write_epochs

REGION_KEYS = ["provincename", "cityname"]
HOURLY_APP_KEYS = ["window_start", "window_end", "appid"]


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.isFile(hpath)


def read_log_stream(spark: SparkSession, log_path: str, files_per_batch: int | None = None) -> DataFrame:
    """The ad log as a stream of rows (schema taken from the existing files).

    ``log_path`` is normally a folder that keeps receiving Parquet files; a
    single Parquet file is streamed by watching its folder for that name.
    """
    schema = spark.read.parquet(log_path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, log_path):
        folder, name = log_path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(log_path)


def region_funnel_stream(log_stream: DataFrame) -> DataFrame:
    """Running funnel totals per province and city."""
    return funnel.report_region(log_stream)


def hourly_app_funnel_stream(log_stream: DataFrame, lateness: str = "3 days",
                             window: str = "1 hour") -> DataFrame:
    """Funnel per app and event-time hour, with a watermark on ``requestdate``.

    Rows later than ``lateness`` behind the newest event time are dropped and
    the state of closed windows is released, so state stays bounded.
    """
    timed = log_stream.withColumn("event_time", F.try_to_timestamp("requestdate", F.lit("yyyy-MM-dd HH:mm:ss")))\
        .where(F.col("event_time").isNotNull())\
        .withWatermark("event_time", lateness)
    report = timed.groupBy(F.window("event_time", window).alias("w"), "appid")\
        .agg(*funnel.metric_aggregates())
    return report.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "appid", *funnel.METRICS)


def undated_rows(log_stream: DataFrame) -> DataFrame:
    """Rows whose ``requestdate`` is no time; event-time reports leave them out."""
    return log_stream.where(F.try_to_timestamp("requestdate", F.lit("yyyy-MM-dd HH:mm:ss")).isNull())


def start_update_stream(result: DataFrame, out_path: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None):
    """Start writing an aggregation's changed groups to ``out_path`` epoch by epoch."""
    writer = result.writeStream.outputMode("update")\
        .option("checkpointLocation", checkpoint)\
        .foreachBatch(write_epochs(out_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_region_funnel_stream(spark: SparkSession, log_path: str, out_path: str, checkpoint: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Process every log file available now, then return the current report."""
    q = start_update_stream(region_funnel_stream(read_log_stream(spark, log_path, files_per_batch)),
                            out_path, checkpoint)
    run_to_completion(q)
    return read_current(spark, out_path, REGION_KEYS)


def run_hourly_app_funnel_stream(spark: SparkSession, log_path: str, out_path: str, checkpoint: str,
                                 files_per_batch: int | None = None,
                                 lateness: str = "3 days") -> DataFrame:
    """Process every log file available now, then return the current hourly report.

    Rows without a valid time go to ``<out_path>_quarantine``.
    """
    undated = undated_rows(read_log_stream(spark, log_path, files_per_batch)).writeStream\
        .option("checkpointLocation", f"{checkpoint}_quarantine").trigger(availableNow=True)\
        .format("parquet").start(f"{out_path.rstrip('/')}_quarantine")
    run_to_completion(undated)
    q = start_update_stream(
        hourly_app_funnel_stream(read_log_stream(spark, log_path, files_per_batch), lateness),
        out_path, checkpoint)
    run_to_completion(q)
    return read_current(spark, out_path, HOURLY_APP_KEYS)
