"""Streaming jobs over a dataset folder.

Each job streams the raw log table of the folder, runs until all of it has
been processed (``availableNow``), and returns the resulting table. Run again
with the same ``folder`` and the query resumes from its checkpoint; with the
default a new folder under the session's checkpoint directory is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objlog.plans import tables
from objlog.streaming import jobs
from objlog.workspace import fresh_dir


def _run(folder: str | None, spark: SparkSession, name: str) -> jobs.StreamRun:
    return jobs.StreamRun.under(folder or fresh_dir(spark, name))


def speed_report_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The 10-minute speed report, maintained incrementally."""
    run = _run(folder, spark, "speed-report-stream")
    raw = jobs.read_log_stream(spark, tables.table_path(root, tables.DOWNLOAD_LOG))
    rows, keys, aggs = jobs.speed_report_rows(raw)
    jobs.run_aggregate(rows, keys, aggs, run).awaitTermination()
    report = jobs.current_report(spark, run, ["datetime"], rows.groupBy(*keys).agg(*aggs).schema)
    return report.select("datetime", F.col("speed").cast("float").alias("speed"), "count")


def download_table_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The download table with export date and hour, appended exactly once per row."""
    run = _run(folder, spark, "download-table-stream")
    raw = jobs.read_log_stream(spark, tables.table_path(root, tables.DOWNLOAD_LOG))
    jobs.download_table_stream(raw, run).awaitTermination()
    return jobs.read_download_table(spark, run)


def error_count_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Requests and server errors per minute of request time."""
    run = _run(folder, spark, "error-count-stream")
    raw = jobs.read_log_stream(spark, tables.table_path(root, tables.DOWNLOAD_LOG))
    rows, keys, aggs = jobs.error_count_rows(raw)
    jobs.run_aggregate(rows, keys, aggs, run).awaitTermination()
    return jobs.current_report(spark, run, ["minute"], rows.groupBy(*keys).agg(*aggs).schema)


def upload_count_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Uploads and stored objects per target bucket and 10 minutes of request time."""
    run = _run(folder, spark, "upload-count-stream")
    raw = jobs.read_log_stream(spark, tables.table_path(root, tables.UPLOAD_LOG))
    rows, keys, aggs = jobs.upload_count_rows(raw)
    jobs.run_aggregate(rows, keys, aggs, run).awaitTermination()
    return jobs.current_report(spark, run, ["bucket", "window"], rows.groupBy(*keys).agg(*aggs).schema)
