"""Locations of the log tables under a dataset folder.

A dataset folder holds one Parquet table per log: ``io_raw`` (downloads),
``up_raw`` (uploads), ``io_dump`` (a saved text dump of the download table,
one line per row) and ``buckets`` (the bucket catalogue).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from objlog.sources.dump import read_dump
from objlog.sources.hours import read_log_partitions

DOWNLOAD_LOG = "io_raw"
UPLOAD_LOG = "up_raw"
DOWNLOAD_DUMP = "io_dump"
BUCKETS = "buckets"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def download_log(spark: SparkSession, root: str) -> DataFrame:
    """Raw download log with its export ``date`` and ``hour``."""
    return read_log_partitions(spark, table_path(root, DOWNLOAD_LOG))


def upload_log(spark: SparkSession, root: str) -> DataFrame:
    """Raw upload log with its export ``date`` and ``hour``."""
    return read_log_partitions(spark, table_path(root, UPLOAD_LOG))


def dump_lines(spark: SparkSession, root: str, cache: bool = False) -> DataFrame:
    """Lines of the saved download dump."""
    lines = read_dump(spark, table_path(root, DOWNLOAD_DUMP))
    return lines.cache() if cache else lines


def bucket_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, BUCKETS))
