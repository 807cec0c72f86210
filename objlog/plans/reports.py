"""Traffic, upload, log-health and graph reports over a dataset folder.

Each job reads the raw logs (and the bucket catalogue where needed), parses
only the fields it uses - the optimizer prunes the rest of the parse - and
returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objlog.operators import catalog, forecast, graph, parse, quality, sketches, traffic, uploads
from objlog.plans import tables
from objlog.schemas import PARTITION_COLUMNS, RAW_LOG_COLUMNS
from objlog.sources.hours import HourRange, missing_hours, read_range_partitions
from objlog.workspace import fresh_dir


def _dl(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Raw download rows with the named derived fields (all when none named)."""
    return parse.download_fields(tables.download_log(spark, root), columns=list(columns) or None)


def _up(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Raw upload rows with the named derived fields (all when none named)."""
    return parse.upload_fields(tables.upload_log(spark, root), list(columns) or None)


def _buckets(spark: SparkSession, root: str) -> DataFrame:
    return tables.bucket_catalogue(spark, root)


# --- download traffic -------------------------------------------------------------

def request_count_by_status_hour(spark: SparkSession, root: str) -> DataFrame:
    return traffic.request_count_by_status_hour(_dl(spark, root, "req_epoch"))


def traffic_by_uid_day(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_by_uid_day(_dl(spark, root, "uid", "req_epoch", "fsize"))


def traffic_by_host_hour(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_by_host_hour(_dl(spark, root, "domain", "req_epoch", "fsize"))


def traffic_by_bucket_day(spark: SparkSession, root: str) -> DataFrame:
    return catalog.traffic_by_bucket_day(_dl(spark, root, "domain", "req_epoch", "fsize"), _buckets(spark, root))


def unmatched_hosts(spark: SparkSession, root: str) -> DataFrame:
    return catalog.unmatched_hosts(_dl(spark, root, "domain"), _buckets(spark, root))


def top_objects_by_downloads(spark: SparkSession, root: str) -> DataFrame:
    return traffic.top_objects_by_downloads(_dl(spark, root, "domain", "key"))


def top_uids_by_bytes(spark: SparkSession, root: str) -> DataFrame:
    return traffic.top_uids_by_bytes(_dl(spark, root, "uid", "fsize"))


def top_client_ips(spark: SparkSession, root: str) -> DataFrame:
    return traffic.top_client_ips(_dl(spark, root, "client"))


def top_user_agents(spark: SparkSession, root: str) -> DataFrame:
    return traffic.top_user_agents(_dl(spark, root, "user_agent"))


def error_rate_by_host_hour(spark: SparkSession, root: str) -> DataFrame:
    return traffic.error_rate_by_host_hour(_dl(spark, root, "domain", "req_epoch"))


def cdn_share_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return traffic.cdn_share_by_hour(_dl(spark, root, "req_epoch", "x_from_cdn"))


def scheme_share_by_host(spark: SparkSession, root: str) -> DataFrame:
    return traffic.scheme_share_by_host(_dl(spark, root, "domain", "scheme"))


def content_type_traffic_day(spark: SparkSession, root: str) -> DataFrame:
    return traffic.content_type_traffic_day(_dl(spark, root, "content_type", "req_epoch", "fsize"))


def file_type_traffic_day(spark: SparkSession, root: str) -> DataFrame:
    return traffic.file_type_traffic_day(_dl(spark, root, "file_type", "req_epoch", "fsize"))


def distinct_clients_by_host_day(spark: SparkSession, root: str) -> DataFrame:
    return traffic.distinct_clients_by_host_day(_dl(spark, root, "domain", "client", "req_epoch"))


def distinct_clients_approx(spark: SparkSession, root: str) -> DataFrame:
    return traffic.distinct_clients_approx(_dl(spark, root, "domain", "client", "req_epoch"))


def distinct_objects_by_uid_day(spark: SparkSession, root: str) -> DataFrame:
    return traffic.distinct_objects_by_uid_day(_dl(spark, root, "uid", "key", "req_epoch"))


def mean_speed_by_host_day(spark: SparkSession, root: str) -> DataFrame:
    return traffic.mean_speed_by_host_day(_dl(spark, root, "domain", "req_epoch", "fsize"))


def speed_by_cdn_hour(spark: SparkSession, root: str) -> DataFrame:
    return traffic.speed_by_cdn_hour(_dl(spark, root, "req_epoch", "fsize", "x_from_cdn"))


def speed_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return traffic.speed_percentiles_approx(_dl(spark, root, "req_epoch", "fsize"))


def resptime_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return traffic.resptime_percentiles_approx(_dl(spark, root, "domain", "req_epoch"))


def slowest_large_downloads(spark: SparkSession, root: str) -> DataFrame:
    return traffic.slowest_large_downloads(parse.finished(parse.download_fields(
        tables.download_log(spark, root).where(traffic.ok_get()), columns=["reqid", "host", "key", "fsize"])))


def heavy_hitter_objects_approx(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Per request day, objects taking at least ``share`` of successful downloads."""
    f = traffic.timed(_dl(spark, root, "req_epoch", "key", "domain")).where(traffic.ok_get())
    items = f.select(traffic.day_of().alias("day"), F.col("domain").alias("host"), "key")
    return sketches.heavy_hitters(items, share=share)


def client_account_groups(spark: SparkSession, root: str) -> DataFrame:
    return graph.account_groups(_dl(spark, root, "uid", "client"))


def download_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.download_volume_forecast(_dl(spark, root, "domain", "req_epoch", "fsize"), _buckets(spark, root))


def anomalous_speed_periods(spark: SparkSession, root: str) -> DataFrame:
    return forecast.anomalous_speed_periods(_dl(spark, root, "domain", "req_epoch", "fsize"))


# --- uploads ----------------------------------------------------------------------

def upload_count_by_bucket_hour(spark: SparkSession, root: str) -> DataFrame:
    return uploads.upload_count_by_bucket_hour(_up(spark, root, "bucket", "key", "req_epoch"))


def upload_failures_by_uid_day(spark: SparkSession, root: str) -> DataFrame:
    return uploads.upload_failures_by_uid_day(_up(spark, root, "uid", "req_epoch"))


def uploads_by_uid_day(spark: SparkSession, root: str) -> DataFrame:
    return uploads.uploads_by_uid_day(_up(spark, root, "uid", "key", "req_epoch"))


def form_upload_share_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return uploads.form_upload_share_by_hour(_up(spark, root, "req_epoch"))


def upload_to_first_download(spark: SparkSession, root: str) -> DataFrame:
    return uploads.upload_to_first_download(_up(spark, root, "bucket", "key", "req_epoch"),
                                            _dl(spark, root, "domain", "key", "req_epoch"), _buckets(spark, root))


def upload_speed_report(spark: SparkSession, root: str) -> DataFrame:
    """Per 10-minute bucket, summed speed and count of stored uploads."""
    return uploads.upload_speed_report(_up(spark, root, "key", "stored_size"))


def upload_owner_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return uploads.upload_owner_mismatch(_up(spark, root, "uid", "bucket"), _buckets(spark, root))


# --- log health -------------------------------------------------------------------

def header_key_inventory(spark: SparkSession, root: str) -> DataFrame:
    return quality.header_key_inventory(("io", tables.download_log(spark, root)),
                                        ("up", tables.upload_log(spark, root)))


def missing_hours_in_range(spark: SparkSession, root: str, date_from: str = "2026-03-08",
                           hour_from: int = 18, date_to: str | None = "2026-03-10",
                           hour_to: int | None = 6) -> DataFrame:
    """Hours of a validated export range for which the download log has no rows."""
    rng = HourRange.of(date_from, hour_from, date_to, hour_to)
    log = read_range_partitions(spark, tables.table_path(root, tables.DOWNLOAD_LOG), rng)
    return missing_hours(spark, log, rng)


def late_rows_by_partition(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_rows_by_partition(_dl(spark, root, "req_epoch"))


def duplicate_rows_by_partition(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_rows_by_partition(tables.download_log(spark, root))


def redelivered_requests(spark: SparkSession, root: str) -> DataFrame:
    return quality.redelivered_requests(_dl(spark, root, "reqid"))


def dedup_download_log(spark: SparkSession, root: str) -> DataFrame:
    """The download table with repeated and redelivered log lines removed."""
    return quality.dedup_downloads(tables.download_log(spark, root))


def malformed_rows_quarantine(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write defective raw download rows with their defects; return rows per defect."""
    target = quarantine_dir or fresh_dir(spark, "download-quarantine")
    flagged = quality.defects(tables.download_log(spark, root))
    (flagged.where(F.size("defects") > 0).select(*RAW_LOG_COLUMNS, *PARTITION_COLUMNS, "defects")
     .write.mode("errorifexists").parquet(target))
    return quality.defect_counts(spark.read.parquet(target))

