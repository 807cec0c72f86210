"""Jobs on storage, delivery and billing: inventory, visits, caches, bandwidth, availability and dumps per account."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objlog.operators import delivery, parse, quality, restore, service, storage, traffic
from objlog.operators.service import Grid
from objlog.plans import tables
from objlog.plans.loads import load_hours
from objlog.schemas import PARTITION_COLUMNS
from objlog.workspace import complete_folders, fresh_dir, work_root

#: The week that the period reports cover by default.
WEEK = Grid("2026-03-02")


def _requests(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Raw download rows with each request once and the named derived fields."""
    work_root(spark)
    return parse.download_fields(quality.unique_requests(tables.download_log(spark, root)), columns=list(columns))


# --- stored objects ---------------------------------------------------------------

_STORED = ["bucket", "key", "stored_size", "stored_hash", "req_epoch"]


def update_inventory(spark: SparkSession, raw: DataFrame, table_dir: str,
                     hours: list[tuple[str, int]] | None = None) -> DataFrame:
    """Bring the list of stored objects in ``table_dir`` up to date; return it.

    Takes in every export hour of the upload log ``raw`` that the list doesn't
    know, or the named ``hours``, known or not. Each run writes a whole new
    version and, last, the hours it knows: a version without them is no version,
    so a stopped run changes nothing and the next one does its work. Old versions
    stay until someone deletes them.
    """
    versions = complete_folders(spark, table_dir, "hours")
    present = raw.select(*PARTITION_COLUMNS).distinct()
    known = spark.read.parquet(f"{versions[-1]}/hours") if versions else present.limit(0)
    todo = (present.join(known, PARTITION_COLUMNS, "left_anti") if hours is None else
            present.join(spark.createDataFrame(hours, present.schema), PARTITION_COLUMNS, "left_semi")).checkpoint()
    if versions and todo.isEmpty():
        return spark.read.parquet(f"{versions[-1]}/objects")
    # one row per export hour: bounded by the hours of the export
    fresh = storage.stored_objects(parse.upload_fields(raw.join(F.broadcast(todo), PARTITION_COLUMNS, "left_semi"), _STORED))
    if versions:
        fresh = storage.merge_objects(spark.read.parquet(f"{versions[-1]}/objects").unionByName(fresh))
    number = int(versions[-1].rsplit("/", 1)[1].split("-")[0]) + 1 if versions else 1
    version = f"{table_dir}/{number:010d}-{uuid.uuid4().hex}"
    fresh.write.parquet(f"{version}/objects")
    known.select(*PARTITION_COLUMNS).unionByName(todo).distinct().write.parquet(f"{version}/hours")
    return spark.read.parquet(f"{version}/objects")


def stored_object_inventory(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """The current list of stored objects, with the upload log's new export hours taken in."""
    work_root(spark)
    return update_inventory(spark, tables.upload_log(spark, root), table_dir or fresh_dir(spark, "stored-objects"))


def idle_storage_by_bucket(spark: SparkSession, root: str, since: str = "2026-03-06") -> DataFrame:
    """Per bucket, its stored objects and bytes, and those nobody touched since the start of that day."""
    objects = storage.stored_objects(parse.upload_fields(tables.upload_log(spark, root), _STORED))
    downloads = parse.download_fields(tables.download_log(spark, root), columns=["domain", "key", "req_epoch"])
    return storage.idle_storage(objects, downloads, tables.bucket_catalogue(spark, root), since)


def account_usage_statement(spark: SparkSession, root: str, grid: Grid = WEEK) -> DataFrame:
    """Per account and day: requests and bytes downloaded, uploads, and bytes kept in storage."""
    uploads = parse.upload_fields(tables.upload_log(spark, root), ["bucket", "key", "stored_size", "req_epoch"])
    return storage.usage_statement(_requests(spark, root, "domain", "req_epoch", "content_length"), uploads,
                                   tables.bucket_catalogue(spark, root), grid)


def unfinished_chunk_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Blocks of chunked uploads that no later file of their account can hold."""
    work_root(spark)
    return storage.unfinished_chunk_uploads(parse.upload_fields(tables.upload_log(spark, root), ["ctx", "uid", "req_epoch"]))


# --- delivery ---------------------------------------------------------------------

def client_sessions(spark: SparkSession, root: str, silence: int = 1800) -> DataFrame:
    """Each client's visits, parted by more than ``silence`` seconds without a request."""
    work_root(spark)
    fields = parse.download_fields(tables.download_log(spark, root), columns=["client", "req_epoch", "domain", "key", "fsize"])
    return delivery.client_sessions(fields, silence)


def cache_hits_by_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Per host, the share of downloads a cache would answer if it kept objects for 1, 6 or 24 hours."""
    return delivery.cache_hits(_requests(spark, root, "domain", "key", "req_epoch"))


def bytes_received_by_client(spark: SparkSession, root: str) -> DataFrame:
    """Per object and client, the bytes sent and how much of the object arrived."""
    return delivery.bytes_received(_requests(spark, root, "domain", "key", "fsize", "client", "byte_range"))


def peak_open_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Per host, the most downloads in progress at one moment, and when that was."""
    return delivery.peak_open_downloads(_requests(spark, root, "domain", "req_epoch"))


def failed_download_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Per host, failed downloads, those their clients got later, and the median wait."""
    return delivery.failed_download_recovery(_requests(spark, root, "domain", "client", "req_epoch"))


# --- billing and service level ----------------------------------------------------

def bandwidth_bill_by_bucket(spark: SparkSession, root: str, grid: Grid = WEEK) -> DataFrame:
    """Per bucket, its traffic and the 95th percentile of its 5-minute intervals."""
    return service.bandwidth_bill(_requests(spark, root, "domain", "req_epoch", "content_length"),
                                  tables.bucket_catalogue(spark, root), grid)


def availability_by_account(spark: SparkSession, root: str, grid: Grid = WEEK) -> DataFrame:
    """Per account, 1 minus the mean error rate of its 5-minute intervals, downloads and uploads together."""
    return service.availability(grid, parse.download_fields(tables.download_log(spark, root), columns=["uid", "req_epoch"]),
                                parse.upload_fields(tables.upload_log(spark, root), ["uid", "req_epoch"]))


# --- clients of the last hours ----------------------------------------------------

def recent_clients_by_host(spark: SparkSession, root: str, table_dir: str | None = None,
                           first: str = "2026-03-02 01:00:00", last: str = "2026-03-09 00:00:00",
                           hours: int = 24) -> DataFrame:
    """Per host and full hour, requests and estimated distinct clients of the ``hours`` before it.

    Summaries of each export hour are stored under ``table_dir``; a run reads only
    the log's new export hours, and the answer only reads summaries.
    """
    target = table_dir or fresh_dir(spark, "client-summaries")

    def summaries(raw: DataFrame) -> DataFrame:
        return traffic.client_summaries(parse.download_fields(raw, columns=["domain", "client", "req_epoch"]))

    load_hours(spark, tables.download_log(spark, root), target, summaries)
    stored = spark.read.schema(traffic.SUMMARY_SCHEMA).parquet(target)
    return traffic.recent_clients(stored, first, last, hours)


# --- dumps ------------------------------------------------------------------------

def account_day_dumps(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write one text dump folder per account and day into a new folder, and restore all of them."""
    downloads = parse.parse_download_log(tables.download_log(spark, root))
    written = restore.write_account_day_dumps(downloads, out_dir or fresh_dir(spark, "account-days"))
    return restore.restore_account_day_dumps(spark, written)
