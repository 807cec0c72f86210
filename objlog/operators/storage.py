"""What the upload log says is stored: each object's latest state, idle objects and bytes kept.

A stored upload is answered 200, names a bucket and a key and has a readable time.
States of an object merge by the earliest first and the latest last upload, so
they can be merged in any order and as often as wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from objlog.operators.catalog import domain_owners
from objlog.operators.components import connected_components
from objlog.operators.quality import row_digest
from objlog.operators.service import Grid, sent_bytes
from objlog.operators.traffic import day_of, keep_nonempty, nonempty, ok_get, timed

OBJECT_COLUMNS = ["bucket", "key", "fsize", "hash", "first_uploaded", "last_uploaded"]


def merge_objects(states: DataFrame) -> DataFrame:
    """One row per (bucket, key): size and hash come from the latest upload, the largest of one second."""
    latest = F.max(F.struct("last_uploaded", "fsize", "hash"))
    merged = keep_nonempty(states.groupBy("bucket", "key").agg(
        F.min("first_uploaded").alias("first_uploaded"), latest.alias("latest"), nonempty("bucket", "key")))
    return merged.select("bucket", "key", "latest.fsize", "latest.hash", "first_uploaded", "latest.last_uploaded")


def stored_objects(uploads: DataFrame) -> DataFrame:
    """The stored objects of upload fields ``bucket, key, stored_size, stored_hash, req_epoch``."""
    at = F.timestamp_seconds("req_epoch")
    return merge_objects(timed(uploads).where("respcode = 200").select(
        "bucket", "key", F.col("stored_size").alias("fsize"), F.col("stored_hash").alias("hash"),
        at.alias("first_uploaded"), at.alias("last_uploaded")))


def idle_storage(objects: DataFrame, downloads: DataFrame, buckets: DataFrame, since: str) -> DataFrame:
    """Per bucket, its stored objects and those neither uploaded nor downloaded since the start of that day (UTC)."""
    last = (timed(downloads).where(ok_get()).groupBy("domain", "key").agg(F.max("req_epoch").alias("read"))
            .join(domain_owners(buckets).select("domain", "bucket"), "domain")
            .groupBy("bucket", "key").agg(F.timestamp_seconds(F.max("read")).alias("read")))
    limit = F.timestamp_seconds(F.lit(Grid(since).start))
    idle = (F.col("last_uploaded") < limit) & (F.col("read").isNull() | (F.col("read") < limit))
    return objects.join(last, ["bucket", "key"], "left").groupBy("bucket").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("fsize").alias("stored_bytes"),
        F.count(F.when(idle, F.lit(1))).alias("idle_objects"),
        F.coalesce(F.sum(F.when(idle, F.col("fsize"))), F.lit(0)).alias("idle_bytes"))


def usage_statement(requests: DataFrame, uploads: DataFrame, buckets: DataFrame, grid: Grid) -> DataFrame:
    """Per account of the catalogue and day: requests, bytes sent, uploads and bytes stored when the day ends.

    ``requests`` has each download request once; uploads that repeat all log
    columns count once. A bucket's use goes to its owner.
    """
    covered, day = grid.covers(F.col("req_epoch")), day_of().alias("day")
    served = (requests.where(covered).groupBy("domain", day)
              .agg(F.count(F.lit(1)).alias("download_requests"), F.sum(sent_bytes()).alias("sent_bytes"))
              .join(domain_owners(buckets).select("domain", F.col("owner").alias("uid")), "domain")
              .select("uid", "day", "download_requests", "sent_bytes"))
    # per object and day, its size after the day's last upload, and how many uploads there were
    stored = timed(uploads).where("respcode = 200").select(
        "bucket", "key", "stored_size", "req_epoch", row_digest().alias("row")).distinct()
    daily = keep_nonempty(stored.groupBy("bucket", "key", day).agg(
        F.max(F.struct("req_epoch", "stored_size"))["stored_size"].alias("size"), F.count(F.lit(1)).alias("uploads"),
        nonempty("bucket", "key")))
    before = F.lag("size", 1, 0).over(Window.partitionBy("bucket", "key").orderBy("day"))
    changes = (daily.withColumn("growth", F.col("size") - before)
               .groupBy("bucket", "day").agg(F.sum("uploads").alias("uploads"), F.sum("growth").alias("growth"))
               .join(buckets.select("bucket", "uid"), "bucket").select("uid", "day", "uploads", "growth"))
    days = F.explode(F.sequence(F.lit(grid.first_day).cast("date"), F.date_add(F.lit(grid.first_day).cast("date"), grid.days - 1)))
    every = buckets.select("uid").distinct().select("uid", days.alias("day"))
    names = ["download_requests", "sent_bytes", "uploads", "growth"]
    total = (every.unionByName(served, allowMissingColumns=True).unionByName(changes, allowMissingColumns=True)
             .groupBy("uid", "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names]))
    so_far = Window.partitionBy("uid").orderBy("day")
    return (total.withColumn("stored_bytes", F.sum("growth").over(so_far))
            .where(F.col("day").between(F.lit(grid.first_day).cast("date"), F.date_add(F.lit(grid.first_day).cast("date"), grid.days - 1)))
            .select("uid", "day", "download_requests", "sent_bytes", "uploads", "stored_bytes"))


def unfinished_chunk_uploads(uploads: DataFrame) -> DataFrame:
    """Blocks of chunked uploads after which their account never made a file.

    A block begins with ``/mkblk`` or, when that is not in the log, with its first
    ``/bput`` there. Each answer names the chunk (``ctx``), and the next request
    gives that name in its path, so requests with linked names are one block.
    Logs don't say which blocks a file is made of: a block counts as finished when
    its account stored a file (``/mkfile``) in the same second as its last chunk or
    later. Returns ``block`` (its smallest chunk name), ``uid``, ``begun`` (whether
    ``/mkblk`` was seen), ``chunks`` (repeated log lines count once),
    ``first_chunk`` and ``last_chunk``.
    """
    done = timed(uploads).where("respcode = 200")
    before = F.regexp_extract("path", "^/bput/([^/]+)/", 1)
    is_first = F.col("path").startswith("/mkblk/")
    chunks = (done.where(is_first | (before != ""))
              .groupBy("ctx", before.alias("before"), "path", "uid", "req_epoch").agg(nonempty("ctx"))
              .where("__nonempty").withColumn("is_first", is_first).checkpoint())
    links = chunks.where("before != '' and before != ctx").select(F.col("ctx").alias("a"), F.col("before").alias("b"))
    blocks = connected_components(links).withColumnRenamed("node", "ctx")
    begun = chunks.join(blocks, "ctx", "left").groupBy(F.coalesce("label", "ctx").alias("block"), "uid").agg(
        F.max("is_first").alias("begun"), F.count(F.lit(1)).alias("chunks"),
        F.min("req_epoch").alias("first"), F.max("req_epoch").alias("last"))
    files = done.where(F.col("path").startswith("/mkfile/")).groupBy("uid").agg(F.max("req_epoch").alias("file"))
    return (begun.join(files, "uid", "left").where("file is null or file < last")
            .select("block", "uid", "begun", "chunks", F.timestamp_seconds("first").alias("first_chunk"),
                    F.timestamp_seconds("last").alias("last_chunk")))
