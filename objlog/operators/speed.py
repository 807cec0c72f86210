"""Download speed per time bucket.

A download counts when it is a ``GET`` (exact case) answered with 200 or 206
for an object larger than ``min_size`` bytes. Its speed is ``fsize / resptime``
in bytes per millisecond (roughly KB/s); a 206 response still uses the full
object size. Its bucket is a prefix of the raw timestamp text: 15 characters
give 10 minutes (``2026-03-03T22:4``), 13 an hour, 10 a day, 16 a minute.

Rows without a positive ``resptime`` or without a timestamp cannot have a
speed or a bucket and are left out of every result, so ``speed / count`` is a
true mean. Speeds are summed in double precision and narrowed to float only
when published.

The report is one aggregation: a partial aggregate per input partition, one
exchange on the bucket label, a final aggregate. Bucket labels are few (one per
10 minutes), so the shuffle is tiny whatever the input size, and a hot bucket
is absorbed by the map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bucket widths by name, as numbers of leading timestamp characters.
GRAINS = {"day": 10, "hour": 13, "10min": 15, "minute": 16}


def _grain(grain: int | str) -> int:
    n = GRAINS[grain] if isinstance(grain, str) else int(grain)
    if n <= 0:
        raise ValueError(f"grain must be positive, got {grain!r}")
    return n


def large_downloads(downloads: DataFrame, min_size: int = 100000) -> DataFrame:
    """Successful GETs (200 or 206) of objects strictly larger than ``min_size``."""
    return downloads.where(
        (F.col("method") == "GET")
        & F.col("respcode").isin(200, 206)
        & (F.col("fsize") > F.lit(min_size))
    )


def qualifying_downloads(downloads: DataFrame, min_size: int = 100000) -> DataFrame:
    """Large downloads that also have a positive ``resptime`` and a timestamp."""
    return large_downloads(downloads, min_size).where(
        (F.col("resptime") > 0) & F.col("datetime").isNotNull()
    )


def download_speed(downloads: DataFrame, grain: int | str = 15, min_size: int = 100000,
                   as_float: bool = True) -> DataFrame:
    """Per qualifying download: its bucket label and its speed.

    ``as_float=False`` keeps the speed in double precision for further sums.
    """
    n = _grain(grain)
    speed = F.try_divide(F.col("fsize").cast("double"), F.col("resptime").cast("double"))
    out = qualifying_downloads(downloads, min_size).select(
        F.substring("datetime", 1, n).alias("datetime"), speed.alias("speed"))
    return out.withColumn("speed", F.col("speed").cast("float")) if as_float else out


def speed_sum(speeds: DataFrame) -> DataFrame:
    """Sum of speeds per bucket, summed as doubles then narrowed to float."""
    return speeds.groupBy("datetime").agg(F.sum(F.col("speed").cast("double")).cast("float").alias("speed"))


def download_count(speeds: DataFrame) -> DataFrame:
    """Number of qualifying downloads per bucket."""
    return speeds.groupBy("datetime").agg(F.count(F.lit(1)).alias("count"))


def speed_report(downloads: DataFrame, grain: int | str = 15, min_size: int = 100000) -> DataFrame:
    """Per bucket, summed speed (float) and count, in one aggregation.

    Only the cheap tests (method, status, response time, timestamp) filter
    rows; the object-size test sits inside the aggregates. A filter on the
    size would be pushed below the header parse and parse the response header
    a second time for every row that passes it.
    """
    n = _grain(grain)
    rows = downloads.where((F.col("method") == "GET") & F.col("respcode").isin(200, 206)
                           & (F.col("resptime") > 0) & F.col("datetime").isNotNull())
    speed = F.when(F.col("fsize") > F.lit(min_size),
                   F.try_divide(F.col("fsize").cast("double"), F.col("resptime").cast("double")))
    return (rows.groupBy(F.substring("datetime", 1, n).alias("datetime"))
            .agg(F.sum(speed).cast("float").alias("speed"), F.count(speed).alias("count"))
            .where(F.col("count") > 0))


def speed_results(downloads: DataFrame, report: DataFrame | None = None, grain: int | str = 15,
                  min_size: int = 100000) -> dict[str, DataFrame]:
    """The three published results: per-request speeds, and the sums and counts of their ``report``.

    Pass a stored report when several queries use the results.
    """
    report = speed_report(downloads, grain, min_size) if report is None else report
    return {
        "result_timespeed": download_speed(downloads, grain, min_size),
        "result_speedsum": report.select("datetime", "speed"),
        "result_timecount": report.select("datetime", "count"),
    }


def peak_bucket_per_day(report: DataFrame) -> DataFrame:
    """Per day, the bucket with the most downloads (ties: smallest label).

    The minimum of the struct ``(-count, label, ...)`` is a plain aggregate, so
    a day's buckets are reduced map-side instead of meeting in a sorted window.
    """
    pick = F.min(F.struct(F.negative(F.col("count")).alias("neg"), F.col("datetime"),
                          F.col("count"), F.col("speed")))
    return (report.groupBy(F.substring("datetime", 1, 10).alias("day")).agg(pick.alias("p"))
            .select("day", "p.datetime", "p.count", "p.speed"))
