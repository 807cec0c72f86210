"""Capacity forecast and speed anomalies: the two open-ended log analyses.

Both are aggregations over the parsed download fields with no per-row Python:
the forecast is a recency-weighted hourly profile per bucket, the anomaly
detector a robust z-score of each host's 10-minute mean speed against that
host's own median and median absolute deviation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objlog.operators.catalog import domain_owners
from objlog.operators.traffic import candidates, large_speed, timed
from objlog.workspace import work_root


def hourly_bucket_volume(fields: DataFrame, buckets: DataFrame) -> DataFrame:
    """Requests and complete-download bytes per bucket, request day and hour of day."""
    full = (F.col("method") == "GET") & (F.col("respcode") == 200)
    per_domain = (
        timed(fields).groupBy("domain", F.floor(F.col("req_epoch") / 86400).cast("int").alias("day_no"),
                              (F.pmod(F.col("req_epoch"), F.lit(86400)) / 3600).cast("int").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("requests"), F.sum(F.when(full, F.col("fsize"))).alias("bytes")))
    return (per_domain.join(domain_owners(buckets).select("domain", "bucket"), "domain")
            .groupBy("bucket", "day_no", "hour_of_day")
            .agg(F.sum("requests").alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")))


def download_volume_forecast(fields: DataFrame, buckets: DataFrame, days: int = 7,
                             half_life_days: float = 3.0, last_day: str | None = None) -> DataFrame:
    """Forecast of the next day's hourly requests and bytes per bucket.

    The history is the ``days`` request days ending at ``last_day`` (default:
    the latest request day that is not after the last export ``date``, so a
    wrong clock does not move the forecast). Each of the next day's 24 hours is
    forecast as the recency-weighted mean of the same hour over those days, an
    hour with no traffic counting as zero; weights halve every ``half_life_days``.
    """
    work_root(fields.sparkSession)
    # One row per bucket, day and hour: small, and read twice below.
    volume = hourly_bucket_volume(fields, buckets).checkpoint()
    if last_day is None:
        exported = fields.agg(F.max(F.unix_date(F.col("date").try_cast("date")))).first()[0]
        end = volume.where(F.col("day_no") <= F.lit(exported)).agg(F.max("day_no")).first()[0]
        if end is None:
            return volume.sparkSession.createDataFrame(
                [], "bucket string, hour timestamp, requests double, bytes double, history_days int")
    else:
        end = (dt.date.fromisoformat(last_day) - dt.date(1970, 1, 1)).days
    start = end - days + 1
    weight = F.pow(F.lit(0.5), (F.lit(end) - F.col("day_no")) / F.lit(half_life_days))
    total_weight = sum(0.5 ** ((days - 1 - i) / half_life_days) for i in range(days))
    hist = volume.where(F.col("day_no").between(start, end))
    hours = hist.select("bucket").distinct().select("bucket", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))

    def mean(column: str) -> Column:
        return (F.coalesce(F.sum(weight * F.col(column)), F.lit(0.0)) / total_weight).alias(column)

    return (hours.join(hist, ["bucket", "hour_of_day"], "left").groupBy("bucket", "hour_of_day")
            .agg(mean("requests"), mean("bytes"))
            .select("bucket",
                    F.timestamp_seconds(F.lit((end + 1) * 86400).cast("long") + F.col("hour_of_day") * 3600).alias("hour"),
                    "requests", "bytes", F.lit(days).alias("history_days")))


def anomalous_speed_periods(fields: DataFrame, min_size: int = 100000, min_count: int = 3,
                            threshold: float = 3.5, steady: float = 0.01) -> DataFrame:
    """10-minute periods where a host's mean download speed departs from its norm.

    Per host and 10-minute window of request time, the mean speed of large
    successful downloads is compared with the host's median window speed; the
    spread is the median absolute deviation (scaled by 1.4826 to match a
    standard deviation). Windows with at least ``min_count`` downloads and a
    robust z-score beyond ``threshold`` are flagged as slow or fast. The spread
    counts as ``steady`` times the median speed at least, so a bad window of a
    host that never varies is flagged too.
    """
    s = large_speed(min_size)
    windows = (timed(candidates(fields))
               .groupBy(F.col("domain").alias("host"),
                        (F.col("req_epoch") - F.pmod("req_epoch", F.lit(600))).alias("w"))
               .agg(F.count(s).alias("count"), F.avg(s).alias("mean_speed"))
               .where(F.col("count") >= max(1, min_count)))
    # One row per host and window, read three times below: cut it from the scan.
    work_root(fields.sparkSession)
    windows = windows.checkpoint()
    median = windows.groupBy("host").agg(F.percentile_approx("mean_speed", 0.5, 10000).alias("median"))
    dev = (windows.join(median, "host")
           .withColumn("absdev", F.abs(F.col("mean_speed") - F.col("median"))))
    mad = dev.groupBy("host").agg(F.percentile_approx("absdev", 0.5, 10000).alias("mad"))
    spread = F.greatest(F.lit(1.4826) * F.col("mad"), F.lit(steady) * F.col("median"))
    scored = (dev.join(mad, "host")
              .withColumn("robust_z", (F.col("mean_speed") - F.col("median")) / spread))
    return (scored.where(F.abs("robust_z") > threshold)
            .select("host", F.timestamp_seconds("w").alias("window"), "count", "mean_speed",
                    F.col("median").alias("normal_speed"), "robust_z",
                    F.when(F.col("robust_z") < 0, "slow").otherwise("fast").alias("direction")))
