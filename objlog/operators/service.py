"""Reports over a grid of equal intervals: billed bandwidth and availability."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objlog.operators.catalog import domain_owners
from objlog.operators.traffic import keep_nonempty, nonempty, ok_get


@dataclass(frozen=True)
class Grid:
    """``count`` intervals of ``seconds`` from the start of ``first_day`` (UTC)."""

    first_day: str
    days: int = 7
    seconds: int = 300

    @property
    def start(self) -> int:
        return int(datetime.fromisoformat(self.first_day).replace(tzinfo=UTC).timestamp())

    @property
    def count(self) -> int:
        return self.days * 86400 // self.seconds

    def covers(self, epoch: Column) -> Column:
        return (epoch >= self.start) & (epoch < self.start + self.count * self.seconds)

    def interval(self, epoch: Column) -> Column:
        return F.floor((epoch - self.start) / self.seconds)


def sent_bytes() -> Column:
    """Bytes of a successful download by its ``Content-Length``, 0 for any other request."""
    length = F.when(F.col("content_length").rlike("^[0-9]+$"), F.col("content_length").try_cast("bigint"))
    return F.when(ok_get(), F.coalesce(length, F.lit(0))).otherwise(0)


def bandwidth_bill(requests: DataFrame, buckets: DataFrame, grid: Grid, free_percent: int = 5) -> DataFrame:
    """Per catalogue bucket, its traffic and the interval that is billed.

    ``requests`` has each request once. The busiest ``free_percent`` of 100
    intervals are free, and the next one sets the price; intervals without
    traffic count too. A bucket has at most ``grid.count`` sums, so they are
    sorted in one row.
    """
    epoch = F.col("req_epoch")
    per_domain = (requests.where(grid.covers(epoch)).groupBy("domain", grid.interval(epoch).alias("interval"))
                  .agg(F.sum(sent_bytes()).alias("sent")))
    per_bucket = (per_domain.join(domain_owners(buckets).select("domain", "bucket"), "domain")
                  .groupBy("bucket", "interval").agg(F.sum("sent").alias("sent"))
                  .groupBy("bucket").agg(F.sum("sent").alias("total"), F.sort_array(F.collect_list("sent"), False).alias("sums")))
    billed = F.coalesce(F.get("sums", F.lit(grid.count * free_percent // 100)), F.lit(0))
    return (buckets.select("bucket", "uid").join(per_bucket, "bucket", "left")
            .select("bucket", "uid", F.coalesce("total", F.lit(0)).alias("total_bytes"), billed.alias("p95_bytes"))
            .withColumn("p95_mbps", F.col("p95_bytes") * 8 / grid.seconds / 1000000))


def availability(grid: Grid, *logs: DataFrame) -> DataFrame:
    """Per account, 1 minus the mean error rate of all intervals, over the requests of all ``logs``.

    Logs have ``uid``, ``req_epoch`` and ``respcode``. Server errors (500 to 599)
    count; an interval without requests has none.
    """
    epoch, counts = F.col("req_epoch"), None
    for log in logs:  # summed up per log, so that the union is small
        part = keep_nonempty(log.where(grid.covers(epoch)).groupBy("uid", grid.interval(epoch).alias("interval")).agg(
            F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("respcode").between(500, 599), F.lit(1))).alias("bad"),
            nonempty("uid")))
        counts = part if counts is None else counts.unionByName(part)
    per_interval = counts.groupBy("uid", "interval").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    return per_interval.groupBy("uid").agg(
        F.sum("n").alias("requests"), F.sum("bad").alias("errors"),
        F.count(F.when(F.col("bad") == F.col("n"), F.lit(1))).alias("down_intervals"),
        (1 - F.sum(F.col("bad") / F.col("n")) / grid.count).alias("availability"))
