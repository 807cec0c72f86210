"""Download traffic reports over the parsed download fields.

Every function takes the wide frame of
:func:`objlog.operators.parse.download_fields` and returns a small aggregate.
All of them are hash aggregations with map-side partial aggregation, so a hot
object, host or account (one object can take a tenth of all requests) is
combined inside each input partition before anything is shuffled. Top-k
reports use ``orderBy().limit()``, which Spark runs as a per-partition top-k
followed by a merge of k rows per partition.

Request time is the first 19 characters of the raw timestamp read as UTC; rows
whose time is unreadable are left out of the reports that group by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from objlog.functions.times import floor_seconds, request_epoch
from objlog.operators.speed import large_downloads


def hour_of(epoch: str = "req_epoch") -> Column:
    return floor_seconds(F.col(epoch), 3600)


def day_of(epoch: str = "req_epoch") -> Column:
    return F.date_from_unix_date(F.floor(F.col(epoch) / 86400).cast("int"))


def timed(fields: DataFrame) -> DataFrame:
    """Rows with a readable request time."""
    return fields.where(F.col("req_epoch").isNotNull())


def full_get(method: str = "method", respcode: str = "respcode") -> Column:
    """A complete download: ``GET`` answered with 200."""
    return (F.col(method) == "GET") & (F.col(respcode) == 200)


def ok_get() -> Column:
    """A successful download: ``GET`` answered with 200 or 206."""
    return (F.col("method") == "GET") & F.col("respcode").isin(200, 206)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _sum_if(cond: Column, value: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast("bigint")


def speed() -> Column:
    return F.col("fsize") / F.col("resptime")


def qualifying(fields: DataFrame, min_size: int = 100000) -> DataFrame:
    """Large successful downloads with a positive response time."""
    return large_downloads(fields, min_size).where(F.col("resptime") > 0)


def candidates(fields: DataFrame) -> DataFrame:
    """Successful GETs with a positive response time: the raw-column part of
    :func:`qualifying`. Aggregating reports test the size with
    :func:`large_speed` inside their aggregates instead of filtering on it,
    because a filter on the parsed size is pushed below the header parse and
    parses the response header twice."""
    return fields.where(ok_get() & (F.col("resptime") > 0))


def large_speed(min_size: int = 100000) -> Column:
    """Speed of a large download, NULL for a small one (aggregates skip NULL)."""
    return F.when(F.col("fsize") > F.lit(min_size), speed())


def nonempty(*cols: str) -> Column:
    """Aggregate that is true for a group whose key columns are all non-empty.

    Reports drop the ``''`` group through this flag after aggregating rather
    than with a filter before: Catalyst pushes a filter on a grouping column
    below the header parse, which would parse the header a second time.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) != "")
    return F.max(cond).alias("__nonempty")


def keep_nonempty(df: DataFrame) -> DataFrame:
    return df.where(F.col("__nonempty")).drop("__nonempty")


def top_k(df: DataFrame, k: int, order: list[Column], columns: list[str]) -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1 as ``rank``.

    The limit runs first (a distributed top-k), so the numbering window only
    ever sees ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return best.select(rank.alias("rank"), *columns)


# --- counts by time -----------------------------------------------------------

def request_count_by_status_hour(fields: DataFrame) -> DataFrame:
    return (timed(fields).groupBy(hour_of().alias("hour"), "respcode")
            .agg(F.count(F.lit(1)).alias("requests")))


def traffic_by_uid_day(fields: DataFrame) -> DataFrame:
    return (timed(fields).groupBy("uid", day_of().alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 _count_if(full_get()).alias("full_downloads"),
                 _sum_if(full_get(), F.col("fsize")).alias("full_bytes")))


def traffic_by_host_hour(fields: DataFrame) -> DataFrame:
    return (timed(fields).groupBy(F.col("domain").alias("host"), hour_of().alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 _sum_if(full_get(), F.col("fsize")).alias("full_bytes")))


def error_rate_by_host_hour(fields: DataFrame) -> DataFrame:
    err = F.col("respcode").between(500, 599)
    return (timed(fields).groupBy(F.col("domain").alias("host"), hour_of().alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"), _count_if(err).alias("errors"))
            .withColumn("error_rate", F.col("errors") / F.col("requests")))


def cdn_share_by_hour(fields: DataFrame) -> DataFrame:
    return (timed(fields).groupBy(hour_of().alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 _count_if(F.col("x_from_cdn") != "").alias("cdn_requests"))
            .withColumn("cdn_share", F.col("cdn_requests") / F.col("requests")))


def scheme_share_by_host(fields: DataFrame) -> DataFrame:
    return (fields.groupBy(F.col("domain").alias("host"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 _count_if(F.col("scheme") == "https").alias("https_requests"))
            .withColumn("https_share", F.col("https_requests") / F.col("requests")))


def content_type_traffic_day(fields: DataFrame) -> DataFrame:
    gets = timed(fields).where(F.col("method") == "GET")
    return (gets.groupBy("content_type", day_of().alias("day"))
            .agg(_count_if(F.col("respcode") == 200).alias("full"),
                 _count_if(F.col("respcode") == 206).alias("partial"),
                 _sum_if(F.col("respcode") == 200, F.col("fsize")).alias("full_bytes")))


def file_type_traffic_day(fields: DataFrame) -> DataFrame:
    full = timed(fields).where(full_get())
    return (full.groupBy("file_type", day_of().alias("day"))
            .agg(F.count(F.lit(1)).alias("downloads"),
                 F.sum("fsize").cast("bigint").alias("full_bytes")))


# --- distinct counts ------------------------------------------------------------

def distinct_clients_by_host_day(fields: DataFrame) -> DataFrame:
    client = F.when(F.col("client") != "", F.col("client"))
    return (timed(fields).groupBy(F.col("domain").alias("host"), day_of().alias("day"))
            .agg(F.countDistinct(client).alias("clients"), F.count(client).alias("requests"))
            .where(F.col("requests") > 0))


def distinct_clients_approx(fields: DataFrame, registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct clients per host and day.

    A sketch has ``2 ** registers`` registers: under 1% standard error, and
    practically exact for small groups.
    """
    client = F.when(F.col("client") != "", F.col("client"))
    return (timed(fields).groupBy(F.col("domain").alias("host"), day_of().alias("day"))
            .agg(F.count(client).alias("requests"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(client, F.lit(registers))).alias("clients_est"))
            .where(F.col("requests") > 0))


SUMMARY_SCHEMA = "host string, asked_hour long, requests long, clients binary, date string, hour int"


def client_summaries(fields: DataFrame, registers: int = 14) -> DataFrame:
    """Per export hour, host and hour of request: requests with a client, and a sketch of their clients."""
    summed = timed(fields).groupBy(
        "date", "hour", F.col("domain").alias("host"), F.floor(F.col("req_epoch") / 3600).alias("asked_hour"))
    client = F.when(F.col("client") != "", F.col("client"))
    return summed.agg(F.count(client).alias("requests"), F.hll_sketch_agg(client, F.lit(registers)).alias("clients")).where(
        "requests > 0").select("host", "asked_hour", "requests", "clients", "date", "hour")


def recent_clients(summaries: DataFrame, first: str, last: str, hours: int = 24) -> DataFrame:
    """Per host and full hour from ``first`` to ``last`` (UTC), requests and distinct clients of the ``hours`` before it."""
    hourly = summaries.groupBy("host", "asked_hour").agg(
        F.sum("requests").alias("requests"), F.hll_union_agg("clients").alias("clients"))
    begin, end = (F.floor(request_epoch(F.lit(t)) / 3600) for t in (first, last))
    from_hour, to_hour = F.greatest(F.col("asked_hour") + 1, begin), F.least(F.col("asked_hour") + hours, end)
    untils = F.when(from_hour <= to_hour, F.sequence(from_hour, to_hour))
    return (hourly.select("host", "requests", "clients", F.explode(untils).alias("until"))
            .groupBy("host", F.timestamp_seconds(F.col("until") * 3600).alias("until"))
            .agg(F.sum("requests").alias("requests"), F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("clients_est")))


def distinct_objects_by_uid_day(fields: DataFrame) -> DataFrame:
    key = F.when(F.col("key") != "", F.col("key"))
    return keep_nonempty(
        timed(fields).where(ok_get()).groupBy("uid", day_of().alias("day"))
        .agg(F.countDistinct(key).alias("objects"), F.count(key).alias("downloads"), nonempty("uid"))
        .where(F.col("downloads") > 0))


# --- speeds ---------------------------------------------------------------------

def mean_speed_by_host_day(fields: DataFrame, min_size: int = 100000) -> DataFrame:
    s = large_speed(min_size)
    return (timed(candidates(fields))
            .groupBy(F.col("domain").alias("host"), day_of().alias("day"))
            .agg(F.count(s).alias("count"), F.avg(s).alias("mean_speed"))
            .where(F.col("count") > 0))


def speed_by_cdn_hour(fields: DataFrame, min_size: int = 100000) -> DataFrame:
    s = large_speed(min_size)
    return (timed(candidates(fields))
            .groupBy(hour_of().alias("hour"), (F.col("x_from_cdn") != "").alias("via_cdn"))
            .agg(F.count(s).alias("count"), F.avg(s).alias("mean_speed"))
            .where(F.col("count") > 0))


def speed_percentiles_approx(fields: DataFrame, min_size: int = 100000,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 speed per request hour (rank error 1/accuracy)."""
    s = large_speed(min_size)
    p = F.percentile_approx(s, [0.5, 0.9, 0.99], accuracy)
    return (timed(candidates(fields)).groupBy(hour_of().alias("hour"))
            .agg(F.count(s).alias("count"), p.alias("p"))
            .where(F.col("count") > 0)
            .select("hour", "count", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
                    F.col("p")[2].alias("p99")))


def resptime_percentiles_approx(fields: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 response time per host and day."""
    p = F.percentile_approx("resptime", [0.5, 0.95, 0.99], accuracy)
    rows = timed(fields).where(F.col("resptime").isNotNull())
    return (rows.groupBy(F.col("domain").alias("host"), day_of().alias("day"))
            .agg(F.count(F.lit(1)).alias("count"), p.alias("p"))
            .select("host", "day", "count", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"),
                    F.col("p")[2].alias("p99")))


def slowest_large_downloads(fields: DataFrame, k: int = 100, min_size: int = 100000) -> DataFrame:
    rows = qualifying(fields, min_size).where(F.col("timestamp").isNotNull()).select(
        "reqid", F.col("timestamp").alias("datetime"), "host", "key", "fsize", "resptime",
        speed().alias("speed"))
    order = [F.col("speed").asc(), F.col("datetime").asc(), F.col("reqid").asc()]
    return top_k(rows, k, order, ["reqid", "datetime", "host", "key", "fsize", "resptime", "speed"])


# --- top lists ------------------------------------------------------------------

def top_client_ips(fields: DataFrame, k: int = 100) -> DataFrame:
    counts = keep_nonempty(fields.groupBy("client").agg(F.count(F.lit(1)).alias("requests"), nonempty("client")))
    return top_k(counts, k, [F.col("requests").desc(), F.col("client").asc()], ["client", "requests"])


def top_user_agents(fields: DataFrame, k: int = 50) -> DataFrame:
    counts = keep_nonempty(fields.groupBy("user_agent")
                           .agg(F.count(F.lit(1)).alias("requests"), nonempty("user_agent")))
    return top_k(counts, k, [F.col("requests").desc(), F.col("user_agent").asc()],
                 ["user_agent", "requests"])


def top_objects_by_downloads(fields: DataFrame, k: int = 100) -> DataFrame:
    counts = keep_nonempty(fields.where(ok_get())
                           .groupBy(F.col("domain").alias("host"), "key")
                           .agg(F.count(F.lit(1)).alias("downloads"), nonempty("key")))
    order = [F.col("downloads").desc(), F.col("host").asc(), F.col("key").asc()]
    return top_k(counts, k, order, ["host", "key", "downloads"])


def top_uids_by_bytes(fields: DataFrame, k: int = 20) -> DataFrame:
    per_uid = keep_nonempty(fields.groupBy("uid")
                            .agg(_sum_if(full_get(), F.col("fsize")).alias("full_bytes"),
                                 F.count(F.lit(1)).alias("requests"), nonempty("uid")))
    return top_k(per_uid, k, [F.col("full_bytes").desc(), F.col("uid").asc()],
                 ["uid", "full_bytes", "requests"])
