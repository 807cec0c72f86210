"""How downloads reach their clients: visits, cache hits, bytes received, open downloads and recoveries.

Functions take the fields of :func:`objlog.operators.parse.download_fields`.
Requests are first summed up per second (or byte range), so a hot object or
client gives few rows, and what is left of it is dealt to tasks by time (see
:mod:`objlog.operators.timeline`). These sums are checkpointed: they are used
more than once, and the log is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from objlog.operators.timeline import DAY, running
from objlog.operators.traffic import full_get, keep_nonempty, nonempty, ok_get, timed


def client_sessions(fields: DataFrame, silence: int = 1800) -> DataFrame:
    """Visits of each client: requests with at most ``silence`` seconds between one and the next.

    All requests with a client and a readable time count. ``objects`` counts the
    different (domain, key) pairs with a key, ``full_bytes`` the sizes of complete
    downloads.
    """
    requests = keep_nonempty(timed(fields).groupBy("client", "req_epoch", "domain", "key").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(full_get(), F.col("fsize"))).alias("bytes"),
        nonempty("client"))).checkpoint()
    last = running(requests, ["client"], "req_epoch", F.col("req_epoch"), "last", before=True)
    first = F.when(F.col("last").isNull() | (F.col("req_epoch") - F.col("last") > silence), F.col("req_epoch"))
    visits = running(last.withColumn("first", first).checkpoint(), ["client"], "req_epoch", F.col("first"), "started")
    per_object = visits.groupBy("client", "started", "domain", "key").agg(
        F.max("req_epoch").alias("ended"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
    return per_object.groupBy("client", F.timestamp_seconds("started").alias("started")).agg(
        F.timestamp_seconds(F.max("ended")).alias("ended"), F.sum("n").alias("requests"),
        F.count(F.when(F.col("key") != "", F.lit(1))).alias("objects"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("full_bytes"))


def cache_hits(requests: DataFrame, lifetimes: tuple[int, ...] = (3600, 21600, 86400)) -> DataFrame:
    """Per domain and lifetime, the downloads that follow one of the same object within the lifetime.

    ``requests`` has each request once. Each download renews the object.
    """
    seconds = keep_nonempty(timed(requests).where(ok_get()).groupBy("domain", "key", "req_epoch").agg(
        F.count(F.lit(1)).alias("n"), nonempty("key"))).checkpoint()
    gaps = running(seconds, ["domain", "key"], "req_epoch", F.col("req_epoch"), "last", before=True)
    gap = F.col("req_epoch") - F.col("last")
    # of several downloads in one second, all but the first are hits
    hits = [F.sum(F.col("n") - F.when(gap <= s, 0).otherwise(1)).alias(f"hits_{s}") for s in lifetimes]
    per_host = gaps.groupBy(F.col("domain").alias("host")).agg(F.sum("n").alias("downloads"), *hits)
    each = F.inline(F.array(*[F.struct(F.lit(s).alias("lifetime_seconds"), F.col(f"hits_{s}").alias("hits")) for s in lifetimes]))
    return (per_host.select("host", "downloads", each)
            .select("host", "lifetime_seconds", "downloads", "hits", (F.col("hits") / F.col("downloads")).alias("hit_share")))


def asked_ranges(header: Column, size: Column) -> Column:
    """The byte ranges ``[start, end)`` that a ``Range`` header asks for, cut to an object of ``size`` bytes.

    Parts that can't be read, that end before they start or that lie behind the
    object are left out.
    """
    def number(part: Column, pattern: str) -> Column:
        return F.regexp_extract(part, pattern, 1).try_cast("decimal(38,0)")

    def span(part: Column) -> Column:
        first, last = number(part, r"^([0-9]+)-[0-9]*$"), number(part, r"^[0-9]+-([0-9]+)$")
        tail = number(part, r"^-([0-9]+)$")
        start = F.when(tail.isNotNull(), F.greatest(size - tail, F.lit(0))).otherwise(
            F.when(last.isNull() | (last >= first), first))
        end = F.when(last.isNull(), size).otherwise(F.least(last, size - 1) + 1)
        return F.when(start < end, F.struct(start.cast("bigint").alias("start"), end.cast("bigint").alias("end")))

    parts = F.split(F.regexp_extract(header, "(?s)^bytes=(.*)$", 1), ",", -1)
    return F.array_compact(F.transform(parts, lambda p: span(F.trim(p))))


def bytes_received(requests: DataFrame) -> DataFrame:
    """Per object version and client, all bytes sent and the different bytes that arrived.

    ``requests`` has each request once. A 200 sends the whole object, a 206 the
    ranges that were asked for.
    """
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.col("fsize").alias("end")))
    keys = ["domain", "key", "fsize", "client"]
    sent = F.when(F.col("respcode") == 200, whole).otherwise(asked_ranges(F.col("byte_range"), F.col("fsize")))
    alike = keep_nonempty(requests.where(ok_get()).groupBy(*keys, sent.alias("ranges")).agg(
        F.count(F.lit(1)).alias("n"), nonempty("key", "client"))).where("fsize > 0")
    # the ranges of a client in order: each brings what lies behind the end of all before it
    ranges = alike.select(*keys, "n", F.posexplode_outer("ranges").alias("i", "r")).select(*keys, "n", "i", "r.*")
    before = Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.coalesce(F.max("end").over(before), F.lit(0))
    fresh = ranges.withColumn("fresh", F.greatest(F.col("end") - F.greatest("start", seen), F.lit(0)))
    return fresh.groupBy(F.col("domain").alias("host"), "key", "fsize", "client").agg(
        F.sum(F.when(F.coalesce("i", F.lit(0)) == 0, F.col("n")).otherwise(0)).alias("downloads"),
        F.coalesce(F.sum(F.col("n") * (F.col("end") - F.col("start"))), F.lit(0)).alias("sent_bytes"),
        F.coalesce(F.sum("fresh"), F.lit(0)).alias("received_bytes"))


def start_micros(timestamp: Column, epoch: Column) -> Column:
    """Request time in microseconds, from the text's fraction of a second."""
    fraction = F.regexp_extract(F.substring(timestamp, 20, 8), r"^\.([0-9]+)", 1)
    return epoch * 1000000 + F.rpad(F.substring(fraction, 1, 6), 6, "0").cast("int")


def peak_open_downloads(requests: DataFrame) -> DataFrame:
    """Per domain, the most downloads in progress at one moment, and the first moment with so many.

    ``requests`` has each request once. A download runs from its start until
    ``resptime`` milliseconds later, when it no longer counts.
    """
    start = start_micros(F.col("timestamp"), F.col("req_epoch"))
    end = F.coalesce(F.expr("try_add(start, try_multiply(resptime, 1000L))"), F.lit(2**63 - 1))
    steps = (timed(requests).where(ok_get() & (F.col("resptime") > 0)).select("domain", start.alias("start"), "resptime")
             .select("domain", F.inline(F.array(
                 F.struct(F.col("start").alias("at"), F.lit(1).alias("step"), F.lit(1).alias("begun")),
                 F.struct(end.alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("begun"))))))
    moments = steps.groupBy("domain", "at").agg(F.sum("step").alias("step"), F.sum("begun").alias("begun")).checkpoint()
    opened = running(moments, ["domain"], "at", F.col("step"), "open", "sum", stretch=DAY * 1000000)
    return (opened.groupBy(F.col("domain").alias("host"))
            .agg(F.sum("begun").alias("downloads"), F.min(F.struct((-F.col("open")).alias("less"), "at")).alias("top"))
            .select("host", "downloads", (-F.col("top.less")).alias("peak"), F.timestamp_micros("top.at").alias("peak_at")))


def failed_download_recovery(requests: DataFrame) -> DataFrame:
    """Per domain, the failed downloads, how many of them the client got later, and their median wait.

    ``requests`` has each request once. A failure is a server error; a later 200,
    206 or 304 for the same path and client makes up for it.
    """
    failed = F.col("respcode").between(500, 599)
    good = F.col("respcode").isin(200, 206, 304)
    keys = ["domain", "path", "client"]
    tries = keep_nonempty(timed(requests).where((F.col("method") == "GET") & F.col("path").isNotNull() & (failed | good))
                          .groupBy(*keys, (-F.col("req_epoch")).alias("back"))
                          .agg(F.count(F.when(failed, F.lit(1))).alias("failures"), F.max(good).alias("good"),
                               nonempty("client"))).checkpoint()
    # backwards in time, the latest success so far is the next one
    after = running(tries, keys, "back", F.when(F.col("good"), F.col("back")), "next")
    waits = after.where("failures > 0").groupBy("domain", (F.col("back") - F.col("next")).alias("wait")).agg(
        F.sum("failures").alias("n"))
    return waits.groupBy(F.col("domain").alias("host")).agg(
        F.sum("n").alias("failures"),
        F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("n"))), F.lit(0)).alias("recovered"),
        F.expr("percentile(wait, 0.5, n)").alias("median_wait_seconds"))
