"""The bucket catalogue: which domains are bound to which bucket.

The catalogue lists each bucket with its owner account and its bound download
domains. A domain belongs to one bucket only, compared without case; log hosts
are matched after lower-casing and removing a port. Logs are aggregated per
domain before they meet the catalogue, so the join sees few rows a domain
whichever way Spark runs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from objlog.operators.traffic import timed, day_of, full_get


def domain_owners(buckets: DataFrame) -> DataFrame:
    """One row per bound domain (lower-cased): ``domain, bucket, owner``."""
    return (buckets.select("bucket", F.col("uid").alias("owner"),
                           F.explode(F.array_distinct(F.transform("domains", F.lower))).alias("domain"))
            .dropDuplicates(["domain"]))


def traffic_by_bucket_day(fields: DataFrame, buckets: DataFrame) -> DataFrame:
    """Requests and complete-download bytes per bucket and day, via bound domains."""
    per_domain = (timed(fields).groupBy("domain", day_of().alias("day"))
                  .agg(F.count(F.lit(1)).alias("requests"), F.sum(F.when(full_get(), F.col("fsize"))).alias("full_bytes")))
    return (per_domain.join(domain_owners(buckets).select("domain", "bucket"), "domain").groupBy("bucket", "day")
            .agg(F.sum("requests").alias("requests"),
                 F.coalesce(F.sum("full_bytes"), F.lit(0)).cast("bigint").alias("full_bytes")))


def unmatched_hosts(fields: DataFrame, buckets: DataFrame) -> DataFrame:
    """Hosts bound to no bucket, with their request counts.

    Requests are counted per host first, so the anti join sees one row per
    distinct host.
    """
    per_host = fields.groupBy(F.col("domain").alias("host")).agg(F.count(F.lit(1)).alias("requests"))
    owners = domain_owners(buckets).select(F.col("domain").alias("host"))
    return per_host.join(owners, "host", "left_anti")
