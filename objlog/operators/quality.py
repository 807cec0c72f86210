"""Health of the hourly exports: late, repeated, redelivered and malformed rows.

Exports are delivered per (date, hour) arrival partition. Rows can arrive
hours after their own request time, can be repeated inside a partition, can be
delivered again in a later partition (same request id), and can be malformed.
These jobs measure each effect and produce a deduplicated download table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objlog.functions.times import wall_clock
from objlog.operators import parse
from objlog.schemas import DOWNLOAD_COLUMNS, PARTITION_COLUMNS, RAW_LOG_COLUMNS


def partition_start(date: str = "date", hour: str = "hour"):
    """Epoch seconds at the start of an export partition (UTC)."""
    return (F.unix_date(F.col(date).try_cast("date")).cast("bigint") * 86400
            + F.col(hour).cast("bigint") * 3600)


def late_rows_by_partition(fields: DataFrame) -> DataFrame:
    """Per export partition: rows, unreadable times, late rows and maximum lateness."""
    lateness = partition_start() - F.col("req_epoch")
    late = lateness > 0
    return (fields.groupBy(*PARTITION_COLUMNS)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("req_epoch").isNull(), F.lit(1))).alias("unreadable"),
                 F.count(F.when(late, F.lit(1))).alias("late_rows"),
                 F.max(F.when(late, lateness)).alias("max_late_seconds")))


def row_digest() -> Column:
    """A digest of the seven log columns, to compare rows without their texts.

    Each value goes in with its length, which keeps nulls and the borders
    between columns apart.
    """
    texts = [F.col(c).cast("string") for c in RAW_LOG_COLUMNS]
    whole = F.concat(*[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("null")) for t in texts])
    return F.unhex(F.sha2(whole, 256))


def duplicate_rows_by_partition(raw: DataFrame) -> DataFrame:
    """Per export partition: rows, distinct rows over the seven log columns, repeats."""
    per_row = raw.groupBy(*PARTITION_COLUMNS, row_digest().alias("digest")).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy(*PARTITION_COLUMNS)
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("repeats", F.col("rows") - F.col("distinct_rows")))


def redelivered_requests(fields: DataFrame) -> DataFrame:
    """Request ids delivered in two or more export partitions."""
    per_part = (fields.where(F.col("reqid") != "")
                .groupBy("reqid", *PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    return (per_part.groupBy("reqid")
            .agg(F.count(F.lit(1)).alias("partitions"), F.sum("n").alias("rows"),
                 F.min(F.struct(*PARTITION_COLUMNS)).alias("first"))
            .where(F.col("partitions") >= 2)
            .select("reqid", "partitions", "rows", F.col("first.date").alias("first_date"),
                    F.col("first.hour").alias("first_hour")))


def unique_requests(raw: DataFrame) -> DataFrame:
    """Raw download rows with each request once, plus its ``reqid``.

    Rows with a request id keep the copy from the earliest partition (ties broken
    by the raw columns, so the choice is deterministic); rows without one are
    told apart by their seven raw columns. The log is read and shuffled once, as
    raw rows: headers are parsed after this step.
    """
    named = parse.download_fields(raw, columns=["reqid"])
    content = F.when(F.col("reqid") == "", row_digest())
    first = F.min(F.struct(*PARTITION_COLUMNS, *RAW_LOG_COLUMNS)).alias("first")
    return named.groupBy("reqid", content.alias("content")).agg(first).select("reqid", "first.*")


def dedup_downloads(raw: DataFrame) -> DataFrame:
    """The download table with each request once, plus its ``reqid``."""
    fields = parse.download_fields(unique_requests(raw), columns=[
        c for c in [*DOWNLOAD_COLUMNS, "epoch"] if c in parse.DOWNLOAD_FIELD_COLUMNS])
    return parse.download_table(fields, columns=["reqid", *DOWNLOAD_COLUMNS])


def is_whole_object(text: Column) -> Column:
    """Whether a text is one complete JSON object with nothing behind it.

    JSON readers stop at the end of the first value. As the only member of a
    list, text behind it is an error, unless it closes the list itself; as a
    member of an object, that is an error too.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", strict)
    member = F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit("}")))
    return F.coalesce((F.size(listed) == 1) & member.isNotNull() & F.json_object_keys(text).isNotNull(), F.lit(False))


def defects(raw: DataFrame) -> DataFrame:
    """Raw rows with an array ``defects`` naming what is wrong with each."""
    checks = [
        ("timestamp", wall_clock(F.col("timestamp")).isNull()),
        ("respcode", F.col("respcode").isNull()),
        ("resptime", F.col("resptime").isNull()),
        ("reqheader", ~is_whole_object(F.col("reqheader"))),
        ("respheader", ~is_whole_object(F.col("respheader"))),
    ]
    found = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks]))
    return raw.withColumn("defects", found)


def defect_counts(quarantined: DataFrame) -> DataFrame:
    """Rows per defect, a row counting once under each of its defects."""
    return (quarantined.select(F.explode("defects").alias("defect"))
            .groupBy("defect").agg(F.count(F.lit(1)).alias("rows")))


def header_names(raw: DataFrame, log: str) -> DataFrame:
    """``(log, header, name)`` for each top-level member name of each header.

    A name repeated inside one header counts once; headers that do not parse
    as one JSON object contribute nothing.
    """
    def named(header: str) -> Column:
        names = F.when(is_whole_object(F.col(header)), F.array_distinct(F.json_object_keys(header)))
        return F.transform(F.coalesce(names, F.array().cast("array<string>")),
                           lambda n: F.struct(F.lit(header).alias("header"), n.alias("name")))

    pairs = F.concat(named("reqheader"), named("respheader"))
    return raw.select(F.lit(log).alias("log"), F.explode(pairs).alias("p")).select("log", "p.header", "p.name")


def header_key_inventory(*named_logs: tuple[str, DataFrame]) -> DataFrame:
    """Rows carrying each top-level header member, per log and header."""
    names = None
    for log, raw in named_logs:
        part = header_names(raw, log)
        names = part if names is None else names.unionByName(part)
    return names.groupBy("log", "header", "name").agg(F.count(F.lit(1)).alias("rows"))
