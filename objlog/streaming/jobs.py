"""Keep log tables and reports up to date as raw log rows arrive.

Raw exports land as Parquet files in a folder; Structured Streaming picks up
new files, and every query keeps its progress (and, for aggregations, its
running state) in a checkpoint folder, so a restarted query neither repeats
nor misses input.

* The flattened download table is appended through the file sink, whose
  commit log makes each micro-batch visible exactly once.
* Aggregated reports run in ``update`` mode without a watermark: a row that
  arrives hours or days late still updates its own bucket. The state holds one
  entry per bucket, so it grows with the time span covered, not with the log
  volume. Each micro-batch writes its changed buckets into a change table
  partitioned by batch id, overwriting that batch's partition, so a replayed
  batch replaces rather than duplicates its output; the current report is the
  latest change of every bucket.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from objlog.functions.times import floor_seconds
from objlog.operators import parse
from objlog.schemas import DOWNLOAD_SCHEMA, PARTITION_COLUMNS

_BATCH = "batch_id"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_log_stream(spark: SparkSession, path: str, schema: StructType | None = None,
                    files_per_trigger: int | None = None) -> DataFrame:
    """New raw log files under ``path`` as a stream (``date`` text, ``hour`` int).

    ``path`` is a landing folder (possibly laid out as ``date=/hour=``) or a
    single Parquet file, which is then watched inside its folder by name.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        df = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        df = reader.parquet(path)
    return df.withColumns({"date": F.col("date").cast("string"), "hour": F.col("hour").cast("int")})


@dataclass
class StreamRun:
    """Where a stream keeps its output and its checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> "StreamRun":
        return cls(os.path.join(folder, "output"), os.path.join(folder, "checkpoint"))


def _write_changes(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(_BATCH, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(_BATCH).parquet(output))
    return write


def run_aggregate(rows: DataFrame, keys: list[Column], aggs: list[Column], run: StreamRun,
                  available_now: bool = True):
    """Start a running aggregation whose changed groups go to ``run.output``."""
    agg = rows.groupBy(*keys).agg(*aggs)
    # a log without rows still gives a report to read
    nothing = rows.sparkSession.createDataFrame([], agg.schema).withColumn(_BATCH, F.lit(-1).cast("bigint"))
    nothing.write.mode("append").partitionBy(_BATCH).parquet(run.output)
    writer = (agg.writeStream.outputMode("update")
              .option("checkpointLocation", run.checkpoint)
              .foreachBatch(_write_changes(run.output)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_report(spark: SparkSession, run: StreamRun, keys: list[str], schema: StructType | None = None) -> DataFrame:
    """Latest value of every group in a change table.

    ``schema`` is that of the aggregation; with it, a table without changes
    gives an empty report.
    """
    stored = StructType([*schema.fields, StructField(_BATCH, LongType())]) if schema else None
    changes = (spark.read.schema(stored) if stored else spark.read).parquet(run.output)
    values = [c for c in changes.columns if c not in keys and c != _BATCH]
    latest = F.max_by(F.struct(*values), F.col(_BATCH)).alias("v")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col("v." + c).alias(c) for c in values])


# --- the streams ----------------------------------------------------------------

def speed_report_rows(raw: DataFrame, grain: int = 15, min_size: int = 100000):
    """Keys and aggregates of the running 10-minute speed report."""
    f = parse.download_fields(raw, columns=["fsize"])
    q = f.where((F.col("method") == "GET") & F.col("respcode").isin(200, 206)
                & (F.col("fsize") > min_size) & (F.col("resptime") > 0) & F.col("timestamp").isNotNull())
    rows = q.select(F.substring("timestamp", 1, grain).alias("datetime"),
                    (F.col("fsize") / F.col("resptime")).alias("speed"))
    return rows, [F.col("datetime")], [F.sum("speed").alias("speed"), F.count(F.lit(1)).alias("count")]


def error_count_rows(raw: DataFrame):
    f = parse.download_fields(raw, columns=["req_epoch"]).where(F.col("req_epoch").isNotNull())
    rows = f.select(floor_seconds(F.col("req_epoch"), 60).alias("minute"), "respcode")
    err = F.count(F.when(F.col("respcode").between(500, 599), F.lit(1)))
    return rows, [F.col("minute")], [F.count(F.lit(1)).alias("requests"), err.alias("errors")]


def upload_count_rows(raw: DataFrame):
    f = parse.upload_fields(raw, ["bucket", "key", "req_epoch"]).where(F.col("req_epoch").isNotNull())
    rows = f.select("bucket", floor_seconds(F.col("req_epoch"), 600).alias("window"), "respcode", "key")
    stored = F.count(F.when((F.col("respcode") == 200) & (F.col("key") != ""), F.lit(1)))
    return rows, [F.col("bucket"), F.col("window")], [F.count(F.lit(1)).alias("uploads"), stored.alias("stored")]


def download_table_stream(raw: DataFrame, run: StreamRun, available_now: bool = True):
    """Append flattened download rows, partitioned by export date and hour."""
    rows = parse.parse_download_log(raw, keep_partition=True)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", run.checkpoint)
              .partitionBy(*PARTITION_COLUMNS))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(run.output)


def read_download_table(spark: SparkSession, run: StreamRun) -> DataFrame:
    schema = StructType(DOWNLOAD_SCHEMA.fields + [StructField("date", StringType()),
                                                  StructField("hour", IntegerType())])
    return spark.read.schema(schema).parquet(run.output)

