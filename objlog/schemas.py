"""Column layouts of the raw logs and of the tables derived from them."""

from __future__ import annotations

from pyspark.sql.types import FloatType, LongType, StringType, StructField, StructType

#: The seven columns of one raw request-log line, as every export carries them.
RAW_LOG_COLUMNS = ["timestamp", "respcode", "resptime", "method", "path", "reqheader", "respheader"]

#: Export partition columns of the hourly layout.
PARTITION_COLUMNS = ["date", "hour"]

#: The flat download ("IO") table, in its published column order.
DOWNLOAD_SCHEMA = StructType([
    StructField("uid", StringType()),
    StructField("datetime", StringType()),
    StructField("timestamp", LongType()),
    StructField("respcode", LongType()),
    StructField("resptime", LongType()),
    StructField("method", StringType()),
    StructField("scheme", StringType()),
    StructField("host", StringType()),
    StructField("path", StringType()),
    StructField("content_type", StringType()),
    StructField("file_type", StringType()),
    StructField("fsize", LongType()),
    StructField("key", StringType()),
    StructField("user_agent", StringType()),
    StructField("x_forward_ip", StringType()),
    StructField("x_from_cdn", StringType()),
])
DOWNLOAD_COLUMNS = DOWNLOAD_SCHEMA.fieldNames()

#: The flat upload ("UP") table, in its published column order.
UPLOAD_SCHEMA = StructType([
    StructField("timestamp", StringType()),
    StructField("respcode", LongType()),
    StructField("resptime", LongType()),
    StructField("path", StringType()),
    StructField("host", StringType()),
    StructField("user_agent", StringType()),
    StructField("x_forward_for", StringType()),
    StructField("x_real_ip", StringType()),
    StructField("uid", StringType()),
    StructField("bucket", StringType()),
    StructField("key", StringType()),
])
UPLOAD_COLUMNS = UPLOAD_SCHEMA.fieldNames()

#: Per-request speed and per-bucket speed sum.
SPEED_SCHEMA = StructType([StructField("datetime", StringType()), StructField("speed", FloatType())])
#: Per-bucket request count.
COUNT_SCHEMA = StructType([StructField("datetime", StringType()), StructField("count", LongType())])
