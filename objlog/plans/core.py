"""The download and upload log jobs: scans, parsers, dumps and speed reports.

Every job takes the Spark session and the dataset folder (see
:mod:`objlog.plans.tables`) and returns a DataFrame; none collects data to the
driver. Jobs over an hour range take the range as arguments; by default they
cover the export hours from 2026-03-03 22:00 to 2026-03-05 01:00.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objlog.operators import parse, restore, speed
from objlog.operators.traffic import candidates, large_speed, ok_get, timed
from objlog.plans import tables
from objlog.plans.views import MEAN_SPEED_VIEW_SQL, register_views
from objlog.schemas import RAW_LOG_COLUMNS
from objlog.sources.dump import read_dump
from objlog.sources.hours import read_hour_range
from objlog.workspace import fresh_dir, work_root

#: Default export-hour range of the range jobs: (date_from, hour_from, date_to, hour_to).
DEFAULT_RANGE = ("2026-03-03", 22, "2026-03-05", 1)


def _raw_downloads(spark: SparkSession, root: str) -> DataFrame:
    return tables.download_log(spark, root)


_SPEED_COLUMNS = ["datetime", "method", "respcode", "resptime", "fsize"]


def _downloads(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The download table parsed from the raw log (all 16 columns by default)."""
    return parse.parse_download_log(_raw_downloads(spark, root), columns=columns)


# --- sources ---------------------------------------------------------------

def hour_range(date_from: str | None, hour_from: int | None, date_to: str | None, hour_to: int | None) -> tuple:
    """The range asked for; the sample range when nothing is given.

    ``hour_from`` defaults to 0, ``date_to`` to ``date_from`` and ``hour_to`` to
    ``hour_from``, so a date alone is one hour.
    """
    if (date_from, hour_from, date_to, hour_to) == (None,) * 4:
        return DEFAULT_RANGE
    if date_from is None:
        raise ValueError("an hour range needs date_from")
    return date_from, hour_from or 0, date_to, hour_to


def scan_hour_range(spark: SparkSession, root: str, date_from: str | None = None,
                    hour_from: int | None = None, date_to: str | None = None,
                    hour_to: int | None = None, strict: bool = False) -> DataFrame:
    """Raw download rows of an export-hour range, published as view ``log``.

    ``date_from`` alone reads its first hour; see :func:`hour_range`.
    """
    return read_hour_range(spark, tables.table_path(root, tables.DOWNLOAD_LOG),
                           *hour_range(date_from, hour_from, date_to, hour_to), strict=strict, view="log")


def scan_text_dump(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the saved download dump, cached for the reports that reuse it."""
    return read_dump(spark, tables.table_path(root, tables.DOWNLOAD_DUMP), cache=True)


# --- field extraction ------------------------------------------------------

def header_fields(spark: SparkSession, root: str) -> DataFrame:
    """Named request and response header fields of each raw download row."""
    cols = ["scheme", "host", "user_agent", "x_forward_ip", "x_from_cdn", "content_type", "file_type", "key"]
    return parse.download_fields(_raw_downloads(spark, root), columns=cols).select(*cols)


def nested_header_fields(spark: SparkSession, root: str) -> DataFrame:
    """Token users of both upload headers and the stored bucket and key."""
    cols = ["req_uid", "resp_uid", "bucket", "key"]
    return parse.upload_fields(tables.upload_log(spark, root), cols).select("path", *cols)


def epoch_seconds(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Raw timestamp text and its epoch seconds for each raw download row."""
    fields = parse.download_fields(_raw_downloads(spark, root), tz, ["epoch"])
    return fields.select(F.col("timestamp").alias("datetime"), F.col("epoch").alias("timestamp"))


def object_size(spark: SparkSession, root: str) -> DataFrame:
    """Object size from the response header, 0 when missing, per raw download row."""
    return parse.download_fields(_raw_downloads(spark, root), columns=["fsize"]).select("path", "fsize")


def upload_uid(spark: SparkSession, root: str) -> DataFrame:
    """The user each raw upload row is attributed to."""
    return parse.upload_fields(tables.upload_log(spark, root), ["uid"]).select("path", "uid")


# --- tables ----------------------------------------------------------------

def parse_download_log(spark: SparkSession, root: str) -> DataFrame:
    """The whole raw download log as the 16-column download table."""
    return _downloads(spark, root)


def parse_upload_log(spark: SparkSession, root: str) -> DataFrame:
    """The whole raw upload log as the 11-column upload table."""
    return parse.parse_upload_log(tables.upload_log(spark, root))


def download_table_from_hours(spark: SparkSession, root: str, date_from: str | None = None,
                              hour_from: int | None = None, date_to: str | None = None,
                              hour_to: int | None = None) -> DataFrame:
    """Download table of an hour range, published as ``parsed_req_io_log``."""
    raw = scan_hour_range(spark, root, date_from, hour_from, date_to, hour_to)
    out = parse.parse_download_log(raw)
    out.createOrReplaceTempView("parsed_req_io_log")
    return out


def upload_table_from_hours(spark: SparkSession, root: str, date_from: str | None = None,
                            hour_from: int | None = None, date_to: str | None = None,
                            hour_to: int | None = None) -> DataFrame:
    """Upload table of an hour range, published as ``parsed_up_log``."""
    raw = read_hour_range(spark, tables.table_path(root, tables.UPLOAD_LOG),
                          *hour_range(date_from, hour_from, date_to, hour_to), view=None)
    out = parse.parse_upload_log(raw)
    out.createOrReplaceTempView("parsed_up_log")
    return out


def _dump_lines(spark: SparkSession, root: str, dump_path: str | None) -> DataFrame:
    return read_dump(spark, dump_path) if dump_path else tables.dump_lines(spark, root)


def restore_download_log(spark: SparkSession, root: str, strict: bool = False, dump_path: str | None = None) -> DataFrame:
    """The saved dump restored to the download table, published as ``parsedtslog``.

    ``dump_path`` names text files to restore instead of the folder's dump table,
    such as ``/dumps/monday/part-00000*``.
    """
    return restore.restore_download_log(_dump_lines(spark, root, dump_path), strict=strict).rows


def restore_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Dump lines that are not dump rows, unchanged, for inspection."""
    return restore.restore_download_log(tables.dump_lines(spark, root), view=None).rejects


def download_dump_export(spark: SparkSession, root: str, out_dir: str | None = None,
                         parts: int | None = None) -> DataFrame:
    """Write the parsed download table as a gzip text dump; return its lines.

    The dump goes to ``out_dir`` (which must not exist) or to a new folder
    under the session's checkpoint directory. The lines are read back from the
    written files.
    """
    target = out_dir or fresh_dir(spark, "download-dump")
    restore.write_dump(_downloads(spark, root), target, parts=parts)
    return read_dump(spark, f"{target}/part-00000*")


# --- speed reports ---------------------------------------------------------

def _successful(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The download table of successful GETs, ready for filters on its parsed columns."""
    return parse.finished(parse.parse_download_log(_raw_downloads(spark, root).where(ok_get()), columns=columns))


def large_downloads(spark: SparkSession, root: str, min_size: int = 100000) -> DataFrame:
    return speed.large_downloads(_successful(spark, root), min_size)


def download_speed(spark: SparkSession, root: str) -> DataFrame:
    """``result_timespeed``: bucket label and speed of each qualifying download."""
    return speed.download_speed(_successful(spark, root, _SPEED_COLUMNS))


def speed_sum(spark: SparkSession, root: str) -> DataFrame:
    """``result_speedsum``: summed speed per 10-minute bucket."""
    return speed_report(spark, root).select("datetime", "speed")


def download_count(spark: SparkSession, root: str) -> DataFrame:
    """``result_timecount``: qualifying downloads per 10-minute bucket."""
    return speed_report(spark, root).select("datetime", "count")


def speed_report(spark: SparkSession, root: str, grain: int | str = 15,
                 min_size: int = 100000) -> DataFrame:
    """Summed speed and count of large downloads per bucket over the whole log."""
    return speed.speed_report(_downloads(spark, root, _SPEED_COLUMNS), grain, min_size)


def speed_report_hourly(spark: SparkSession, root: str) -> DataFrame:
    return speed_report(spark, root, grain="hour")


def speed_report_daily(spark: SparkSession, root: str) -> DataFrame:
    return speed_report(spark, root, grain="day")


def speed_report_minute(spark: SparkSession, root: str) -> DataFrame:
    return speed_report(spark, root, grain="minute")


def _publish_results(downloads: DataFrame) -> DataFrame:
    """Publish the result views over one report, which is computed once; return it."""
    work_root(downloads.sparkSession)
    report = speed.speed_report(downloads).checkpoint()  # one row per bucket
    register_views(**speed.speed_results(downloads, report))
    return report


def speed_report_from_hours(spark: SparkSession, root: str, date_from: str | None = None,
                            hour_from: int | None = None, date_to: str | None = None,
                            hour_to: int | None = None) -> DataFrame:
    """Speed report over an hour range; also publishes the three result views."""
    raw = scan_hour_range(spark, root, date_from, hour_from, date_to, hour_to)
    return _publish_results(parse.parse_download_log(raw, columns=_SPEED_COLUMNS))


def speed_report_from_dump(spark: SparkSession, root: str, strict: bool = False, dump_path: str | None = None) -> DataFrame:
    """Speed report over the restored dump or ``dump_path``; publishes ``parsedtslog`` and the results."""
    rows = restore_download_log(spark, root, strict, dump_path)
    return _publish_results(rows)


def result_views_mean_speed(spark: SparkSession, root: str) -> DataFrame:
    """Publish every view, then answer the mean speed per bucket in SQL."""
    raw = _raw_downloads(spark, root)
    downloads = parse.parse_download_log(raw)
    register_views(
        log=raw.select(*RAW_LOG_COLUMNS),
        parsed_req_io_log=downloads,
        parsed_up_log=parse.parse_upload_log(tables.upload_log(spark, root)),
    )
    restore.restore_download_log(tables.dump_lines(spark, root))
    _publish_results(parse.parse_download_log(raw, columns=_SPEED_COLUMNS))
    return spark.sql(MEAN_SPEED_VIEW_SQL)


def peak_bucket_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the 10-minute bucket with the most large downloads."""
    return speed.peak_bucket_per_day(speed.speed_report(_downloads(spark, root, _SPEED_COLUMNS)))


def speed_change_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Mean large-download speed per request hour and its change from the hour before.

    Each hour's mean also goes to the hour after it, and a second aggregation
    brings both together, so the log is read once and no task sees all hours.
    """
    fields = parse.download_fields(_raw_downloads(spark, root), columns=["req_epoch", "fsize"])
    quick = large_speed()
    hourly = (candidates(timed(fields)).groupBy(F.floor(F.col("req_epoch") / 3600).alias("h"))
              .agg(F.count(quick).alias("count"), F.avg(quick).alias("mean_speed")))
    none = F.lit(None).cast("double")
    both = F.array(F.struct("h", "count", "mean_speed", none.alias("before")),
                   F.struct((F.col("h") + 1).alias("h"), F.lit(0).cast("long").alias("count"), none.alias("mean_speed"),
                            F.col("mean_speed").alias("before")))
    return (hourly.select(F.inline(both)).groupBy("h")
            .agg(F.sum("count").alias("count"), F.max("mean_speed").alias("mean_speed"), F.max("before").alias("before"))
            .where("count > 0")
            .select(F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "count", "mean_speed",
                    (F.col("mean_speed") - F.col("before")).alias("change")))

