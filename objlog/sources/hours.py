"""Read an hour range of an hourly-exported request log.

Exports are laid out by arrival partition, ``date=YYYY-MM-DD/hour=H`` (or a
table with ``date`` and ``hour`` columns). A range is continuous and inclusive:
the first day runs from ``hour_from`` to 23, middle days are whole, the last
day runs from 0 to ``hour_to``. Rows are chosen by partition only, never by
their own timestamp, so a late row counts in the hour it arrived.

The range becomes a predicate on ``(date, hour)``. For a partitioned directory
Catalyst turns it into a partition filter and lists only the wanted days; for a
table with the two columns it is pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from objlog.schemas import PARTITION_COLUMNS, RAW_LOG_COLUMNS


@dataclass(frozen=True)
class HourRange:
    """A validated, inclusive, continuous range of export hours."""

    date_from: str
    hour_from: int
    date_to: str
    hour_to: int

    @classmethod
    def of(cls, date_from: str, hour_from: int | str = 0, date_to: str | None = None,
           hour_to: int | str | None = None) -> "HourRange":
        """Validate a range; omitted ends default to a single hour.

        ``hour_from`` defaults to 0, ``date_to`` to ``date_from`` and
        ``hour_to`` to ``hour_from``. A reversed range or an hour outside 0-23
        raises ``ValueError``.
        """
        date_to = date_from if date_to is None else date_to
        hour_to = hour_from if hour_to is None else hour_to
        d0, d1 = _day(date_from), _day(date_to)
        h0, h1 = _hour(hour_from), _hour(hour_to)
        if d0 > d1:
            raise ValueError(f"date_from {date_from} is after date_to {date_to}")
        if d0 == d1 and h0 > h1:
            raise ValueError(f"hour_from {h0} is after hour_to {h1} on {date_from}")
        return cls(d0.isoformat(), h0, d1.isoformat(), h1)

    def hours(self) -> list[tuple[str, int]]:
        """Every (date, hour) of the range, in order."""
        out = []
        d, last = _day(self.date_from), _day(self.date_to)
        while d <= last:
            h0 = self.hour_from if d == _day(self.date_from) else 0
            h1 = self.hour_to if d == last else 23
            out.extend((d.isoformat(), h) for h in range(h0, h1 + 1))
            d += dt.timedelta(days=1)
        return out

    def days(self) -> list[str]:
        return sorted({d for d, _ in self.hours()})

    def predicate(self, date: Column | None = None, hour: Column | None = None) -> Column:
        """``(date, hour)`` lies in the range, as a pushable predicate."""
        date = F.col("date").cast("string") if date is None else date
        hour = F.col("hour").cast("int") if hour is None else hour
        after_start = (date > self.date_from) | ((date == self.date_from) & (hour >= self.hour_from))
        before_end = (date < self.date_to) | ((date == self.date_to) & (hour <= self.hour_to))
        return date.between(self.date_from, self.date_to) & after_start & before_end


def _day(text: str) -> dt.date:
    try:
        return dt.date.fromisoformat(str(text))
    except ValueError as err:
        raise ValueError(f"not a YYYY-MM-DD date: {text!r}") from err


def _hour(value: int | str) -> int:
    try:
        h = int(value)
    except (TypeError, ValueError) as err:
        raise ValueError(f"not an hour: {value!r}") from err
    if not 0 <= h <= 23:
        raise ValueError(f"hour {h} is outside 0-23")
    return h


def _typed(df: DataFrame) -> DataFrame:
    return df.withColumns({"date": F.col("date").cast("string"), "hour": F.col("hour").cast("int")})


def read_log_partitions(spark: SparkSession, path: str) -> DataFrame:
    """The whole export with ``date`` as text and ``hour`` as int."""
    return _typed(spark.read.parquet(path))


def _day_folders(spark: SparkSession, path: str, days: list[str]) -> list[str] | None:
    """Existing ``date=`` folders of ``days`` under ``path``, or None when
    ``path`` is not a folder laid out by date."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root) or not fs.getFileStatus(root).isDirectory():
        return None
    if not fs.globStatus(jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/date=*")):
        return None
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/date={" + ",".join(days) + "}"))
    return [st.getPath().toString() for st in (found or [])]


def read_range_partitions(spark: SparkSession, path: str, hours: HourRange) -> DataFrame:
    """The export restricted to the days of ``hours`` (then filtered by hour).

    For a ``date=/hour=`` folder only the wanted day folders are listed, so the
    cost of planning follows the range, not the history kept in the folder.
    """
    folders = _day_folders(spark, path, hours.days())
    if folders:
        df = spark.read.option("basePath", path).parquet(*folders)
    else:
        df = spark.read.parquet(path)
    return _typed(df).where(hours.predicate())


def present_hours(log: DataFrame, hours: HourRange) -> DataFrame:
    """Distinct export partitions with rows inside the range."""
    return log.where(hours.predicate()).select(*PARTITION_COLUMNS).distinct()


def missing_hours(spark: SparkSession, log: DataFrame, hours: HourRange) -> DataFrame:
    """Hours of the range for which the export has no rows.

    The candidate list has one row per hour of the requested range, so its
    size is fixed by the parameters; the log side is reduced to its distinct
    partitions before the anti join.
    """
    wanted = spark.createDataFrame(hours.hours(), "date string, hour int")
    return wanted.join(present_hours(log, hours), PARTITION_COLUMNS, "left_anti")


def read_hour_range(spark: SparkSession, path: str, date_from: str, hour_from: int | str = 0,
                    date_to: str | None = None, hour_to: int | str | None = None,
                    strict: bool = False, view: str | None = "log",
                    keep_partition: bool = False) -> DataFrame:
    """Raw log rows whose export partition lies in the range.

    Hours without rows are skipped; with ``strict=True`` they raise
    ``LookupError`` instead. The seven raw columns come back unchanged (plus
    ``date`` and ``hour`` with ``keep_partition``), and the result is published
    as temporary view ``view`` unless that is ``None``.
    """
    rng = HourRange.of(date_from, hour_from, date_to, hour_to)
    log = read_range_partitions(spark, path, rng)
    if strict:
        gaps = missing_hours(spark, log, rng).orderBy(*PARTITION_COLUMNS).limit(5).collect()
        if gaps:
            shown = ", ".join(f"{r['date']} {r['hour']:02d}" for r in gaps)
            raise LookupError(f"no export partition for hour(s) {shown} in the range")
    cols = RAW_LOG_COLUMNS + (PARTITION_COLUMNS if keep_partition else [])
    out = log.where(rng.predicate()).select(*cols)
    if view:
        out.createOrReplaceTempView(view)
    return out
