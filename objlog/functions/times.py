"""Request-time handling for log timestamps.

Log timestamps are text such as ``2026-03-02T00:03:52.824425Z``; exports also
carry ``2026-03-02 00:03:52``, millisecond fractions and ``+08:00`` offsets.
Only the first 19 characters count: a date, ``T`` or a space, and a time. The
fraction and any zone suffix are ignored and the wall-clock time is read in a
fixed zone (UTC unless told otherwise).

All results are computed from epoch arithmetic on ``TIMESTAMP_NTZ`` values, so
they never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WALL_CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def wall_clock(ts: Column) -> Column:
    """The first 19 characters as ``TIMESTAMP_NTZ``; NULL when unreadable."""
    head = F.substring(ts, 1, 19)
    text = F.concat(F.substring(head, 1, 10), F.lit(" "), F.substring(head, 12, 8))
    return F.when(head.rlike(_WALL_CLOCK), text.try_cast("timestamp_ntz"))


def _ntz_epoch(ntz: Column) -> Column:
    return (
        F.unix_date(ntz.cast("date")).cast("bigint") * 86400
        + F.hour(ntz) * 3600 + F.minute(ntz) * 60 + F.second(ntz)
    )


def request_epoch(ts: Column, tz: str = "UTC") -> Column:
    """Epoch seconds of the request time; NULL for null or unreadable text."""
    ntz = wall_clock(ts)
    if tz.upper() not in ("UTC", "Z", "+00:00", "GMT"):
        ntz = F.convert_timezone(F.lit(tz), F.lit("UTC"), ntz)
    return _ntz_epoch(ntz)


def epoch_seconds(ts: Column, tz: str = "UTC") -> Column:
    """Epoch seconds as in the download table: 0 for NULL text, NULL if unreadable."""
    return F.when(ts.isNull(), F.lit(0).cast("bigint")).otherwise(request_epoch(ts, tz))


def floor_seconds(epoch: Column, width: int) -> Column:
    """Epoch truncated to a multiple of ``width`` seconds, as a timestamp."""
    return F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(width)))


def request_hour(ts: Column) -> Column:
    return floor_seconds(request_epoch(ts), 3600)


def request_minute(ts: Column) -> Column:
    return floor_seconds(request_epoch(ts), 60)


def request_day(ts: Column) -> Column:
    """UTC calendar date of the request time."""
    return F.date_from_unix_date(F.floor(request_epoch(ts) / 86400).cast("int"))


def request_timestamp(ts: Column) -> Column:
    return F.timestamp_seconds(request_epoch(ts))
