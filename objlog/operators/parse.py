"""Flatten raw request logs into the typed download and upload tables.

Both parsers are a single projection over the raw log: one row out per row in,
no shuffle, no Python. The header JSON is parsed once per header per row (see
:mod:`objlog.functions.headers`). Callers name the derived columns they need,
so a report that needs only ``Fsize`` never builds - or plans - the request
header fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from objlog.functions.headers import integer_text, with_header_fields
from objlog.functions.net import client_address, domain
from objlog.functions.times import epoch_seconds, request_epoch
from objlog.schemas import DOWNLOAD_COLUMNS, PARTITION_COLUMNS, UPLOAD_COLUMNS

#: Request-header members of a download row, by output column.
DOWNLOAD_REQUEST_FIELDS = {
    "scheme": "X-Scheme",
    "host": "Host",
    "user_agent": "User-Agent",
    "x_forward_ip": "X-Forwarded-For",
    "x_from_cdn": "X-From-Cdn",
    "x_real_ip": "X-Real-Ip",
    "byte_range": "Range",
}
#: Response-header members of a download row, by output column.
DOWNLOAD_RESPONSE_FIELDS = {
    "content_type": "Content-Type",
    "file_type": "FileType",
    "fsize_text": "Fsize",
    "key": "Key",
    "reqid": "X-Reqid",
    "content_length": "Content-Length",
}
#: Upload request-header members, by output column.
UPLOAD_REQUEST_FIELDS = {
    "host": "Host",
    "user_agent": "User-Agent",
    "x_forward_for": "X-Forwarded-For",
    "x_real_ip": "X-Real-Ip",
}


def object_size(fsize_text):
    """``Fsize`` text as a long: digits only, else 0."""
    return F.coalesce(integer_text(fsize_text), F.lit(0).cast("bigint"))


#: Derived download columns and the parsed columns each is computed from.
_DERIVED_FROM = {
    "epoch": [],
    "req_epoch": [],
    "fsize": ["fsize_text"],
    "domain": ["host"],
    "client": ["x_forward_ip", "x_real_ip"],
}
DOWNLOAD_FIELD_COLUMNS = [*DOWNLOAD_REQUEST_FIELDS, *DOWNLOAD_RESPONSE_FIELDS, "uid", *_DERIVED_FROM]


def download_fields(raw: DataFrame, tz: str = "UTC", columns: list[str] | tuple[str, ...] | None = None
                    ) -> DataFrame:
    """The raw download log with derived fields as columns.

    Keeps the raw columns (``timestamp`` stays the raw text) and adds the
    header fields of the download table plus ``reqid``, ``x_real_ip``,
    ``epoch`` (download-table epoch seconds), ``req_epoch`` (NULL when the time
    is unreadable), ``fsize``, ``domain`` and ``client``.

    ``columns`` names the derived columns a caller needs (default: all). Only
    those expressions and their inputs are built, which keeps query planning
    small; a header no wanted column reads is not parsed at all.
    """
    want = set(DOWNLOAD_FIELD_COLUMNS if columns is None else columns)
    unknown = want - set(DOWNLOAD_FIELD_COLUMNS)
    if unknown:
        raise ValueError(f"unknown download fields: {sorted(unknown)}")
    for c in list(want):
        want.update(_DERIVED_FROM.get(c, []))
    req = {c: m for c, m in DOWNLOAD_REQUEST_FIELDS.items() if c in want}
    resp = {c: m for c, m in DOWNLOAD_RESPONSE_FIELDS.items() if c in want}
    nested = {"uid": ("Token", "uid")} if "uid" in want else {}
    df = raw
    if req:
        df = with_header_fields(df, "reqheader", req)
    if resp or nested:
        df = with_header_fields(df, "respheader", resp, nested)
    derived = {
        "epoch": lambda: epoch_seconds(F.col("timestamp"), tz),
        "req_epoch": lambda: request_epoch(F.col("timestamp"), tz),
        "fsize": lambda: object_size(F.col("fsize_text")),
        "domain": lambda: domain(F.col("host")),
        "client": lambda: client_address(F.col("x_forward_ip"), F.col("x_real_ip")),
    }
    extra = {c: make() for c, make in derived.items() if c in want}
    return df.withColumns(extra) if extra else df


def finished(df: DataFrame) -> DataFrame:
    """``df`` behind a generator, so that filters on parsed fields test finished rows.

    The optimizer would move such a filter below the parse and parse each header twice.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


_TABLE_SOURCES = {"datetime": "timestamp", "timestamp": "epoch"}


def download_table(fields: DataFrame, keep: tuple[str, ...] = (), columns: list[str] | None = None) -> DataFrame:
    """Project :func:`download_fields` output onto download-table columns."""
    renamed = {"datetime": F.col("timestamp"), "timestamp": F.col("epoch")}
    names = DOWNLOAD_COLUMNS if columns is None else columns
    cols = [renamed[c].alias(c) if c in renamed else F.col(c) for c in names]
    return fields.select(*cols, *keep)


def parse_download_log(raw: DataFrame, tz: str = "UTC", keep_partition: bool = False,
                       columns: list[str] | None = None) -> DataFrame:
    """Raw download log to the 16-column download table, one row per row.

    ``keep_partition`` also carries the export ``date`` and ``hour`` along;
    ``columns`` limits the output to some download-table columns.
    """
    keep = tuple(PARTITION_COLUMNS) if keep_partition else ()
    names = DOWNLOAD_COLUMNS if columns is None else list(columns)
    needed = [_TABLE_SOURCES.get(c, c) for c in names]
    derived = [c for c in needed if c in DOWNLOAD_FIELD_COLUMNS]
    return download_table(download_fields(raw, tz, derived), keep, names)


UPLOAD_FIELD_COLUMNS = [*UPLOAD_REQUEST_FIELDS, "ctx", "req_uid", "resp_uid", "bucket", "key", "stored_size",
                        "stored_hash", "uid", "req_epoch"]


def upload_fields(raw: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """The raw upload log with the upload-table fields and both Token users.

    ``req_uid`` and ``resp_uid`` are the ``uid`` of the ``Token`` object of each
    header; ``uid`` picks the response header for form uploads to exactly
    ``/`` and the request header otherwise (also for a NULL path), with no
    fallback to the other header. ``bucket`` and ``key`` come from the
    ``rs-info`` object of the response, and ``stored_size`` is its ``fsize``
    as a long (0 when missing or not an integer) and ``stored_hash`` its ``hash``.
    ``ctx`` names a stored chunk. ``columns`` limits which
    derived columns are built (default: all).
    """
    want = set(UPLOAD_FIELD_COLUMNS if columns is None else columns)
    unknown = want - set(UPLOAD_FIELD_COLUMNS)
    if unknown:
        raise ValueError(f"unknown upload fields: {sorted(unknown)}")
    if "uid" in want:
        want |= {"req_uid", "resp_uid"}
    req = {c: m for c, m in UPLOAD_REQUEST_FIELDS.items() if c in want}
    req_nested = {"req_uid": ("Token", "uid")} if "req_uid" in want else {}
    resp_nested = {c: v for c, v in {"resp_uid": ("Token", "uid"), "bucket": ("rs-info", "bucket"),
                                     "key": ("rs-info", "key"), "stored_hash": ("rs-info", "hash"),
                                     "stored_size_text": ("rs-info", "fsize")}.items()
                   if c in want or (c == "stored_size_text" and "stored_size" in want)}
    df = raw
    if req or req_nested:
        df = with_header_fields(df, "reqheader", req, req_nested)
    resp = {"ctx": "ctx"} if "ctx" in want else {}
    if resp or resp_nested:
        df = with_header_fields(df, "respheader", resp, resp_nested)
    extra = {}
    if "uid" in want:
        extra["uid"] = F.when(F.col("path") == "/", F.col("resp_uid")).otherwise(F.col("req_uid"))
    if "req_epoch" in want:
        extra["req_epoch"] = request_epoch(F.col("timestamp"))
    if "stored_size" in want:
        extra["stored_size"] = object_size(F.col("stored_size_text"))
    return df.withColumns(extra) if extra else df


def parse_upload_log(raw: DataFrame, keep_partition: bool = False) -> DataFrame:
    """Raw upload log to the 11-column upload table, one row per row."""
    keep = PARTITION_COLUMNS if keep_partition else []
    derived = [c for c in UPLOAD_COLUMNS if c in UPLOAD_FIELD_COLUMNS]
    return upload_fields(raw, derived).select(*UPLOAD_COLUMNS, *keep)
