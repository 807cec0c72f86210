"""Reference SQL for DuckDB of the storage, delivery and billing jobs, written independently of them."""

from __future__ import annotations

from objlog.plans.duckdb_sql import DL, DL_UL, UL, _DUMP_SOURCE, integer, member, ts_of
from objlog.schemas import DOWNLOAD_COLUMNS

_ORDER = ", ".join(f'"{c}" NULLS FIRST' for c in ("timestamp", "respcode", "resptime", "method", "path", "reqheader", "respheader"))
_SAME = '"timestamp", respcode, resptime, method, path, reqheader, respheader'
#: ``rq``: each download request once.
_RQ = (", rq AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reqid ORDER BY date, hour, " + _ORDER +
       ") AS rn FROM dl WHERE reqid <> '') WHERE rn = 1 UNION ALL SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY " +
       _SAME + ") AS rn FROM dl WHERE reqid = '') WHERE rn = 1) ")
_OK = "method = 'GET' AND respcode IN (200, 206)"
_START = 1772409600  # 2026-03-02 00:00 UTC
_WEEK = f"req_epoch >= {_START} AND req_epoch < {_START} + 7 * 86400"
_SLOT = f"(req_epoch - {_START}) // 300"
_SENT = f"CASE WHEN {_OK} THEN greatest({integer(member('respheader', 'Content-Length'))}, 0) ELSE 0 END"
_OWNERS = ", owners AS (SELECT DISTINCT bucket, uid AS owner, lower(unnest(domains)) AS domain FROM buckets) "
_STORED = "respcode = 200 AND bucket <> '' AND key <> '' AND req_epoch IS NOT NULL"

CLIENT_SESSIONS = DL.rstrip() + (
    ", gaps AS (SELECT *, coalesce(req_epoch - lag(req_epoch) OVER (PARTITION BY client ORDER BY req_epoch), 9999) AS gap "
    "FROM dl WHERE client <> '' AND req_epoch IS NOT NULL), "
    "visits AS (SELECT *, count(*) FILTER (WHERE gap > 1800) OVER (PARTITION BY client ORDER BY req_epoch) AS visit FROM gaps) "
    f"SELECT client, {ts_of('min(req_epoch)')} AS started, {ts_of('max(req_epoch)')} AS ended, count(*) AS requests, "
    "count(DISTINCT (domain, key)) FILTER (WHERE key <> '') AS objects, "
    "coalesce(sum(fsize) FILTER (WHERE method = 'GET' AND respcode = 200), 0) AS full_bytes FROM visits GROUP BY client, visit")

CACHE_HITS_BY_LIFETIME = DL.rstrip() + _RQ + (
    ", gaps AS (SELECT domain, req_epoch - lag(req_epoch) OVER (PARTITION BY domain, key ORDER BY req_epoch) AS gap "
    f"FROM rq WHERE {_OK} AND key <> '' AND req_epoch IS NOT NULL) "
    "SELECT domain AS host, s AS lifetime_seconds, count(*) AS downloads, count(*) FILTER (WHERE gap <= s) AS hits, "
    "count(*) FILTER (WHERE gap <= s) / count(*) AS hit_share FROM gaps, (VALUES (3600), (21600), (86400)) v(s) GROUP BY 1, 2")

BANDWIDTH_BILL_BY_BUCKET = DL.rstrip() + _RQ + _OWNERS + (
    f", sums AS (SELECT bucket, {_SLOT} AS slot, sum({_SENT}) AS sent FROM rq JOIN owners USING (domain) WHERE {_WEEK} GROUP BY 1, 2), "
    "grid AS (SELECT b.bucket, b.uid, coalesce(sent, 0) AS sent, row_number() OVER (PARTITION BY b.bucket ORDER BY coalesce(sent, 0) DESC) AS place "
    "FROM buckets b CROSS JOIN range(2016) g(slot) LEFT JOIN sums s ON s.bucket = b.bucket AND s.slot = g.slot) "
    "SELECT bucket, uid, sum(sent) AS total_bytes, max(sent) FILTER (WHERE place = 101) AS p95_bytes, "
    "max(sent) FILTER (WHERE place = 101) * 8 / 300 / 1000000 AS p95_mbps FROM grid GROUP BY 1, 2")

AVAILABILITY_BY_ACCOUNT = DL_UL.rstrip() + (
    ", both_logs AS (SELECT uid, req_epoch, respcode FROM dl UNION ALL SELECT uid, req_epoch, respcode FROM ul), "
    f"slots AS (SELECT uid, {_SLOT} AS slot, count(*) AS n, count(*) FILTER (WHERE respcode BETWEEN 500 AND 599) AS bad "
    f"FROM both_logs WHERE uid <> '' AND {_WEEK} GROUP BY 1, 2) "
    "SELECT uid, sum(n) AS requests, sum(bad) AS errors, count(*) FILTER (WHERE n = bad) AS down_intervals, "
    "1 - sum(bad / n) / 2016 AS availability FROM slots GROUP BY 1")

PEAK_OPEN_DOWNLOADS = DL.rstrip() + _RQ + (
    ", runs AS (SELECT domain, resptime, CAST(req_epoch AS HUGEINT) * 1000000 + CAST(rpad(substr(regexp_extract(substr(\"timestamp\", 20), "
    f"'^\\.([0-9]+)', 1), 1, 6), 6, '0') AS INT) AS start FROM rq WHERE {_OK} AND resptime > 0 AND req_epoch IS NOT NULL), "
    "steps AS (SELECT domain, start AS moment, 1 AS step FROM runs UNION ALL SELECT domain, start + CAST(resptime AS HUGEINT) * 1000, -1 FROM runs), "
    "opened AS (SELECT *, sum(step) OVER (PARTITION BY domain ORDER BY moment) AS n_open FROM steps) "
    "SELECT domain AS host, count(*) FILTER (WHERE step = 1) AS downloads, max(n_open) AS peak, "
    "make_timestamp(CAST(arg_max(moment, (n_open, -moment)) AS BIGINT)) AS peak_at FROM opened GROUP BY 1")

FAILED_DOWNLOAD_RECOVERY = DL.rstrip() + _RQ + (
    ", tries AS (SELECT row_number() OVER () AS id, domain, path, client, req_epoch, respcode FROM rq "
    "WHERE method = 'GET' AND path IS NOT NULL AND client <> '' AND req_epoch IS NOT NULL), "
    "waits AS (SELECT f.id, f.domain, min(s.req_epoch) - f.req_epoch AS wait FROM tries f LEFT JOIN tries s ON s.domain = f.domain "
    "AND s.path = f.path AND s.client = f.client AND s.req_epoch >= f.req_epoch AND s.respcode IN (200, 206, 304) "
    "WHERE f.respcode BETWEEN 500 AND 599 GROUP BY f.id, f.domain, f.req_epoch) "
    "SELECT domain AS host, count(*) AS failures, count(wait) AS recovered, CAST(median(wait) AS DOUBLE) AS median_wait_seconds FROM waits GROUP BY 1")

_OBJECTS = (", objects AS (SELECT bucket, key, arg_max(stored_size, (req_epoch, stored_size, hash)) AS fsize, "
            "arg_max(hash, (req_epoch, stored_size, hash)) AS hash, min(req_epoch) AS first_epoch, max(req_epoch) AS last_epoch "
            f"FROM (SELECT *, {member('rs_info', 'hash')} AS hash FROM ul) WHERE {_STORED} GROUP BY 1, 2) ")

STORED_OBJECT_INVENTORY = UL.rstrip() + _OBJECTS + (
    f"SELECT bucket, key, fsize, hash, {ts_of('first_epoch')} AS first_uploaded, {ts_of('last_epoch')} AS last_uploaded FROM objects")

IDLE_STORAGE_BY_BUCKET = DL_UL.rstrip() + _OBJECTS + _OWNERS + (
    f", reads AS (SELECT bucket, key, max(req_epoch) AS read FROM dl JOIN owners USING (domain) WHERE {_OK} GROUP BY 1, 2), "
    f"judged AS (SELECT *, last_epoch < {_START} + 4 * 86400 AND coalesce(read, 0) < {_START} + 4 * 86400 AS idle "
    "FROM objects LEFT JOIN reads USING (bucket, key)) "
    "SELECT bucket, count(*) AS objects, sum(fsize) AS stored_bytes, count(*) FILTER (WHERE idle) AS idle_objects, "
    "coalesce(sum(fsize) FILTER (WHERE idle), 0) AS idle_bytes FROM judged GROUP BY 1")

ACCOUNT_USAGE_STATEMENT = DL_UL.rstrip() + _RQ + _OWNERS + (
    f", days AS (SELECT DISTINCT uid, d, {_START} + (d + 1) * 86400 AS ends FROM buckets, range(7) r(d)), "
    f"served AS (SELECT owner AS uid, (req_epoch - {_START}) // 86400 AS d, count(*) AS n, sum({_SENT}) AS sent "
    f"FROM rq JOIN owners USING (domain) WHERE {_WEEK} GROUP BY 1, 2), "
    f"ups AS (SELECT DISTINCT {_SAME}, bucket, key, stored_size, req_epoch FROM ul WHERE {_STORED}), "
    f"put AS (SELECT b.uid, (req_epoch - {_START}) // 86400 AS d, count(*) AS n FROM ups JOIN buckets b USING (bucket) WHERE {_WEEK} GROUP BY 1, 2), "
    "kept AS (SELECT uid, d, sum(size) AS size FROM (SELECT b.uid, g.d, ups.bucket, key, arg_max(stored_size, (req_epoch, stored_size)) AS size "
    "FROM ups JOIN buckets b USING (bucket) JOIN days g ON g.uid = b.uid AND req_epoch < g.ends GROUP BY ALL) GROUP BY 1, 2) "
    "SELECT days.uid, DATE '2026-03-02' + CAST(days.d AS INT) AS day, coalesce(served.n, 0) AS download_requests, coalesce(sent, 0) AS sent_bytes, "
    "coalesce(put.n, 0) AS uploads, coalesce(size, 0) AS stored_bytes FROM days LEFT JOIN served USING (uid, d) LEFT JOIN put USING (uid, d) "
    "LEFT JOIN kept USING (uid, d)")

#: Exact numbers of clients, which the job estimates.
RECENT_CLIENTS = DL.rstrip() + (
    f", untils AS (SELECT {_START} + h * 3600 AS until FROM range(1, 169) r(h)) "
    f"SELECT domain AS host, {ts_of('until')} AS until, count(*) AS requests, count(DISTINCT client) AS clients FROM dl, untils "
    "WHERE client <> '' AND req_epoch >= until - 86400 AND req_epoch < until GROUP BY 1, 2")


def _escaped(column: str) -> str:
    source = _DUMP_SOURCE.get(column, column)
    if column in ("timestamp", "respcode", "resptime", "fsize"):
        return f'{source} AS "{column}"'
    text = f"replace(replace({source}, chr(92), chr(92) || chr(92)), chr(39), chr(92) || chr(39))"
    return f'replace(replace({text}, chr(10), chr(92) || \'n\'), chr(13), chr(92) || \'r\') AS "{column}"'


ACCOUNT_DAY_DUMPS = DL + (f"SELECT uid || '-' || strftime({ts_of('req_epoch')}, '%m%d') AS folder, "
                          + ", ".join(map(_escaped, DOWNLOAD_COLUMNS)) + " FROM dl WHERE uid <> '' AND req_epoch IS NOT NULL")
