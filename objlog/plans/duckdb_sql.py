"""Reference SQL for DuckDB: what each job returns, written independently.

These statements restate the jobs' results over the same tables, registered as
DuckDB views under their table names (``io_raw``, ``up_raw``, ``io_dump``,
``buckets``). The tests run them next to the Spark jobs and compare. They are
written from the rules, not from the Spark code: DuckDB's JSON functions give
the top-level member (first of repeats) and an RE2 search gives the first
complete member anywhere in cut-off text.
"""

from __future__ import annotations

import re

# --- expression builders ----------------------------------------------------------

_STR = r'"(?:[^"\\]|\\.)*"'
_OBJ0 = r'\{(?:[^{}"]|' + _STR + r')*\}'
_OBJ1 = r'\{(?:[^{}"]|' + _STR + '|' + _OBJ0 + r')*\}'
_OBJ2 = r'\{(?:[^{}"]|' + _STR + '|' + _OBJ1 + r')*\}'
_ARR = r'\[(?:[^\[\]{}"]|' + _STR + '|' + _OBJ1 + r')*\]'
# RE2 has no look-ahead: a number is matched with the delimiter that proves it
# complete, which is stripped afterwards.
_NUM = r'-?[0-9][0-9.eE+-]*\s*[,}\]]'
_LIT = r'(?:true|false|null)'


def _sql_str(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def member(h: str, name: str) -> str:
    """DuckDB expression: member ``name`` of JSON text ``h`` ('' when absent)."""
    pattern = '"' + re.escape(name) + r'"\s*:\s*(' + "|".join([_STR, _NUM, _LIT, _OBJ2, _ARR]) + ")"
    v = f"regexp_extract({h}, {_sql_str(pattern)}, 1)"
    arr = f"('[' || {v} || ']')"
    decoded = (
        f"CASE WHEN {v} = '' THEN '' "
        f"WHEN {v} LIKE '\"%' THEN (CASE WHEN json_valid({arr}) THEN json_extract_string({arr}, '$[0]') END) "
        f"WHEN {v} = 'null' THEN '' "
        f"WHEN regexp_matches({v}, '^-?[0-9]') THEN regexp_replace({v}, '\\s*[,}}\\]]$', '') "
        f"ELSE {v} END"
    )
    path = _sql_str('$."' + name + '"')
    return (
        f"(CASE WHEN {h} IS NULL THEN '' "
        f"WHEN json_valid({h}) AND json_type({h}) = 'OBJECT' AND list_contains(json_keys({h}), {_sql_str(name)}) "
        f"THEN coalesce(json_extract_string({h}, {path}), '') "
        f"WHEN strpos({h}, {_sql_str(chr(34) + name + chr(34))}) > 0 THEN coalesce({decoded}, '') "
        f"ELSE '' END)"
    )


def wall_clock(ts: str) -> str:
    """TIMESTAMP of the first 19 characters (T or space), NULL when unreadable."""
    s = f"substr({ts}, 1, 19)"
    return (f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime(substr({s}, 1, 10) || ' ' || substr({s}, 12, 8), '%Y-%m-%d %H:%M:%S') END)")


def epoch(ts: str) -> str:
    return f"CAST(epoch({wall_clock(ts)}) AS BIGINT)"


def integer(text: str) -> str:
    return f"coalesce(CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END, 0)"


def domain(host: str) -> str:
    return f"regexp_replace(lower({host}), ':[0-9]+$', '')"


def client(xff: str, real_ip: str) -> str:
    first = f"regexp_replace(split_part({xff}, ',', 1), '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN {first} <> '' THEN {first} ELSE {real_ip} END)"


def ts_of(epoch_sql: str) -> str:
    return f"make_timestamp(CAST({epoch_sql} AS BIGINT) * 1000000)"


def hour_of(e: str = "req_epoch") -> str:
    return ts_of(f"({e} - {e} % 3600)")


def day_of(e: str = "req_epoch") -> str:
    return f"CAST({ts_of(e)} AS DATE)"


# --- shared CTEs ------------------------------------------------------------------

def download_fields_cte(source: str = "io_raw") -> str:
    """``dl``: every raw download row with its derived fields."""
    req = {"scheme": "X-Scheme", "host": "Host", "user_agent": "User-Agent",
           "x_forward_ip": "X-Forwarded-For", "x_from_cdn": "X-From-Cdn", "x_real_ip": "X-Real-Ip"}
    resp = {"content_type": "Content-Type", "file_type": "FileType", "fsize_text": "Fsize", "key": "Key",
            "reqid": "X-Reqid", "token": "Token"}
    cols = [f"{member('reqheader', m)} AS {c}" for c, m in req.items()]
    cols += [f"{member('respheader', m)} AS {c}" for c, m in resp.items()]
    return (
        f"dl0 AS (SELECT *, {', '.join(cols)} FROM {source}), "
        f"dl AS (SELECT *, {member('token', 'uid')} AS uid, {integer('fsize_text')} AS fsize, "
        f"CASE WHEN \"timestamp\" IS NULL THEN 0 ELSE {epoch(chr(34) + 'timestamp' + chr(34))} END AS epoch, "
        f"{epoch(chr(34) + 'timestamp' + chr(34))} AS req_epoch, "
        f"{domain('host')} AS domain, {client('x_forward_ip', 'x_real_ip')} AS client FROM dl0)"
    )


def upload_fields_cte(source: str = "up_raw") -> str:
    """``ul``: every raw upload row with its derived fields."""
    req = {"host": "Host", "user_agent": "User-Agent", "x_forward_for": "X-Forwarded-For",
           "x_real_ip": "X-Real-Ip", "req_token": "Token"}
    cols = [f"{member('reqheader', m)} AS {c}" for c, m in req.items()]
    cols += [f"{member('respheader', 'Token')} AS resp_token", f"{member('respheader', 'rs-info')} AS rs_info"]
    return (
        f"ul0 AS (SELECT *, {', '.join(cols)} FROM {source}), "
        f"ul1 AS (SELECT *, {member('req_token', 'uid')} AS req_uid, {member('resp_token', 'uid')} AS resp_uid, "
        f"{member('rs_info', 'bucket')} AS bucket, {member('rs_info', 'key')} AS key, "
        f"{integer(member('rs_info', 'fsize'))} AS stored_size, "
        f"{epoch(chr(34) + 'timestamp' + chr(34))} AS req_epoch FROM ul0), "
        f"ul AS (SELECT *, CASE WHEN path = '/' THEN resp_uid ELSE req_uid END AS uid FROM ul1)"
    )


DL = "WITH " + download_fields_cte() + " "
UL = "WITH " + upload_fields_cte() + " "
DL_UL = "WITH " + download_fields_cte() + ", " + upload_fields_cte() + " "

_DOWNLOAD_COLS = ('uid, "timestamp" AS datetime, epoch AS "timestamp", respcode, resptime, method, scheme, host, '
                  'path, content_type, file_type, fsize, key, user_agent, x_forward_ip, x_from_cdn')
_UPLOAD_COLS = ('"timestamp", respcode, resptime, path, host, user_agent, x_forward_for, x_real_ip, uid, '
                'bucket, key')
_QUALIFY = "method = 'GET' AND respcode IN (200, 206) AND fsize > 100000 AND resptime > 0"
_RANGE = ("((date > '2026-03-03' OR (date = '2026-03-03' AND hour >= 22)) "
          "AND (date < '2026-03-05' OR (date = '2026-03-05' AND hour <= 1)))")


def _speed_report(grain: int, where: str = "TRUE") -> str:
    return (DL + f"SELECT substr(\"timestamp\", 1, {grain}) AS datetime, "
            f"CAST(sum(CAST(fsize AS DOUBLE) / resptime) AS FLOAT) AS speed, count(*) AS count "
            f"FROM dl WHERE {_QUALIFY} AND \"timestamp\" IS NOT NULL AND {where} GROUP BY 1")


# --- the reference statements -----------------------------------------------------

#: Raw rows of the export hours 2026-03-03 22:00 .. 2026-03-05 01:00.
SCAN_HOUR_RANGE = ('SELECT "timestamp", respcode, resptime, method, path, reqheader, respheader '
                   f"FROM io_raw WHERE {_RANGE}")
HEADER_FIELDS = DL + "SELECT scheme, host, user_agent, x_forward_ip, x_from_cdn, content_type, file_type, key FROM dl"
NESTED_HEADER_FIELDS = UL + "SELECT path, req_uid, resp_uid, bucket, key FROM ul"
EPOCH_SECONDS = DL + 'SELECT "timestamp" AS datetime, epoch AS "timestamp" FROM dl'
OBJECT_SIZE = DL + "SELECT path, fsize FROM dl"
UPLOAD_UID = UL + "SELECT path, uid FROM ul"
PARSE_DOWNLOAD_LOG = DL + f"SELECT {_DOWNLOAD_COLS} FROM dl"
PARSE_UPLOAD_LOG = UL + f"SELECT {_UPLOAD_COLS} FROM ul"
DOWNLOAD_TABLE_FROM_HOURS = DL + f"SELECT {_DOWNLOAD_COLS} FROM dl WHERE {_RANGE}"
UPLOAD_TABLE_FROM_HOURS = UL + f"SELECT {_UPLOAD_COLS} FROM ul WHERE {_RANGE}"
HOURLY_DOWNLOAD_LOAD = DL + f"SELECT {_DOWNLOAD_COLS}, date, hour FROM dl"
HOURLY_UPLOAD_LOAD = UL + f"SELECT {_UPLOAD_COLS}, date, hour FROM ul"
LARGE_DOWNLOADS = DL + (f"SELECT {_DOWNLOAD_COLS} FROM dl WHERE method = 'GET' AND respcode IN (200, 206) "
                        "AND fsize > 100000")
DOWNLOAD_SPEED = DL + (f"SELECT substr(\"timestamp\", 1, 15) AS datetime, CAST(CAST(fsize AS DOUBLE) / resptime AS FLOAT) "
                       f"AS speed FROM dl WHERE {_QUALIFY} AND \"timestamp\" IS NOT NULL")
SPEED_REPORT = _speed_report(15)
SPEED_REPORT_HOURLY = _speed_report(13)
SPEED_REPORT_DAILY = _speed_report(10)
SPEED_REPORT_MINUTE = _speed_report(16)
SPEED_REPORT_FROM_HOURS = _speed_report(15, _RANGE)
SPEED_SUM = f"SELECT datetime, speed FROM ({SPEED_REPORT})"
DOWNLOAD_COUNT = f"SELECT datetime, count FROM ({SPEED_REPORT})"
RESULT_VIEWS_MEAN_SPEED = (f"SELECT datetime, speed, count, CAST(speed AS DOUBLE) / CAST(count AS DOUBLE) AS mean_speed "
                           f"FROM ({SPEED_REPORT})")
PEAK_BUCKET_PER_DAY = (f"SELECT day, datetime, count, speed FROM (SELECT substr(datetime, 1, 10) AS day, *, "
                       f"row_number() OVER (PARTITION BY substr(datetime, 1, 10) ORDER BY count DESC, datetime) AS rn "
                       f"FROM ({SPEED_REPORT})) WHERE rn = 1")
SPEED_CHANGE_HOURLY = DL + (
    "SELECT hour, count, mean_speed, mean_speed - prev AS change FROM ("
    "SELECT h.hour, h.count, h.mean_speed, p.mean_speed AS prev FROM "
    f"(SELECT req_epoch - req_epoch % 3600 AS e, {hour_of()} AS hour, count(*) AS count, "
    f"avg(CAST(fsize AS DOUBLE) / resptime) AS mean_speed FROM dl WHERE {_QUALIFY} AND req_epoch IS NOT NULL "
    "GROUP BY 1, 2) h LEFT JOIN "
    f"(SELECT req_epoch - req_epoch % 3600 AS e, avg(CAST(fsize AS DOUBLE) / resptime) AS mean_speed FROM dl "
    f"WHERE {_QUALIFY} AND req_epoch IS NOT NULL GROUP BY 1) p ON p.e = h.e - 3600)")

REQUEST_COUNT_BY_STATUS_HOUR = DL + (f"SELECT {hour_of()} AS hour, respcode, count(*) AS requests FROM dl "
                                     "WHERE req_epoch IS NOT NULL GROUP BY 1, 2")
_FULL = "(method = 'GET' AND respcode = 200)"
TRAFFIC_BY_UID_DAY = DL + (f"SELECT uid, {day_of()} AS day, count(*) AS requests, count(*) FILTER (WHERE {_FULL}) "
                           f"AS full_downloads, coalesce(sum(fsize) FILTER (WHERE {_FULL}), 0) AS full_bytes "
                           "FROM dl WHERE req_epoch IS NOT NULL GROUP BY 1, 2")
TRAFFIC_BY_HOST_HOUR = DL + (f"SELECT domain AS host, {hour_of()} AS hour, count(*) AS requests, "
                             f"coalesce(sum(fsize) FILTER (WHERE {_FULL}), 0) AS full_bytes "
                             "FROM dl WHERE req_epoch IS NOT NULL GROUP BY 1, 2")
_DOMAINS = "(SELECT DISTINCT bucket, lower(d) AS domain FROM (SELECT bucket, unnest(domains) AS d FROM buckets))"
TRAFFIC_BY_BUCKET_DAY = DL + (f"SELECT b.bucket, {day_of()} AS day, count(*) AS requests, "
                              f"coalesce(sum(fsize) FILTER (WHERE {_FULL}), 0) AS full_bytes "
                              f"FROM dl JOIN {_DOMAINS} b ON dl.domain = b.domain "
                              "WHERE req_epoch IS NOT NULL GROUP BY 1, 2")
UNMATCHED_HOSTS = DL + (f"SELECT domain AS host, count(*) AS requests FROM dl "
                        f"WHERE domain NOT IN (SELECT domain FROM {_DOMAINS}) GROUP BY 1")
TOP_OBJECTS_BY_DOWNLOADS = DL + (
    "SELECT CAST(row_number() OVER (ORDER BY downloads DESC, host, key) AS INTEGER) AS rank, host, key, downloads "
    "FROM (SELECT domain AS host, key, count(*) AS downloads FROM dl WHERE method = 'GET' "
    "AND respcode IN (200, 206) AND key <> '' GROUP BY 1, 2) ORDER BY rank LIMIT 100")
TOP_UIDS_BY_BYTES = DL + (
    "SELECT CAST(row_number() OVER (ORDER BY full_bytes DESC, uid) AS INTEGER) AS rank, uid, full_bytes, requests "
    f"FROM (SELECT uid, coalesce(sum(fsize) FILTER (WHERE {_FULL}), 0) AS full_bytes, count(*) AS requests "
    "FROM dl WHERE uid <> '' GROUP BY 1) ORDER BY rank LIMIT 20")
TOP_CLIENT_IPS = DL + (
    "SELECT CAST(row_number() OVER (ORDER BY requests DESC, client) AS INTEGER) AS rank, client, requests "
    "FROM (SELECT client, count(*) AS requests FROM dl WHERE client <> '' GROUP BY 1) ORDER BY rank LIMIT 100")
TOP_USER_AGENTS = DL + (
    "SELECT CAST(row_number() OVER (ORDER BY requests DESC, user_agent) AS INTEGER) AS rank, user_agent, requests "
    "FROM (SELECT user_agent, count(*) AS requests FROM dl WHERE user_agent <> '' GROUP BY 1) "
    "ORDER BY rank LIMIT 50")
ERROR_RATE_BY_HOST_HOUR = DL + (
    f"SELECT domain AS host, {hour_of()} AS hour, count(*) AS requests, "
    "count(*) FILTER (WHERE respcode BETWEEN 500 AND 599) AS errors, "
    "CAST(count(*) FILTER (WHERE respcode BETWEEN 500 AND 599) AS DOUBLE) / count(*) AS error_rate "
    "FROM dl WHERE req_epoch IS NOT NULL GROUP BY 1, 2")
CDN_SHARE_BY_HOUR = DL + (
    f"SELECT {hour_of()} AS hour, count(*) AS requests, count(*) FILTER (WHERE x_from_cdn <> '') AS cdn_requests, "
    "CAST(count(*) FILTER (WHERE x_from_cdn <> '') AS DOUBLE) / count(*) AS cdn_share "
    "FROM dl WHERE req_epoch IS NOT NULL GROUP BY 1")
SCHEME_SHARE_BY_HOST = DL + (
    "SELECT domain AS host, count(*) AS requests, count(*) FILTER (WHERE scheme = 'https') AS https_requests, "
    "CAST(count(*) FILTER (WHERE scheme = 'https') AS DOUBLE) / count(*) AS https_share FROM dl GROUP BY 1")
CONTENT_TYPE_TRAFFIC_DAY = DL + (
    f"SELECT content_type, {day_of()} AS day, count(*) FILTER (WHERE respcode = 200) AS \"full\", "
    "count(*) FILTER (WHERE respcode = 206) AS partial, "
    "coalesce(sum(fsize) FILTER (WHERE respcode = 200), 0) AS full_bytes "
    "FROM dl WHERE req_epoch IS NOT NULL AND method = 'GET' GROUP BY 1, 2")
FILE_TYPE_TRAFFIC_DAY = DL + (
    f"SELECT file_type, {day_of()} AS day, count(*) AS downloads, sum(fsize) AS full_bytes "
    f"FROM dl WHERE req_epoch IS NOT NULL AND {_FULL} GROUP BY 1, 2")
DISTINCT_CLIENTS_BY_HOST_DAY = DL + (
    f"SELECT domain AS host, {day_of()} AS day, count(DISTINCT client) AS clients, count(*) AS requests "
    "FROM dl WHERE req_epoch IS NOT NULL AND client <> '' GROUP BY 1, 2")
DISTINCT_OBJECTS_BY_UID_DAY = DL + (
    f"SELECT uid, {day_of()} AS day, count(DISTINCT key) AS objects, count(*) AS downloads "
    "FROM dl WHERE req_epoch IS NOT NULL AND method = 'GET' AND respcode IN (200, 206) AND uid <> '' "
    "AND key <> '' GROUP BY 1, 2")
MEAN_SPEED_BY_HOST_DAY = DL + (
    f"SELECT domain AS host, {day_of()} AS day, count(*) AS count, avg(CAST(fsize AS DOUBLE) / resptime) "
    f"AS mean_speed FROM dl WHERE req_epoch IS NOT NULL AND {_QUALIFY} GROUP BY 1, 2")
SPEED_BY_CDN_HOUR = DL + (
    f"SELECT {hour_of()} AS hour, x_from_cdn <> '' AS via_cdn, count(*) AS count, "
    f"avg(CAST(fsize AS DOUBLE) / resptime) AS mean_speed FROM dl WHERE req_epoch IS NOT NULL AND {_QUALIFY} "
    "GROUP BY 1, 2")
SLOWEST_LARGE_DOWNLOADS = DL + (
    "SELECT CAST(row_number() OVER (ORDER BY speed, datetime, reqid) AS INTEGER) AS rank, reqid, datetime, host, "
    "key, fsize, resptime, speed FROM (SELECT reqid, \"timestamp\" AS datetime, host, key, fsize, resptime, "
    f"CAST(fsize AS DOUBLE) / resptime AS speed FROM dl WHERE {_QUALIFY} AND \"timestamp\" IS NOT NULL) "
    "ORDER BY rank LIMIT 100")

LATE_ROWS_BY_PARTITION = DL + (
    "SELECT date, hour, count(*) AS rows, count(*) FILTER (WHERE req_epoch IS NULL) AS unreadable, "
    "count(*) FILTER (WHERE req_epoch < s) AS late_rows, max(s - req_epoch) FILTER (WHERE req_epoch < s) "
    "AS max_late_seconds FROM (SELECT *, CAST(epoch(CAST(date AS DATE)) AS BIGINT) + hour * 3600 AS s FROM dl) "
    "GROUP BY 1, 2")
DUPLICATE_ROWS_BY_PARTITION = (
    "SELECT date, hour, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeats FROM "
    "(SELECT date, hour, \"timestamp\", respcode, resptime, method, path, reqheader, respheader, count(*) AS n "
    "FROM io_raw GROUP BY ALL) GROUP BY 1, 2")
REDELIVERED_REQUESTS = DL + (
    "SELECT reqid, count(*) AS partitions, sum(n) AS rows, arg_min(date, date || lpad(CAST(hour AS VARCHAR), 2, '0')) "
    "AS first_date, arg_min(hour, date || lpad(CAST(hour AS VARCHAR), 2, '0')) AS first_hour FROM "
    "(SELECT reqid, date, hour, count(*) AS n FROM dl WHERE reqid <> '' GROUP BY 1, 2, 3) "
    "GROUP BY 1 HAVING count(*) >= 2")
DEDUP_DOWNLOAD_LOG = DL + (
    f"SELECT reqid, {_DOWNLOAD_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY reqid ORDER BY date, hour, "
    "\"timestamp\" NULLS FIRST, respcode NULLS FIRST, resptime NULLS FIRST, method NULLS FIRST, path NULLS FIRST, "
    "reqheader NULLS FIRST, respheader NULLS FIRST) AS rn FROM dl WHERE reqid <> '') WHERE rn = 1 UNION ALL "
    f"SELECT reqid, {_DOWNLOAD_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY \"timestamp\", respcode, "
    "resptime, method, path, reqheader, respheader) AS rn FROM dl WHERE reqid = '') WHERE rn = 1")
MALFORMED_ROWS_QUARANTINE = (
    "SELECT defect, count(*) AS rows FROM (SELECT unnest(list_filter(["
    f"CASE WHEN {wall_clock(chr(34) + 'timestamp' + chr(34))} IS NULL THEN 'timestamp' END, "
    "CASE WHEN respcode IS NULL THEN 'respcode' END, CASE WHEN resptime IS NULL THEN 'resptime' END, "
    "CASE WHEN reqheader IS NULL OR NOT json_valid(reqheader) OR json_type(reqheader) <> 'OBJECT' "
    "THEN 'reqheader' END, "
    "CASE WHEN respheader IS NULL OR NOT json_valid(respheader) OR json_type(respheader) <> 'OBJECT' "
    "THEN 'respheader' END], lambda x: x IS NOT NULL)) AS defect FROM io_raw) GROUP BY 1")
HEADER_KEY_INVENTORY = (
    "SELECT log, header, name, count(*) AS rows FROM ("
    "SELECT 'io' AS log, 'reqheader' AS header, unnest(list_distinct(json_keys(reqheader))) AS name FROM io_raw "
    "WHERE json_valid(reqheader) AND json_type(reqheader) = 'OBJECT' UNION ALL "
    "SELECT 'io', 'respheader', unnest(list_distinct(json_keys(respheader))) FROM io_raw "
    "WHERE json_valid(respheader) AND json_type(respheader) = 'OBJECT' UNION ALL "
    "SELECT 'up', 'reqheader', unnest(list_distinct(json_keys(reqheader))) FROM up_raw "
    "WHERE json_valid(reqheader) AND json_type(reqheader) = 'OBJECT' UNION ALL "
    "SELECT 'up', 'respheader', unnest(list_distinct(json_keys(respheader))) FROM up_raw "
    "WHERE json_valid(respheader) AND json_type(respheader) = 'OBJECT') GROUP BY 1, 2, 3")
MISSING_HOURS_IN_RANGE = (
    "SELECT strftime(t, '%Y-%m-%d') AS date, CAST(hour(t) AS INTEGER) AS hour FROM "
    "generate_series(TIMESTAMP '2026-03-08 18:00:00', TIMESTAMP '2026-03-10 06:00:00', INTERVAL 1 HOUR) g(t) "
    "WHERE (strftime(t, '%Y-%m-%d'), CAST(hour(t) AS INTEGER)) NOT IN (SELECT (date, hour) FROM io_raw)")

UPLOAD_COUNT_BY_BUCKET_HOUR = UL + (
    f"SELECT bucket, {hour_of()} AS hour, count(*) AS uploads, "
    "count(*) FILTER (WHERE respcode = 200 AND key <> '') AS stored FROM ul WHERE req_epoch IS NOT NULL GROUP BY 1, 2")
UPLOADS_BY_UID_DAY = UL + (
    f"SELECT uid, {day_of()} AS day, count(*) AS uploads, "
    "count(*) FILTER (WHERE respcode = 200 AND key <> '') AS stored FROM ul WHERE req_epoch IS NOT NULL GROUP BY 1, 2")
UPLOAD_FAILURES_BY_UID_DAY = UL + (
    f"SELECT uid, {day_of()} AS day, respcode, count(*) AS failures FROM ul WHERE req_epoch IS NOT NULL "
    "AND (respcode IS NULL OR respcode <> 200) GROUP BY 1, 2, 3")
FORM_UPLOAD_SHARE_BY_HOUR = UL + (
    f"SELECT {hour_of()} AS hour, count(*) AS uploads, count(*) FILTER (WHERE path = '/') AS form_uploads, "
    "CAST(count(*) FILTER (WHERE path = '/') AS DOUBLE) / count(*) AS form_share FROM ul "
    "WHERE req_epoch IS NOT NULL GROUP BY 1")
UPLOAD_OWNER_MISMATCH = UL + (
    "SELECT ul.bucket, b.uid AS owner, count(*) AS stored, count(*) FILTER (WHERE ul.uid <> CAST(b.uid AS VARCHAR)) "
    "AS mismatched FROM ul JOIN buckets b ON ul.bucket = b.bucket WHERE ul.respcode = 200 GROUP BY 1, 2")
UPLOAD_TO_FIRST_DOWNLOAD = DL_UL + (
    "SELECT u.bucket, u.key, " + ts_of("u.up") + " AS uploaded, " + ts_of("min(d.req_epoch)") + " AS first_download, "
    "min(d.req_epoch) - u.up AS delay_seconds FROM "
    "(SELECT bucket, key, min(req_epoch) AS up FROM ul WHERE respcode = 200 AND bucket <> '' AND key <> '' "
    "AND req_epoch IS NOT NULL GROUP BY 1, 2) u LEFT JOIN "
    f"(SELECT b.bucket, dl.key, dl.req_epoch FROM dl JOIN {_DOMAINS} b ON dl.domain = b.domain "
    "WHERE dl.method = 'GET' AND dl.respcode IN (200, 206) AND dl.req_epoch IS NOT NULL) d "
    "ON d.bucket = u.bucket AND d.key = u.key AND d.req_epoch >= u.up GROUP BY u.bucket, u.key, u.up")

# Dump lines: the anchored line pattern in RE2 form, one group per field.
_Q = r"""u?'(?:[^'\\]|\\.)*'|u?"(?:[^"\\]|\\.)*"|None"""
_I = r"-?[0-9]+L?|None"
_DUMP_FIELDS = ["uid", "datetime", "timestamp", "respcode", "resptime", "method", "scheme", "host", "path",
                "content_type", "file_type", "fsize", "key", "user_agent", "x_forward_ip", "x_from_cdn"]
_DUMP_INTS = {"timestamp", "respcode", "resptime", "fsize"}
_DUMP_LINE = (r"^Row\(" + ", ".join(f"{f}=({_I if f in _DUMP_INTS else _Q})" for f in _DUMP_FIELDS) + r"\)$")


def _dump_value(field: str) -> str:
    g = f"p.{field}"
    if field in _DUMP_INTS:
        return f"CASE WHEN {g} = 'None' THEN NULL ELSE CAST(rtrim({g}, 'L') AS BIGINT) END AS \"{field}\""
    return (f"CASE WHEN {g} = 'None' THEN NULL ELSE regexp_extract({g}, '^u?[''\"](.*)[''\"]$', 1) END "
            f"AS \"{field}\"")


_DUMP_NAMES = "[" + ", ".join(_sql_str(f) for f in _DUMP_FIELDS) + "]"
RESTORE_DOWNLOAD_LOG = ("SELECT " + ", ".join(_dump_value(f) for f in _DUMP_FIELDS)
                        + f" FROM (SELECT regexp_extract(value, {_sql_str(_DUMP_LINE)}, {_DUMP_NAMES}) AS p "
                        f"FROM io_dump WHERE regexp_matches(value, {_sql_str(_DUMP_LINE)}))")
RESTORE_REJECTS = f"SELECT value FROM io_dump WHERE NOT regexp_matches(value, {_sql_str(_DUMP_LINE)})"
SCAN_TEXT_DUMP = "SELECT value FROM io_dump"
SPEED_REPORT_FROM_DUMP = (
    "SELECT substr(datetime, 1, 15) AS datetime, CAST(sum(CAST(fsize AS DOUBLE) / resptime) AS FLOAT) AS speed, "
    f"count(*) AS count FROM ({RESTORE_DOWNLOAD_LOG}) WHERE {_QUALIFY} AND datetime IS NOT NULL GROUP BY 1")

# Streams end with the same results as the batch reports.
SPEED_REPORT_STREAM = SPEED_REPORT
DOWNLOAD_TABLE_STREAM = HOURLY_DOWNLOAD_LOAD
ERROR_COUNT_STREAM = DL + (
    f"SELECT {ts_of('(req_epoch - req_epoch % 60)')} AS minute, count(*) AS requests, "
    "count(*) FILTER (WHERE respcode BETWEEN 500 AND 599) AS errors FROM dl WHERE req_epoch IS NOT NULL GROUP BY 1")
UPLOAD_COUNT_STREAM = UL + (
    f"SELECT bucket, {ts_of('(req_epoch - req_epoch % 600)')} AS \"window\", count(*) AS uploads, "
    "count(*) FILTER (WHERE respcode = 200 AND key <> '') AS stored FROM ul WHERE req_epoch IS NOT NULL GROUP BY 1, 2")


def _dump_text(field: str, expr: str) -> str:
    if field in _DUMP_INTS:
        return f"coalesce(CAST({expr} AS VARCHAR), 'None')"
    escaped = f"replace(replace({expr}, '\\', '\\\\'), '''', '\\''')"
    escaped = f"replace(replace({escaped}, chr(10), chr(92) || 'n'), chr(13), chr(92) || 'r')"
    return f"CASE WHEN {expr} IS NULL THEN 'None' ELSE 'u''' || {escaped} || '''' END"


_DUMP_SOURCE = {"datetime": '"timestamp"', "timestamp": "epoch"}
DOWNLOAD_DUMP_EXPORT = DL + "SELECT 'Row(' || " + " || ', ' || ".join(
    f"'{f}=' || {_dump_text(f, _DUMP_SOURCE.get(f, f))}" for f in _DUMP_FIELDS) + " || ')' AS value FROM dl"

UPLOAD_SPEED_REPORT = UL + (
    "SELECT substr(\"timestamp\", 1, 15) AS datetime, CAST(sum(CAST(stored_size AS DOUBLE) / resptime) AS FLOAT) "
    "AS speed, count(*) AS count FROM ul WHERE respcode = 200 AND resptime > 0 AND \"timestamp\" IS NOT NULL "
    "AND key <> '' AND stored_size > 0 GROUP BY 1")
