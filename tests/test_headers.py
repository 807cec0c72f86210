"""Header member lookup: hand-written cases and a brute-force check on real rows."""

import json

import pytest
from pyspark.sql import functions as F

from objlog.functions.headers import member, nested_member, with_header_fields
from objlog.plans.tables import download_log, upload_log
from objlog.operators.parse import download_fields, upload_fields

# Header texts in these cases are made up for the tests.
# (header text, expected Key)
KEY_CASES = [
    ('{"Key":"a","Z":1}', "a"),
    ('{"Key":42}', "42"),
    ('{"Key":"a, b","Z":1}', "a, b"),
    ('{"Z":1}', ""),
    ('{"key":"a"}', ""),
    ('{"X-Key":"a"}', ""),
    ('{"Key":""}', ""),
    ('{"Key":"a","Key":"b"}', "a"),
    ('{"O":{"Key":"a","y":1}}', "a"),
    ('{"Key":"a","Z":"tr', "a"),
    (None, ""),
    ('{"O":{"Key":"a"},"Z":1}', "a"),
    ('{"Key":"a,","Z":1}', "a,"),
    ('{"Key":"a}b"}', "a}b"),
    ('{"Key": "a", "Z": "1"}', "a"),
    ('{"A":"Key","Key":"a"}', "a"),
    ('{"Key":["a","b"]}', '["a","b"]'),
    ('{"Key":"a\\u0026b"}', "a&b"),
    ('{"Key":null}', ""),
    ('{"Key":"abc', ""),
    ('{"O":{"Key":"n","y":1},"Key":"t"}', "t"),
    ('{"O":{"Key":"n"},"Key":"t","Z":"cut', "n"),
    ('{"Fsize":123,"Key":', ""),
    ('{"O":{"Key":"n"},"Key":null}', ""),
    ('{"Key":null,"Key":"b"}', ""),
    ('{"Key":1.50}', "1.50"),
    ('{"Key":1e3,"Z":1}', "1e3"),
    ('{"A":{"b":{"c":{"d":{"e":1}}},"Key":"deep"}}', "deep"),
    ('{"Key":{"b":{"c":{"d":[[1],[2]]}}},"Z":"cut', '{"b":{"c":{"d":[[1],[2]]}}}'),
    ('{"Key":"cut off, {"Key":"next","Z', "cut off, {"),
]

# (header text, expected Token.uid)
UID_CASES = [
    ('{"Token":{"uid":7,"t":1},"Z":1}', "7"),
    ('{"Token":{"t":1,"uid":7}}', "7"),
    ('{"O":{"Token":{"uid":7}}}', "7"),
    ('{"Token":{"uid":7},"Z":"tr', "7"),
    ('{"uid":9}', ""),
    ('{"Token":{"a":{"b":1},"uid":7}}', "7"),
    ('{"Token":"x","O":{"uid":9},"Z":1}', ""),
    ('{"Token":{"uid":7}', "7"),
    ('{"Token":{"app":{"id":27,"zone":"z0"},"uid":1904451139,"utype":0},"X":"cut', "1904451139"),
    ('{"O":{"Token":{"a":{"b":{"c":{"d":1}}},"uid":7}}}', "7"),
    ('{"Token":{"app":{"uid":5},"uid":null}}', ""),
    ('{"Token":{"app":{"uid":5}}}', ""),
]


@pytest.mark.parametrize("text,expected", KEY_CASES)
def test_member_cases(spark, text, expected):
    df = spark.createDataFrame([(text,)], "h string")
    assert df.select(member(F.col("h"), "Key")).first()[0] == expected


@pytest.mark.parametrize("text,expected", UID_CASES)
def test_nested_member_cases(spark, text, expected):
    df = spark.createDataFrame([(text,)], "h string")
    assert df.select(nested_member(F.col("h"), "Token", "uid")).first()[0] == expected


@pytest.mark.parametrize("text,expected", UID_CASES + [
    ('{"Token":{"uid":1,"uid":2}}', "1"),
    ('{"Token":{"uid":1},"Token":{"uid":2}}', "1"),
    ('{"Token":{"utype":4},"X":{"uid":5}}', ""),
])
def test_nested_fields_from_one_parse(spark, text, expected):
    df = spark.createDataFrame([(text,)], "h string")
    out = with_header_fields(df, "h", {}, {"uid": ("Token", "uid")})
    assert out.first()["uid"] == expected


def _number_end(text, i):
    j = i
    while j < len(text) and text[j] in "0123456789+-.eE":
        j += 1
    return j


def brute_member(text, name):
    """The lookup rule, written with Python's json module and a plain scan."""
    if text is None:
        return ""
    try:
        pairs = json.loads(text, object_pairs_hook=lambda p: p)
    except ValueError:
        pairs = None
    if isinstance(pairs, list) and all(isinstance(p, tuple) for p in pairs):
        for k, v in pairs:
            if k == name:
                return _render(v)
    dec = json.JSONDecoder()
    needle = '"' + name + '"'
    start = 0
    while True:
        i = text.find(needle, start)
        if i < 0:
            return ""
        start = i + 1
        j = i + len(needle)
        while j < len(text) and text[j].isspace():
            j += 1
        if j >= len(text) or text[j] != ":":
            continue
        j += 1
        while j < len(text) and text[j].isspace():
            j += 1
        try:
            value, end = dec.raw_decode(text, j)
        except ValueError:
            continue
        if isinstance(value, (int, float)) and not isinstance(value, bool):
            rest = text[end:].lstrip()
            if not rest or rest[0] not in ",}]":
                continue
            return text[j:_number_end(text, j)] if isinstance(value, int) else _render(value)
        return _render(value)


def _render(v):
    if v is None:
        return ""
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (list, tuple)):
        if all(isinstance(p, tuple) and len(p) == 2 for p in v) and v:
            return json.dumps(dict(v), separators=(",", ":"), ensure_ascii=False)
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    if isinstance(v, dict):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    if isinstance(v, float):
        return repr(v)
    return str(v)


def _nested(text, obj, name):
    return brute_member(brute_member(text, obj), name)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_download_fields_match_brute_force(spark, data_dir, folder):
    raw = download_log(spark, str(data_dir / folder))
    got = download_fields(raw).select("reqheader", "respheader", "host", "x_from_cdn", "x_forward_ip",
                                      "key", "fsize_text", "uid", "file_type").collect()
    bad = []
    for r in got:
        want = {
            "host": brute_member(r.reqheader, "Host"),
            "x_from_cdn": brute_member(r.reqheader, "X-From-Cdn"),
            "x_forward_ip": brute_member(r.reqheader, "X-Forwarded-For"),
            "key": brute_member(r.respheader, "Key"),
            "fsize_text": brute_member(r.respheader, "Fsize"),
            "uid": _nested(r.respheader, "Token", "uid"),
            "file_type": brute_member(r.respheader, "FileType"),
        }
        for k, v in want.items():
            if r[k] != v:
                bad.append((k, r[k], v, (r.respheader or "")[:160]))
    assert not bad, bad[:5]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_upload_fields_match_brute_force(spark, data_dir, folder):
    raw = upload_log(spark, str(data_dir / folder))
    got = upload_fields(raw).select("path", "reqheader", "respheader", "uid", "bucket", "key").collect()
    bad = []
    for r in got:
        header = r.respheader if r.path == "/" else r.reqheader
        want = {"uid": _nested(header, "Token", "uid"),
                "bucket": _nested(r.respheader, "rs-info", "bucket"),
                "key": _nested(r.respheader, "rs-info", "key")}
        for k, v in want.items():
            if r[k] != v:
                bad.append((k, r[k], v, r.path))
    assert not bad, bad[:5]
