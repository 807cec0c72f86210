"""Epoch seconds, request-time helpers and the speed report rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from objlog.functions.times import epoch_seconds, request_day, request_hour
from objlog.operators import speed
from objlog.schemas import DOWNLOAD_SCHEMA


@pytest.mark.parametrize("text,tz,expected", [
    ("2018-09-01T00:00:00.792725Z", "UTC", 1535760000),
    ("2018-09-01T00:00:00.792725Z", "Asia/Shanghai", 1535731200),
    ("2018-09-01 00:00:00", "UTC", 1535760000),
    ("2018-09-01T00:00:00+08:00", "UTC", 1535760000),
    (None, "UTC", 0),
    ("", "UTC", None),
    ("junk", "UTC", None),
    ("2018-02-30T00:00:00Z", "UTC", None),
    ("1535760000", "UTC", None),
    ("2018-9-1 0:0:0", "UTC", None),
])
def test_epoch_seconds(spark, text, tz, expected):
    df = spark.createDataFrame([(text,)], "ts string")
    assert df.select(epoch_seconds(F.col("ts"), tz)).first()[0] == expected


def test_epoch_ignores_session_zone(spark):
    df = spark.createDataFrame([("2018-09-01T00:00:00Z",)], "ts string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = df.select(epoch_seconds(F.col("ts")), request_day(F.col("ts"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got[0] == 1535760000 and got[1] == dt.date(2018, 9, 1)


def test_request_hour(spark):
    df = spark.createDataFrame([("2026-03-02 05:59:59",)], "ts string")
    assert df.select(request_hour(F.col("ts"))).first()[0] == dt.datetime(2026, 3, 2, 5, 0)


def _row(time, method, code, fsize, resptime):
    values = dict.fromkeys(DOWNLOAD_SCHEMA.fieldNames())
    values.update(datetime=None if time is None else "2018-09-01T" + time, method=method, respcode=code,
                  fsize=fsize, resptime=resptime)
    return tuple(values[c] for c in DOWNLOAD_SCHEMA.fieldNames())


# Download rows made up for the tests, one per rule of the speed report.
SPEED_ROWS = [
    _row("00:00:00.792725Z", "GET", 200, 200000, 100),
    _row("00:09:59.999999Z", "GET", 206, 300000, 300),
    _row("00:10:00Z", "GET", 200, 100001, 3),
    _row("00:10:01Z", "GET", 200, 100000, 10),
    _row("00:10:02Z", "GET", 304, 200000, 10),
    _row("00:10:03Z", "get", 200, 200000, 10),
    _row("00:10:04Z", "HEAD", 200, 200000, 10),
    _row("00:10:05Z", "GET", None, 200000, 10),
    _row("00:10:06Z", "GET", 200, 200000, 0),
    _row("00:10:07Z", "GET", 200, 200000, None),
    _row(None, "GET", 200, 200000, 10),
]


def test_speed_report_rules(spark):
    df = spark.createDataFrame(SPEED_ROWS, DOWNLOAD_SCHEMA)
    got = sorted(tuple(r) for r in speed.speed_report(df).collect())
    assert got == [("2018-09-01T00:0", 3000.0, 2), ("2018-09-01T00:1", pytest.approx(33333.66796875), 1)]


def test_speed_results_are_consistent(spark):
    df = spark.createDataFrame(SPEED_ROWS, DOWNLOAD_SCHEMA)
    res = speed.speed_results(df)
    assert res["result_timespeed"].count() == sum(r["count"] for r in res["result_timecount"].collect())
    assert [f.dataType.simpleString() for f in res["result_speedsum"].schema.fields] == ["string", "float"]
    assert speed.large_downloads(df).count() == 6


@pytest.mark.parametrize("grain,label", [(10, "2018-09-01"), (13, "2018-09-01T00"), (16, "2018-09-01T00:00")])
def test_grains(spark, grain, label):
    df = spark.createDataFrame(SPEED_ROWS[:1], DOWNLOAD_SCHEMA)
    assert speed.speed_report(df, grain).first()["datetime"] == label


def test_peak_bucket_ties_go_to_smallest_label(spark):
    report = spark.createDataFrame(
        [("2018-09-01T00:1", 1.0, 2), ("2018-09-01T00:0", 5.0, 2), ("2018-09-01T00:2", 9.0, 1)],
        "datetime string, speed float, count long")
    assert tuple(speed.peak_bucket_per_day(report).first()) == ("2018-09-01", "2018-09-01T00:0", 2, 5.0)
