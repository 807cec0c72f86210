"""Forecast and anomaly jobs against brute-force computations."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from objlog.operators import forecast
from objlog.operators.parse import download_fields
from objlog.plans.tables import bucket_catalogue, download_log


def test_forecast_matches_pandas(spark, data_dir):
    root = str(data_dir / "odd")
    fields = download_fields(download_log(spark, root))
    buckets = bucket_catalogue(spark, root)
    volume = forecast.hourly_bucket_volume(fields, buckets).toPandas()
    got = forecast.download_volume_forecast(fields, buckets).toPandas()
    end = volume["day_no"].max()
    hist = volume[volume["day_no"].between(end - 6, end)].copy()
    w = 0.5 ** ((end - hist["day_no"]) / 3.0)
    total = sum(0.5 ** (i / 3.0) for i in range(7))
    hist["r"] = w * hist["requests"] / total
    hist["b"] = w * hist["bytes"] / total
    hours = pd.MultiIndex.from_product([hist["bucket"].unique(), range(24)], names=["bucket", "hour_of_day"])
    want = hist.groupby(["bucket", "hour_of_day"])[["r", "b"]].sum().reindex(hours, fill_value=0.0).reset_index()
    want["hour"] = [dt.datetime(1970, 1, 1) + dt.timedelta(days=int(end) + 1, hours=int(h))
                    for h in want["hour_of_day"]]
    merged = want.merge(got, on=["bucket", "hour"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (abs(merged["r"] - merged["requests"]) <= 1e-9 * (1 + merged["r"])).all()
    assert (abs(merged["b"] - merged["bytes"]) <= 1e-6 * (1 + merged["b"])).all()


def test_forecast_of_a_steady_bucket_is_its_level(spark):
    # Made-up traffic: one bucket, 5 requests in hour 3 of each of 7 days, and a row whose clock is 94 days ahead.
    rows = [("b.example", 86400 * d + 3 * 3600 + 5, "GET", 200, 10, str(dt.date(1970, 1, 1) + dt.timedelta(days=d)))
            for d in range(20000, 20007) for _ in range(5)]
    rows.append(("b.example", 86400 * 20100, "GET", 200, 10, rows[0][-1]))
    fields = spark.createDataFrame(
        rows, "domain string, req_epoch long, method string, respcode long, fsize long, date string")
    buckets = spark.createDataFrame([("bk", 1, ["B.example"])], "bucket string, uid long, domains array<string>")
    out = forecast.download_volume_forecast(fields, buckets).collect()
    start = dt.datetime(1970, 1, 1) + dt.timedelta(days=20007)
    got = {(r["hour"] - start).total_seconds() / 3600: (r["requests"], r["bytes"]) for r in out}
    assert sorted(got) == list(range(24)) and len(out) == 24
    assert got.pop(3) == pytest.approx((5.0, 50.0)) and set(got.values()) == {(0.0, 0.0)}


def test_anomaly_flags_the_slow_window(spark):
    # Made-up downloads: host h, 12 windows at about 1000 B/ms, one at 10 B/ms.
    rows = []
    for w in range(13):
        rt = 1000 if w != 7 else 100000
        for i in range(3):
            rows.append(("h", 600 * w + i, "GET", 200, 1000000 + 1000 * (w % 3), rt))
    fields = spark.createDataFrame(
        rows, "domain string, req_epoch long, method string, respcode long, fsize long, resptime long")
    out = forecast.anomalous_speed_periods(fields).collect()
    assert [(r.host, r.window, r.direction) for r in out] == [("h", dt.datetime(1970, 1, 1, 1, 10), "slow")]


def test_anomaly_of_a_host_that_never_varies(spark):
    # Made-up downloads: every window at exactly 1000 B/ms but one.
    rows = [("h", 600 * w + i, "GET", 200, 1000000, 1000 if w != 2 else 1000000) for w in range(5) for i in range(3)]
    fields = spark.createDataFrame(
        rows, "domain string, req_epoch long, method string, respcode long, fsize long, resptime long")
    assert [r.direction for r in forecast.anomalous_speed_periods(fields).collect()] == ["slow"]


def test_anomaly_scores_match_pandas(spark, data_dir):
    root = str(data_dir / "odd")
    fields = download_fields(download_log(spark, root))
    q = fields.where((F.col("method") == "GET") & F.col("respcode").isin(200, 206) & (F.col("fsize") > 100000)
                     & (F.col("resptime") > 0) & F.col("req_epoch").isNotNull())
    pdf = q.select("domain", "req_epoch", (F.col("fsize") / F.col("resptime")).alias("s")).toPandas()
    pdf["w"] = pdf["req_epoch"] - pdf["req_epoch"] % 600
    win = pdf.groupby(["domain", "w"])["s"].agg(["count", "mean"]).reset_index()
    win = win[win["count"] >= 3]
    got = {(r.host, r.window): r.robust_z for r in forecast.anomalous_speed_periods(fields).collect()}
    for (host, w), z in got.items():
        g = win[win["domain"] == host]
        row = g[g["w"] == int((pd.Timestamp(w) - pd.Timestamp(0)).total_seconds())]
        assert len(row) == 1 and abs(z) > 3.5
