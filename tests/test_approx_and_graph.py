"""Sketch bounds against exact answers, and graph components against union-find."""

import math
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from objlog.operators import graph, sketches, traffic
from objlog.operators.parse import download_fields
from objlog.plans import reports
from objlog.plans.tables import download_log


@pytest.fixture(scope="module")
def odd_fields(spark, data_dir):
    return download_fields(download_log(spark, str(data_dir / "odd")))


def test_distinct_clients_within_five_percent(spark, data_dir):
    root = str(data_dir / "odd")
    est = {(r.host, r.day): (r.requests, r.clients_est) for r in reports.distinct_clients_approx(spark, root).collect()}
    exact = {(r.host, r.day): (r.requests, r.clients)
             for r in reports.distinct_clients_by_host_day(spark, root).collect()}
    assert est.keys() == exact.keys()
    for k, (req, c) in exact.items():
        assert est[k][0] == req
        assert abs(est[k][1] - c) <= 0.05 * c and (c > 1 or est[k][1] == c)


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_speed_percentiles_ranks(odd_fields):
    rows = traffic.timed(traffic.qualifying(odd_fields)).select(
        traffic.hour_of().alias("hour"), (F.col("fsize") / F.col("resptime")).alias("s")).toPandas()
    by_hour = rows.groupby("hour")["s"].apply(list).to_dict()
    for r in traffic.speed_percentiles_approx(odd_fields).collect():
        values = by_hour[pd.Timestamp(r.hour)]
        assert r["count"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, q, r[col]), (r.hour, q)


def test_heavy_hitters_bounds(spark, odd_fields):
    f = traffic.timed(odd_fields).where(traffic.ok_get() & (F.col("key") != ""))
    items = f.select(traffic.day_of().alias("day"), F.col("domain").alias("host"), "key")
    exact = Counter((r.day, r.host, r.key) for r in items.collect())
    totals = Counter()
    for (day, _, _), c in exact.items():
        totals[day] += c
    # A small k makes the approximation visible even on small data.
    k = 50
    got = {(r.day, r.host, r.key): r.downloads_est for r in sketches.heavy_hitters(items, 0.05, k).collect()}
    for key, c in exact.items():
        n = totals[key[0]]
        if c >= 0.05 * n:
            assert key in got
        if c < (0.05 - 1 / (k + 1)) * n:
            assert key not in got
    for key, est in got.items():
        n = totals[key[0]]
        assert exact[key] - n / (k + 1) <= est <= exact[key]


def test_reduce_summary_keeps_at_most_k():
    counts = pd.DataFrame({"day": ["d"] * 5, "host": ["h"] * 5, "key": list("abcde"), "c": [5, 4, 3, 2, 1]})
    out = sketches.reduce_summary(counts, 2)
    assert sorted(out["key"]) == ["a", "b"] and sorted(out["c"]) == [1, 2]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, c in edges:
        a, b = find(("u", u)), find(("c", c))
        if a != b:
            parent[a] = b
    groups = defaultdict(set)
    for node in list(parent):
        groups[find(node)].add(node)
    out = {}
    for members in groups.values():
        uids = sorted(n[1] for n in members if n[0] == "u")
        clients = sum(1 for n in members if n[0] == "c")
        for u in uids:
            out[u] = (uids[0], len(uids), clients)
    return out


def test_account_groups_match_union_find(spark, odd_fields):
    edges = [(r.uid, r.client) for r in graph.account_client_edges(odd_fields).collect()]
    want = _union_find(edges)
    got = {r.uid: (r.group_id, r.group_size, r.clients) for r in graph.account_groups(odd_fields).collect()}
    assert got == want


def test_account_groups_chain(spark):
    # Made-up links: a chain a-x-b-y-c joins three accounts through two clients.
    rows = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", "z"), ("", "w"), ("e", "")]
    df = spark.createDataFrame(rows, "uid string, client string")
    got = {r.uid: (r.group_id, r.group_size, r.clients) for r in graph.account_groups(df).collect()}
    assert got == {"a": ("a", 3, 2), "b": ("a", 3, 2), "c": ("a", 3, 2), "d": ("d", 1, 1)}


def test_resptime_percentiles_ranks(odd_fields):
    rows = traffic.timed(odd_fields).where(F.col("resptime").isNotNull()).select(
        F.col("domain").alias("host"), traffic.day_of().alias("day"), "resptime").toPandas()
    groups = rows.groupby(["host", "day"])["resptime"].apply(list).to_dict()
    got = traffic.resptime_percentiles_approx(odd_fields).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.host, r.day)]
        assert r["count"] == len(values)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(values, q, r[col]), (r.host, r.day, q)


def test_client_estimates_are_within_5_percent_on_every_row(spark, data_dir):
    root = str(data_dir / "sf0.1")
    exact = reports.distinct_clients_by_host_day(spark, root)
    both = reports.distinct_clients_approx(spark, root).join(exact, ["host", "day"])
    assert both.count() == exact.count() > 0
    assert both.where("abs(clients_est - clients) > 0.05 * clients").count() == 0
