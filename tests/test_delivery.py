"""Storage, delivery and billing jobs against reference SQL and plain versions."""

import re

import pytest

from pyspark.sql import functions as F

from objlog.operators.delivery import bytes_received
from objlog.operators.restore import write_dump
from objlog.operators.storage import unfinished_chunk_uploads
from objlog.plans import core, delivery, delivery_sql, tables
from tests.compare import compare, duck

JOBS = sorted(n.lower() for n in dir(delivery_sql) if n.isupper() and hasattr(delivery, n.lower()))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = str(data_dir / folder)
    diff = compare(getattr(delivery, name)(spark, root), duck(root), getattr(delivery_sql, name.upper()))
    assert diff is None, diff


def plain_received(rows):
    """Bytes of each object and client, marked one by one."""
    out = {}
    for host, key, fsize, client, respcode, asked in rows:
        total = out.setdefault((host, key, fsize, client), [0, 0, set()])
        total[0] += 1
        spans = [(0, fsize)] if respcode == 200 else []
        if respcode == 206 and asked.startswith("bytes="):
            for part in asked[6:].split(","):
                found = re.fullmatch(r"(\d*)-(\d*)", part.strip(" "), re.A)
                if found and found[1] and (not found[2] or int(found[1]) <= int(found[2])):
                    spans.append((int(found[1]), min(fsize, int(found[2]) + 1) if found[2] else fsize))
                elif found and not found[1] and found[2]:
                    spans.append((max(0, fsize - int(found[2])), fsize))
        for start, end in spans:
            total[1] += max(0, end - start)
            total[2] |= set(range(start, end))
    return sorted((*k, n, sent, len(seen)) for k, (n, sent, seen) in out.items())


#: Made-up Range headers: overlaps, open ends, last bytes, too long, backwards, unreadable and none.
ASKED = ["bytes=0-9", "bytes=5-14", "bytes=90-", "bytes=-5", "bytes=0-0, 98-400 ,7-3", "bytes=100-", "bytes=a-3,4-5", "items=0-9", "",
         "bytes=-0", "bytes=", "bytes=3-99999999999999999999999", "bytes=1-2,1-2"]


def test_bytes_received(spark):
    rows = [(host, "k", size, client, 206, asked) for host in ("a", "b") for size in (1, 100)
            for i, asked in enumerate(ASKED) for client in ("x", str(i))]
    rows += [("a", "k", 100, "x", 206, ASKED[0]), ("a", "k", 100, "y", 200, ""), ("a", "k", 100, "y", 206, "bytes=1-2")]
    table = spark.createDataFrame(
        [(*r, "GET") for r in [*rows, ("a", "", 100, "x", 200, ""), ("a", "k", 0, "x", 200, ""), ("a", "k", 9, "", 200, "")]],
        "domain string, key string, fsize long, client string, respcode long, byte_range string, method string")
    assert sorted(tuple(r) for r in bytes_received(table).collect()) == plain_received(rows)


def test_bytes_received_is_at_most_the_size(spark, data_dir):
    got = delivery.bytes_received_by_client(spark, str(data_dir / "odd"))
    assert got.where("received_bytes > fsize or received_bytes > sent_bytes").count() == 0 < got.where("received_bytes > 0").count()


def test_recent_clients(spark, data_dir, scratch):
    root = str(data_dir / "odd")
    want = {(h, u.timestamp()): (n, c) for h, u, n, c in duck(root).execute(delivery_sql.RECENT_CLIENTS).fetchall()}
    for _ in range(2):  # the second run finds nothing new to load
        rows = delivery.recent_clients_by_host(spark, root, scratch + "/clients").collect()
        got = {(r["host"], r["until"].timestamp()): (r["requests"], r["clients_est"]) for r in rows}
        assert got.keys() == want.keys()
        assert all(got[k][0] == n and abs(got[k][1] - c) <= c * 0.05 for k, (n, c) in want.items())


def test_inventory_by_single_hours(spark, data_dir, scratch):
    raw = tables.upload_log(spark, str(data_dir / "odd")).where("hour < 2 and date < '2026-03-04'")
    hours = sorted((r["date"], r["hour"]) for r in raw.select("date", "hour").distinct().collect())
    whole = delivery.update_inventory(spark, raw, scratch + "/whole")
    for hour in [*reversed(hours), hours[0]]:  # newest first, one of them twice
        parts = delivery.update_inventory(spark, raw, scratch + "/parts", [hour])
    again = delivery.update_inventory(spark, raw, scratch + "/parts")
    rows = sorted(map(tuple, whole.collect()))
    assert rows and rows == sorted(map(tuple, parts.collect())) == sorted(map(tuple, again.collect()))


def test_stopped_inventory_run_is_ignored(spark, data_dir, scratch):
    raw = tables.upload_log(spark, str(data_dir / "odd")).where("hour < 2 and date < '2026-03-04'")
    raw.limit(1).write.parquet(scratch + "/list/0000000001-stopped/objects")
    assert delivery.update_inventory(spark, raw, scratch + "/list").count() > 1


def test_unfinished_chunk_uploads(spark):
    #: Made-up chunks: path, ctx of the answer, account, second. Account 2 makes a file after its first block.
    rows = [("/mkblk/9", "a", "1", 10), ("/bput/a/4", "b", "1", 12), ("/bput/a/4", "b", "1", 12), ("/bput/b/8", "c", "1", 15),
            ("/mkblk/9", "p", "2", 10), ("/mkfile/9/key/00", "", "2", 10), ("/bput/q/4", "q", "2", 11), ("/mkblk/9", "", "1", 99),
            ("/mkblk/9", "z", "3", None), ("/", "y", "1", 5), (None, "x", "1", 5)]
    table = spark.createDataFrame([(*r, 200) for r in rows] + [("/mkblk/9", "f", "1", 7, 503)],
                                  "path string, ctx string, uid string, req_epoch long, respcode long")
    got = unfinished_chunk_uploads(table).collect()
    assert sorted((r["block"], r["uid"], r["begun"], r["chunks"], r["first_chunk"].timestamp(), r["last_chunk"].timestamp())
                  for r in got) == [("a", "1", True, 3, 10, 15), ("q", "2", False, 1, 11, 11)]


def test_dump_with_line_breaks_comes_back_through_the_job(spark, data_dir, scratch):
    table = core.parse_download_log(spark, str(data_dir / "odd")).limit(40).repartition(3)
    table = table.withColumn("key", F.concat(F.lit("two\nlines\r"), "key"))
    write_dump(table, scratch + "/dump")
    back = core.restore_download_log(spark, "unused", dump_path=scratch + "/dump/part-00000*")
    assert back.count() == 40 == back.where(F.col("key").startswith("two\\nlines\\r")).count()
