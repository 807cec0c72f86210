"""Hourly loads are idempotent and resumable; streams survive restarts."""

import os

import pytest
from pyspark.sql import functions as F

from objlog.operators.parse import parse_download_log
from objlog.plans import streams
from objlog.plans.tables import download_log
from objlog.streaming import jobs


def _rows(raw):
    return parse_download_log(raw, keep_partition=True)


def _split_export(spark, data_dir, scratch):
    """The odd download log rewritten as one file per export day, in a landing folder."""
    raw = spark.read.parquet(str(data_dir / "odd" / "io_raw.parquet"))
    days = sorted(r.date for r in raw.select("date").distinct().collect())
    staged = scratch + "/staged"
    raw.repartition(1, "date").write.partitionBy("date").parquet(staged)
    return raw, days, staged


def test_stream_restart_counts_each_row_once(spark, data_dir, scratch):
    raw, days, staged = _split_export(spark, data_dir, scratch)
    landing = scratch + "/landing"
    schema = raw.schema
    run = jobs.StreamRun.under(scratch + "/speed")

    def land(some_days):
        for d in some_days:
            part = spark.read.parquet(f"{staged}/date={d}").withColumn("date", F.lit(d))
            part.select(*schema.fieldNames()).coalesce(1).write.mode("append").parquet(landing)

    def run_once():
        stream = jobs.read_log_stream(spark, landing, schema)
        rows, keys, aggs = jobs.speed_report_rows(stream)
        jobs.run_aggregate(rows, keys, aggs, run).awaitTermination()

    land(days[:3])
    run_once()
    land(days[3:])
    run_once()  # restarted query: picks up only the new files
    run_once()  # nothing new: no change
    got = {r.datetime: (r.speed, r["count"]) for r in jobs.current_report(spark, run, ["datetime"]).collect()}
    from objlog.operators.speed import speed_report
    want = {r.datetime: (r.speed, r["count"]) for r in speed_report(parse_download_log(raw)).collect()}
    assert got.keys() == want.keys()
    for k, (s, c) in want.items():
        assert got[k][1] == c and abs(got[k][0] - s) <= 1e-4 * abs(s)


def test_table_stream_writes_each_row_once(spark, data_dir, scratch):
    raw = spark.read.parquet(str(data_dir / "odd" / "io_raw.parquet"))
    landing = scratch + "/landing"
    halves = raw.randomSplit([0.5, 0.5], seed=7)
    run = jobs.StreamRun.under(scratch + "/table")
    halves[0].write.parquet(landing)
    jobs.download_table_stream(jobs.read_log_stream(spark, landing, raw.schema), run).awaitTermination()
    halves[1].write.mode("append").parquet(landing)
    jobs.download_table_stream(jobs.read_log_stream(spark, landing, raw.schema), run).awaitTermination()
    got = jobs.read_download_table(spark, run)
    want = parse_download_log(raw.withColumn("hour", F.col("hour").cast("int")), keep_partition=True)
    assert got.count() == raw.count()
    assert got.exceptAll(want).count() == 0
    assert os.path.isdir(run.checkpoint)


def test_error_count_stream_restart(spark, data_dir, scratch):
    raw = spark.read.parquet(str(data_dir / "odd" / "io_raw.parquet"))
    landing = scratch + "/landing"
    parts = raw.randomSplit([0.3, 0.7], seed=11)
    run = jobs.StreamRun.under(scratch + "/errors")

    def run_once():
        stream = jobs.read_log_stream(spark, landing, raw.schema)
        rows, keys, aggs = jobs.error_count_rows(stream)
        jobs.run_aggregate(rows, keys, aggs, run).awaitTermination()

    parts[0].write.parquet(landing)
    run_once()
    parts[1].write.mode("append").parquet(landing)
    run_once()
    got = {r.minute: (r.requests, r.errors) for r in jobs.current_report(spark, run, ["minute"]).collect()}
    rows, keys, aggs = jobs.error_count_rows(raw)
    want = {r.minute: (r.requests, r.errors) for r in rows.groupBy(*keys).agg(*aggs).collect()}
    assert got == want


@pytest.mark.parametrize("job", [
    streams.speed_report_stream, streams.download_table_stream, streams.upload_count_stream])
def test_logs_without_rows_give_empty_tables(spark, data_dir, scratch, job):
    for log in ("io_raw", "up_raw"):
        spark.read.parquet(str(data_dir / "odd" / f"{log}.parquet")).limit(0).write.parquet(f"{scratch}/{log}.parquet")
    assert job(spark, scratch).count() == 0
