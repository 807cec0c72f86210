"""The command-line runner lists jobs and writes a job's result."""

from objlog.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "speed_report" in out and "upload_count_stream" in out and "client_sessions" in out
    assert len(available_jobs()) == len(out.strip().splitlines())


def test_runs_a_job_to_parquet(spark, data_dir, scratch):
    target = scratch + "/report"
    assert main(["speed_report", str(data_dir / "sf0.001"), "--out", target]) == 0
    assert spark.read.parquet(target).columns == ["datetime", "speed", "count"]


def test_passes_arguments_to_the_job(spark, data_dir, scratch):
    target = scratch + "/hour"
    assert main(["scan_hour_range", str(data_dir / "sf0.001"), "--arg", "date_from=2026-03-04", "--arg", "hour_from=5",
                 "--out", target]) == 0
    raw = spark.read.parquet(str(data_dir / "sf0.001" / "io_raw.parquet"))
    assert spark.read.parquet(target).count() == raw.where("date = '2026-03-04' and hour = 5").count()
