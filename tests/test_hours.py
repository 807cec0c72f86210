"""Hour-range validation, partition selection and missing hours."""

import pytest

from objlog.plans import reports
from objlog.sources.hours import HourRange, read_hour_range


def test_defaults_are_one_hour():
    assert HourRange.of("2026-03-02", 5).hours() == [("2026-03-02", 5)]
    assert len(HourRange.of("2026-03-02", 5, "2026-03-03").hours()) == 25


def test_continuous_range():
    hours = HourRange.of("2026-03-03", 22, "2026-03-05", 1).hours()
    assert len(hours) == 28 and hours[0] == ("2026-03-03", 22) and hours[-1] == ("2026-03-05", 1)


@pytest.mark.parametrize("args", [("2026-03-02", 0, "2026-03-01", 0), ("2026-03-01", 9, "2026-03-01", 5),
                                  ("2026-03-01", 24), ("2026-03-01", -1), ("2026-13-01", 0)])
def test_invalid_ranges_raise(args):
    with pytest.raises(ValueError):
        HourRange.of(*args)


def test_selection_is_by_partition(spark, data_dir):
    path = str(data_dir / "sf0.001" / "io_raw.parquet")
    got = read_hour_range(spark, path, "2026-03-03", 22, "2026-03-05", 1, view=None, keep_partition=True)
    full = spark.read.parquet(path)
    want = full.where("(date > '2026-03-03' OR (date = '2026-03-03' AND hour >= 22)) AND "
                      "(date < '2026-03-05' OR (date = '2026-03-05' AND hour <= 1))")
    assert got.count() == want.count() > 0
    assert set(got.columns) == set(full.columns)


def test_view_and_pushdown(spark, data_dir):
    path = str(data_dir / "sf0.001" / "io_raw.parquet")
    df = read_hour_range(spark, path, "2026-03-03", 22, "2026-03-05", 1)
    assert spark.table("log").count() == df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date)" in plan or "GreaterThanOrEqual(date" in plan


def test_strict_mode_raises_on_missing_hours(spark, data_dir):
    path = str(data_dir / "sf0.001" / "io_raw.parquet")
    with pytest.raises(LookupError):
        read_hour_range(spark, path, "2026-03-08", 18, "2026-03-10", 6, strict=True, view=None)
    ok = read_hour_range(spark, path, "2026-03-08", 18, "2026-03-10", 6, view=None)
    assert ok.count() >= 0


def test_partitioned_folder_layout(spark, data_dir, scratch):
    raw = spark.read.parquet(str(data_dir / "sf0.001" / "io_raw.parquet"))
    out = scratch + "/export"
    raw.write.partitionBy("date", "hour").parquet(out)
    df = read_hour_range(spark, out, "2026-03-03", 22, "2026-03-05", 1, view=None)
    assert df.count() == read_hour_range(spark, str(data_dir / "sf0.001" / "io_raw.parquet"),
                                         "2026-03-03", 22, "2026-03-05", 1, view=None).count()
    assert "PartitionFilters: [isnotnull(date" in df._jdf.queryExecution().executedPlan().toString()


def test_missing_hours(spark, data_dir):
    got = reports.missing_hours_in_range(spark, str(data_dir / "sf0.001"))
    hours = {(r.date, r.hour) for r in got.collect()}
    present = {(r.date, r.hour) for r in spark.read.parquet(str(data_dir / "sf0.001" / "io_raw.parquet"))
               .select("date", "hour").distinct().collect()}
    rng = set(HourRange.of("2026-03-08", 18, "2026-03-10", 6).hours())
    assert hours == rng - present


def test_a_date_alone_is_one_hour():
    from objlog.plans.core import DEFAULT_RANGE, hour_range
    from objlog.sources.hours import HourRange
    assert HourRange.of(*hour_range("2026-03-06", None, None, None)).hours() == [("2026-03-06", 0)]
    assert HourRange.of(*hour_range("2026-03-04", 5, None, None)).hours() == [("2026-03-04", 5)]
    assert hour_range(None, None, None, None) == DEFAULT_RANGE
    with pytest.raises(ValueError):
        hour_range(None, 5, None, None)
