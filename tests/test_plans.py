"""Physical plans: pruned scans, pushed filters, one exchange, no Python workers."""

from objlog.plans import core, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return _plan(df)


def test_speed_report_plan(spark, data_dir):
    df = core.speed_report(spark, str(data_dir / "sf0.001"))
    plan = _plan(df)
    assert not any(n in plan for n in PYTHON_NODES)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EqualTo(method,GET)" in plan and "In(respcode, [200,206])" in plan
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "reqheader" not in scan.split("ReadSchema")[1] and "path" not in scan.split("ReadSchema")[1]


def test_parsers_do_not_shuffle(spark, data_dir):
    root = str(data_dir / "sf0.001")
    for df in (core.parse_download_log(spark, root), core.parse_upload_log(spark, root),
               core.restore_download_log(spark, root)):
        plan = _plan(df)
        # Only the round-robin spread of a small single-split input may shuffle.
        assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan
        assert not any(n in plan for n in PYTHON_NODES)


def test_header_parsed_once_per_field(spark, data_dir):
    plan = _plan(core.object_size(spark, str(data_dir / "sf0.001")))
    # the header's wanted members; a map is only read where a name is repeated
    assert plan.count("from_json(StructField(") == 1


def test_size_filter_does_not_repeat_the_parse(spark, data_dir):
    root = str(data_dir / "sf0.001")
    for df in (core.download_speed(spark, root), reports.slowest_large_downloads(spark, root)):
        plan = _plan(df)
        assert plan.count("from_json(StructField(") == df._jdf.queryExecution().optimizedPlan().toString().count("from_json(StructField(")
        assert "fsize" not in [line for line in plan.split("\n") if "FileScan parquet" in line][0]
        assert "In(respcode, [200,206])" in plan


def test_reports_read_the_log_once(spark, data_dir):
    root = str(data_dir / "sf0.001")
    for df in (core.speed_change_hourly(spark, root), reports.dedup_download_log(spark, root)):
        assert _plan(df).count("FileScan parquet") == 1
    assert "FileScan parquet" not in _plan(core.result_views_mean_speed(spark, root))


def test_range_scan_pushes_partition_predicate(spark, data_dir):
    plan = _plan(core.scan_hour_range(spark, str(data_dir / "sf0.001")))
    assert "GreaterThanOrEqual(date,2026-03-03)" in plan and "LessThanOrEqual(date,2026-03-05)" in plan


def test_catalogue_join_is_broadcast(spark, data_dir):
    plan = _final_plan(reports.traffic_by_bucket_day(spark, str(data_dir / "sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_top_k_is_a_distributed_limit(spark, data_dir):
    plan = _plan(reports.top_client_ips(spark, str(data_dir / "sf0.001")))
    assert "TakeOrderedAndProject" in plan
