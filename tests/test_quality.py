"""Log-health rules on made-up rows."""

import pytest
from pyspark.sql import functions as F

from objlog.operators import quality


@pytest.mark.parametrize("text,whole", [
    ('{"a":1}', True), (' {"a":{"b":[1,{"c":"]}"}]},"a":null} ', True), ("{}", True),
    ('{"a":1} junk', False), ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False), ('{"a":1}] junk', False),
    ('{"a":1}} junk', False), ("{'a':1}", False), ('{"a":1', False), ("[1]", False), ("1", False), ("null", False),
    ("", False), (None, False),
])
def test_whole_objects(spark, text, whole):
    row = spark.createDataFrame([(text,)], "h string").select(quality.is_whole_object(F.col("h"))).first()
    assert row[0] is whole


def test_repeats_keep_nulls_and_column_borders_apart(spark):
    columns = "timestamp string, " + ", ".join(
        f"{c} string" for c in quality.RAW_LOG_COLUMNS if c != "timestamp") + ", date string, hour string"
    n = len(quality.RAW_LOG_COLUMNS) - 2
    rows = [("a", "bc"), ("ab", "c"), ("a", None), ("a", ""), ("a", "null"), ("a", "bc"), ("a", None)]
    raw = spark.createDataFrame([(*r, *["x"] * n, "d", "h") for r in rows], columns)
    assert [tuple(r)[2:] for r in quality.duplicate_rows_by_partition(raw).collect()] == [(7, 5, 2)]
