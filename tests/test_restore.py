"""Dump lines: restore rules, rejects and the export round trip."""

import pytest

from objlog.operators.parse import parse_download_log
from objlog.operators.restore import dump_lines, restore_download_log, write_dump
from objlog.plans.tables import download_log
from objlog.sources.dump import read_dump

# A dump line made up for the tests.
SAMPLE = ("Row(uid=u'7', datetime=u'2018-09-01T00:00:00.792725Z', timestamp=1535760000, respcode=200, "
          "resptime=100, method=u'GET', scheme=u'https', host=u'h.example.com', path=u'/a', "
          "content_type=u'image/jpeg', file_type=u'0', fsize=200000, key=u'a', user_agent=u'ua', "
          "x_forward_ip=u'192.0.2.1', x_from_cdn=u'')")


def _restore(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    r = restore_download_log(df, view=None)
    return r.rows.collect(), [x.value for x in r.rejects.collect()]


def test_sample_line(spark):
    rows, rejects = _restore(spark, [SAMPLE])
    assert not rejects
    assert rows[0]["uid"] == "7" and rows[0]["timestamp"] == 1535760000 and rows[0]["fsize"] == 200000
    assert rows[0]["x_from_cdn"] == ""


@pytest.mark.parametrize("change,field,value", [
    (("fsize=200000", "fsize=200000L"), "fsize", 200000),
    (("key=u'a'", "key=u\"it's\""), "key", "it's"),
    (("key=u'a'", "key=u'\\u4e2d'"), "key", "\\u4e2d"),
    (("resptime=100", "resptime=None"), "resptime", None),
    (("path=u'/a'", "path=u'/a, fsize=1'"), "path", "/a, fsize=1"),
    (("uid=u'7'", "uid=None"), "uid", None),
    (("key=u'a'", "key=u'a\x1fb'"), "key", "a\x1fb"),
    (("key=u'a'", "key=u'a\u2028b\x85'"), "key", "a\u2028b\x85"),
])
def test_line_variants(spark, change, field, value):
    rows, rejects = _restore(spark, [SAMPLE.replace(*change)])
    assert not rejects and rows[0][field] == value


def test_no_u_prefixes(spark):
    rows, rejects = _restore(spark, [SAMPLE.replace("=u'", "='")])
    assert not rejects and rows[0]["host"] == "h.example.com"


@pytest.mark.parametrize("line", ["junk", "", "Row()", SAMPLE[:-20], SAMPLE.replace("fsize", "size"),
                                  "Traceback (most recent call last):"])
def test_rejects(spark, line):
    rows, rejects = _restore(spark, [line])
    assert rows == [] and rejects == [line]


def test_strict_raises(spark):
    df = spark.createDataFrame([("junk",)], "value string")
    with pytest.raises(ValueError):
        restore_download_log(df, strict=True, view=None)


def test_rows_and_rejects_cover_every_line(spark, data_dir):
    lines = read_dump(spark, str(data_dir / "odd" / "io_dump.parquet"))
    r = restore_download_log(lines, view=None)
    assert r.rows.count() + r.rejects.count() == lines.count()


def test_round_trip(spark, data_dir, scratch):
    """Export then restore gives the rows back, exactly for rows whose strings
    hold no backslash or quote (those come back with their escapes)."""
    from pyspark.sql import functions as F
    from objlog.schemas import DOWNLOAD_SCHEMA

    table = parse_download_log(download_log(spark, str(data_dir / "sf0.001")))
    out = write_dump(table, scratch + "/dump")
    back = restore_download_log(spark.read.text(out + "/part-*"), view=None)
    assert back.rejects.count() == 0 and back.rows.count() == table.count()
    strings = [f.name for f in DOWNLOAD_SCHEMA.fields if f.dataType.simpleString() == "string"]
    escaped = F.lit(False)
    for c in strings:
        escaped = escaped | F.coalesce(F.col(c).contains("\\") | F.col(c).contains("'"), F.lit(False))
    plain = ~escaped
    assert back.rows.where(plain).exceptAll(table.where(plain)).count() == 0
    assert table.where(plain).exceptAll(back.rows.where(plain)).count() == 0


def test_export_refuses_existing_folder(spark, scratch):
    df = spark.createDataFrame([(SAMPLE,)], "value string")
    rows = restore_download_log(df, view=None).rows
    write_dump(rows, scratch + "/d")
    with pytest.raises(Exception):
        write_dump(rows, scratch + "/d")


def test_dump_line_format(spark):
    df = spark.createDataFrame([(SAMPLE,)], "value string")
    rows = restore_download_log(df, view=None).rows
    assert dump_lines(rows).first()["value"] == SAMPLE
