"""Text dumps of the download table: one printed row per line.

A dump line looks like::

    Row(uid=u'7', datetime=u'2018-09-01T00:00:00.792725Z', timestamp=1535760000L, ...)

with the 16 download-table fields in their fixed order. Exports may store the
lines as text files (``part-*`` parts, gzip or not) or as a table with one
``value`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_dump(spark: SparkSession, path: str, cache: bool = False) -> DataFrame:
    """Every line of a dump as a ``value`` row, unchanged.

    ``path`` is a text file, a folder or a glob of text parts, or a Parquet
    table with a ``value`` column (by its ``.parquet`` suffix). With
    ``cache=True`` the lines are kept for the several reports that reread them.
    """
    if path.rstrip("/").endswith(".parquet"):
        lines = spark.read.parquet(path).select("value")
    else:
        lines = spark.read.text(path)
    return lines.cache() if cache else lines
