"""Publish tables under their view names for ad-hoc SQL.

The names are the ones analysts already query: ``log`` (raw rows of an hour
range), ``parsed_req_io_log`` (download table), ``parsed_up_log`` (upload
table), ``parsedtslog`` (download table restored from a dump), and the three
speed results ``result_timespeed``, ``result_speedsum`` and
``result_timecount``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

VIEW_NAMES = ("log", "parsed_req_io_log", "parsed_up_log", "parsedtslog",
              "result_timespeed", "result_speedsum", "result_timecount")


def register_views(**frames: DataFrame) -> list[str]:
    """``createOrReplaceTempView`` each frame under its keyword name."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return sorted(frames)


#: Mean large-download speed per bucket, answered over the published views.
MEAN_SPEED_VIEW_SQL = """
SELECT s.datetime, s.speed, c.count,
       CAST(s.speed AS DOUBLE) / CAST(c.count AS DOUBLE) AS mean_speed
FROM result_speedsum s JOIN result_timecount c ON s.datetime = c.datetime
"""
