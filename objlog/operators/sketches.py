"""Heavy hitters with mergeable Misra-Gries summaries.

A Misra-Gries summary with ``k`` counters per day under-counts any object by
at most ``N / (k + 1)`` where ``N`` is the day's total. Each Spark partition
folds its Arrow batches into one summary (memory: ``k`` counters per day plus
one batch). Adding the partition summaries item by item keeps the bound - each
partition under-counts by at most its own ``N_p / (k + 1)`` - so the merge is an
ordinary distributed sum over at most ``k`` items per day and partition, with
no group ever holding a whole day. An object is reported when its estimate
reaches ``(share - 1/(k+1)) * N``: that catches every object holding at least
``share`` of the day and nothing below ``share - 1/(k+1)``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEYS = ["day", "host", "key"]
_SCHEMA = "day date, host string, key string, c long"


def reduce_summary(counts: pd.DataFrame, k: int) -> pd.DataFrame:
    """Misra-Gries reduction: at most ``k`` counters per day.

    Counts of the same item are added, then each day's counters are lowered by
    its ``(k+1)``-th largest count and those that reach zero are dropped.
    """
    if counts.empty:
        return counts
    merged = counts.groupby(_KEYS, as_index=False, sort=False)["c"].sum()
    parts = []
    for _, g in merged.groupby("day", sort=False):
        if len(g) > k:
            cut = g["c"].nlargest(k + 1).iloc[-1]
            g = g.assign(c=g["c"] - cut)
            g = g[g["c"] > 0]
        parts.append(g)
    return pd.concat(parts, ignore_index=True)


def _partition_summaries(k: int):
    """Per partition: its Misra-Gries summary, plus one row per day with host
    and key NULL that carries the partition's row count for that day."""
    def summarize(batches):
        summary = pd.DataFrame({"day": [], "host": [], "key": [], "c": []})
        totals = pd.Series(dtype="int64")
        for b in batches:
            b = b[b["key"] != ""]
            if b.empty:
                continue
            totals = totals.add(b.groupby("day", sort=False).size(), fill_value=0)
            counts = b.groupby(_KEYS, as_index=False, sort=False).size().rename(columns={"size": "c"})
            summary = reduce_summary(pd.concat([summary, counts], ignore_index=True), k)
        if not summary.empty:
            yield summary.astype({"c": "int64"})
        if len(totals):
            yield pd.DataFrame({"day": totals.index, "host": None, "key": None, "c": totals.values.astype("int64")})
    return summarize


def heavy_hitters(items: DataFrame, share: float = 0.01, k: int = 1000) -> DataFrame:
    """Objects ``(host, key)`` taking at least ``share`` of a day's rows.

    ``items`` has columns ``day``, ``host`` and ``key`` (not NULL), one row per
    request; rows with an empty key are not counted (they are dropped inside
    the tasks, so no filter on the parsed key is pushed below the parse). ``downloads_est`` is the merged Misra-Gries count: never
    above the true count and at most ``N/(k+1)`` below it. The input is read
    once; day totals travel with the summaries.
    """
    k = int(k)
    summaries = items.select(*_KEYS).mapInPandas(_partition_summaries(k), _SCHEMA)
    merged = summaries.groupBy(*_KEYS).agg(F.sum("c").alias("c"))
    totals = (merged.where(F.col("host").isNull() & F.col("key").isNull())
              .select("day", F.col("c").alias("n")))
    threshold = (share - 1.0 / (k + 1)) * F.col("n")
    # One total per day; adaptive execution broadcasts it when its measured
    # size allows.
    return (merged.where(F.col("host").isNotNull()).join(totals, "day")
            .where(F.col("c") >= threshold)
            .select("day", "host", "key", F.col("c").alias("downloads_est")))
