"""Remove lines that many sites share.

A line is boilerplate when it stands on at least ``min_sites`` different sites.
The spread of each line is estimated by a HyperLogLog sketch of its sites;
sketches merge as partial aggregates, so no line's rows ever meet in one task.
Only lines whose estimate is near the threshold get an exact distinct count.
Built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from objlog.llm.common import BLANKS, whole_row, written

#: log2 of the sketch's registers: 1.6% standard error.
SKETCH = 12


def shared_lines(lines: DataFrame, min_sites: int, error: float = 0.1) -> DataFrame:
    """The ``line`` keys found on at least ``min_sites`` distinct ``site`` values.

    Estimates further than ``error`` (six standard errors) from the threshold
    decide by themselves; the rest are counted exactly.
    """
    spread = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("site", F.lit(SKETCH)).alias("s"))
    found = written(spread.where(F.col("n") >= min_sites).select("line", F.hll_sketch_estimate("s").alias("sites"))
                    .where(F.col("sites") >= min_sites * (1 - error)), "line-spread")
    near = F.col("sites") <= min_sites * (1 + error)
    exact = (lines.join(found.where(near).select("line"), "line", "left_semi").distinct()
             .groupBy("line").agg(F.count(F.lit(1)).alias("sites")).where(F.col("sites") >= min_sites))
    return found.where(~near).select("line").union(exact.select("line"))


def remove_shared_lines(docs: DataFrame, min_sites: int = 5, min_chars: int = 1) -> DataFrame:
    """Every document without the lines that ``min_sites`` or more sites share.

    ``docs`` has ``doc_id``, ``text`` and ``source`` (the site). Returns ``row``
    (the whole input row), ``n_lines``, ``n_removed`` and ``clean_text``. Lines
    are compared without surrounding blanks. Menu and footer lines are often a
    word or two, so every line counts that isn't blank; a higher ``min_chars``
    keeps all lines with fewer characters. A null source counts as one more site; a null
    text stays null and has no lines; repeated rows are cleaned alike.
    """
    text = F.col("text")
    digest = F.xxhash64("doc_id", "text")
    keys = F.transform(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(BLANKS)))
    keyed = docs.select(
        F.xxhash64("source").alias("site"), digest.alias("doc"), F.col("doc_id").alias("doc_id"),
        F.explode(F.transform(F.filter(keys, lambda x: F.length(x) >= min_chars), lambda x: F.struct(
            F.xxhash64(x).alias("a"), F.hash(x).alias("b")))).alias("line"))
    lines = written(keyed.select("site", "doc", "line").distinct(), "lines")
    shared = shared_lines(lines.select("line", "site"), min_sites)
    marked = (lines.select("doc", "line").join(shared, "line").distinct()
              .groupBy("doc").agg(F.collect_set("line").alias("bad")))  # at most one entry a line of the text
    whole = docs.select(whole_row(docs), text.alias("text"), digest.alias("doc"))
    joined = whole.join(marked, "doc", "left")

    def stays(x):
        key = F.btrim(x, F.lit(BLANKS))
        return (F.length(key) < min_chars) | ~F.array_contains(
            F.col("bad"), F.struct(F.xxhash64(key).alias("a"), F.hash(key).alias("b")))

    lines_ = F.split(F.col("text"), "\n", -1)
    clean = F.when(F.col("bad").isNull(), lines_).otherwise(F.filter(lines_, stays))
    return (joined.withColumn("n_lines", F.coalesce(F.size(lines_), F.lit(0)))
            .withColumn("clean", clean)
            .select("row", F.when(F.col("text").isNull(), F.lit(0)).otherwise(F.col("n_lines")).alias("n_lines"),
                    F.when(F.col("text").isNull(), F.lit(0)).otherwise(F.col("n_lines") - F.size("clean"))
                    .alias("n_removed"),
                    F.array_join("clean", "\n").alias("clean_text")))
