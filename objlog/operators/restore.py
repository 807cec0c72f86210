"""Restore the download table from a text dump, and write such dumps.

A dump line is ``Row(`` + the 16 ``name=value`` pairs of the download table in
their fixed order, joined by ``', '``, + ``)``. Strings are quoted ``u'..'``,
``'..'``, ``u".."`` or ``".."`` and restore to the characters between the
quotes with every escape left as written; integers may carry a trailing ``L``;
``None`` is NULL.

Each line is matched once by one anchored regular expression whose groups are
the 16 values; text such as ``, fsize=`` inside a quoted value therefore stays
part of that value. Lines that do not match are not dump rows: they are kept
apart as rejects instead of failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from objlog.functions.times import wall_clock
from objlog.schemas import DOWNLOAD_SCHEMA

_INTEGER_FIELDS = {"timestamp", "respcode", "resptime", "fsize"}
_QUOTED = r"""u?'(?:[^'\\]++|\\.)*+'|u?"(?:[^"\\]++|\\.)*+"|None"""
_INTEGER = r"-?[0-9]++L?|None"
# A line holds no line break, so one can separate the captured values.
_SEP = "\n"


def dump_line_pattern() -> str:
    """Anchored Java regex for a whole dump line, one group per field."""
    pairs = [
        f"{f.name}=({_INTEGER if f.name in _INTEGER_FIELDS else _QUOTED})"
        for f in DOWNLOAD_SCHEMA.fields
    ]
    return r"(?s)^Row\(" + ", ".join(pairs) + r"\)$"


def _string_value(v: Column) -> Column:
    return F.when(v != "None", F.regexp_extract(v, r"""(?s)^u?(['"])(.*)\1$""", 2))


def _integer_value(v: Column) -> Column:
    return F.when(v != "None", F.regexp_replace(v, "L$", "").try_cast("bigint"))


@dataclass
class Restored:
    """Rows restored from dump lines, and the lines that are not dump rows."""

    rows: DataFrame
    rejects: DataFrame


def split_dump(lines: DataFrame, column: str = "value") -> DataFrame:
    """Lines with ``__parts``: the 16 value texts, or NULL for a reject."""
    n = len(DOWNLOAD_SCHEMA.fields)
    replacement = _SEP.join(f"${i}" for i in range(1, n + 1))
    joined = F.regexp_replace(F.col(column), dump_line_pattern(), replacement)
    parts = F.split(joined, _SEP, -1)
    ok = F.col(column).isNotNull() & (joined != F.col(column)) & (F.size(parts) == n)
    return lines.withColumn("__parts", F.when(ok, parts))


def restore_download_log(lines: DataFrame, column: str = "value", strict: bool = False,
                         view: str | None = "parsedtslog", keep: tuple[str, ...] = ()) -> Restored:
    """Dump lines to the typed 16-column download table.

    Lines that are not dump rows (blank, junk, cut off, ``Row()``) give no row;
    they are returned as ``rejects``. With ``strict=True`` any reject raises
    ``ValueError``. The restored table is published as view ``view``. ``keep``
    names other columns of ``lines`` that go in front of the restored ones.
    """
    split = split_dump(lines, column)
    cols = []
    for i, f in enumerate(DOWNLOAD_SCHEMA.fields):
        v = F.col("__parts")[i]
        cols.append((_integer_value(v) if f.name in _INTEGER_FIELDS else _string_value(v)).alias(f.name))
    # Each line becomes zero or one row. Filters that later reports put on
    # the restored columns stop at this generator instead of being pushed
    # down to the line text, so the line pattern runs once per line.
    one_or_none = F.explode(F.array_compact(F.array(F.col("__parts")))).alias("__parts")
    rows = split.select(*keep, one_or_none).select(*keep, *cols)
    rejects = split.where(F.col("__parts").isNull()).select(F.col(column).alias("value"))
    if strict:
        bad = rejects.limit(3).collect()
        if bad:
            raise ValueError(f"dump lines that are not rows, e.g. {[r['value'][:80] for r in bad]}")
    if view:
        rows.createOrReplaceTempView(view)
    return Restored(rows, rejects)


def _quote(c: Column) -> Column:
    escaped = c
    for char, text in (("\\", "\\\\"), ("'", "\\'"), ("\n", "\\n"), ("\r", "\\r")):
        escaped = F.replace(escaped, F.lit(char), F.lit(text))
    return F.when(c.isNull(), F.lit("None")).otherwise(F.concat(F.lit("u'"), escaped, F.lit("'")))


def dump_lines(downloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    r"""The download table printed as dump lines, one ``value`` per row.

    Integers are plain digits, NULL is ``None``, strings are ``u'...'`` with
    each backslash and single quote escaped by a backslash and line breaks
    written as ``\\n`` and ``\\r``, so a row is always one line.
    """
    pieces = []
    for i, f in enumerate(DOWNLOAD_SCHEMA.fields):
        c = F.col(f.name)
        text = F.coalesce(c.cast("string"), F.lit("None")) if f.name in _INTEGER_FIELDS else _quote(c)
        pieces += [F.lit(("" if i == 0 else ", ") + f.name + "="), text]
    return downloads.select(F.concat(F.lit("Row("), *pieces, F.lit(")")).alias("value"), *keep)


def account_day(uid: Column, datetime: Column) -> Column:
    """Name of an account's dump folder for a day, such as ``1300000000-0302``; NULL without user or day."""
    day = F.date_format(wall_clock(datetime), "MMdd")
    return F.when(uid != "", F.concat(uid, F.lit("-"), day))


def write_account_day_dumps(downloads: DataFrame, out_dir: str) -> str:
    """Write one text dump folder per owner account and day below the new folder ``out_dir``.

    Rows without user or readable day are left out. Rows of a folder are brought
    together, so small accounts get one file, and Spark splits large ones.
    """
    named = downloads.withColumn("folder", account_day(F.col("uid"), F.col("datetime")))
    lines = dump_lines(named, ("folder",)).where("folder is not null").hint("rebalance", "folder")
    lines.write.mode("errorifexists").partitionBy("folder").option("compression", "gzip").text(out_dir)
    return out_dir


def restore_account_day_dumps(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of all dump folders below ``out_dir``, each with the name of its ``folder``."""
    lines = spark.read.schema("value string, folder string").option("lineSep", "\n").text(out_dir)
    return restore_download_log(lines, view=None, keep=("folder",)).rows


def write_dump(downloads: DataFrame, out_dir: str, parts: int | None = None) -> str:
    """Write the download table as a gzip text dump into a new folder.

    The folder must not exist yet, so an existing dump is never overwritten.
    Each Spark partition becomes one gzip file; ``parts`` sets how many. All their
    names begin with ``part-00000``, the pattern that readers of such dumps use.
    """
    lines = dump_lines(downloads)
    if parts is not None:
        lines = lines.coalesce(parts) if parts == 1 else lines.repartition(parts)
    lines.write.mode("errorifexists").option("compression", "gzip").text(out_dir)
    hadoop = downloads.sparkSession.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(out_dir)
    files = folder.getFileSystem(downloads.sparkSession.sparkContext._jsc.hadoopConfiguration())
    for part in files.globStatus(hadoop.Path(folder, "part-*")):
        name = part.getPath().getName()
        if not name.startswith("part-00000"):
            files.rename(part.getPath(), hadoop.Path(folder, f"part-00000-{name.removeprefix('part-')}"))
    return out_dir
