"""Helpers shared by the text operators."""

from __future__ import annotations

import weakref
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from objlog.workspace import delete_folder, fresh_dir

#: Characters that separate words: space and the controls from tab to carriage return.
BLANKS = " \t\n\x0b\f\r"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the dataset folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


#: Tells Spark to delete a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_made_here: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def saved(df: DataFrame, path: str, **options: str) -> DataFrame:
    """``df`` written to ``path``, which must not exist yet, and read back; ``options`` are Parquet's.

    The shuffle files of the write go when it ends: nothing reads them again,
    and a chain of steps would otherwise keep them all.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _made_here[table] = path
    return table


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder on shared storage and read back.

    Cuts the lineage: later steps survive lost executors by rereading files,
    and never repeat the work that made them.
    """
    return saved(df, fresh_dir(df.sparkSession, name))


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`saved` or :func:`written` returned, once no later step reads them."""
    for table in tables:
        delete_folder(table.sparkSession, _made_here.pop(table))


def whole_row(docs: DataFrame, keep: list[str] | None = None) -> Column:
    """All columns of ``docs``, or those named by ``keep``, as one column ``row``, whatever their names."""
    return F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in keep or docs.columns]).alias("row")


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], parts: int = 64) -> DataFrame:
    """``rows`` joined with ``table``, which has one row per key, however many rows share one key.

    The table's rows are first handed to the ``parts`` shares that a key's rows
    are dealt to, so a frequent key is joined by many tasks. Rows whose key is
    not in the table are dropped.
    """
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64(*[c for c in rows.columns if c not in keys]), F.lit(parts)))
    shares = dealt.select(*keys, "__part").distinct().join(table, keys)
    return dealt.join(shares, [*keys, "__part"]).drop("__part")


def word_list(text: Column) -> Column:
    """The words of a text, in order; an empty list for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\t-\\r ]+"))


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are one of ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def word_count(text: Column) -> Column:
    """Number of words, from the places where a word begins; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\t-\\r ]+")), F.lit(0)).cast("long")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often it is used.

    Without this, the optimizer may copy the expression into every place that
    names it, inside the functions that run for each element of a list too.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


_made: dict[str, object] = {}


def once(key: str, make: Callable[[], object]) -> object:
    """``make()``, called once in each Python worker and kept for its next tasks.

    Only the last key is kept, so a worker never holds two large models.
    """
    if key not in _made:
        _made.clear()
        _made[key] = make()
    return _made[key]
