"""Find benchmark items that leaked into training documents.

Texts are normalised the same way on both sides: ASCII letters lower-cased,
words made of ASCII letters, digits and any non-ASCII characters. Every run of
``window`` consecutive words of a benchmark item is a pattern (an item with
fewer words is one pattern as a whole). One Aho-Corasick automaton over all
patterns scans each document once; matches are mapped back to the words, and
so to the characters, of the original text.

Every task holds the automaton in memory. Test sets are small by nature, but
their size is checked: one of more than ``max_benchmark_bytes`` is dealt to
several automata, which scan the documents one after the other.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from objlog.llm.common import once, whole_row, written

#: Lower-cases A-Z and turns every ASCII byte that is no letter or digit into a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
             for b in range(256))

FOUND = ("n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
         "spans array<struct<start: long, end: long>>")


def normal_words(text: str | None) -> list[bytes]:
    """Normalised words of a text, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


def patterns(items: list[tuple[str, str | None]], window: int) -> dict[bytes, set[str]]:
    """Word runs to look for, each with the ids of the items that hold it."""
    found: dict[bytes, set[str]] = {}
    for item_id, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(b" " + b" ".join(words[i:i + window]) + b" ", set()).add(item_id)
    return found


def automaton(found: dict[bytes, set[str]]) -> ahocorasick.Automaton | None:
    """The automaton over all patterns; each reports its word count and items."""
    if not found:
        return None
    auto = ahocorasick.Automaton()
    for pattern, ids in found.items():
        auto.add_word(pattern.decode("latin-1"), (pattern.count(b" ") - 1, frozenset(ids)))
    auto.make_automaton()
    return auto


def word_runs(words: list[bytes], auto: ahocorasick.Automaton | None) -> tuple[list[tuple[int, int]], list[str]]:
    """Where ``words`` match, as first word and the one after the last, and the items found."""
    if not words or auto is None:
        return [], []
    matches = list(auto.iter((b" " + b" ".join(words) + b" ").decode("latin-1")))
    if not matches:
        return [], []
    ends = np.cumsum([len(w) + 1 for w in words])  # where the space after each word stands
    last = np.searchsorted(ends, [at for at, _ in matches]) + 1
    first = last - np.array([n for _, (n, _) in matches])
    return list(zip(first.tolist(), last.tolist(), strict=True)), list(set().union(*(ids for _, (_, ids) in matches)))


def describe(text: str | None, find: Callable[[list[bytes]], tuple[list, list[str]]]) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Words, words hit, items found (sorted as strings) and hit character spans of one text, from its word runs."""
    raw = (text or "").encode("utf-8", "replace")
    folded = raw.translate(FOLD)
    words = folded.split()
    found, ids = find(words)
    if not found:
        return len(words), 0, [], []
    edge = np.zeros(len(words) + 1, np.int64)
    first, last = np.array(found).T
    np.add.at(edge, first, 1)
    np.add.at(edge, last, -1)
    hit = np.cumsum(edge[:-1]) > 0
    inside = np.frombuffer(b" " + folded + b" ", np.uint8) != 32
    begin, end = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    runs = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    char = np.cumsum((np.frombuffer(raw + b" ", np.uint8) & 0xC0) != 0x80) - 1  # byte offset to character offset
    spans = [(int(char[begin[a]]), int(char[end[b - 1]])) for a, b in zip(runs[::2], runs[1::2], strict=True)]
    return len(words), int(hit.sum()), sorted(ids), spans


def cut_items(items: DataFrame, window: int, words: int = 1000) -> DataFrame:
    """Long texts of ``item_id, text`` cut into overlapping pieces that hold the same windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = []
            for item_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                w = normal_words(text)
                pieces += [(item_id, b" ".join(w[i:i + words + window - 1]).decode())
                           for i in range(0, max(1, len(w) - window + 1), words)]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pieces], pa.string()) for k in (0, 1)], names=["item_id", "text"])

    return items.mapInArrow(cut, "item_id string, text string")


def hits_by_block(docs: DataFrame, items: DataFrame, window: int, max_bytes: int) -> DataFrame:
    """``digest, runs, ids`` of the texts that match, with the items dealt to automata of ``max_bytes`` or so each."""
    pieces = written(cut_items(items, window).distinct(), "benchmark-pieces")
    blocks, count = 1, pieces.count()

    def block() -> Column:
        return F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))

    # more blocks than four times the pieces would only be empty
    while blocks < 4 * count and pieces.groupBy(block()).agg(
            F.sum(F.octet_length("text")).alias("size")).agg(F.max("size")).first()[0] > max_bytes:
        blocks *= 2
    texts = docs.select(F.md5("text").alias("digest"), "text")
    parts = []
    for k in range(blocks):
        rows = [tuple(r) for r in pieces.where(block() == k).collect()]
        if not rows:
            continue
        shared, key = docs.sparkSession.sparkContext.broadcast(patterns(rows, window)), uuid.uuid4().hex

        def search(batches: Iterator[pa.RecordBatch], shared=shared, key=key) -> Iterator[pa.RecordBatch]:
            auto = once(key, lambda: automaton(shared.value))
            for batch in batches:
                found = [word_runs(normal_words(t), auto) for t in batch.column(1).to_pylist()]
                hit = [i for i, (runs, _) in enumerate(found) if runs]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(hit, pa.int64())),
                    pa.array([[list(r) for r in found[i][0]] for i in hit], pa.list_(pa.list_(pa.int64()))),
                    pa.array([found[i][1] for i in hit], pa.list_(pa.string())),
                ], names=["digest", "runs", "ids"])

        hits = texts.mapInArrow(search, "digest string, runs array<array<long>>, ids array<string>")
        parts.append(written(hits.dropDuplicates(["digest"]), "benchmark-hits"))
        shared.destroy()
    return reduce(DataFrame.union, parts).groupBy("digest").agg(  # one row a block
        F.flatten(F.collect_list("runs")).alias("runs"), F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, window: int = 10,
               max_benchmark_bytes: int = 64 << 20) -> DataFrame:
    """Every document row with what it shares with the benchmark.

    Returns ``row`` (the input columns named by ``keep``, by default all), ``n_words``, ``n_hit`` (words inside
    any match), ``n_items``, ``items_sha256`` (of the comma-joined sorted item
    ids), ``contaminated`` (``n_hit > 0``) and ``spans`` (character offsets of
    the matched runs in the original text). A null or empty text has no words
    and no hits; an empty benchmark matches nothing; repeated documents and
    repeated items give the same answers as single ones; a null item id counts
    as the empty string. A benchmark of more than ``max_benchmark_bytes`` gives
    the same answers, with one more scan of the documents for each part of it.
    """
    whole = docs.select(whole_row(docs, keep), F.col("text").alias("text"))
    schema = StructType([whole.schema["row"], *StructType.fromDDL(FOUND)])

    def report(row: pa.Array, found: list[tuple[int, int, list[str], list[tuple[int, int]]]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            row,
            pa.array([f[0] for f in found], pa.int64()),
            pa.array([f[1] for f in found], pa.int64()),
            pa.array([len(f[2]) for f in found], pa.int64()),
            pa.array([hashlib.sha256(",".join(f[2]).encode()).hexdigest() for f in found], pa.string()),
            pa.array([f[1] > 0 for f in found], pa.bool_()),
            pa.array([[{"start": a, "end": b} for a, b in f[3]] for f in found],
                     pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ], names=["row", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "spans"])

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    if (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) > max_benchmark_bytes:
        hits = hits_by_block(docs, items, window, max_benchmark_bytes)

        def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text, runs, ids = (batch.column(c).to_pylist() for c in ("text", "runs", "ids"))
                yield report(batch.column("row"), [describe(t, lambda _, r=r, i=i: (r or [], i or []))
                                                   for t, r, i in zip(text, runs, ids, strict=True)])

        both = whole.withColumn("digest", F.md5("text")).join(hits, "digest", "left")
        return both.select("row", "text", "runs", "ids").mapInArrow(join_runs, schema)

    shared = docs.sparkSession.sparkContext.broadcast(patterns([tuple(r) for r in items.collect()], window))
    key = uuid.uuid4().hex

    def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        auto = once(key, lambda: automaton(shared.value))
        for batch in batches:
            yield report(batch.column(0), [describe(t, lambda words: word_runs(words, auto)) for t in batch.column(1).to_pylist()])

    return whole.mapInArrow(leaks, schema)
