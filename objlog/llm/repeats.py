"""Remove long passages that occur more than once in a corpus.

A byte is removed when it lies in a string of ``LENGTH`` bytes that also starts
anywhere else, in the same text or another.

The suffixes of all texts are sampled by content: of every ``LENGTH`` bytes, the
place whose next ``HEAD`` bytes have the smallest hash is kept. Equal strings
keep equal places, so a repeated string always shows as two sampled suffixes
that begin with the same ``HEAD`` bytes. :class:`SuffixArrays` keeps the samples
as suffix arrays in the order of their text. A new batch becomes an array of its
own, is merge-scanned against the arrays before it for common beginnings, and
arrays of equal size merge into one of the next size, so each suffix is
rewritten a logarithmic number of times.

Only suffixes with a common beginning are followed up. A sample stands for a run
of neighbouring strings around it. Where the whole run is repeated, that settles
it; at the edges of a repeated passage the strings are compared one by one.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objlog.llm.common import discard, saved, written
from objlog.llm.near_duplicates import BASE, mixed
from objlog.workspace import complete_folders, fresh_dir

#: Bytes of a string that counts as repeated, and of a sampled suffix's beginning. A shorter beginning gives fewer and
#: smaller samples, but more of them begin alike by chance; results don't depend on it.
LENGTH, HEAD = 200, 50
#: How many batches a whole table is added in.
BATCHES = 3
#: In how many parts single strings are compared.
PARTS = 4
#: Parquet settings of an array: in the order of text, delta encoding stores what a suffix doesn't share with the one before.
SORTED = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "false"}


class Hasher:
    """Hashes of all strings of a text with a given length."""

    powers = inverse = np.zeros(0, np.uint64)

    def __init__(self, raw: bytes):
        if len(Hasher.powers) <= len(raw):
            Hasher.powers, Hasher.inverse = (
                np.cumprod(np.full(2 * len(raw) + 1, b, np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64)))
        terms = (np.frombuffer(raw, np.uint8) + np.uint64(1)) * Hasher.powers[:len(raw)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def between(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * Hasher.inverse[begin])


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    blocks = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def sampled(raw: bytes) -> tuple[np.ndarray, ...]:
    """``begin, strings, times, content, suffix`` of the samples of one text.

    A sample stands for the ``strings`` strings that start from ``begin`` on;
    ``content`` is the hash of all their bytes, ``suffix`` the first ``HEAD``
    bytes of the sampled suffix. Neighbours with equal content, as in a row of
    dashes, are one sample that occurs several ``times``.
    """
    hasher, at = Hasher(raw), np.arange(len(raw) - HEAD + 1)
    heads = hasher.between(at, at + HEAD)
    low = np.uint64(0xFFFFFFFF)
    place = (smallest((heads & ~low) | at.astype(np.uint64), LENGTH - HEAD + 1) & low).astype(np.int64)
    begin = np.flatnonzero(np.diff(place, prepend=-1))
    strings = np.diff(np.append(begin, len(place)))
    content = hasher.between(begin, begin + strings + LENGTH - 1)
    first = np.flatnonzero(np.append(True, content[1:] != content[:-1]))
    times = np.diff(np.append(first, len(content)))
    begin, strings, content = begin[first], strings[first], content[first].view(np.int64)
    suffix = np.lib.stride_tricks.sliding_window_view(np.frombuffer(raw, np.uint8), HEAD)[place[begin]]
    return begin, strings, times, content, suffix


def samples(texts: DataFrame) -> DataFrame:
    """All samples of ``id, text``, with their ``id``; texts have ``LENGTH`` bytes at least."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = [sampled(t.encode("utf-8", "replace")) for t in part.column(1).to_pylist()]
                *numbers, suffix = (np.concatenate(column) for column in zip(*found, strict=True))
                ends = np.arange(len(suffix) + 1, dtype=np.int32) * HEAD
                texts = pa.Array.from_buffers(pa.binary(), len(suffix), [None, pa.py_buffer(ends), pa.py_buffer(suffix.tobytes())])
                owner = np.repeat(part.column(0).to_numpy(), [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owner), *map(pa.array, numbers), texts],
                    names=["id", "begin", "strings", "times", "content", "suffix"])

    return texts.select("id", "text").mapInArrow(
        sample, "id long, begin long, strings long, times long, content long, suffix binary")


def long_texts(docs: DataFrame) -> DataFrame:
    """``id, text`` of the texts that can hold a repeated string, each once and named by its hash."""
    return (docs.where(F.octet_length("text") >= LENGTH).select(F.xxhash64("text").alias("id"), "text")
            .dropDuplicates(["id"]))


class SuffixArrays:
    """Suffix arrays over all texts added so far, kept in ``folder`` on shared storage.

    Opening the folder again, in this session or a later one, goes on with what
    it holds. Each array has a folder named by the first and last batch that it
    covers. Once a larger array covers them too, the smaller ones are no longer
    read; those written by this object are deleted. One writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark, self.folder = spark, folder or fresh_dir(spark, "suffix-arrays")
        self.own: dict[str, DataFrame] = {}

    def levels(self) -> list[tuple[int, int, str]]:
        """``first, last, name`` of the arrays in use, in the order of their batches."""
        names = [path.rsplit("/", 1)[1] for path in complete_folders(self.spark, self.folder, "suffixes")]
        used: list[tuple[int, int, str]] = []
        for first, last, name in sorted(((*map(int, n.split("-")[:2]), n) for n in names), key=lambda x: (x[0], -x[1])):
            if not used or first > used[-1][1]:
                used.append((first, last, name))
        return used

    def array(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}/suffixes")

    def store(self, suffixes: DataFrame, name: str) -> None:
        """Write samples in the order of their text, equal ones by place, so that no suffix is too frequent for a task."""
        self.own[name] = saved(suffixes.orderBy("suffix", "id", "begin"), f"{self.folder}/{name}/suffixes", **SORTED)

    def add(self, texts: DataFrame) -> None:
        """Add a batch of :func:`long_texts`, and note which beginnings it repeats."""
        levels = self.levels()
        k = levels[-1][1] + 1 if levels else 0
        new = written(samples(texts), "samples")
        repeated = new.groupBy("suffix").agg(F.sum("times").alias("n")).where("n > 1").select("suffix")
        for *_, name in levels:
            repeated = repeated.union(self.array(name).select("suffix").join(new.select("suffix"), "suffix", "left_semi"))
        name = f"{k}-{k}-{uuid.uuid4().hex}"
        saved(repeated.distinct(), f"{self.folder}/{name}/repeated")
        self.store(new, name)  # last, as it makes the batch count as added
        discard(new)
        self.merge()

    def merge(self) -> None:
        """Merge the last two arrays as long as they cover equally many batches."""
        levels = self.levels()
        while len(levels) > 1 and levels[-1][1] - levels[-1][0] == levels[-2][1] - levels[-2][0]:
            (first, _, a), (_, last, b) = levels[-2:]
            self.store(self.array(a).union(self.array(b)), f"{first}-{last}-{uuid.uuid4().hex}")
            discard(*(self.own.pop(name) for name in (a, b) if name in self.own))
            levels = self.levels()

    def repeated(self) -> DataFrame:
        """``id, begin, strings, times, content, head`` of all samples whose beginning, hashed as ``head``, occurs twice."""
        noted = self.spark.read.schema("suffix binary").parquet(
            *(f"{path}/repeated" for path in complete_folders(self.spark, self.folder, "repeated"))).distinct()
        all_ = [self.array(name).join(noted, "suffix", "left_semi") for *_, name in self.levels()]
        return reduce(DataFrame.union, all_).withColumn("head", F.xxhash64("suffix")).drop("suffix")

    def close(self) -> None:
        """Delete the arrays that this object wrote."""
        discard(*self.own.values())
        self.own.clear()


def pieces(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """``id, begin, head, many, piece``: each of the ``runs`` (one list per ``id``) with all bytes of its strings."""

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = []
                for id_, text, own in zip(*(c.to_pylist() for c in batch.slice(at, 200).columns), strict=True):
                    raw = text.encode("utf-8", "replace")
                    rows += [(id_, r["begin"], r["head"], r["many"], raw[r["begin"]:r["begin"] + r["strings"] + LENGTH - 1])
                             for r in own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in zip(*rows, strict=True)], names=["id", "begin", "head", "many", "piece"])

    return texts.join(runs, "id").select("id", "text", "runs").mapInArrow(
        copy, "id long, begin long, head long, many boolean, piece binary")


def strings(edges: DataFrame) -> DataFrame:
    """``id, begin, head, many, at, string``: hashes of the single strings of each of the :func:`pieces`."""

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 2000):
                part = batch.slice(k, 2000)
                bytes_ = part.column(4).to_pylist()
                size = np.array([len(b) for b in bytes_])
                n, ahead = size - LENGTH + 1, np.cumsum(size) - size  # strings of a piece, bytes before it
                row = np.repeat(np.arange(len(n)), n)
                offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                at = ahead[row] + offset
                string = Hasher(b"".join(bytes_)).between(at, at + LENGTH).view(np.int64)
                id_, begin, head, many = (part.column(c).take(pa.array(row)) for c in range(4))
                yield pa.RecordBatch.from_arrays(
                    [id_, begin, head, many, pa.array(begin.to_numpy() + offset), pa.array(string)],
                    names=["id", "begin", "head", "many", "at", "string"])

    return edges.select("id", "begin", "head", "many", "piece").mapInArrow(
        single, "id long, begin long, head long, many boolean, at long, string long")


def repeated_strings(edges: DataFrame) -> DataFrame:
    """``id, begin, end``: what repeated strings cover of each of the :func:`pieces` that isn't repeated as a whole.

    Strings take far more room than the pieces. As equal ones have equal heads,
    they are compared in ``PARTS`` parts, one after the other.
    """
    found = []
    for k in range(PARTS):
        single = written(strings(edges.where(F.pmod(F.col("head"), F.lit(PARTS)) == k)), "strings")
        twice = (single.groupBy("head", "string").agg(F.sum(F.col("many").cast("int") + 1).alias("n"))
                 .where("n > 1").select("head", "string"))
        # all strings of a run hold its sample, so those repeated cover one stretch
        found.append(written(single.where("not many").join(twice, ["head", "string"], "left_semi").groupBy("id", "begin")
                             .agg(F.min("at").alias("first"), F.max("at").alias("last"))
                             .select("id", F.col("first").alias("begin"), (F.col("last") + LENGTH).alias("end")), "stretches"))
        discard(single)
    return reduce(DataFrame.union, found)


def cut(found: DataFrame) -> DataFrame:
    """``id, n_removed, n_spans, kept_sha256, spans`` of ``id, text, spans`` (byte offsets, sorted)."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for id_, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                raw, whole = text.encode("utf-8", "replace"), []
                for s in spans:
                    if whole and s["begin"] <= whole[-1]["end"]:
                        whole[-1]["end"] = max(whole[-1]["end"], s["end"])
                    else:
                        whole.append(s)
                kept = hashlib.sha256()
                for a, b in zip([0, *(s["end"] for s in whole)], [*(s["begin"] for s in whole), len(raw)], strict=True):
                    kept.update(raw[a:b])
                rows.append({"id": id_, "n_removed": sum(s["end"] - s["begin"] for s in whole), "n_spans": len(whole),
                             "kept_sha256": kept.hexdigest(), "spans": whole})
            span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("id", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()),
                ("spans", span)]))

    return found.select("id", "text", "spans").mapInArrow(
        remove, "id long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<begin:long,end:long>>")


def repeated_spans(arrays: SuffixArrays, texts: DataFrame) -> DataFrame:
    """``id, spans``: the repeated stretches of ``texts``, which holds every text in ``arrays``; they may overlap."""
    seen = written(arrays.repeated(), "repeated")
    copies = written(seen.groupBy("head", "content").agg(
        F.sum("times").alias("n"), F.min(F.struct("id", "begin", "strings")).alias("one")), "copies")
    edge = copies.where("n = 1").select("head").distinct()  # heads with a run that isn't repeated as a whole
    # each distinct run of such a head, once
    compare = copies.join(edge, "head", "left_semi").select("head", "one.*", (F.col("n") > 1).alias("many"))
    runs = compare.groupBy("id").agg(F.collect_list(F.struct("begin", "strings", "head", "many")).alias("runs"))
    edges = written(pieces(texts, runs), "pieces")
    partly = repeated_strings(edges)
    fully = (seen.join(copies.where("n > 1").select("head", "content"), ["head", "content"], "left_semi")
             .select("id", "begin", (F.col("begin") + F.col("strings") * F.col("times") + LENGTH - 1).alias("end")))
    spans = written(fully.union(partly).groupBy("id").agg(
        F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("spans")), "spans")
    discard(seen, copies, edges)
    return spans


def find_repeats(docs: DataFrame, arrays: SuffixArrays | None = None, batches: int = BATCHES) -> DataFrame:
    """Every row of ``doc_id, text`` with what repeated passages take from it.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_removed``, ``n_spans`` (removed
    runs), ``kept_sha256`` (of the remaining bytes) and ``spans`` (byte offsets;
    null if none). Texts under 200 bytes, empty and null ones lose nothing;
    repeated rows of such a length lose everything, as each repeats the other.

    ``arrays`` may hold the texts already, added in any number of batches; then
    ``docs`` are all the rows added so far. Otherwise they are added here.
    """
    keyed = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("id"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.octet_length("text").cast("long")
    brief = keyed.select("id", "doc_id", size.alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("whole_sha256"))
    texts = written(long_texts(docs), "texts")
    if arrays is None:
        arrays = SuffixArrays(docs.sparkSession)
        for k in range(batches):
            arrays.add(texts.where(F.pmod(F.col("id"), F.lit(batches)) == k))
        spans = repeated_spans(arrays, texts)
        arrays.close()
    else:
        spans = repeated_spans(arrays, texts)
    # a text that several rows hold is repeated from end to end
    copied = (keyed.where(size >= LENGTH).groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.max(size).alias("end"))
              .where("n > 1").select("id", F.array(F.struct(F.lit(0).cast("long").alias("begin"), "end")).alias("whole")))
    spans = spans.join(copied, "id", "full").select("id", F.coalesce("whole", "spans").alias("spans"))
    none = F.lit(0).cast("long")
    return brief.join(cut(texts.join(spans, "id")), "id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"), "spans")
