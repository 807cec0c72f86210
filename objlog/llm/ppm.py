"""Score texts with prediction by partial matching.

The model is a trie of byte contexts, up to ``ORDER`` bytes long, with the
number of times each byte followed each context in the training documents. A
byte is predicted from the longest known context; where it never followed that
one, the model escapes to the next shorter (method C), leaving out the bytes
that the longer context would have offered. The score of a text is the log10
probability of its bytes (A-Z lower-cased) and of its end.

Counts are gathered over all training documents by a shuffle, and all of them
are in the model. The trie is split by the last ``SHARED`` bytes of its contexts,
which longer contexts have in common; only shorter contexts are sent to every
part. Each part scores its own bytes after their contexts. Tasks look up the
most frequent of these scores; the others reach their texts by a join.

A plain word-frequency score is given beside it for comparison.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objlog.llm.common import once, written
from objlog.llm.near_duplicates import LOWER, Shingler, mixed, pieces

#: Bytes in the longest context.
ORDER = 5
#: Last context bytes that name a part of the trie.
SHARED = 3
#: Longest contexts with a next byte in a part, on average.
PART = 250_000
#: Stands for the end of a text; no UTF-8 text holds this byte.
END = b"\xff"
#: Key of the end token among the word hashes.
END_WORD = 0


def grams(texts: list[bytes]) -> np.ndarray:
    """Each byte of each text and its end, packed after the ``ORDER`` bytes before it (zeros before the start)."""
    x = np.frombuffer(b"".join(b"\0" * ORDER + t + END for t in texts), np.uint8).astype(np.uint64)
    packed = np.zeros(len(x), np.uint64)
    for k in range(ORDER + 1):
        packed[k:] |= x[:len(x) - k] << np.uint64(8 * k)
    own = np.ones(len(x), bool)
    starts = np.cumsum([0, *(len(t) + ORDER + 1 for t in texts)])[:-1]
    own[(starts[:, None] + np.arange(ORDER)).ravel()] = False
    return packed[own]


def counted(train: DataFrame) -> DataFrame:
    """``kind, key, n``: counts of word hashes (kind 0) and packed bytes (kind 1) over all of ``train`` (``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Shingler(1)
        for batch in batches:
            for run in pieces(batch.column(0).to_pylist(), 4 << 20):
                raw = [(t or "").encode("utf-8", "replace").translate(LOWER) for t in run]
                words = hasher.word_hashes(b" ".join(raw))[1]
                for kind, keys in ((0, np.concatenate([words, np.full(len(raw), END_WORD, np.uint64)])), (1, grams(raw))):
                    keys, n = np.unique(keys, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), kind, np.int32)),
                                                      pa.array(keys.view(np.int64)), pa.array(n)], names=["kind", "key", "n"])

    parts = train.select("text").mapInArrow(count, "kind int, key long, n long")
    return parts.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def least_count(counts: DataFrame, limit: int) -> int:
    """The lowest count that at most ``limit`` keys reach."""
    total = 0
    spread = counts.groupBy(F.least("n", F.lit(1_000_000)).alias("n")).agg(F.count(F.lit(1)).alias("keys"))
    for r in sorted(spread.collect(), reverse=True):  # a million rows at most
        total += r["keys"]
        if total > limit:
            return r["n"] + 1
    return 1


def columns(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys, in order, and values of a table of two columns."""
    table = rows.toArrow()
    keys, values = table.column(0).to_numpy().view(np.uint64), table.column(1).to_numpy()
    order = np.argsort(keys)
    return keys[order], values[order]


class Table:
    """Finds the place of 64-bit keys in an array of distinct ones, by open addressing."""

    def __init__(self, keys: np.ndarray):
        bits = max(4, int(np.ceil(np.log2(2 * len(keys) + 1))))
        self.shift, self.mask = np.uint64(64 - bits), np.int64((1 << bits) - 1)
        self.slots = np.full(1 << bits, -1, np.int32)
        self.keys = keys
        left, at = np.arange(len(keys), dtype=np.int32), self.home(keys)
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            out = self.slots[at] != left
            left, at = left[out], (at[out] + 1) & self.mask
        self.keys = np.append(keys, np.uint64(0))  # the last one stands behind empty slots

    def home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        at = self.home(keys)
        place = self.slots[at]
        open_ = np.flatnonzero((place >= 0) & (self.keys[place] != keys))
        while len(open_):
            at[open_] = (at[open_] + 1) & self.mask
            place[open_] = self.slots[at[open_]]
            open_ = open_[(place[open_] >= 0) & (self.keys[place[open_]] != keys[open_])]
        return place


class Trie:
    """Log10 probabilities of bytes after their contexts.

    ``short`` has the counts of bytes after contexts under ``SHARED`` bytes,
    ``long`` those after the longest contexts of one part.
    """

    def __init__(self, short: tuple[np.ndarray, np.ndarray], long: tuple[np.ndarray, np.ndarray]):
        self.next: list[tuple[Table, np.ndarray, np.ndarray]] = []
        self.contexts: list[tuple[Table, np.ndarray]] = []
        below = None
        for j in range(ORDER + 1):  # from single bytes to the longest contexts
            keys, n = short if j < SHARED else long
            own, where = np.unique(keys & np.uint64((1 << 8 * (j + 1)) - 1), return_inverse=True)
            count = np.bincount(where, n, len(own))
            context, first, each = np.unique(own >> np.uint64(8), return_index=True, return_inverse=True)
            total, kinds = np.bincount(each, count, len(context)), np.diff(np.append(first, len(own)))
            if below is None:
                left_n, left_kinds = np.zeros(1), np.full(1, 256.0 - len(own))  # bytes never seen are alike
            else:
                table, low_count, low_context, low_total, low_kinds = below
                shorter = own & np.uint64((1 << 8 * j) - 1)
                offered = np.bincount(each, low_count[table.find(shorter)], len(context))
                suffix = low_context.find(context & np.uint64((1 << 8 * (j - 1)) - 1))
                left_n, left_kinds = low_total[suffix] - offered, low_kinds[suffix] - kinds
            some = left_n + left_kinds > 0
            rest = np.log10(np.where(some, left_n + left_kinds, 1))
            # escape from here; then, with the bytes seen here left out: weight of all others below, and escape from there
            stats = np.stack([np.log10(kinds / (total + kinds)), rest,
                              np.where(some & (left_kinds > 0), np.log10(np.maximum(left_kinds, 1)) - rest, 0)])
            table, context_table = Table(own), Table(context)
            self.next.append((table, np.log10(count).astype(np.float32),
                              np.log10(count / (total + kinds)[each]).astype(np.float32)))
            self.contexts.append((context_table, np.pad(stats, ((0, 0), (0, 1))).astype(np.float32)))  # the last: not found
            below = table, count, context_table, total, kinds

    def score(self, packed: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each packed run."""
        result = np.zeros(len(packed))
        at = np.arange(len(packed))
        weight = np.full(len(packed), np.nan)  # none: no longer context was known
        escape = np.zeros(len(packed))
        for j in range(ORDER, -1, -1):
            keys = packed[at] & np.uint64((1 << 8 * (j + 1)) - 1)
            table, count, plain = self.next[j]
            place = table.find(keys)
            hit, fresh = place >= 0, np.isnan(weight)
            result[at[hit]] += np.where(fresh[hit], plain[place[hit]], count[place[hit]] - weight[hit])
            at, keys, fresh, escape = at[~hit], keys[~hit], fresh[~hit], escape[~hit]
            context, stats = self.contexts[j]
            place = context.find(keys >> np.uint64(8))
            known = place >= 0
            result[at] += np.where(fresh, np.where(known, stats[0][place], 0), escape)
            weight = np.where(known, stats[1][place], np.nan)
            escape = np.where(known, stats[2][place], 0)
        result[at] -= np.where(np.isnan(weight), np.log10(256), weight)  # a byte that training never saw
        return result


def scored_grams(grams: DataFrame, n_parts: int, short: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``key, score`` of the rows of ``key, n, asked`` that are asked for; ``n`` is 0 for bytes not seen after their context."""
    shared = grams.sparkSession.sparkContext.broadcast(short)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = list(batches)
        if not whole:
            return
        rows = pa.Table.from_batches(whole)
        keys, n = rows.column("key").to_numpy().view(np.uint64), rows.column("n").to_numpy()
        wanted = keys[rows.column("asked").to_numpy()]
        if len(wanted):
            trie = Trie(shared.value, (keys[n > 0], n[n > 0])) if len(shared.value[0]) else None
            for at in range(0, len(wanted), 1 << 20):
                part = wanted[at:at + (1 << 20)]
                each = trie.score(part) if trie else np.full(len(part), -np.log10(256))
                yield pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)), pa.array(each)], names=["key", "score"])

    suffix = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    return grams.repartition(n_parts, suffix).mapInArrow(score, "key long, score double")


def score_texts(docs: DataFrame, held_out: Column, max_nodes: int = 2_000_000, head: int = 200_000) -> DataFrame:
    """Score every row of ``doc_id, text``, learning from those where ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score``
    and ``score``. Tokens are blank-separated words and one end per text;
    ``base_score`` is their smoothed frequency score. The ``head`` most frequent
    words and the scores of the ``max_nodes`` most frequent bytes after their
    contexts are looked up in each task, the others by a join. A null or empty text
    is its end alone; without training texts every byte is equally likely.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = written(counted(rows.where(~F.col("held_out"))), "counts")
    words = counts.where("kind = 0")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("n").alias("v")).first()
    floor = np.log10(size["n"] + 0.1 * (size["v"] + 1))
    common, common_n = columns(words.where(F.col("n") >= least_count(words, head)).select("key", "n"))
    after = counts.where("kind = 1").select("key", "n")
    short = columns(after.groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * SHARED) - 1)).alias("key")).agg(F.sum("n").alias("n")))
    n_parts = 1 + after.count() // PART
    often = after.withColumn("asked", F.col("n") >= least_count(after, max_nodes))
    often_keys, often_score = columns(scored_grams(often, n_parts, short).select("key", F.col("score").cast("float")))
    model = docs.sparkSession.sparkContext.broadcast(
        (common, np.log10(common_n + 0.1) - floor, often_keys, np.append(often_score, np.float32(0))))  # the last: not found

    key = uuid.uuid4().hex

    def build() -> tuple[Table, Table]:
        return Table(model.value[0]), Table(model.value[2])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_score, often_score = model.value[1], model.value[3]
        table, often = once(key, build)
        hasher = Shingler(1)
        for batch in batches:
            done = 0
            for run in pieces(batch.column(1).to_pylist()):
                raw = [(t or "").encode("utf-8", "replace").translate(LOWER) for t in run]
                packed = grams(raw)
                at = often.find(packed)
                bytes_from = np.cumsum([0, *(len(r) + 1 for r in raw)])
                begin, hashes = hasher.word_hashes(b" ".join(raw))
                hashes = np.insert(hashes, np.searchsorted(begin, bytes_from[1:]), np.uint64(END_WORD))
                n_tokens = np.diff(np.searchsorted(begin, bytes_from)) + 1
                place = table.find(hashes)
                known = place >= 0
                edge = np.cumsum(n_tokens) - n_tokens
                base = np.where(known, common_score[place], 0.0) if len(common_score) else np.zeros(len(place))
                rare = np.add.reduceat((~known).astype(np.int32), edge)
                rare_bytes = np.add.reduceat((at < 0).astype(np.int32), bytes_from[:-1])
                yield pa.RecordBatch.from_arrays([
                    *batch.slice(done, len(run)).select([0, 2]).columns,
                    pa.array(n_tokens), pa.array(np.add.reduceat(known.astype(np.int64), edge)),
                    pa.array(np.add.reduceat(base, edge)), pa.array(np.add.reduceat(often_score[at].astype(float), bytes_from[:-1])),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare)).astype(np.int32)),
                                             pa.array(hashes[~known].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare_bytes)).astype(np.int32)),
                                             pa.array(packed[at < 0].view(np.int64))),
                ], names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare", "rare_bytes"])
                done += len(run)

    scored = rows.select("doc_id", "text", "held_out").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
               "rare array<long>, rare_bytes array<long>")
    scored = written(scored.withColumn("id", F.monotonically_increasing_id()), "scores")
    left = scored.select("id", F.explode("rare_bytes").alias("key"))
    asked = left.select("key", F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked")).distinct()
    left_scores = scored_grams(after.withColumn("asked", F.lit(False)).union(asked), n_parts, short)
    tail = (scored.select("id", F.explode("rare").alias("key")).join(words.select("key", "n"), "key")
            .select("id", F.lit(1).alias("found"), (F.log10(F.col("n") + 0.1) - float(floor)).alias("found_score"),
                    F.lit(0.0).alias("left_score"))
            .union(left.join(left_scores, "key").select("id", F.lit(0), F.lit(0.0), "score"))
            .groupBy("id").agg(*(F.sum(c).alias(c) for c in ("found", "found_score", "left_score"))))
    found = F.coalesce("found", F.lit(0))
    return scored.join(tail, "id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + found).alias("n_known"),
        F.lit(size["n"]).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("found_score", F.lit(0.0))
         + (F.size("rare") - found) * float(np.log10(0.1) - floor)).alias("base_score"),
        (F.col("score") + F.coalesce("left_score", F.lit(0.0))).alias("score"))
