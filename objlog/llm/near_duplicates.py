"""Groups of near-duplicate documents.

Two documents are linked when the Jaccard similarity of their sets of distinct
word shingles reaches a threshold; groups are the connected components.

One hash function maps shingles to numbers. The bottom-k sketch of a document
is the k smallest of them. Inverted lists from retained values to documents
show which sketches overlap. The union of two sketches estimates their
similarity and filters pairs, and exact Jaccard on the full sets decides.

What keeps the work near the size of the input:

* Documents with equal sets are one node.
* Linked sketches share many values, so a node only enters the lists of its
  rarest ones. Passages that many documents share make no long lists.
* In a list, members are first compared with one of them, not with each other.
  Lists whose members are then all in one group need nothing more.
* The rest are texts made from one template, or texts that share passages. Those
  with too many shingles of their own are out. The others are described by how
  they differ from a hub, the text closest to the template. Linked texts differ
  from it in nearly the same way, so lists of rare differences bring them
  together, and the many texts that merely share the template never meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from objlog.llm.common import written
from objlog.operators.components import connected_components

#: Values a sketch keeps. At similarity 0.75, 48 of the 64 smallest of the union are shared (deviation 3.5).
KEEP = 64

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BASE, STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


class Bounds:
    """What sketches say about pairs at a similarity of ``percent``.

    A sketch meets each shared shingle by chance, so every bound lies at least
    four standard deviations on the safe side.
    """

    def __init__(self, percent: int):
        if not 15 <= percent <= 100:  # below, linked sketches may share no value at all
            raise ValueError(f"percent must be from 15 to 100, not {percent}")
        self.least = percent / 100

        def under(similarity: float, deviations: float) -> float:
            return similarity - deviations * (similarity * (1 - similarity) / KEEP) ** 0.5

        #: Linked sketches share at least this many values (odds against: under 1 in 10,000 at the threshold itself, in
        #: the worst case of a document inside another; and a pair is only missed if its rare values all differ as well).
        self.shared = max(1, int(KEEP * under(self.least, 4.04)))
        #: Estimates of linked pairs lie above this.
        self.linked = max(0.0, under(self.least, 4.62))


def mixed(x: np.ndarray) -> np.ndarray:
    """Numbers with all bits stirred."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Turns texts into sorted arrays of distinct 63-bit shingle hashes."""

    def __init__(self, width: int):
        self.width = width
        self.powers = np.ones(1, np.uint64)

    def word_hashes(self, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Where words begin in ``raw``, and their hashes."""
        x = np.frombuffer(raw, np.uint8)
        blank = (x == 32) | ((x >= 9) & (x <= 13))
        edge = np.diff(np.concatenate([[True], blank, [True]]).astype(np.int8))
        begin, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        longest = int((end - begin).max(initial=0))
        if len(self.powers) < longest + 1:
            self.powers = np.cumprod(np.full(2 * longest + 1, BASE, np.uint64))
        at = np.arange(len(x))
        starts = np.zeros(len(x), np.int64)
        starts[begin] = begin
        place = np.where(blank, 0, at - np.maximum.accumulate(starts)) if len(x) else at
        terms = np.where(blank, np.uint64(0), (x + np.uint64(1)) * self.powers[place])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        return begin, mixed(sums[end] - sums[begin])

    def sets(self, texts: list[str | None]) -> list[np.ndarray]:
        raw = [(t or "").encode("utf-8", "replace").translate(LOWER) for t in texts]
        begin, words = self.word_hashes(b" ".join(raw))
        starts = np.cumsum([0, *(len(r) + 1 for r in raw)])
        first = np.searchsorted(begin, starts)
        runs = np.zeros(max(0, len(words) - self.width + 1), np.uint64)
        for i in range(self.width):
            runs = runs * np.uint64(STEP) + words[i:i + len(runs)]
        runs = mixed(runs) >> np.uint64(1)
        found = []
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= self.width:
                found.append(np.unique(runs[a:b - self.width + 1]))
            else:  # the whole short text is one shingle, other than any longer one
                whole = np.zeros(int(b > a), np.uint64) + np.uint64(b - a)
                for w in words[a:b]:
                    whole = whole * np.uint64(STEP) + w
                found.append(mixed(whole) >> np.uint64(1))
        return found


def pieces(texts: list[str | None], limit: int = 1 << 20) -> Iterator[list[str | None]]:
    """``texts`` in runs of about ``limit`` characters."""
    run, size = [], 0
    for t in texts:
        run.append(t)
        size += len(t or "")
        if size > limit:
            yield run
            run, size = [], 0
    if run:
        yield run


def sketched(docs: DataFrame, width: int) -> DataFrame:
    """``id, doc_id, n, node, sketch`` of each row of ``id, doc_id, text``.

    ``n`` is the size of the shingle set, ``node`` a digest of the set (null if
    it is empty), ``sketch`` its smallest values in order.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            sets = [s for run in pieces(batch.column(2).to_pylist()) for s in shingler.sets(run)]
            nodes = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True)
                     if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:2], pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()),
                pa.array([s[:KEEP].astype(np.int64) for s in sets], pa.list_(pa.int64())),
            ], names=["id", "doc_id", "n", "node", "sketch"])

    return docs.mapInArrow(sketch, "id long, doc_id long, n long, node long, sketch array<long>")


def inverted_lists(nodes: DataFrame, bounds: Bounds) -> DataFrame:
    """``value, node``: each node under the rarest of its retained values.

    Sorted by rarity, the first ``size - shared + 1`` values of two linked
    sketches have one in common. Values that a single node retains come first
    and need no list.
    """
    held = nodes.select("node", "n", F.explode("sketch").alias("value"))
    common = held.groupBy("value").agg(F.count(F.lit(1)).alias("spread")).where("spread > 1")
    size = F.least(F.col("n"), F.lit(KEEP))
    # where a linked partner has at most KEEP shingles, both sketches are whole and share that part of their values
    shared = F.when(F.col("n") <= int(KEEP * bounds.least), F.ceil(bounds.least * F.col("n") - 1e-9)).otherwise(bounds.shared)
    ranked = (held.join(common, "value").groupBy("node", "n")
              .agg(F.sort_array(F.collect_list(F.struct("spread", "value"))).alias("values")))  # KEEP at most
    prefix = size - shared + 1 - (size - F.size("values"))
    return (ranked.where(prefix > 0).select("node", F.explode(F.slice("values", 1, prefix.cast("int"))).alias("v"))
            .select(F.col("v.value").alias("value"), "node"))


def estimate(a: Column, b: Column) -> Column:
    """Similarity of two sets from the union of their sketches."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, KEEP)
    return F.size(F.array_intersect(F.array_intersect(a, b), union)) / F.size(union)


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of nodes whose full sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                sides = [[s for run in pieces(part.column(k).to_pylist()) for s in shingler.sets(run)] for k in (2, 3)]
                same = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sides, strict=True)])
                total = np.array([len(x) + len(y) for x, y in zip(*sides, strict=True)]) - same
                yield part.select([0, 1]).filter(pa.array(100 * same >= percent * total))

    both = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def ordered_sets(nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``node, n, own, shared`` of the ``nodes`` that may be linked to another one.

    ``own`` counts the shingles that no other of the nodes has, ``shared`` lists
    the rest, rare ones first. A node with too many of its own is linked to none.
    """

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            sets = [s.astype(np.int64) for run in pieces(batch.column(1).to_pylist()) for s in shingler.sets(run)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                names=["node", "n", "shingles"])

    sets = written(texts.join(nodes, "node", "left_semi").select("node", "text")
                   .mapInArrow(shingles, "node long, n long, shingles array<long>"), "shingles")
    held = sets.select("node", "n", F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("spread")).where("spread > 1")
    ranked = (held.join(common, "shingle").groupBy("node", "n")
              .agg(F.sort_array(F.collect_list(F.struct("spread", "shingle"))).alias("ranked")))  # a text's own shingles
    return (ranked.select("node", "n", (F.col("n") - F.size("ranked")).alias("own"), F.col("ranked.shingle").alias("shared"))
            .where(F.lit(100) * F.size("shared") >= F.lit(percent) * F.col("n")))


def differences(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """How each node of ``hub, node`` differs from its hub.

    Returns ``hub, node, linked, need, marks``. ``marks`` lists the shingles that
    only one of the two has and another node may differ in too, each with its
    ``reach``; all nodes of a hub have them in the same order. If two nodes are
    linked, and not both to the hub, then they have a mark in common, and at the
    first of those the ``need`` of either is within the ``reach`` of the other.

    The reason: sets of ``a`` and ``b`` shingles are linked when they differ in
    at most (100 - percent) / (100 + percent) * (a + b), and they differ from each
    other where their differences from the hub do. What comes before the first
    common mark belongs to one side only. Both numbers are scaled by 100 + percent.
    """
    up, down = 100 + percent, 100 - percent

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hubs, nodes = batch.column("hub").to_numpy(), batch.column("node").to_numpy()
            n, own, hub_n, hub_own = (batch.column(c).to_numpy() for c in ("n", "own", "hub_n", "hub_own"))
            linked, need, marks = [], [], []
            for i, (mine, its) in enumerate(zip(batch.column("shared"), batch.column("hub_shared"), strict=True)):
                mine, its = mine.values.to_numpy(), its.values.to_numpy()
                more = mine[~np.isin(mine, its)]
                less = its[~np.isin(its, mine)][::-1]  # what most nodes have is rarely missing
                apart = own[i] + len(more) + len(less) + hub_own[i]
                if hubs[i] == nodes[i]:
                    apart, more, less = 0, more[:0], less[:0]
                # the hub's own shingles are missing everywhere: the first stands for all
                last = [-1] if hub_own[i] and hubs[i] != nodes[i] else []
                shingle = np.concatenate([more, less, last]).astype(np.int64)
                before = own[i] + np.arange(len(shingle))
                reach = down * n[i] + up * (apart - 2 * before)
                near = before * percent <= down * n[i]  # no partner is larger than n * 100 / percent
                linked.append(bool(up * apart <= down * (n[i] + hub_n[i])))
                need.append(int(up * apart - down * n[i]))
                marks.append([{"shingle": s, "reach": r} for s, r in zip(shingle[near].tolist(), reach[near].tolist(), strict=True)])
            yield pa.RecordBatch.from_arrays([
                batch.column("hub"), batch.column("node"), pa.array(linked, pa.bool_()), pa.array(need, pa.int64()),
                pa.array(marks, pa.list_(pa.struct([("shingle", pa.int64()), ("reach", pa.int64())]))),
            ], names=["hub", "node", "linked", "need", "marks"])

    both = members.join(sets, "node").join(sets.toDF("hub", "hub_n", "hub_own", "hub_shared"), "hub")
    return both.mapInArrow(
        compare, "hub long, node long, linked boolean, need long, marks array<struct<shingle: long, reach: long>>")


def within_reach(marks: DataFrame) -> DataFrame:
    """The rows of ``hub, shingle, node, label, need, reach`` that another label's row on the same mark may reach."""
    key = ["hub", "shingle"]
    best = marks.groupBy(*key, "label").agg(F.max("reach").alias("reach"))
    place = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("reach"), "label"))
    two = best.withColumn("place", place).where("place <= 2").groupBy(*key).agg(
        F.max(F.when(F.col("place") == 1, F.col("label"))).alias("first"),
        F.max(F.when(F.col("place") == 1, F.col("reach"))).alias("most"),
        F.max(F.when(F.col("place") == 2, F.col("reach"))).alias("next"))
    other = F.when(F.col("label") == F.col("first"), F.col("next")).otherwise(F.col("most"))
    return marks.join(two, key).where(F.col("need") <= other).select(*marks.columns)


def linked_groups(nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``node, label`` of all nodes linked to others, a group's nodes under one label."""
    bounds = Bounds(percent)
    lists = written(inverted_lists(nodes, bounds), "lists")
    texts = written(texts.join(lists.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]), "texts")
    brief = nodes.select("node", "sketch")

    def still_open(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
        """Rows of those keys whose nodes are not all in one group, with their labels."""
        rows = rows.join(groups, "node", "left").withColumn("label", F.coalesce("label", "node"))
        parted = rows.groupBy(key).agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x != y")
        return rows.join(parted, key, "left_semi")

    # most lists hold one group of copies: compare their members with one of them
    heads = lists.groupBy("value").agg(F.min("node").alias("a"))
    pairs = (lists.join(heads, "value").where("node != a").select("a", F.col("node").alias("b")).distinct()
             .join(brief.toDF("a", "sketch_a"), "a").join(brief.toDF("b", "sketch_b"), "b")
             .where(estimate(F.col("sketch_a"), F.col("sketch_b")) >= bounds.linked).select("a", "b"))
    links = written(confirmed(pairs, texts, width, percent), "links")
    groups = written(connected_components(links), "groups")
    lists = written(still_open(lists, groups, "value").select("value", "node"), "lists")
    if lists.isEmpty():
        return groups

    # in the others, the node with the fewest shingles of its own is the hub
    sets = written(ordered_sets(lists.select("node").distinct(), texts, width, percent), "sets")
    lists = lists.join(sets.select("node", "own"), "node")
    hubs = lists.groupBy("value").agg(F.min(F.struct("own", "node")).alias("hub"))
    members = lists.join(hubs, "value").select(F.col("hub.node").alias("hub"), "node").distinct()
    members = still_open(members, groups, "hub").select("hub", "node")
    apart = written(differences(members, sets, percent), "differences")
    links = groups.toDF("a", "b").union(apart.where("linked").select("hub", "node"))
    groups = written(connected_components(links), "groups")

    marks = still_open(apart, groups, "hub").select("hub", "node", "label", "need", F.explode("marks").alias("mark"))
    marks = written(marks.select("hub", "mark.shingle", "node", "label", "need", "mark.reach"), "marks")
    marks = written(within_reach(within_reach(marks)), "marks")
    a, b = marks.alias("a"), marks.alias("b")
    pairs = a.join(b, (F.col("a.hub") == F.col("b.hub")) & (F.col("a.shingle") == F.col("b.shingle"))
                   & (F.col("a.node") < F.col("b.node")) & (F.col("a.label") != F.col("b.label"))
                   & (F.col("a.need") <= F.col("b.reach")) & (F.col("b.need") <= F.col("a.reach")))
    pairs = pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    links = written(confirmed(pairs, texts, width, percent), "links")
    return written(connected_components(groups.toDF("a", "b").union(links)), "groups")


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Every row of ``doc_id, text`` with its near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id of
    the group) and ``kept`` (true where that is the document itself), and
    ``id``, a hash of the row's doc_id and text. Words are lower-cased (A-Z) and
    parted at blanks; a text of fewer than ``width`` words is one shingle. Texts
    without words are linked with nothing. ``percent`` is 15 at least. Rows with a null doc_id take part but
    never name a group that has other ids; repeated rows are all returned.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("id"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = written(sketched(keyed, width), "sketches")
    # one row speaks for each set
    chosen = written(rows.where("node is not null").groupBy("node").agg(F.min("id").alias("id")), "nodes")
    nodes = rows.join(chosen, ["node", "id"], "left_semi").dropDuplicates(["node"]).select("node", "n", "sketch")
    nodes = written(nodes, "node-sketches")
    texts = keyed.select("id", "text").join(chosen, "id").select("node", "text")
    groups = linked_groups(nodes, texts, width, percent)
    member = rows.join(groups, "node", "left").select(
        "id", "doc_id", "n", F.coalesce("label", "node").alias("label"))
    member = written(member, "members")
    first = member.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("first"))
    named = member.join(first, "label", "left")
    component = F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("first"))
    return named.select("id", "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                        component.eqNullSafe(F.col("doc_id")).alias("kept"))
