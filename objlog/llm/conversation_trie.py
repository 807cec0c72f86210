"""The prefix trie of conversations: which openings are shared, and what sharing them saves.

A node is a sequence of turns (role and text) that some conversation starts
with; the root is the empty sequence. Equal conversations are first collapsed
into one sequence with a weight and a list of the conversations that end there.
Sequences that are a proper prefix of another one are set apart by an anti join,
which leaves the leaves of the trie. Nodes are then sums over the prefixes of the
weighted sequences.

Turns are compared by two 64-bit hashes, and a prefix by the exclusive or of its
turns' hashes with their places, so texts are read once and never shuffled. The
``depth``-th turn of conversation ``conv_id`` is the last turn of a node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from objlog.llm.common import look_up, word_count, written

#: What names a node: the number of its turns and two hashes of them.
KEY = ["depth", "a", "b"]
#: Ids of one sequence are listed in rows of at most 2 ** CHUNK_BITS.
CHUNK_BITS = 12


@dataclass
class Trie:
    """``nodes``: one row per node. ``ends``: the conversations that end at a node, in rows of ``ids``
    ordered by ``chunk``; both name nodes by ``depth, a, b``."""

    nodes: DataFrame
    ends: DataFrame


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every prefix of every conversation, the empty one included, with its key and its parent's.

    ``words`` counts those of the last turn's text, and ``last`` marks the whole
    conversation.
    """
    told = turns.where("conv_id is not null")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ids = told.select("conv_id")
    roots = (ids if conversations is None else ids.unionByName(conversations.select("conv_id"))).where(
        "conv_id is not null").distinct()
    rows = told.select(
        "conv_id", F.lit(True).alias("said"), "turn", role.alias("role"), word_count(text).alias("words"),
        F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"),
    ).unionByName(roots.select("conv_id", F.lit(False).alias("said"), F.lit(0).cast("long").alias("words")),
                  allowMissingColumns=True)
    order = Window.partitionBy("conv_id").orderBy("said", "turn", "role", "x", "y")
    placed = rows.withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def folded(hash_of: str):
        return F.bit_xor(F.when(F.col("said"), F.xxhash64("depth", hash_of)).otherwise(0)).over(so_far)

    keyed = placed.select("*", folded("x").alias("a"), folded("y").alias("b"))
    return keyed.select(
        "conv_id", *KEY, "words", F.lead("depth").over(order).isNull().alias("last"),
        *[F.lag(c).over(order).alias(f"parent_{c}") for c in KEY])


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (``conv_id, turn, role, text`` and any other columns).

    Nodes carry ``depth``, ``conv_id`` and ``parent_conv_id`` (the smallest
    conversation through the node and through its parent), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes below it, itself included) and
    ``saved_tokens``: the words of texts that need not be read again when each node
    below it is read once instead of once for each conversation.

    Turns go by ``turn``, null first, then by role and text hash, so repeated
    turns count as often as they stand there. A null role or text is an empty
    one. Turns without conversation are left out. ``conversations`` may name
    conversations without any turn; they end at the root. No turns and no
    conversations give no nodes.
    """
    paths = written(prefixes(turns, conversations), "conversation-prefixes")
    ended = paths.where("last").select("conv_id", *KEY)
    # equal conversations become one sequence, told by its smallest conversation
    sequences = written(ended.groupBy(*KEY).agg(F.count(F.lit(1)).alias("weight"), F.min("conv_id").alias("conv_id")),
                        "conversation-sequences")
    steps = paths.join(sequences.select("conv_id", "weight"), "conv_id")
    inner = paths.where("not last").select(*KEY).distinct()
    leaves = sequences.join(inner, KEY, "left_anti").select("conv_id", F.lit(True).alias("leaf"))
    steps = written(steps.join(leaves, "conv_id", "left"), "conversation-steps")
    nodes = written(steps.groupBy(*KEY).agg(
        *[F.max(f"parent_{c}").alias(f"parent_{c}") for c in KEY],
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.min(F.when(F.col("leaf"), F.col("conv_id"))).alias("owner"),
        ((F.sum("weight") - 1) * F.max("words")).alias("saved")), "conversation-nodes")
    rest = nodes.select(*KEY, "conv_id", "n_convs", "n_leaves").join(saved_below(nodes, steps), KEY)
    children = nodes.where("depth > 0").select(
        *[F.col(f"parent_{c}").alias(c) for c in KEY], F.struct(*KEY).alias("child"))
    linked = look_up(children, nodes.select(*KEY, F.col("conv_id").alias("parent_conv_id")), KEY)
    counts = children.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_children"))
    whole = (rest.join(linked.select("child.*", "parent_conv_id"), KEY, "left").join(counts, KEY, "left")
             .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))))
    ends = (ended.groupBy(*KEY, F.shiftright("conv_id", CHUNK_BITS).alias("chunk"))
            .agg(F.sort_array(F.collect_list("conv_id")).alias("ids")))
    return Trie(whole, ends)


def saved_below(nodes: DataFrame, steps: DataFrame) -> DataFrame:
    """``saved_tokens`` of each node: ``saved`` summed over the node and all below it.

    Each node belongs to one leaf, the first one below it, so the nodes of a leaf
    are the last stretch of its path. A node adds up its own leaf's stretch from
    its depth on, and the whole stretches of the other leaves below it.
    """
    down = Window.partitionBy("owner").orderBy(F.desc("depth"))
    own = nodes.select(*KEY, F.sum("saved").over(down).alias("saved_tokens"))
    stretches = nodes.groupBy(F.col("owner").alias("conv_id")).agg(
        F.min("depth").alias("top"), F.sum("saved").alias("saved_tokens"))
    above = steps.where("leaf").join(stretches, "conv_id").where("depth < top").select(*KEY, "saved_tokens")
    return own.unionByName(above).groupBy(*KEY).agg(F.sum("saved_tokens").alias("saved_tokens"))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 (lowercase hex) of each node's list of ended conversations, ascending and comma-joined.

    A digest has to read its list in order. Lists pass through a task row by row,
    so one of any length needs little memory.
    """
    texts = ends.select(*KEY, "chunk", F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("text"))
    return (texts.repartition(*KEY).sortWithinPartitions(*KEY, "chunk")
            .mapInArrow(_digest_lists, "depth long, a long, b long, ends_sha256 string"))


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [*KEY, "ends_sha256"]
    open_key, digest = None, None
    for batch in batches:
        done = []
        for *key, _, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if key == open_key:
                digest.update(b",")
            else:
                if open_key:
                    done.append([*open_key, digest.hexdigest()])
                open_key, digest = key, hashlib.sha256()
            digest.update(text.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names)
    if open_key:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in [*open_key, digest.hexdigest()]], names)
