r"""Conversations as training text with a loss mask.

A turn becomes ``### Assistant: its text </turn>`` and a line feed. Marks inside
a text get a backslash in front (``\</turn>``), so a text can't open or end a
turn, and :func:`read_chats` restores every role and text exactly. The loss mask
covers what assistants say, without the marks.

The text of many conversations is assembled at once: the lengths of all headers,
texts and endings give the place of each in one buffer, and numpy copies their
bytes there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How usual roles are printed. Other roles follow an @, with \ and : escaped by a backslash.
LABELS = {"system": "System", "user": "User", "assistant": "Assistant", "tool": "Tool"}
ENDING = " </turn>\n"
#: What a text may not hold as it is: the start of a header or the end of a turn.
MARK = "### (?:" + "".join(f"{label}: |" for label in LABELS.values()) + "@)|</turn>"
HEADER = re.compile(r"### ((?:[^:\\]|\\.)*+): ", re.S)
ESCAPED = re.compile(rf"\\({MARK})")

SCHEMA = "conv_id long, text string, n_turns long, loss array<struct<start: long, size: long>>"
#: Text of about so many bytes is assembled in one buffer.
BLOCK_BYTES = 1 << 25
#: Longer texts are copied by themselves: places of single bytes would take 8 times their room.
LONG = 1 << 16


def header(role: Column) -> Column:
    usual = F.create_map(*[F.lit(x) for pair in LABELS.items() for x in pair])[role]
    other = F.concat(F.lit("@"), F.regexp_replace(role, r"([\\:])", r"\\$1"))
    return F.concat(F.lit("### "), F.coalesce(usual, other), F.lit(": "))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, text, n_turns, loss``.

    ``turns`` has ``conv_id, turn, role, text`` and any other columns. Turns go by
    ``turn``, null first, then by role and text, so repeated turns stand next to
    each other. A null role or text is an empty one; turns without conversation
    are left out. ``loss`` lists the places to learn from, in characters. A
    conversation is one value and must fit into 2 GB.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    parts = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", header(role).alias("header"),
        F.regexp_replace(text, f"({MARK})", r"\\$1").alias("text"), (role == "assistant").alias("learnt"))
    return (parts.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "header", "text").drop("turn")
            .mapInArrow(_assemble, SCHEMA))


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []  # turns of the last conversation, which the next batch may go on with
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id").to_numpy()
        cut = int(np.searchsorted(ids, ids[-1]))
        if held and held[0].column("conv_id")[0].as_py() != ids[0]:
            yield from _blocks(held)
            held = []
        if cut:
            yield from _blocks([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield from _blocks(held)


def _blocks(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole conversations, assembled in blocks of about ``BLOCK_BYTES``."""
    turns = pa.Table.from_batches(batches)
    ids = turns.column("conv_id").to_numpy()
    firsts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    size = np.cumsum(pc.binary_length(turns.column("text")).to_numpy())
    block = size[firsts] // BLOCK_BYTES
    starts = firsts[np.r_[True, block[1:] != block[:-1]]]
    for start, end in zip(starts, [*starts[1:], len(ids)], strict=True):
        yield _format(turns.slice(start, end - start).combine_chunks())


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of texts, and where each text begins and the last one ends."""
    _, offsets, data = texts.buffers()
    places = np.frombuffer(offsets, "<i4", len(texts) + 1, texts.offset * 4).astype("i8")
    return np.frombuffer(data or b"", "u1"), places


def _scatter(out: np.ndarray, at: np.ndarray, data: np.ndarray, places: np.ndarray) -> None:
    """Copy each text of ``data`` to its place ``at`` in ``out``."""
    size = np.diff(places)
    for i in np.flatnonzero(size > LONG):
        out[at[i]:at[i] + size[i]] = data[places[i]:places[i + 1]]
    size[size > LONG] = 0
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    out[np.repeat(at, size) + within] = data[np.repeat(places[:-1], size) + within]


def _format(turns: pa.Table) -> pa.RecordBatch:
    headers, texts = (turns.column(c).chunk(0) for c in ("header", "text"))
    ids, learnt = turns.column("conv_id").to_numpy(), turns.column("learnt").to_numpy()
    firsts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    (head_bytes, head_at), (text_bytes, text_at) = _bytes_of(headers), _bytes_of(texts)
    ending = np.frombuffer(ENDING.encode(), "u1")

    sizes = np.stack([np.diff(head_at), np.diff(text_at), np.full(len(ids), len(ending))], 1)
    ends = np.cumsum(sizes).reshape(sizes.shape)
    out = np.empty(ends[-1, -1], "u1")
    _scatter(out, ends[:, 0] - sizes[:, 0], head_bytes, head_at)
    _scatter(out, ends[:, 1] - sizes[:, 1], text_bytes, text_at)
    out[(ends[:, 1, None] + np.arange(len(ending))).ravel()] = np.tile(ending, len(ids))

    borders = np.r_[0, ends[np.r_[firsts[1:], len(ids)] - 1, 2]].astype("<i4")
    whole = pa.StringArray.from_buffers(len(firsts), pa.py_buffer(borders), pa.py_buffer(out))

    # the same places in characters, counted from the start of the conversation
    chars = np.stack([pc.utf8_length(headers).to_numpy(), pc.utf8_length(texts).to_numpy(), sizes[:, 2]], 1).astype("i8")
    behind = np.cumsum(chars).reshape(chars.shape)
    talk = np.repeat(np.arange(len(firsts)), np.diff(np.r_[firsts, len(ids)]))
    start = behind[:, 0] - (behind[firsts, 0] - chars[firsts, 0])[talk]
    spans = pa.StructArray.from_arrays([pa.array(start[learnt]), pa.array(chars[learnt, 1])], ["start", "size"])
    lists = np.r_[0, np.cumsum(np.bincount(talk, learnt, len(firsts)))].astype("i4")
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[firsts]), whole, pa.array(np.diff(np.r_[firsts, len(ids)])),
         pa.ListArray.from_arrays(pa.array(lists), spans)], ["conv_id", "text", "n_turns", "loss"])


def turns_of(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    roles, at = {label: role for role, label in LABELS.items()}, 0
    while at < len(text):
        head = HEADER.match(text, at)
        end = text.index(ENDING, head.end())
        role = roles.get(head[1]) or re.sub(r"(?s)\\(.)", r"\1", head[1].removeprefix("@"))
        yield role, ESCAPED.sub(r"\1", text[head.end():end])
        at = end + len(ENDING)


def read_chats(chats: DataFrame) -> DataFrame:
    """The conversations of :func:`format_chats` as they were.

    Returns ``conv_id``, ``turns`` (role and text of each), ``learnt`` (the texts
    under the loss mask, without escapes) and ``formatted_chars``.
    """
    return chats.select("conv_id", "text", "loss").mapInArrow(
        _read, "conv_id long, turns array<struct<role: string, text: string>>, learnt array<string>, formatted_chars long")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pair = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        texts = batch.column("text").to_pylist()
        turns = [[{"role": role, "text": said} for role, said in turns_of(text)] for text in texts]
        learnt = [[ESCAPED.sub(r"\1", text[s["start"]:s["start"] + s["size"]]) for s in spans]
                  for text, spans in zip(texts, batch.column("loss").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(turns, pair), pa.array(learnt, pa.list_(pa.string())),
             pa.array([len(t) for t in texts], pa.int64())], ["conv_id", "turns", "learnt", "formatted_chars"])
