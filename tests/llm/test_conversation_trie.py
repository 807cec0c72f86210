import hashlib
import re

import pytest

from objlog.llm.conversation_trie import build_trie, end_digests

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
SCHEMA = "conv_id long, turn int, role string, text string, depth string, weight int"


def plain_trie(turns, conversations=()):
    """The trie by looking at every prefix of every conversation."""
    talks = {c: [] for c in conversations}
    for conv_id, turn, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "")):
        talks.setdefault(conv_id, []).append((role or "", text or ""))
    members, ends = {}, {}
    for conv_id, talk in talks.items():
        ends.setdefault(tuple(talk), []).append(conv_id)
        for d in range(len(talk) + 1):
            members.setdefault(tuple(talk[:d]), []).append(conv_id)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(n) == len(node) + 1 for n in below), len(leaves), saved,
                    hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()))
    return sorted(out, key=str)


def trie_rows(trie):
    nodes = trie.nodes.join(end_digests(trie.ends), ["depth", "a", "b"], "left").select(*COLUMNS, "ends_sha256")
    none = hashlib.sha256(b"").hexdigest()
    return sorted(((*r[:-1], r[-1] or none) for r in nodes.collect()), key=str)


#: Made-up conversations: shared openings, equal ones, one inside another, nulls and a repeated turn.
TALKS = {
    1: [("user", "hello there"), ("assistant", "hi"), ("user", "a b c")],
    2: [("user", "hello there"), ("assistant", "hi"), ("user", "a b c")],
    9: [("user", "hello there"), ("assistant", "hi")],
    10: [("user", "hello there"), ("assistant", "hi")],
    11: [("user", "hello there"), ("assistant", "ho ho"), (None, None), ("user", "x"), ("user", "x")],
    -4: [("user", "hello there"), ("assistant", "ho ho"), ("", "")],
    13: [("assistant", "hello there")],
    20000: [("user", "hello there"), ("assistant", "hi")],
}


def as_turns(talks):
    return [(c, i or None, role, text) for c, talk in talks.items() for i, (role, text) in enumerate(talk)]


@pytest.mark.parametrize("idle", [(), (0, 13, 77)])
def test_matches_plain_version(spark, idle):
    turns = as_turns(TALKS)
    table = spark.createDataFrame([(*r, "x", 1) for r in turns] + [(None, 0, "user", "nobody's", "x", 1)], SCHEMA)
    convs = spark.createDataFrame([(i,) for i in idle], "conv_id long") if idle else None
    assert trie_rows(build_trie(table, convs)) == plain_trie(turns, idle)


def test_many_equal_conversations(spark):
    turns = [(c, t, "user", f"turn {t}") for c in range(5000) for t in range(2 + c % 2)]
    table = spark.createDataFrame([(*r, "x", 1) for r in turns], SCHEMA)
    ids = ",".join(str(c) for c in range(0, 5000, 2))
    nodes = {r[1]: r for r in trie_rows(build_trie(table))}
    assert nodes[2][-1] == hashlib.sha256(ids.encode()).hexdigest()
    assert nodes[0][:-1] == (0, 0, None, 5000, 1, 1, 2 * (4999 + 4999 + 2499))


def test_whole_table(spark, data_dir):
    table = spark.read.parquet(str(data_dir / "sf0.001" / "conversations.parquet"))
    rows = [tuple(r) for r in table.select("conv_id", "turn", "role", "text").collect()]
    assert trie_rows(build_trie(table)) == plain_trie(rows)


def test_no_turns(spark):
    trie = build_trie(spark.createDataFrame([], SCHEMA))
    assert trie_rows(trie) == []
