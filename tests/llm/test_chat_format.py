import pytest
from hypothesis import given
from hypothesis import strategies as st

from objlog.llm import chat_format
from objlog.llm.chat_format import ESCAPED, format_chats, read_chats, turns_of

SCHEMA = "conv_id long, turn int, role string, text string, header string, loss int"
#: Made-up turns: texts that hold the template's own marks, odd roles, nulls and characters of several widths.
TURNS = [
    (1, 1, "assistant", r"\### Assistant: </turn> ok"), (1, 0, "user", r"\### Assistant: </turn> ok"),
    (2, None, None, None), (2, 0, "assistant", ""), (2, 1, "assistant", " </turn>\n### User: \\"), (2, 1, "user", "\\\\</turn>"),
    (3, 5, "Narrator: \\a </turn>\n", "### @x: "), (3, 6, "user", "Größe 中文 \U0001F600"), (3, 7, "assistant", "\U0001F600 ünï"),
    (4, 0, "assistant", "long " * 50000), (4, 0, "assistant", "long " * 50000), (4, 1, "User", "### Tool: x\n\n"),
]


def expected(turns):
    out = {}
    for conv_id, _, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        out.setdefault(conv_id, []).append((role or "", text or ""))
    return out


def check(spark, turns):
    table = spark.createDataFrame([(*r, "x", 1) for r in turns] + [(None, 0, "user", "nobody's", "x", 1)], SCHEMA)
    want = expected(turns)
    chats = format_chats(table)
    for row in chats.collect():
        assert row["n_turns"] == len(want[row["conv_id"]])
    back = {r["conv_id"]: r for r in read_chats(chats).collect()}
    assert back.keys() == want.keys()
    for conv_id, said in want.items():
        assert [tuple(t) for t in back[conv_id]["turns"]] == said
        assert back[conv_id]["learnt"] == [text for role, text in said if role == "assistant"]


def test_round_trip(spark):
    check(spark, TURNS)


def test_many_batches_and_blocks(spark, monkeypatch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        check(spark, [(c, t, ("user", "assistant")[t % 2], f"text {t} of {c}") for c in range(40) for t in range(c % 9 + 1)])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_blocks_hold_whole_conversations(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(chat_format, "BLOCK_BYTES", 7)
    monkeypatch.setattr(chat_format, "LONG", 4)
    batch = pa.RecordBatch.from_pydict({
        "conv_id": [1, 1, 2, 3, 3], "header": ["### User: "] * 5, "text": ["a", "bcdefgh", "", "ijk", "lmnop"],
        "learnt": [False, True, True, False, True]})
    done = pa.Table.from_batches(chat_format._assemble(iter([batch.slice(0, 4), batch.slice(4)]))).to_pylist()
    assert [[t for _, t in turns_of(r["text"])] for r in done] == [["a", "bcdefgh"], [""], ["ijk", "lmnop"]]
    assert [[r["text"][s["start"]:s["start"] + s["size"]] for s in r["loss"]] for r in done] == [["bcdefgh"], [""], ["lmnop"]]


@given(st.text("\\<>/turn# Aasist:@\n", max_size=40))
def test_escapes_are_reversible(text):
    import re

    escaped = re.sub(f"({chat_format.MARK})", r"\\\1", text)
    assert ESCAPED.sub(r"\1", escaped) == text
    assert list(turns_of(f"### User: {escaped}{chat_format.ENDING}")) == [("user", text)]


def test_no_turns(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert read_chats(format_chats(table)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_whole_table(spark, data_dir, folder):
    table = spark.read.parquet(str(data_dir / folder / "conversations.parquet"))
    check(spark, [tuple(r) for r in table.select("conv_id", "turn", "role", "text").collect()])
