import json
import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from objlog.llm.jobs import tokenizer_text
from objlog.llm.tokens import WordEncoder, read_tokens, with_checksums, write_tokens
from tests.llm.brute import odd_docs, sample

needs_files = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


@needs_files
@pytest.mark.parametrize("which", ["sample", "odd"])
def test_round_trip(spark, data_dir, scratch, which):
    docs = sample(spark, data_dir) if which == "sample" else odd_docs(spark)
    path, text = f"{scratch}/tokens", tokenizer_text("word_bpe_49k.json")
    write_tokens(docs, path, text, end_id=2, shards=3)
    tokenizer, start = Tokenizer.from_str(text), 0
    want = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0], r[1] or ""))
    got = read_tokens(spark, path).orderBy("start").collect()
    sums = {r["start"]: r["ids_crc32"] for r in with_checksums(read_tokens(spark, path)).collect()}
    assert len(got) == len(want)
    for row, (doc_id, body) in zip(got, want, strict=True):
        ids = [*tokenizer.encode(body or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], row["n_tokens"], row["ids"]) == (doc_id, start, len(ids), ids)
        assert sums[start] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@needs_files
def test_file_layout(spark, data_dir, scratch):
    write_tokens(sample(spark, data_dir), f"{scratch}/t", tokenizer_text("word_bpe_49k.json"), end_id=2, shards=1)
    name = next(n for n in os.listdir(f"{scratch}/t/tokens") if n.endswith(".parquet"))
    group = pq.ParquetFile(f"{scratch}/t/tokens/{name}").metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert all(c.has_column_index or c.has_offset_index for c in columns.values())


@needs_files
def test_empty_table(spark, scratch):
    write_tokens(odd_docs(spark).limit(0), f"{scratch}/t", tokenizer_text("word_bpe_49k.json"), end_id=2)
    assert with_checksums(read_tokens(spark, f"{scratch}/t")).count() == 0


def encoded(encoder, texts):
    ids, ends = encoder.encode(texts)
    return [part.tolist() for part in np.split(ids, ends)[:-1]]


@needs_files
@pytest.mark.parametrize("suffix", ["</w>", None])
def test_encoder_equals_tokenizer(suffix):
    parts = json.loads(tokenizer_text("word_bpe_49k.json"))
    parts["model"]["end_of_word_suffix"] = suffix
    text = json.dumps(parts)
    tokenizer, encoder, rng = Tokenizer.from_str(text), WordEncoder(text, end_id=2, capacity=20_000), random.Random(1)
    # Texts made up for this test: all pairs of Latin-1 characters, then mixes with marks, quotes and other scripts.
    latin = [chr(a) + chr(b) for a in range(256) for b in range(256)]
    some = [*"''''sstrevemlld  \n\t<|>/w.!09²½ªµßÀAÉ=\0\1\x1c\x85\xa0", "́", "’", "—", "Σ", "İ", "中", "　", "😀",
            "̸", "<|endoftext|>", "</w>", "don't", "WE'LL"]
    mixed = ["".join(rng.choices(some, k=rng.randint(0, 14))) for _ in range(20_000)]
    for texts in (latin, mixed, [None, "", " "], latin[:500]):
        want = [[*code.ids, 2] for code in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
        assert encoded(encoder, texts) == want


@needs_files
def test_western_text_skips_the_slow_normaliser():
    text = tokenizer_text("word_bpe_49k.json")
    encoder, body = WordEncoder(text, end_id=2), "It's 5½ m², isn't it? «Él» said: 'they'll've gone'"
    encoder.whole = None
    assert encoded(encoder, [body]) == [[*Tokenizer.from_str(text).encode(body, add_special_tokens=False).ids, 2]]
