"""Token files: documents as lists of token ids in Parquet.

Documents are dealt into shards by ascending ``doc_id``, encoded, and written
as one Parquet file a shard. The id column is dictionary-encoded, the counters
are delta-encoded, row groups and pages have set sizes, and column indexes let
a reader fetch single documents or only the metadata columns.

A folder holds ``tokens`` (shard, doc_id, offset, n_tokens, ids) and
``shards`` (shard, start): a document's place in the whole stream is its
shard's start plus its offset.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from objlog.llm.common import once

#: Parquet settings: 32 MB row groups, 256 KB pages of 2,000 rows at most (so the
#: page index is fine-grained), dictionaries for ids, delta encoding for the rest.
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.dictionary.page.size": str(1 << 20),
}


#: The pre-tokenizer pattern that ``WordEncoder`` follows.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Kinds of Latin-1 characters in that pattern. Each numeral stands alone, and so do the two marks.
BLANK, LETTER, SIGN, SINGLE = range(4)
#: Marks in joined texts: a word that is encoded apart, and the end of a document.
APART, END = "\0", "\1"
KINDS = np.array([BLANK if c in "\t\n\v\f\r \x85\xa0" else LETTER if c.isalpha() else
                  SINGLE if c.isnumeric() or c in APART + END else SIGN for c in map(chr, range(256))], np.uint8)
#: Characters whose words are encoded apart: marks, ``<`` (it starts special tokens), and all outside Latin-1.
RARE, BLANKS = r"\x00\x01<\u0100-\U0010ffff", r"\t-\r \x85\xa0"
ODD = re.compile(f"[{RARE}]")
ODD_WORD = re.compile(f"(?<![^{BLANKS}])[^{BLANKS}{RARE}]*[{RARE}][^{BLANKS}]*")


def piece_starts(chars: np.ndarray) -> np.ndarray:
    """Where pieces or blanks start in lower-case Latin-1 text that ends with a mark, as booleans."""
    kinds = KINDS[chars]
    starts = np.concatenate([[True], kinds[1:] != kinds[:-1]]) | (kinds == SINGLE)
    quotes = np.flatnonzero((chars == ord("'")) & starts)
    first, second = chars[quotes + 1], chars[np.minimum(quotes + 2, len(chars) - 1)]
    for ending in ("s", "t", "re", "ve", "m", "ll", "d"):  # a quote and such an ending are one piece
        found = quotes[(first == ord(ending[0])) & ((len(ending) == 1) | (second == ord(ending[-1])))]
        starts[found + 1] = False
        starts[found + 1 + len(ending)] = True
    return starts


class WordEncoder:
    """Encodes texts piece by piece, remembering the ids of pieces it has seen.

    For tokenizers that lower-case, drop blanks and never join text across
    blanks. Latin-1 text is normal as it is and needs only lower case, so it is
    parted into the pre-tokenizer's pieces with array operations, and the
    tokenizer's model encodes each new piece. Words with other characters take
    the tokenizer's whole way.
    """

    def __init__(self, tokenizer_json: str, end_id: int, capacity: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        from tokenizers import Tokenizer, pre_tokenizers

        parts = json.loads(tokenizer_json)
        steps = parts["pre_tokenizer"].get("pretokenizers", [{}])
        if steps[0].get("pattern") != {"Regex": SPLIT}:
            raise ValueError("this tokenizer splits words in an unknown way")
        self.whole = Tokenizer.from_str(tokenizer_json)
        self.model = Tokenizer.from_str(json.dumps(parts | {"normalizer": None, "added_tokens": []}))
        self.model.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocab, suffix = parts["model"]["vocab"], parts["model"].get("end_of_word_suffix")
        self.closing = np.zeros(max(vocab.values()) + 1, bool)  # ids that only end a piece
        self.closing[[i for token, i in vocab.items() if suffix and token.endswith(suffix)]] = True
        self.end_id, self.capacity = end_id, capacity
        self.forget()

    def forget(self) -> None:
        """Start with the two marks alone; ``ids[edges[n]:edges[n + 1]]`` are the ids of the piece numbered n."""
        self.numbers: dict[bytes | str, int] = defaultdict(count(2).__next__, {APART.encode(): 0, END.encode(): 1})
        self.ids, self.edges = np.array([self.end_id], np.int32), np.array([0, 0, 1])

    def encode_pieces(self, new: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, and where each piece's ids end."""
        text = b" ".join(new).decode("latin-1")
        if self.closing.any():  # the fast way doesn't tell which word an id belongs to
            ids = np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
            return ids, np.flatnonzero(self.closing[ids]) + 1
        code = self.model.encode_batch([text], add_special_tokens=False)[0]
        return np.array(code.ids, np.int32), np.searchsorted(np.array(code.word_ids), np.arange(1, len(new) + 1))

    def encode_words(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that need the whole tokenizer."""
        codes = [code.ids for code in self.whole.encode_batch_fast(new, add_special_tokens=False)]
        return np.array([*chain.from_iterable(codes)], np.int32), np.cumsum([*map(len, codes)])

    def number(self, items: list, encode: Callable[[list], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Numbers of pieces or words; new ones are encoded and remembered."""
        known = len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, items), np.int64, len(items))
        if len(self.numbers) > known:
            ids, ends = encode([*islice(reversed(self.numbers), len(self.numbers) - known)][::-1])
            self.edges = np.concatenate([self.edges, len(self.ids) + ends])
            self.ids = np.concatenate([self.ids, ids])
        return numbers

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with the end id behind it, and where each text's ids end."""
        if len(self.ids) > self.capacity:
            self.forget()
        plain, odd = [], []
        for text in texts:
            if text and ODD.search(text):
                odd += ODD_WORD.findall(text)
                text = ODD_WORD.sub(APART, text)
            plain.append(text or "")
        chars = np.frombuffer("".join(t + END for t in plain).lower().encode("latin-1"), np.uint8)
        solid = KINDS[chars] != BLANK
        starts, chars = np.flatnonzero(piece_starts(chars)[solid]), chars[solid]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(chars))), pa.py_buffer(chars)]).dictionary_encode()
        numbers = self.number(pieces.dictionary.to_pylist(), self.encode_pieces)[pieces.indices.to_numpy()]
        closes = numbers == 1
        numbers[numbers == 0] = self.number(odd, self.encode_words)
        sizes = self.edges[numbers + 1] - self.edges[numbers]
        ends = np.cumsum(sizes)
        places = np.repeat(self.edges[numbers + 1] - ends, sizes) + np.arange(ends[-1])
        return self.ids[places], ends[closes]


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, shards: int | None = None) -> None:
    """Write the token files of ``docs`` (``doc_id``, ``text``) to the new folder ``path``.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    Null doc_ids come first, rows with equal doc_ids are ordered by their text,
    repeated rows are all written. An empty table gives an empty folder layout.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    key = uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once(key, lambda: WordEncoder(shared.value, end_id))
        shard, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids, ends = encoder.encode(part.column(1).to_pylist())
                edges = np.concatenate([[0], ends])
                sizes = np.diff(edges)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(sizes), shard, np.int32)), part.column(0), pa.array(offset + edges[:-1]),
                    pa.array(sizes), pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(ids)),
                ], names=["shard", "doc_id", "offset", "n_tokens", "ids"])
                offset += int(edges[-1])

    parts = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(encode, "shard int, doc_id long, offset long, n_tokens long, ids array<int>")
     .write.options(**LAYOUT).parquet(f"{path}/tokens"))
    sizes = read_part(spark, path).groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a shard
    (sizes.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start"))
     .coalesce(1).write.parquet(f"{path}/shards"))


def read_part(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema("shard int, doc_id long, offset long, n_tokens long, ids array<int>")
            .parquet(f"{path}/tokens"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before this one. Select or filter
    as usual: unread columns are skipped, and filters on ``doc_id`` skip row
    groups and pages.
    """
    starts = spark.read.schema("shard int, shard_start long").parquet(f"{path}/shards")
    return (read_part(spark, path).join(F.broadcast(starts), "shard")  # one small row a shard
            .select("doc_id", (F.col("shard_start") + F.col("offset")).alias("start"), "n_tokens", "ids"))


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of token rows, the checksum taken from the ids read."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            edges, flat = ids.offsets.to_numpy(), memoryview(ids.values.to_numpy().astype("<i4").tobytes())
            sums = [zlib.crc32(flat[4 * a:4 * b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(np.diff(edges).astype(np.int64)), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (tokens.select("doc_id", "start", "n_tokens", "ids")
            .mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long"))
