"""Phrases whose words keep together: counted with stripes, scored by their weakest cut.

A stripe holds, for the first word of a phrase, how often each next word
follows, and for the first pair of a longer phrase, how often each ending does. Tasks build stripes from blocks of text; stripes of the same first words
are then merged by adding their counts. The merged stripes give everything that
follows: how often a phrase occurs, how often its parts do, and the most frequent
longer phrase around it.

A phrase can't be frequent unless all its parts are, so words are counted first,
then pairs of frequent words, then longer phrases made of frequent pairs. Tasks
know the frequent ones from a bit table of fixed size. It may let rare phrases
through, which are dropped after counting, but it never hides a frequent one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from objlog.llm.common import look_up, written

#: Letters in lower case; all that ends a piece of text becomes a full stop, and a tab a space.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")
#: Bytes of text that are counted at once.
BLOCK_BYTES = 12 << 20
#: The bit table has 2 ** TABLE_BITS bits: 16 MB.
TABLE_BITS = 27
#: Stripes of words and pairs that make up one in HOT of all words are split into PARTS, by the word behind them.
HOT, PARTS = 4096, 64

STRIPES = "lang string, prefix string, part int, next array<string>, n array<long>"


def fold(state: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The next state of a phrase's hash, given the checksums of its next words."""
    state = (state ^ words) * np.uint64(0x9E3779B97F4A7C15)
    return state ^ (state >> np.uint64(29))


def seed(lang: str) -> np.ndarray:
    return np.array([zlib.crc32(lang.encode())], "u8")


def known(table: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Whether the bit table holds phrases with these hashes."""
    place = state >> np.uint64(64 - TABLE_BITS)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def bit_table(phrases: DataFrame) -> Broadcast:
    """A table of the ``phrases`` (``lang, phrase``) for all tasks; its size doesn't depend on their number."""
    slots = phrases.select("lang", "phrase").mapInArrow(_places, "slot long, bits long")
    found = slots.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), "u8")
    table[found["slot"].to_numpy()] = found["bits"].to_numpy().view("u8")
    return phrases.sparkSession.sparkContext.broadcast(table)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        states = [reduce(fold, (np.array([zlib.crc32(w.encode())], "u8") for w in phrase.split(" ")), seed(lang))
                  for lang, phrase in zip(*[c.to_pylist() for c in batch.columns], strict=True)]
        if states:
            place = np.concatenate(states) >> np.uint64(64 - TABLE_BITS)
            bits = (np.uint64(1) << (place & np.uint64(63))).view("i8")
            yield pa.RecordBatch.from_arrays([pa.array((place >> np.uint64(6)).astype("i8")), pa.array(bits)], ["slot", "bits"])


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language, joined up to about ``BLOCK_BYTES``; longer texts are cut between two pieces."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
            text, start = text.translate(PLAIN), 0
            while start < len(text):
                end = text.find(b".", start + BLOCK_BYTES) if len(text) - start > BLOCK_BYTES else -1
                end = len(text) if end < 0 else end + 1
                held.setdefault(lang, []).append(text[start:end])
                size, start = size + end - start, end
                if size >= BLOCK_BYTES:
                    yield from ((k, b".".join(v)) for k, v in held.items())
                    held, size = {}, 0
    yield from ((k, b".".join(v)) for k, v in held.items())


def _count(batches: Iterator[pa.RecordBatch], sizes: range, hot: dict[str, list[str]] | None = None,
           table: Broadcast | None = None) -> Iterator[pa.RecordBatch]:
    """Stripes of all phrases with ``sizes`` words; longer ones only where the bit table knows their parts."""
    for lang, text in text_blocks(batches):
        encoded = pa.array(text.replace(b".", b" . ").split(), pa.binary()).dictionary_encode()
        words, codes = encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy().astype("i8")
        border = words.index(".").as_py()
        if sizes[0] == 1:
            counts = np.bincount(codes, minlength=len(words))
            counts[border] = 0 if border >= 0 else counts[border]
            named = np.flatnonzero(counts)
            if len(named):
                part = np.array([zlib.crc32(w) for w in encoded.dictionary.take(pa.array(named)).to_pylist()]) % PARTS
                yield _stripes(lang, pa.array([""]), np.zeros(len(named), "i8"), words.take(pa.array(named)), counts[named], part)
                yield _record([lang], [""], [0], [[""]], [[int(counts.sum())]])
            continue
        sums = np.array([zlib.crc32(w) for w in encoded.dictionary.to_pylist()], "u8")
        first = fold(seed(lang), sums)
        inside = codes != border
        together = inside[:-1] & inside[1:]
        if sizes[0] == 2:
            frequent = known(table.value, first)[codes]
            together &= frequent[:-1] & frequent[1:]
        else:
            together &= known(table.value, fold(first[codes[:-1]], sums[codes[1:]]))
        hot_here = pa.array(hot.get(lang, []), pa.string())
        at, ids, names, heads, tails, longer = np.arange(len(codes)), codes, words, None, None, []
        for size in range(2, sizes[-1] + 1):
            keep = np.flatnonzero(at < len(codes) - size + 1)
            keep = keep[together[at[keep] + size - 2]]
            at, ids = at[keep], ids[keep]
            if not len(at):
                break
            found, ids, counts = np.unique(ids << 32 | codes[at + size - 1], return_inverse=True, return_counts=True)
            prefix, following = found >> 32, found & 0xFFFFFFFF
            word = words.take(pa.array(following))
            if sizes[0] == 2:
                is_hot = pc.is_in(words, hot_here).to_numpy(zero_copy_only=False)
                yield _stripes(lang, words, prefix, word, counts, np.where(is_hot[prefix], sums[following] % PARTS, 0))
            elif size == 2:
                names, heads = pc.binary_join_element_wise(words.take(pa.array(prefix)), word, " "), np.arange(len(found))
                is_hot = pc.is_in(names, hot_here).to_numpy(zero_copy_only=False)
            else:  # all that follows a pair is in its stripe
                tails = word if size == 3 else pc.binary_join_element_wise(tails.take(pa.array(prefix)), word, " ")
                heads = heads[prefix]
                longer.append((heads, tails, counts, np.where(is_hot[heads], sums[following] % PARTS, 0)))
        if longer:
            head, tail, counts, part = zip(*longer, strict=True)
            yield _stripes(lang, names, np.concatenate(head), pa.concat_arrays(tail), np.concatenate(counts), np.concatenate(part))


def _stripes(lang: str, names: pa.Array, prefix: np.ndarray, following: pa.Array, counts: np.ndarray,
             part: np.ndarray) -> pa.RecordBatch:
    """Counts of what follows each prefix (a place in ``names``) as one row per prefix and part."""
    key = prefix * PARTS + part.astype("i8")
    order = np.argsort(key, kind="stable")
    key = key[order]
    firsts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    lists = pa.array(np.r_[firsts, len(key)].astype("i4"))
    return _record([lang] * len(firsts), names.take(pa.array(key[firsts] // PARTS)), key[firsts] % PARTS,
                   pa.ListArray.from_arrays(lists, following.take(pa.array(order))),
                   pa.ListArray.from_arrays(lists, pa.array(counts[order].astype("i8"))))


def _record(lang, prefix, part, following, n) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(lang), pa.array(prefix), pa.array(part, pa.int32()), pa.array(following, pa.list_(pa.string())),
         pa.array(n, pa.list_(pa.int64()))], ["lang", "prefix", "part", "next", "n"])


def _merge(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """Add up stripes with the same key, which come one after another; give the phrases counted often enough."""
    def phrases(lang: pa.Array, prefix: pa.Array, entries: pa.Table) -> pa.RecordBatch:
        entries = entries.filter(pc.greater_equal(entries["n"], min_count)).combine_chunks()
        run, word = entries["run"].combine_chunks(), entries["next"].combine_chunks()
        prefix = prefix.take(run)
        phrase = pc.if_else(pc.equal(prefix, ""), word, pc.binary_join_element_wise(prefix, word, " "))
        return pa.RecordBatch.from_arrays([lang.take(run), phrase, entries["n"].combine_chunks()], ["lang", "phrase", "f"])

    held, held_key = None, None  # the last stripe, which the next batch may go on with
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(c) for c in ("lang", "prefix", "part")]
        new = reduce(pc.or_, [pc.not_equal(k[1:], k[:-1]) for k in keys]).to_numpy(zero_copy_only=False)
        run = np.r_[0, np.cumsum(new)]
        following = batch.column("next")
        entries = pa.table({"run": run[pc.list_parent_indices(following).to_numpy()], "next": following.flatten(),
                            "n": batch.column("n").flatten()})
        if held is not None:
            if held_key == [k[0].as_py() for k in keys]:
                entries = pa.concat_tables([held, entries])
            else:
                yield phrases(pa.array(held_key[:1]), pa.array(held_key[1:2]), held)
        merged = entries.group_by(["run", "next"]).aggregate([("n", "sum")]).rename_columns(["run", "next", "n"])
        is_last = pc.equal(merged["run"], int(run[-1]))
        firsts = pa.array(np.flatnonzero(np.r_[True, new]))
        yield phrases(keys[0].take(firsts), keys[1].take(firsts), merged.filter(pc.invert(is_last)))
        last = merged.filter(is_last)
        held = last.set_column(0, "run", pa.array(np.zeros(len(last), "i8")))
        held_key = [k[-1].as_py() for k in keys]
    if held is not None:
        yield phrases(pa.array(held_key[:1]), pa.array(held_key[1:2]), held)


def count_phrases(docs: DataFrame, min_count: int = 30, longest: int = 4) -> DataFrame:
    """``lang, phrase, f``: phrases of up to ``longest`` words that occur ``min_count`` times or more.

    The phrase ``''`` counts all words of a language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))

    def counted(name: str, **how) -> DataFrame:
        stripes = texts.mapInArrow(partial(_count, **how), STRIPES)
        keys = ["lang", "prefix", "part"]
        return written(stripes.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
            partial(_merge, min_count=min_count), "lang string, phrase string, f long"), name)

    words = counted("words", sizes=range(1, 2))
    total = words.where("phrase = ''").agg(F.sum("f")).first()[0] or 0

    def hot(phrases: DataFrame) -> dict[str, list[str]]:
        found: dict[str, list[str]] = {}
        for row in phrases.where((F.col("phrase") != "") & (F.col("f") > total // HOT)).select("lang", "phrase").collect():
            found.setdefault(row["lang"], []).append(row["phrase"])  # fewer than HOT rows
        return found

    pairs = counted("word-pairs", sizes=range(2, 3), hot=hot(words), table=bit_table(words.where("phrase != ''")))
    found = words.unionByName(pairs)
    if longest > 2:
        found = found.unionByName(counted("phrases", sizes=range(3, longest + 1), hot=hot(pairs), table=bit_table(pairs)))
    return found


def find_collocations(docs: DataFrame, min_count: int = 30, longest: int = 4, covered: int = 80,
                      top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words keep together.

    ``docs`` has ``lang``, ``text`` and any other columns. A null language is
    ``und``; null and empty texts have no words; each repeated row counts. Words
    are parted by spaces and tabs, in lower case (A-Z only), and phrases don't
    cross ``. , ; : ! ?`` or line ends.

    A phrase (``a`` occurrences) is cut in two where that costs most: ``score`` is
    ``2,000,000 a / (l + r)``, rounded down, with ``l`` and ``r`` the occurrences
    of the parts, at the cut with the lowest score, the first of equal ones. Left
    out are phrases that stand inside a longer one in at least ``covered`` of 100
    places. Equal scores go by ``a``, largest first, then by phrase in byte order.
    ``n`` counts the words of the language.
    """
    counts = count_phrases(docs, min_count, longest)
    words = F.regexp_count("phrase", F.lit(" ")) + 1
    phrases = counts.where("phrase != ''").select("lang", "phrase", "f", words.alias("words"))
    cuts = (phrases.where("words > 1")
            .select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"),
                    F.expr("substring_index(phrase, ' ', k - words)").alias("right")))
    for part, count in (("left", "l"), ("right", "r")):
        cuts = look_up(cuts, phrases.select("lang", F.col("phrase").alias(part), F.col("f").alias(count)), ["lang", part])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)")
    weakest = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
               .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    # a phrase inside a longer one is also inside one with just one word more, which is as frequent or more
    inner = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    around = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("around")))
    free = (weakest.join(around, ["lang", "phrase"], "left")
            .where(F.expr(f"around is null or cast(around as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {covered}")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(counts.where("phrase = ''").select("lang", F.col("f").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
