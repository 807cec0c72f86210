import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from objlog.llm import phrases
from objlog.llm.phrases import find_collocations


def plain_collocations(docs, min_count, longest, covered, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        free = []
        for p, a in often.items():
            score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if not any(len(q) > len(p) and 100 * b >= covered * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                       for q, b in often.items()):
                free.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(free)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


#: Made-up texts: nulls, blanks, marks, upper case, odd blanks and one phrase that stands almost only inside a longer one.
ODD = [
    (None, "New York City. NEW YORK\tcity, new  york?"), (None, None), ("en", ""), ("en", " \t\n.."), ("en", "ÄÖ äö ÄÖ äö\x0bäö \x1c ÄÖ"),
    ("de", "a a a a a a a a. a a"), ("de", "x y z w x y z w;x y z w\rx y"), ("de", "x y z w x y z w;x y z w\rx y"), ("", "one two one two"),
]


def test_odd_texts(spark):
    table = spark.createDataFrame([(*r, "x", 1) for r in ODD], "lang string, text string, phrase string, n int")
    got = find_collocations(table, min_count=2, top=5).collect()
    assert sorted(tuple(r) for r in got) == plain_collocations(ODD, 2, 4, 80, 5)


def test_blocks_keep_pieces_whole(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 9)
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "fr", "en"], "text": ["A b c d e f. g, h i j k l m", "x", "y z"]})
    blocks = list(phrases.text_blocks(iter([batch])))
    pieces = sorted((lang, piece.strip()) for lang, text in blocks for piece in text.split(b".") if piece.strip())
    assert len(blocks) > 2 and pieces == [("en", b"a b c d e f"), ("en", b"g"), ("en", b"h i j k l m"), ("en", b"y z"), ("fr", b"x")]


def test_random_texts(spark):
    pick = random.Random(7)
    common = [f"w{i}" for i in range(12)]
    docs = [(pick.choice(["en", "fr"]), " ".join(pick.choices(common, range(12, 0, -1), k=60)) + pick.choice(".!\n") + "tail of all texts")
            for _ in range(300)]
    table = spark.createDataFrame(docs, "lang string, text string").repartition(5)
    got = find_collocations(table).collect()
    assert sorted(tuple(r) for r in got) == plain_collocations(docs, 30, 4, 80, 2000)


def test_whole_table(spark, data_dir):
    table = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    docs = [tuple(r) for r in table.select("lang", "text").collect()]
    assert sorted(tuple(r) for r in find_collocations(table, top=100).collect()) == plain_collocations(docs, 30, 4, 80, 100)


def test_no_documents(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
