import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from objlog.llm.ppm import ORDER, score_texts
from tests.llm.brute import WORD, odd_docs, sample


def raw(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain_model(texts):
    """Counts of the next byte after each context, longest to shortest."""
    after = {}
    for t in texts:
        x = b"\0" * ORDER + raw(t).encode() + b"\xff"
        for i in range(ORDER, len(x)):
            for j in range(ORDER + 1):
                after.setdefault(x[i - j:i], Counter())[x[i]] += 1
    return after


def plain_score(after, text):
    x, total = b"\0" * ORDER + raw(text).encode() + b"\xff", 0.0
    for i in range(ORDER, len(x)):
        out = set()
        for j in range(ORDER, -2, -1):
            if j < 0:
                total -= math.log10(256 - len(out))
                break
            seen = {b: n for b, n in after.get(x[i - j:i], {}).items() if b not in out}
            if not seen:
                continue
            all_ = sum(seen.values()) + len(seen)
            if x[i] in seen:
                total += math.log10(seen[x[i]] / all_)
                break
            total += math.log10(len(seen) / all_)
            out |= set(seen)
    return total


def check(docs, **bounds):
    out = F.col("doc_id") % 3 == 0
    rows = score_texts(docs, out, **bounds).collect()
    plain = [(r["doc_id"], bool(r["out"]), r["text"]) for r in docs.withColumn("out", out).select("doc_id", "text", "out").collect()]
    train = [t for _, held, t in plain if not held]
    words = Counter(w for t in train for w in [*WORD.findall(raw(t)), ""])
    n, v, after, want = sum(words.values()), len(words), plain_model(train), []
    for doc_id, held, t in plain:
        own = [*WORD.findall(raw(t)), ""]
        want.append((str(doc_id), held, len(own), sum(words[w] > 0 for w in own), n,
                     sum(math.log10((words[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own), plain_score(after, t)))
    got = sorted((str(r[0]), *r[1:]) for r in rows)
    for a, b in zip(got, sorted(want), strict=True):
        assert a[:5] == b[:5]
        assert a[5:] == pytest.approx(b[5:], rel=1e-4, abs=1e-3)


def test_equals_a_plain_model(spark, data_dir):
    docs = sample(spark, data_dir).where("length(text) < 3000").limit(60)
    check(docs)
    check(docs, head=50)


def test_rare_contexts_count_too(spark, data_dir, monkeypatch):
    monkeypatch.setattr("objlog.llm.ppm.PART", 5000, raising=False)
    check(sample(spark, data_dir).where("length(text) < 3000").limit(60), max_nodes=1000)


def test_odd_documents(spark):
    check(odd_docs(spark))
    assert score_texts(odd_docs(spark).limit(0), F.lit(False)).count() == 0
    assert all(r["score"] < 0 for r in score_texts(odd_docs(spark), F.lit(True)).collect())


def test_beats_word_frequencies_on_held_out_texts(spark, data_dir):
    rows = score_texts(sample(spark, data_dir, folder="sf0.1"), F.col("doc_id") % 10 == 0)
    sums = rows.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]
