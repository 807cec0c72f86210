import hashlib
import random
from collections import Counter

from objlog.llm.repeats import SuffixArrays, find_repeats, long_texts
from tests.llm.brute import odd_docs, sample


def check(docs, length=200):
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    seen = Counter(hash(t[i:i + length]) for _, t in rows for i in range(len(t) - length + 1))
    want = []
    for doc_id, t in rows:
        hit = bytearray(len(t) + 1)
        for i in range(len(t) - length + 1):
            if seen[hash(t[i:i + length])] > 1:
                hit[i:i + length] = b"\1" * length
        spans = sum(hit[i] and not hit[i + 1] for i in range(len(t)))
        kept = bytes(b for b, h in zip(t, hit, strict=False) if not h)
        want.append((str(doc_id), len(t), sum(hit), spans, hashlib.sha256(kept).hexdigest()))
    got = [(str(r["doc_id"]), r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in find_repeats(docs).collect()]
    assert sorted(got) == sorted(want)
    return want


def test_equals_comparing_all_strings(spark, data_dir):
    want = check(sample(spark, data_dir))
    assert any(w[2] for w in want) and not all(w[2] for w in want)


def test_odd_documents(spark):
    check(odd_docs(spark))
    assert find_repeats(odd_docs(spark).limit(0)).count() == 0


def test_passages_of_every_length_and_overlap(spark):
    """Made-up texts that quote pieces of one another, from just too short to long."""
    rng = random.Random(3)
    source = "".join(rng.choices("abcdé \n", k=3000))
    texts = [source[:700], "ab" * 300, "x" * 199 + "x" * 30, "y" * 200]
    for n in [150, 195, 199, 200, 201, 205, 240, 350, 351, 600] * 3:
        at = rng.randrange(len(source) - n)
        texts.append("".join(rng.choices("efgh", k=rng.randrange(200))) + source[at:at + n] + "".join(rng.choices("ijk", k=rng.randrange(200))))
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_batches_added_one_by_one_equal_one_run(spark, data_dir, scratch):
    """Seven batches, the folder opened anew for each, as in jobs of different days."""
    docs = sample(spark, data_dir).select("doc_id", "text").where("doc_id % 3 = 0")
    for k in range(7):
        SuffixArrays(spark, f"{scratch}/arrays").add(long_texts(docs.where(f"pmod(doc_id, 7) = {k}")))
    arrays = SuffixArrays(spark, f"{scratch}/arrays")
    assert [(first, last) for first, last, _ in arrays.levels()] == [(0, 3), (4, 5), (6, 6)]
    for *_, name in arrays.levels():
        in_order = [bytes(r["suffix"]) for r in arrays.array(name).collect()]
        assert in_order == sorted(in_order)
    got, want = find_repeats(docs, arrays), find_repeats(docs)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert want.where("n_removed > 0").count()
