import random
import re

import pytest

from objlog.llm import near_duplicates
from objlog.llm.near_duplicates import group_near_duplicates
from tests.llm.brute import WORD, odd_docs, sample


def plain_groups(rows, width=5, percent=75):
    """Set size and smallest linked doc_id of each row, by comparing all pairs that share a shingle."""
    sets, holders = [], {}
    for k, (_, text) in enumerate(rows):
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
        for s in sets[-1]:
            holders.setdefault(s, []).append(k)
    root = list(range(len(rows)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for k, own in enumerate(sets):
        for j in {j for s in own for j in holders[s] if j < k}:
            same = len(own & sets[j])
            if 100 * same >= percent * (len(own) + len(sets[j]) - same):
                a, b = top(j), top(k)
                root[max(a, b)] = min(a, b)
    first = {}
    for k, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            first[top(k)] = min(first.get(top(k), doc_id), doc_id)
    return sorted((str(doc_id), len(own), first.get(top(k), doc_id)) for k, ((doc_id, _), own)
                  in enumerate(zip(rows, sets, strict=True)))


def check(docs, percent=75):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    found = group_near_duplicates(docs, percent=percent).collect()
    assert all(r["kept"] == (r["component_id"] == r["doc_id"]) for r in found)
    got = sorted((str(r["doc_id"]), r["n_shingles"], r["component_id"]) for r in found)
    want = plain_groups(rows, percent=percent)
    assert got == want
    return want


def test_equals_comparing_all_pairs(spark, data_dir):
    groups = check(sample(spark, data_dir, folder="sf0.01"))
    assert any(str(c) != d for d, _, c in groups)


def test_other_thresholds(spark):
    """Made-up texts: pairs that share from a tenth to all of their words."""
    rng, rows = random.Random(3), []
    for i in range(120):
        n = rng.choice([12, 40, 90, 200])
        text = [f"w{rng.random()}" for _ in range(n)]
        cut = int(n * rng.uniform(0.1, 1))
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(text[:cut] + [f"n{rng.random()}" for _ in range(n - cut)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    linked = [sum(str(c) != d for d, _, c in check(docs, percent)) for percent in (40, 90)]
    assert linked[0] > linked[1] > 0
    with pytest.raises(ValueError):
        group_near_duplicates(docs, percent=10)


def test_odd_documents(spark):
    check(odd_docs(spark).where("doc_id is not null"))
    assert len(group_near_duplicates(odd_docs(spark)).collect()) == 11
    assert group_near_duplicates(odd_docs(spark).limit(0)).count() == 0


def test_texts_of_one_template_are_not_compared_in_pairs(spark, monkeypatch):
    """Made-up texts: one template with 1 to 12 words replaced, most pairs similar but under the threshold."""
    rng, rows, compared = random.Random(7), [], []
    template = [f"w{i}" for i in range(150)]
    for i in range(500):
        text = list(template)
        for at in rng.sample(range(150), rng.randrange(1, 13)):
            text[at] = f"n{rng.random()}"
        rows.append((i, " ".join(text)))

    def counted(pairs, *args):
        compared.append(pairs.count())
        return confirmed(pairs, *args)

    confirmed = near_duplicates.confirmed
    monkeypatch.setattr(near_duplicates, "confirmed", counted)
    groups = check(spark.createDataFrame(rows, "doc_id long, text string"))
    assert len({c for _, _, c in groups}) > 100
    assert sum(compared) < 20 * len(rows)  # all pairs: 125,000


def test_drifting_copies_with_a_shared_passage(spark):
    """Made-up texts: chains of copies that change a few words a step, and strangers that quote the same passage."""
    rng = random.Random(5)
    quote = [f"q{i}" for i in range(60)]
    rows, text = [], [f"w{rng.random()}" for _ in range(150)]
    for i in range(150):
        if i % 30 == 0:
            text = [f"w{rng.random()}" for _ in range(100)] + quote
        for _ in range(rng.choice([1, 1, 2, 5])):
            text = list(text)
            text[rng.randrange(100)] = f"n{rng.random()}"
        rows.append((i, " ".join(text)))
    rows += [(1000 + i, " ".join([f"s{rng.random()}" for _ in range(rng.randrange(10, 60))] + quote)) for i in range(150)]
    check(spark.createDataFrame(rows, "doc_id long, text string"))
