import hashlib

from objlog.llm.decontaminate import find_leaks
from tests.llm.brute import leaks, odd_docs, sample


def check(docs, bench):
    items = [(r["item_id"], r["text"]) for r in bench.collect()]
    rows = find_leaks(docs, bench).collect()
    assert len(rows) == docs.count()
    for r in rows:
        n, hit, ids = leaks(r["row"]["text"], items)
        assert (r["n_words"], r["n_hit"], r["n_items"]) == (n, hit, len(ids))
        assert r["items_sha256"] == hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert r["contaminated"] == (hit > 0)
    return rows


def test_equals_plain_search(spark, data_dir):
    rows = check(sample(spark, data_dir), sample(spark, data_dir, "benchmark"))
    assert any(r["contaminated"] for r in rows) and not all(r["contaminated"] for r in rows)


def test_odd_documents_and_items(spark):
    bench = spark.createDataFrame([(1, "one"), (1, "one"), (2, None), (3, ""), (4, "a b c a b c a b c d"), (5, "GRÖßE 中文")],
                                  "item_id long, text string")
    check(odd_docs(spark), bench)
    assert not any(r["contaminated"] for r in find_leaks(odd_docs(spark), bench.limit(0)).collect())
    assert find_leaks(odd_docs(spark).limit(0), bench).count() == 0


def test_spans_point_into_the_original_text(spark):
    bench = spark.createDataFrame([(1, "größe zählt doch")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Ja: 'größe,  Zählt -- doch!' ü")], "doc_id long, text string")
    assert not find_leaks(docs.selectExpr("doc_id", "upper(text) text"), bench).first()["contaminated"]  # only A-Z fold
    docs = spark.createDataFrame([(1, "Ja ü: 'größe,  zählt -- DOCH!' ü")], "doc_id long, text string")
    (span,) = find_leaks(docs, bench).first()["spans"]
    assert "Ja ü: 'größe,  zählt -- DOCH!' ü"[span["start"]:span["end"]] == "größe,  zählt -- DOCH"


def test_a_large_benchmark_is_searched_in_parts(spark, data_dir):
    def found(docs, bench, **limit):
        return sorted(str(r) for r in find_leaks(docs, bench, **limit).collect())

    docs, bench = sample(spark, data_dir), sample(spark, data_dir, "benchmark")
    size = sum(len(r["text"] or "") for r in bench.collect())
    assert found(docs, bench, max_benchmark_bytes=size // 3) == found(docs, bench)
    words = " ".join(f"w{i}" for i in range(2500))  # made up: one item that has to be cut itself
    long = spark.createDataFrame([(1, words), (None, "one"), (3, None)], "item_id long, text string")
    docs = odd_docs(spark).select("doc_id", "text").union(spark.createDataFrame([(99, "x " + words[4000:9000] + " y")], "doc_id long, text string"))
    assert found(docs, long, max_benchmark_bytes=50) == found(docs, long)
