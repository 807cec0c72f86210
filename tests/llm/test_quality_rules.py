from objlog.llm.quality_rules import judge_quality
from tests.llm.brute import odd_docs, quality_counts, sample


def check(docs):
    rows = judge_quality(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        want = quality_counts(r["row"]["text"])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r["base_failed"] and r["kept"])
    return rows


def test_counts_equal_plain_ones(spark, data_dir):
    check(sample(spark, data_dir))


def test_odd_documents(spark):
    rows = check(odd_docs(spark))
    assert {r["row"]["row"] for r in rows} == {"kept"}
    assert judge_quality(odd_docs(spark).limit(0)).count() == 0


def test_bad_lines_go_and_documents_that_lose_most_text_are_rejected(spark):
    prose = " ".join(f"word{i}" for i in range(60)) + "."  # made-up text
    menus = [f"Home{i} | News{i} | Sport{i} | Mail{i}" for i in range(90)]
    docs = spark.createDataFrame([(1, prose + "\n" + menus[0]), (2, "\n".join([prose, *menus]))],
                                 "doc_id long, text string")
    good, bad = judge_quality(docs).orderBy("row.doc_id").collect()
    assert good["kept"] and good["clean_text"] == prose
    assert not bad["kept"] and not bad["base_failed"]


def test_labelled_good_documents_stay(spark, data_dir):
    labels = sample(spark, data_dir, "labels", "sf0.1").where("quality = 1")
    docs = sample(spark, data_dir, folder="sf0.1").join(labels, "doc_id").select("doc_id", "text")
    judged = judge_quality(docs).where("not base_failed").groupBy("kept").count().collect()
    counts = {r["kept"]: r["count"] for r in judged}
    assert counts.get(False, 0) < 0.01 * counts[True]
