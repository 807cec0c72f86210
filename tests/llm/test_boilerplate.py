from collections import defaultdict

from objlog.llm.boilerplate import remove_shared_lines
from tests.llm.brute import odd_docs, sample

BLANKS = " \t\n\x0b\f\r"


def check(docs, min_sites, min_chars):
    rows = remove_shared_lines(docs, min_sites, min_chars).collect()
    assert len(rows) == docs.count()
    sites = defaultdict(set)
    for r in rows:
        for line in (r["row"]["text"] or "").split("\n"):
            sites[line.strip(BLANKS)].add(r["row"]["source"])
    removed = 0
    for r in rows:
        text = r["row"]["text"]
        lines = [] if text is None else text.split("\n")
        left = [x for x in lines if len(x.strip(BLANKS)) < min_chars or len(sites[x.strip(BLANKS)]) < min_sites]
        assert r["clean_text"] == (None if text is None else "\n".join(left))
        assert (r["n_lines"], r["n_removed"]) == (len(lines), len(lines) - len(left))
        removed += r["n_removed"]
    return removed


def test_equals_exact_counts(spark, data_dir):
    assert check(sample(spark, data_dir, folder="sf0.01"), 5, 20) > 0
    assert check(sample(spark, data_dir, folder="sf0.01"), 12, 20) > 0
    assert check(sample(spark, data_dir, folder="sf0.01"), 5, 1) > 0


def test_short_lines_are_removed_too(spark):
    """Made-up pages of five sites with the same menu."""
    docs = spark.createDataFrame([(i, f"Log in\n\nPage {i}\n ok \nRead more", f"site{i}") for i in range(5)],
                                 "doc_id long, text string, source string")
    rows = remove_shared_lines(docs).orderBy("row.doc_id").collect()
    assert [(r["n_removed"], r["clean_text"]) for r in rows] == [(3, f"\nPage {i}") for i in range(5)]


def test_odd_documents(spark):
    assert check(odd_docs(spark), 1, 3) > 0
    check(odd_docs(spark), 2, 1)
    assert remove_shared_lines(odd_docs(spark).limit(0)).count() == 0
