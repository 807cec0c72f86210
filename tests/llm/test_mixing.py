from collections import defaultdict

import pytest

from objlog.llm.mixing import mix, targets
from tests.llm.brute import WORD, odd_docs, sample


def check(docs, near):
    rows = mix(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken, goal, largest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for r in rows:
        s = r["row"]["source"]
        assert r["size"] == len(WORD.findall(r["row"]["text"] or ""))
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        goal[s] = r["target"]
        largest[s] = max(largest[s], r["size"])
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    share = {goal[s] / weight[s] for s in sizes if goal[s] < 3 * sizes[s] - 1e-6}
    assert not share or max(share) - min(share) < 1e-6
    assert sum(goal.values()) == pytest.approx(min(sum(sizes.values()), 3 * sum(sizes.values())))
    for s in sizes:
        assert abs(taken[s] - goal[s]) <= near * largest[s] + 1
        assert {r["source_size"] for r in rows if r["row"]["source"] == s} == {sizes[s]}
    assert {tuple(map(str, r)) for r in rows} == {tuple(map(str, r)) for r in mix(docs.repartition(5)).collect()}


def test_sources_meet_their_targets(spark, data_dir):
    check(sample(spark, data_dir, folder="sf0.01"), 1)


def test_odd_documents(spark):
    check(odd_docs(spark), 2)  # the repeated rows of doc 5 go together
    assert mix(odd_docs(spark).limit(0)).count() == 0


def test_excess_is_shared_again(spark):
    def goal(*sources):
        table = spark.createDataFrame(sources, "key string, source_size long, weight double")
        return {r["key"]: r["target"] for r in targets(table, 3).collect()}

    assert goal(("a", 10, 5.0), ("b", 100, 1.0)) == {"a": 30.0, "b": 80.0}
    assert goal(("a", 0, 5.0), ("b", 7, 2.0)) == {"a": 0.0, "b": 7.0}


def test_many_sources(spark):
    check(spark.range(3000).selectExpr("id doc_id", "repeat('word ', int(1 + id % 7)) text", "concat('s', id % 1000) source"), 1)


def test_given_weights(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "a b", None)], "doc_id long, text string, source string")
    assert {r["row"]["source"]: r["target"] for r in mix(docs, {"x": 1, None: 3}).collect()} == {"x": 1.0, None: 3.0}
    with pytest.raises(ValueError):
        mix(docs, {"x": 1})
