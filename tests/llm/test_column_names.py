"""Tables with any column names pass through the operators that keep whole rows."""

from objlog.llm import boilerplate, decontaminate, licences, mixing, quality_model, quality_rules


def test_odd_names_are_kept(spark):
    columns = ["doc_id", "text", "source", "crawl-date", "my col", "a.b", "tick`s"]
    docs = spark.createDataFrame([(1, "some words here", "s", "x", "y", "z", "t"), (2, None, None, None, None, None, None)],
                                 "doc_id long, text string, source string, `crawl-date` string, `my col` string, `a.b` string, `tick``s` string")
    items = spark.createDataFrame([("i", "some words")], "item_id string, text string")
    for result in (boilerplate.remove_shared_lines(docs), decontaminate.find_leaks(docs, items), licences.find_licences(docs),
                   mixing.mix(docs), quality_model.classify(quality_model.measured(docs), 0.5), quality_rules.judge_quality(docs)):
        rows = result.select("row.*")
        assert rows.columns == columns and rows.where("doc_id = 1").first()["a.b"] == "z"
