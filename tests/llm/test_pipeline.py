import corpus_pipeline
from tests.llm.brute import sample


def test_stages_keep_the_columns_and_their_decisions(spark, data_dir):
    root, docs = str(data_dir / "sf0.001"), sample(spark, data_dir)
    columns, seen = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == columns, name
        left = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert left and left <= seen, name
        seen = left
    last = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert last.count() == docs.count()
