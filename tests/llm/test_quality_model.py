import numpy as np
from pyspark.sql import functions as F

from objlog.llm import quality_model as q
from tests.llm.brute import odd_docs, sample


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (sample(spark, data_dir, t, "sf0.1") for t in ("documents", "labels"))
    rows = q.measured(docs, ["doc_id"]).join(labels.withColumnRenamed("quality", "label"), F.expr("row.doc_id = doc_id"))
    model = q.fit(rows.where("doc_id % 5 != 0"))
    scored = np.array(q.classify(rows.where("doc_id % 5 = 0").select("row", "stats"), model)
                      .join(labels, F.expr("row.doc_id = doc_id")).select("score", "quality").collect())
    good, bad = scored[scored[:, 1] == 1, 0], scored[scored[:, 1] == 0, 0]
    assert (good[:, None] > bad).mean() + 0.5 * (good[:, None] == bad).mean() > 0.97
    assert ((good >= 0.3).mean() + (bad < 0.3).mean()) / 2 > 0.93


def test_density_equals_a_direct_one(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, len(q.STATISTICS)))
    label = (rng.random(400) < 0.5).astype(int)
    x[label == 1] *= 2
    rows = spark.createDataFrame([(v.tolist(), int(k)) for v, k in zip(x, label, strict=True)],
                                 "stats array<double>, label int")
    model = q.fit(rows, pool=0.0, ridge=0.0)
    logs = []
    for k in (0, 1):
        own = x[label == k]
        cov, gap = np.cov(own.T, bias=True), x - own.mean(0)
        logs.append(np.log(len(own) / 400) - 0.5 * np.linalg.slogdet(cov)[1]
                    - 0.5 * np.einsum("ni,ij,nj->n", gap, np.linalg.inv(cov), gap))
    assert np.allclose(model.score(x), 1 / (1 + np.exp(logs[0] - logs[1])))


def test_odd_documents(spark):
    stats = q.measured(odd_docs(spark))
    empty = stats.select("stats", F.lit(1).alias("label")).limit(0)
    assert q.fit(empty) == 0.5 and q.fit(stats.select("stats", F.lit(1).alias("label"))) == 1.0
    mixed = stats.select("stats", (F.col("row.doc_id") % 2).alias("label"))
    scores = [r["score"] for r in q.classify(stats, q.fit(mixed)).collect()]
    assert len(scores) == 11 and all(0 <= s <= 1 for s in scores)
    assert q.classify(stats.limit(0), q.fit(mixed)).count() == 0
