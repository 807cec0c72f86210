"""A quality classifier: regularised quadratic discriminant analysis.

Each document becomes a short vector of transformed text statistics. Spark sums
the vectors and their products by class over all labelled training documents,
which gives the class means and covariances. Each covariance is shrunk towards
the pooled one and towards a multiple of the identity. The score is the
posterior of the good class, from the Mahalanobis distances and log
determinants given by each class's Cholesky factor.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from objlog.llm.common import whole_row

#: Names of the text statistics, in the order of the vector.
STATISTICS = (
    "log words", "log word length", "distinct words", "upper-case share", "digit share", "symbol share",
    "bar share", "mark share", "comma share", "compressed share", "distinct lines", "log repeats",
)
#: Inputs to the byte counts: upper-case letters, digits, symbols, bars, exclamation and question marks, commas.
GROUPS = (range(65, 91), range(48, 58), b"#*$%&<>@^~={}[]\\_", b"|", b"!?", b",;")


def statistics(text: str | None) -> list[float]:
    """The statistics of one text; an empty one gives a vector of zeros."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    chars, n, distinct = sum(map(len, words)), len(words), len(set(words))
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return [
        np.log1p(n), np.log(chars / n), distinct / n ** 0.9,
        *(np.sqrt(counts[list(g)].sum() / chars) for g in GROUPS),
        len(zlib.compress(raw, 1)) / (len(raw) + 20), np.sqrt(1 - len(set(lines)) / len(lines)), np.log(n / distinct),
    ]


def measured(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns of ``docs`` named by ``keep``, by default all) and its ``stats`` vector."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = pa.array([statistics(t) for t in batch.column(1).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), stats], names=["row", "stats"])

    whole = docs.select(whole_row(docs, keep), F.col("text").alias("text"))
    return whole.mapInArrow(measure, StructType([whole.schema["row"], StructField("stats", ArrayType(DoubleType()))]))


@dataclass(frozen=True)
class Discriminant:
    """Class means, inverse Cholesky factors and log priors less half log determinants."""

    means: np.ndarray
    whiten: np.ndarray
    bias: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Posterior of class 1 for each row of ``x``."""
        z = np.einsum("kij,nkj->nki", self.whiten, x[:, None, :] - self.means)
        density = self.bias - 0.5 * (z * z).sum(-1)
        return 1 / (1 + np.exp(np.clip(density[:, 0] - density[:, 1], -500, 500)))


def fit(labelled: DataFrame, pool: float = 0.1, ridge: float = 0.02) -> Discriminant | float:
    """Fit on rows of ``stats`` and ``label`` (0 or 1; others are ignored).

    ``pool`` is the weight of the pooled covariance, ``ridge`` that of the
    identity (times the mean variance of each statistic). Where a class has no
    rows, the answer is the constant score: the share of class 1, or 0.5
    without any labels.
    """
    d = len(STATISTICS)
    s = F.col("stats")
    sums = [F.sum(s[i]) for i in range(d)] + [F.sum(s[i] * s[j]) for i in range(d) for j in range(i, d)]
    rows = {r[0]: r[1:] for r in labelled.where("label in (0, 1)").groupBy(F.col("label").cast("int"))
            .agg(F.count(F.lit(1)), *sums).collect()}
    if len(rows) < 2:
        return float(next(iter(rows), 0.5))
    n = np.array([rows[k][0] for k in (0, 1)], float)
    means = np.array([rows[k][1:1 + d] for k in (0, 1)]) / n[:, None]
    cov = np.zeros((2, d, d))
    for k in (0, 1):
        cov[k][np.triu_indices(d)] = np.array(rows[k][1 + d:]) / n[k]
        cov[k] += np.triu(cov[k], 1).T - np.outer(means[k], means[k])
    pooled = np.einsum("k,kij->ij", n / n.sum(), cov)
    floor = np.diag(np.diag(pooled) + 1e-6)
    cov = (1 - pool - ridge) * cov + pool * pooled + ridge * floor
    factor = np.linalg.cholesky(cov)
    return Discriminant(means, np.linalg.inv(factor),
                        np.log(n / n.sum()) - np.log(np.diagonal(factor, axis1=1, axis2=2)).sum(-1))


def classify(stats: DataFrame, model: Discriminant | float) -> DataFrame:
    """Add ``score`` (0 to 1, higher for class 1) to rows of ``row`` and ``stats``."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if isinstance(model, float):
                found = np.full(batch.num_rows, model)
            else:
                found = model.score(batch.column(1).flatten().to_numpy().reshape(-1, len(STATISTICS)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=["row", "stats", "score"])

    return stats.mapInArrow(scores, StructType([*stats.schema, StructField("score", DoubleType())]))
