"""From raw documents to a token stream for training.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and
returns the documents it keeps, with their columns; the last returns token ids.
``run`` writes each step's result to shared storage before the next one starts,
so a lost executor never repeats an earlier step.

Documents with a null or empty text fail the quality rules. Rows that repeat a
doc_id and its text become one with the near-duplicates. Other columns are kept
as they are, whatever their names; an empty table gives an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objlog.llm import decontaminate, mixing, near_duplicates, quality_rules, tokens
from objlog.llm.common import load, whole_row, written
from objlog.llm.jobs import tokenizer_text
from objlog.workspace import fresh_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with their whole text: bad lines count against it but stay in it."""
    return quality_rules.judge_quality(docs).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id."""
    kept = near_duplicates.group_near_duplicates(docs).where("kept").select("id").distinct()
    rows = docs.select(whole_row(docs), F.xxhash64("doc_id", "text").alias("id"))
    return rows.join(kept, "id", "left_semi").dropDuplicates(["id"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontaminate.find_leaks(docs, load(spark, sf_dir, "benchmark"))
    return found.where("not contaminated").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    mixed = mixing.mix(docs).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the documents, read back: ``doc_id, start, n_tokens, ids``."""
    path = fresh_dir(spark, "tokens")
    tokens.write_tokens(docs, path, tokenizer_text("word_bpe_49k.json"), end_id=2)
    return tokens.read_tokens(spark, path)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
