"""The text operators applied to the tables of a dataset folder.

Each job takes ``(spark, root)``, reads whole tables under ``root`` and returns
one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from objlog.llm import boilerplate, decontaminate, licences, mixing, near_duplicates, phrases, ppm, quality_model, quality_rules, repeats, tokens
from objlog.llm.common import load, written
from objlog.workspace import fresh_dir


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """A tokenizer file of ``folder`` (by default ``$TOKENIZER_DIR``), as text."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back and return place, length and checksum of each."""
    path = fresh_dir(spark, "tokens")
    tokens.write_tokens(load(spark, root, "documents"), path, tokenizer_text("word_bpe_49k.json"), end_id=2)
    return tokens.with_checksums(tokens.read_tokens(spark, path))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: 5-word shingles, similarity 0.75 or more."""
    return near_duplicates.group_near_duplicates(load(spark, root, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without 200-byte strings that occur more than once."""
    return repeats.find_repeats(load(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def shared_site_lines(spark: SparkSession, root: str) -> DataFrame:
    """Remove lines that five or more sources share from all documents."""
    cleaned = boilerplate.remove_shared_lines(load(spark, root, "documents").select("doc_id", "text", "source"))
    return cleaned.select("row.doc_id", "n_lines", "n_removed", "clean_text")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in 10-word runs of benchmark items."""
    found = decontaminate.find_leaks(load(spark, root, "documents"), load(spark, root, "benchmark"), keep=["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "spans")


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document, learnt from all but a held-out tenth."""
    out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return ppm.score_texts(load(spark, root, "documents"), out)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in every document."""
    return licences.find_licences(load(spark, root, "documents")).select("row.doc_id", "sentences", "licences")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_rules.judge_quality(load(spark, root, "documents").select("doc_id", "text")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones outside the held-out fifth."""
    stats = written(quality_model.measured(load(spark, root, "documents"), ["doc_id"]), "text-statistics")
    out = F.coalesce(F.crc32(F.col("row.doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = load(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_model.fit(stats.where(~out).join(labels, F.col("row.doc_id") == F.col("doc_id")))
    return quality_model.classify(stats, model).select(
        "row.doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words the mix takes from every document, sources weighing 5, 2, 1 in turn."""
    mixed = mixing.mix(load(spark, root, "documents").select("doc_id", "text", "source"))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken")


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 firmest phrases of each language, of two to four words and 30 occurrences or more."""
    return phrases.find_collocations(load(spark, root, "documents"))
