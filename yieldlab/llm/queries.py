"""Each corpus operator applied to the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlab.llm import filter_audit, language_id, quality_classifier
from yieldlab.llm.decontamination import contaminated_pairs
from yieldlab.llm.html_text import extract_text
from yieldlab.llm.language_model import score_texts
from yieldlab.llm.license_scan import scan_licenses
from yieldlab.llm.near_duplicates import near_duplicates
from yieldlab.llm.packing import pack_documents
from yieldlab.llm.quality_classifier import fold
from yieldlab.llm.quality_rules import judge_quality
from yieldlab.llm.storage import bound_batches
from yieldlab.llm.token_alignment import align_tokenizers
from yieldlab.llm.token_counts import count_tokens
from yieldlab.session import work_path
from yieldlab.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; one fold of the labels is held out of training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    weights = quality_classifier.train(docs, labels.where(~held_out))
    return quality_classifier.score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document and the verdict that follows from the rules' votes."""
    return judge_quality(_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document and whether they exceed a context of 4096.

    Counts go into a cache of this run's own. To keep counts between runs, call
    ``count_tokens`` with a lasting folder.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(_table(spark, data_dir, "documents"), path, work_path(spark, "llm", "token-counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of at most 4096 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_table(spark, data_dir, "documents"), path)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word windows overlap by 85 % or more; the smallest id stays."""
    return near_duplicates(_table(spark, data_dir, "documents"), size=3, percent=85).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a tenth of them is held out of training."""
    held_out = fold(F.col("doc_id"), 10) == 0
    return score_texts(_table(spark, data_dir, "documents"), ~held_out).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold half or more of a benchmark item, with the item."""
    return contaminated_pairs(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(_table(spark, data_dir, "pages"))


def tokenizer_links(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens correspond in every document, and how common those links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokenizers(_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                               os.path.join(folder, "piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order and at every step."""
    rows, failures = filter_audit.store_failures(_table(spark, data_dir, "documents"))
    return filter_audit.audit_filters(filter_audit.with_labels(rows, _table(spark, data_dir, "labels")), failures)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of training."""
    docs = _table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4).eqNullSafe(2)
    return language_id.identify(docs, language_id.train(docs.where(~held_out)), held_out.alias("held_out"))
