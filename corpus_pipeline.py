"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the one before
kept, and returns those that stay; the last returns packed pieces. Results are written
between stages, so a lost executor never sends the pipeline back to its start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from yieldlab.llm import decontamination, near_duplicates, packing, quality_classifier, quality_rules
from yieldlab.llm.storage import bound_batches, stored
from yieldlab.sources.tables import table_path


def keep_classified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones finds good."""
    bound_batches(spark)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return quality_classifier.keep_good(docs, quality_classifier.train(docs, labels))


def keep_voted(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the weighed votes of the quality rules find good."""
    bound_batches(spark)
    return quality_rules.keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    bound_batches(spark)
    return near_duplicates.keep_firsts(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    bound_batches(spark)
    return decontamination.decontaminate(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents as pieces of full training sequences."""
    bound_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_classified),
    ("quality rules", keep_voted),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
