"""Every pipeline stage and registered function on small odd tables: nulls, repeated rows, clashing names, no rows."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from yieldlab.llm import queries

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")

FOLDS = {"quality_scores": (3, 1), "text_probabilities": (10, 0), "languages": (4, 2)}


@pytest.fixture(scope="module")
def clashing_dir(spark, odd_dir, tmp_path_factory):
    """The odd tables, with columns that have the names of the operators' own."""
    folder = tmp_path_factory.mktemp("clashing")
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet"))
        table.selectExpr("*", "'x' score", "1 kept", "true training", "0 fold", "'y' content").write.parquet(
            str(folder / f"{name}.parquet"))
    return str(folder)


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_stages_keep_whole_rows(spark, clashing_dir):
    docs = spark.read.parquet(os.path.join(clashing_dir, "documents.parquet"))
    before = _rows(docs)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, clashing_dir)
        assert kept.columns == docs.columns, name
        rows = _rows(kept)
        assert rows and not rows - before, name
        assert stage(spark, docs.limit(0), clashing_dir).count() == 0, name


def test_whole_pipeline(spark, clashing_dir):
    packed = corpus_pipeline.run(spark, clashing_dir).collect()
    filled = Counter()
    for r in packed:
        filled[r.sequence_id] += r.length
    assert packed and max(filled.values()) <= 4096


@pytest.mark.parametrize("name", ["quality_scores", "quality_votes", "license_labels", "token_counts", "duplicate_groups",
                                  "text_probabilities", "languages"])
def test_one_result_for_each_document(spark, clashing_dir, name):
    docs = spark.read.parquet(os.path.join(clashing_dir, "documents.parquet"))
    rows = getattr(queries, name)(spark, clashing_dir).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.select("doc_id").collect())
    for r in rows:
        if name in FOLDS and r.doc_id is not None:
            count, fold = FOLDS[name]
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % count == fold)
        if name == "quality_scores":
            assert r.predicted == (r.score >= 0.5)
        if name == "token_counts":
            assert r.over_limit == (r.n_tokens > 4096)
        if name == "duplicate_groups":
            assert r.kept == (r.doc_id == r.component_id)
