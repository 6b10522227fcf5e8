"""The hidden Markov model against enumeration of all state paths, and scores against plain counting."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from yieldlab.llm import hidden_markov as hmm
from yieldlab.llm.language_model import score_texts


@pytest.fixture
def model():
    random = np.random.default_rng(3)
    rows = lambda *shape: (lambda x: x / x.sum(-1, keepdims=True))(random.random(shape))
    return hmm.Model(rows(3), rows(3, 3), rows(3, 5))


def _paths(model, sequence):
    for path in itertools.product(range(3), repeat=len(sequence)):
        chance = model.start[path[0]] * model.emit[path[0], sequence[0]]
        for t in range(1, len(sequence)):
            chance *= model.step[path[t - 1], path[t]] * model.emit[path[t], sequence[t]]
        yield path, chance


SEQUENCES = [[1, 4, 0, 2], [3], [2, 2, 1, 0, 4, 3], [0, 1]]


def test_likelihood_sums_over_all_paths(model):
    flat, bounds = np.concatenate(SEQUENCES), np.cumsum([0, *map(len, SEQUENCES)])
    expected = [math.log(sum(c for _, c in _paths(model, s))) for s in SEQUENCES]
    np.testing.assert_allclose(hmm.log_likelihood(model, flat, bounds), expected)


def test_expected_counts_weigh_all_paths(model):
    flat, bounds = np.concatenate(SEQUENCES), np.cumsum([0, *map(len, SEQUENCES)])
    start, step, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((3, 5))
    for s in SEQUENCES:
        total = sum(c for _, c in _paths(model, s))
        for path, chance in _paths(model, s):
            start[path[0]] += chance / total
            for t, state in enumerate(path):
                emit[state, s[t]] += chance / total
                if t:
                    step[path[t - 1], state] += chance / total
    for own, expected in zip(hmm.expected_counts(model, flat, bounds), (start, step, emit)):
        np.testing.assert_allclose(own, expected)


def test_scores_of_odd_rows(spark):
    # made-up texts: two word orders that only a sequence model tells apart
    texts = [" ".join(["left right"] * 30), "Red blue " * 20, "never seen words", "", None, "left " * 5000, "red\tBLUE"]
    rows = [(i if i != 3 else None, t, i) for i, t in enumerate(texts)] + [(0, texts[0], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = score_texts(docs, ~F.coalesce(F.col("doc_id"), F.lit(0)).isin(2, 6)).collect()
    words = lambda t: re.findall(r"[^ \t-\r]+", (t or "").lower())
    trained = [t for i, t, _ in rows if i not in (2, 6)]
    counts = Counter(w for t in trained for w in [*words(t), None])
    tokens, distinct = sum(counts.values()), len(counts)
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows)
    for r in got:
        own = [*words(texts[3 if r.doc_id is None else r.doc_id]), None]
        base = sum(math.log10((counts[w] + 0.1) / (tokens + 0.1 * (distinct + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), tokens)
        assert r.base_score == pytest.approx(base) and math.isfinite(r.score) and r.score < 0


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0


def test_model_beats_word_counts_on_held_out_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    scored = score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0)
    base, score = scored.where("not training").agg(F.sum("base_score"), F.sum("score")).first()
    assert score > base
