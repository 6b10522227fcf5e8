"""Language identification: held-out accuracy, nearest centroid by hand, odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from yieldlab.llm import language_id
from yieldlab.llm.quality_classifier import fold
from yieldlab.llm.words import runs


def test_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language_id.train(docs.where(~held_out))
    assert model.languages == [x for x in ("de", "en", "es", "fr") for _ in range(4)]
    got = language_id.identify(docs.where(held_out), model, F.col("lang")).toPandas()
    assert (got.lang == got.lang_pred).mean() > 0.97 and got.score.between(0, 1).all() and got.rejected.mean() < 0.2


def test_scores_by_hand(spark):
    # made-up texts in two invented languages, with odd rows
    texts = ["abab ABBA baab", "abba bab", "xyzzy zyx yxz", "zyxy xyz", "É ab", "12 345", "", None, "日本", "b", "-" * 9000 + "xyz", "ab " * 20000]
    langs = ["ab", "ab", "xy", "xy", None, "xy", "ab", "ab", None, None, None, None]
    rows = [(i if i != 4 else None, t, x, "x") for i, (t, x) in enumerate(zip(texts, langs))] + [(0, texts[0], "ab", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    settings = language_id.Settings(places=512, centroids=2)
    model = language_id.train(docs, settings)
    got = {4 if r.doc_id is None else r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 3, 5, 6, 7, 9, 10, 11)] == ["ab", "ab", "xy", "xy", "und", "und", "und", "ab", "xy", "ab"]
    assert got[8].lang_pred in ("ab", "xy") and got[8].rejected and language_id.identify(docs, model).count() == len(rows)

    def trigrams(text):
        (_, _, one), = runs(pa.array([text]))
        return language_id._trigrams(one, 512)[0]

    for i in (0, 3, 11):
        vector = np.log1p(np.bincount(trigrams(texts[i]), minlength=512)) * model.rarity
        cosines = model.centroids @ vector / np.linalg.norm(vector)
        assert abs(got[i].score - cosines.max()) < 1e-5 and model.languages[cosines.argmax()] == got[i].lang_pred
    # neighbouring texts don't share trigrams
    (_, _, both), = runs(pa.array(["ab", "", "cd e"]))
    grams, bounds = language_id._trigrams(both, 512)
    assert [grams[i:j].tolist() for i, j in zip(bounds, bounds[1:])] == [trigrams("ab").tolist(), [], trigrams("cd e").tolist()]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    model = language_id.train(docs)
    assert [tuple(r) for r in language_id.identify(docs, model).collect()] == [(1, "und", 0.0, False)]
    assert language_id.identify(docs.limit(0), model).count() == 0
