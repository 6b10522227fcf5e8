"""Text quality by logistic regression on hashed words and word pairs.

Words are runs of letters and digits, or runs of punctuation; a word that repeats
the one before it counts as a repeat sign. Single words and pairs are hashed into a
fixed number of weights. Follow-the-regularised-leader updates train them: learning
rates per weight, and an L1 term that keeps rare features at zero.

Training takes a bounded sample of the labelled documents (``Settings.sample``),
split over tasks whose weights are averaged. Scoring is a sparse dot product per
text, over its whole length.

Null and empty texts get the score of the bias alone. Extra columns of the input are
ignored, repeated rows each get their own result, and an empty table gives an empty
result. Without labels all scores are one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.llm.words import LETTERS_AND_MARKS, Texts, mix, runs, split_words

_REPEAT = np.uint64(0x5EED)


class Settings(NamedTuple):
    """Size of the model, of the training sample, and the update rule's constants."""

    bits: int = 18
    sample: int = 20_000
    shards: int = 4
    passes: int = 4
    rate: float = 0.5
    smooth: float = 1.0
    l1: float = 0.05
    l2: float = 0.5


def _features(texts: Texts, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and pairs of all texts in text order, and each text's first one."""
    words = split_words(texts, LETTERS_AND_MARKS)
    if not len(words.hashes):
        return np.empty(0, np.uint32), np.zeros(len(words.bounds), np.int64)
    text = words.text_of()
    follows = np.concatenate(([False], text[1:] == text[:-1]))
    before = np.concatenate(([np.uint64(0)], words.hashes[:-1]))
    single = np.where(follows & (words.hashes == before), _REPEAT, words.hashes)
    pair = np.where(follows, mix(np.concatenate(([np.uint64(0)], single[:-1])) * np.uint64(31) + single), _REPEAT + np.uint64(1))
    both = np.stack((mix(single), pair), 1).ravel()
    return (both >> np.uint64(64 - bits)).astype(np.uint32), 2 * words.bounds


def _scores(texts: Texts, weights: np.ndarray, bits: int) -> np.ndarray:
    """The linear score of each text; a feature's value is its count over the root of all counts."""
    features, bounds = _features(texts, bits)
    total = np.concatenate(([0.0], np.cumsum(weights[features])))
    sizes = np.maximum(np.diff(bounds), 1)
    return weights[-1] + (total[bounds[1:]] - total[bounds[:-1]]) / np.sqrt(sizes)


def follow_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], settings: Settings) -> np.ndarray:
    """Weights after ``settings.passes`` passes over (features, values, label); the last one is the bias."""
    z, n = np.zeros(2 ** settings.bits + 1), np.zeros(2 ** settings.bits + 1)

    def weight(at) -> np.ndarray:
        return (-np.sign(z[at]) * np.maximum(np.abs(z[at]) - settings.l1, 0)
                / ((settings.smooth + np.sqrt(n[at])) / settings.rate + settings.l2))

    for _ in range(settings.passes):
        for at, values, label in examples:
            w = weight(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
            squares = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / settings.rate * w
            n[at] = squares
    return weight(slice(None))


def train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> np.ndarray:
    """Weights learned from ``labels`` (doc_id, quality 0 or 1) and the texts of ``docs``.

    The sample holds the labelled documents with the smallest hashed ids, so it is the
    same on every run.
    """
    order = F.xxhash64("doc_id")
    sample = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("label"))
              .distinct().orderBy(order, "label").limit(settings.sample))
    chosen = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            marks = batch.column("label").to_numpy()
            for start, end, texts in runs(batch.column("text")):
                features, bounds = _features(texts, settings.bits)
                for k in range(end - start):
                    own = features[bounds[k]: bounds[k + 1]]
                    at, times = np.unique(own, return_counts=True)
                    examples.append((np.append(at, 2 ** settings.bits).astype(np.int64),
                                     np.append(times / np.sqrt(max(len(own), 1)), 1.0), int(marks[start + k])))
        if examples:
            mixed = np.random.default_rng(7).permutation(len(examples))
            weights = follow_leader([examples[i] for i in mixed], settings)
            used = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(weights[used], 1.0))],
                                             ["feature", "weight"])

    parts = (chosen.repartition(settings.shards, F.xxhash64("doc_id", F.lit(1))).sortWithinPartitions("doc_id", "text")
             .select("text", "label").mapInArrow(fit, "feature long, weight double"))
    rows = parts.groupBy("feature").agg(F.sum("weight").alias("weight")).toPandas()
    weights = np.zeros(2 ** settings.bits + 1)
    if len(rows):
        fits = float(rows.weight[rows.feature == -1].iloc[0])
        rows = rows[rows.feature >= 0]
        weights[rows.feature] = rows.weight / fits
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray, settings: Settings = Settings()) -> DataFrame:
    """One row per document: doc_id and the probability that its quality label is 1."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in runs(batch.column("text")):
                linear = np.clip(_scores(texts, shared.value, settings.bits), -30, 30)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[start:end], pa.array(1 / (1 + np.exp(-linear)))],
                                                 ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, weights: np.ndarray, settings: Settings = Settings()) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is at least one half."""
    shared, at = docs.sparkSession.sparkContext.broadcast(weights), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.zeros(len(batch), bool)
            for start, end, texts in runs(batch.column(at)):
                good[start:end] = _scores(texts, shared.value, settings.bits) >= 0
            yield batch.filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold by the checksum of its id, the same on every run."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
