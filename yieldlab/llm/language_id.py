"""Language of texts by the nearest of several centroids per language.

A text becomes a vector of letter trigrams (each letter byte with its neighbours, anything
but a letter read as a space), hashed into a fixed number of places, weighed by log(1 + count)
and by inverse document frequency over all training texts, and scaled to length 1. Each
language has several centroids, found by spherical k-means among the vectors of a bounded
sample (about ``Settings.sample`` documents a language, chosen by hashed id). A text gets the
language of the centroid with the greatest cosine; equal cosines go to the first language in
order. It is marked as rejected if it lies farther from that centroid than nearly all of the
centroid's own sample.

Null texts and texts without a letter are ``und`` with the score 0; so is everything if nothing
can be learned. Rows without a language or an id don't train. Repeated rows each get a result,
extra columns are ignored, an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.llm.words import FOLD, Texts, runs

UNDETERMINED = "und"
CHUNK = 256  # texts whose vectors are held at once


class Settings(NamedTuple):
    """Places of a vector, documents sampled and centroids per language, and the share of a centroid's own sample beyond its reach."""

    places: int = 4096
    sample: int = 1000
    centroids: int = 4
    rounds: int = 12
    beyond: float = 0.01


class Model(NamedTuple):
    """Inverse document frequencies, and the language, direction and least cosine of each centroid."""

    rarity: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    reach: np.ndarray


_LETTERS = np.where([chr(b).isalpha() or b > 127 for b in range(256)], FOLD, 0x20).astype(np.uint8)
_HASHES = np.random.default_rng(11).integers(0, 2**16, (3, 256), dtype=np.uint16)


def _trigrams(texts: Texts, places: int) -> tuple[np.ndarray, np.ndarray]:
    """The place of each letter's trigram, and each text's first one."""
    letters = np.concatenate(([0x20], _LETTERS[texts.data], [0x20]))
    before, own, after = letters[:-2], letters[1:-1], letters[2:].copy()
    before = before.copy()
    inner = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(own))]
    before[inner] = after[inner - 1] = 0x20
    used = own != 0x20
    hashed = _HASHES[0][before] ^ _HASHES[1][own] ^ _HASHES[2][after]
    return hashed[used] % places, np.append(0, np.cumsum(used))[texts.offsets]


def _counts(texts: Texts, places: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(first text, end text, trigram counts) for a bounded number of texts at a time."""
    grams, bounds = _trigrams(texts, places)
    for start in range(0, len(bounds) - 1, CHUNK):
        end = min(start + CHUNK, len(bounds) - 1)
        yield start, end, np.stack([np.bincount(grams[bounds[k]: bounds[k + 1]], minlength=places) for k in range(start, end)])


def _vectors(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Weighed counts, scaled to length 1 (all zeros stay zeros)."""
    vectors = np.log1p(counts, dtype=np.float32) * rarity
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _rarity(training: DataFrame, places: int) -> np.ndarray:
    """Inverse document frequency of each place over all training texts."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(places + 1, np.int64), 0
        for batch in batches:
            for _, _, texts in runs(batch.column(0)):
                for start, end, counts in _counts(texts, places):
                    seen[:-1] += np.count_nonzero(counts, axis=0)
                    n += end - start
        seen[-1] = n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(places + 1)), pa.array(seen)], ["place", "n"])

    found = np.zeros(places + 1)
    for place, n in training.select("text").mapInArrow(tally, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        found[place] = n
    return np.log((1 + found[-1]) / (1 + found[:-1])).astype(np.float32) + np.float32(0.1)


def cluster(vectors: np.ndarray, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Centroids by spherical k-means, begun from far points, and the least cosine each accepts."""
    centroids = vectors.mean(0, keepdims=True)
    for _ in range(1, min(settings.centroids, len(vectors))):
        centroids = np.vstack((centroids, vectors[np.argmin((vectors @ centroids.T).max(1))]))
    for _ in range(settings.rounds):
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
        nearest = (vectors @ centroids.T).argmax(1)
        centroids = np.stack([vectors[nearest == k].mean(0) if (nearest == k).any() else centroids[k] for k in range(len(centroids))])
    centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    cosines = vectors @ centroids.T
    nearest = cosines.argmax(1)
    return centroids, np.array([float(np.quantile(cosines[nearest == k, k], settings.beyond)) if (nearest == k).any() else 1.0
                                for k in range(len(centroids))])


def train(docs: DataFrame, settings: Settings = Settings()) -> Model:
    """A model from the texts of ``docs`` and their ``lang``."""
    training = docs.where("text is not null and lang is not null and doc_id is not null").select("doc_id", "text", "lang")
    rarity = _rarity(training, settings.places)
    shares = training.groupBy("lang").agg((F.lit(float(settings.sample)) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30) < F.col("share")
    sample = training.join(F.broadcast(shares), "lang").where(drawn).select("lang", "text")  # one share a language

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, texts in runs(batch.column("text")):
                for start, end, counts in _counts(texts, settings.places):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("lang")[first + start: first + end],
                         pa.array([v.tobytes() for v in _vectors(counts, rarity)], pa.binary())], ["lang", "vector"])

    def fit(table: pa.Table) -> pa.Table:
        vectors = np.frombuffer(b"".join(sorted(table.column("vector").to_pylist())), np.float32).reshape(-1, settings.places)
        centroids, reach = cluster(vectors, settings)
        return pa.table({"lang": [table.column("lang")[0].as_py()] * len(reach), "place": range(len(reach)), "reach": reach,
                         "vector": pa.array([c.astype(np.float32).tobytes() for c in centroids], pa.binary())})

    found = sorted((sample.mapInArrow(vectorise, "lang string, vector binary").groupBy("lang")
                    .applyInArrow(fit, "lang string, place long, reach double, vector binary")).collect())
    return Model(rarity, [r.lang for r in found],
                 np.frombuffer(b"".join(bytes(r.vector) for r in found), np.float32).reshape(-1, settings.places),
                 np.array([r.reach for r in found]))


def identify(docs: DataFrame, model: Model, *kept: Column) -> DataFrame:
    """One row per document: doc_id, the columns ``kept``, lang_pred, score (cosine) and rejected."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
            for first, _, texts in runs(batch.column("text")):
                for start, end, counts in _counts(texts, len(model.rarity)):
                    known = lettered[first + start: first + end] & bool(model.languages)
                    cosines = np.zeros((end - start, len(names)))
                    cosines[:, :-1] = _vectors(counts, model.rarity) @ model.centroids.T
                    at = np.where(known, cosines[:, :-1].argmax(1) if model.languages else -1, -1)
                    best = np.where(known, np.clip(cosines[np.arange(end - start), at], 0, 1), 0)
                    part = batch.slice(first + start, end - start)
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns[:-2], pa.array(names[at], pa.string()), pa.array(best),
                         pa.array(best < np.append(model.reach, -1)[at])], [*part.schema.names[:-2], "lang_pred", "score", "rejected"])

    rows = docs.select(F.col("doc_id").cast("long"), *kept, "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-2])
    return rows.mapInArrow(score, f"{names}, lang_pred string, score double, rejected boolean")
