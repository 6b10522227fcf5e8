"""Score texts with a hidden Markov language model learned from the corpus.

A text is its lower-cased words and one end. The model walks through hidden states;
each state emits a class of words, and the class emits the word. Frequent words have a
class of their own, the others share one by their last letters. So the model's size is
fixed while its vocabulary is that of the whole corpus.

* Word counts come from all training texts, summed in each task before the shuffle.
* Baum-Welch counts are summed over all training texts, once per sweep.
* The scaled forward recursion gives each whole text's exact probability.

Counts of the most frequent words travel to every task, at most ``KNOWN_WORDS`` of
them; rarer words, which no longer are hot keys, are joined.

A word that training never saw has the share of one unseen word of its class. Null
texts count as empty and hold only their end. Extra columns of the input are ignored,
repeated rows each get their own result, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.llm import hidden_markov as hmm
from yieldlab.llm.storage import stored
from yieldlab.llm.words import FOLD, Texts, mix, runs, split_words

STATES = 12
FREQUENT, ENDINGS = 3000, 1095  # classes of one word each, and of words with like endings
CLASSES = 1 + FREQUENT + ENDINGS  # class 0 is the end
KNOWN_WORDS = 500_000
RUN_BYTES = 3_000_000
WARM_TEXTS, WARM_WORDS, WARM_ROUNDS = 1000, 2000, 20
SWEEPS = 2
UNSEEN = 0.1  # added to every word's count


class Vocabulary(NamedTuple):
    """Frequent words in order of their hashes, with their counts and classes, and each class's totals."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    tokens: int
    distinct: int


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the class that each word's ending gives it, and each text's first word."""
    words = split_words(texts)
    ending = np.zeros(len(words.ends), np.uint64)
    for back in (1, 2, 3):
        at = words.ends - back
        ending = ending * np.uint64(257) + np.where(at >= words.starts, FOLD[texts.data[np.maximum(at, 0)]], 0).astype(np.uint64)
    return words.hashes.view(np.int64), (1 + FREQUENT + mix(ending) % np.uint64(ENDINGS)).astype(np.int64), words.bounds


def count_words(docs: DataFrame) -> DataFrame:
    """(word, ending, n) over all texts, without their ends."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in runs(batch.column(0), RUN_BYTES):
                words, endings, _ = _words(texts)
                if len(words):
                    different, first, times = np.unique(words, return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(different), pa.array(endings[first]), pa.array(times)],
                                                     ["word", "ending", "n"])

    return (docs.select("text").mapInArrow(count, "word long, ending long, n long")
            .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))


def build_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Classes and totals from all word counts; ``texts`` is the number of ends."""
    level = F.floor(4 * F.log2("n"))  # words of like frequency
    levels = sorted(((int(r[0]), int(r[1])) for r in counts.groupBy(level).count().collect()), reverse=True)
    kept, least = 0, None
    for key, n in levels:
        kept += n
        if kept > KNOWN_WORDS:
            break
        least = key
    known = counts.where(level >= least if least is not None else F.lit(False)).toPandas().sort_values("word")
    words, n = known["word"].to_numpy(np.int64), known["n"].to_numpy(np.int64)
    classes = known["ending"].to_numpy(np.int64).copy()
    classes[np.lexsort((words, -n))[:FREQUENT]] = 1 + np.arange(min(FREQUENT, len(n)))
    tokens, different = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for ending, a, b in counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
        tokens[ending], different[ending] = a, b
    own = (classes > 0) & (classes <= FREQUENT)
    endings = known["ending"].to_numpy(np.int64)[own]
    tokens -= np.bincount(endings, n[own], CLASSES).astype(np.int64)
    different -= np.bincount(endings, minlength=CLASSES)
    tokens[classes[own]], different[classes[own]] = n[own], 1
    tokens[0], different[0] = texts, texts > 0
    return Vocabulary(words, n, classes, tokens, different, int(tokens.sum()), int(different.sum()))


ENCODED = ("row long, doc_id long, training boolean, n_tokens long, n_known long, count_part double, "
           "word_part double, classes binary, rare array<long>")


def encode(docs: DataFrame, training: Column, vocabulary: Vocabulary) -> DataFrame:
    """Each text as its classes, with what is known of its words' probabilities and its rare words.

    ``count_part`` sums log10 (count + 0.1) over frequent words and the end, ``word_part``
    the log10 probabilities of words within their classes, but for the counts of rare ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        row = TaskContext.get().partitionId() << 40
        room = np.log10(v.class_tokens + UNSEEN * (v.class_words + 1))
        end = np.log10(v.class_tokens[0] + UNSEEN)
        for batch in batches:
            for start, stop, texts in runs(batch.column("text"), RUN_BYTES):
                words, classes, bounds = _words(texts)
                at = np.searchsorted(v.words, words).clip(max=max(len(v.words) - 1, 0))
                known = v.words[at] == words if len(v.words) else np.zeros(len(words), bool)
                classes[known] = v.classes[at[known]]
                count = np.zeros(len(words))
                count[known] = np.log10(v.counts[at[known]] + UNSEEN)
                inside = np.where(classes > FREQUENT, count - room[classes], 0)
                total = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[bounds])
                places = np.insert(classes, bounds[1:], 0).astype(np.uint16)
                cuts = (bounds + np.arange(len(bounds))).astype(np.int32) * 2
                rare = np.flatnonzero(~known)
                n = stop - start
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(n)), batch.column("doc_id")[start:stop], batch.column("training")[start:stop],
                     pa.array(np.diff(bounds) + 1), pa.array(total(known.astype(np.int64)) + int(v.class_tokens[0] > 0)),
                     pa.array(total(count) + end), pa.array(total(inside)),
                     pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(cuts.tobytes()), pa.py_buffer(places.tobytes())]),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds).astype(np.int32)), pa.array(words[rare]))],
                    ["row", "doc_id", "training", "n_tokens", "n_known", "count_part", "word_part", "classes", "rare"])
                row += n

    return docs.select(F.col("doc_id").cast("long"), training.alias("training"), "text").mapInArrow(describe, ENCODED)


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The class numbers of a column of encoded texts, and where each begins."""
    values = column.cast(pa.large_binary())
    bounds = np.frombuffer(values.buffers()[1], np.int64)[values.offset: values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2], np.uint8)[bounds[0]: bounds[-1]]
    return data.view(np.uint16).astype(np.int64), (bounds - bounds[0]) // 2


def sweep(encoded: DataFrame, model: hmm.Model) -> hmm.Counts:
    """Baum-Welch counts of all texts, summed over all tasks."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    names = [f"s{k}" for k in range(len(model.start))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for first in range(0, len(batch), 1000):
                own = hmm.expected_counts(shared.value, *_sequences(batch.column(0)[first: first + 1000]))
                total = own if total is None else hmm.Counts(*(a + b for a, b in zip(total, own)))
        if total is not None:  # a row for each class, then the steps from each state, then the starts
            rows = np.concatenate((total.emit.T, total.step, total.start[None]))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), *map(pa.array, rows.T.copy())], ["item", *names])

    summed = (encoded.select("classes").mapInArrow(count, "item long, " + ", ".join(f"{x} double" for x in names))
              .groupBy("item").agg(*(F.sum(x).alias(x) for x in names)).toPandas())
    table = np.zeros((CLASSES + len(names) + 1, len(names)))
    table[summed["item"]] = summed[names]
    return hmm.Counts(table[-1], table[CLASSES:-1], table[:CLASSES].T)


def train(encoded: DataFrame, vocabulary: Vocabulary) -> hmm.Model:
    """A model from all texts marked for training.

    A bounded sample of shorter texts gives the states a first shape; the model itself
    follows from counts over the whole training set.
    """
    texts = encoded.where("training")
    classes = vocabulary.class_tokens + UNSEEN
    classes = classes / classes.sum()
    model = hmm.first_model(classes, STATES)
    warm = (texts.where(F.col("n_tokens") <= WARM_WORDS).orderBy(F.xxhash64("row")).limit(WARM_TEXTS)
            .select("classes").toPandas()["classes"])
    if len(warm):
        sample = _sequences(pa.array(warm.tolist(), pa.binary()))
        for _ in range(WARM_ROUNDS):
            model = hmm.fitted(hmm.expected_counts(model, *sample), classes)
    for _ in range(SWEEPS):
        model = hmm.fitted(sweep(texts, model), classes)
    return model


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """One row per document: token numbers, and log10 probabilities under word counts alone and the model.

    ``training`` says which rows the model learns from.
    """
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(True)).alias("training"))
    learned = docs.where("training")
    counts = stored(count_words(learned), "word-counts")
    vocabulary = build_vocabulary(counts, learned.count())
    encoded = stored(encode(docs, F.col("training"), vocabulary), "encoded")
    shared = docs.sparkSession.sparkContext.broadcast(train(encoded, vocabulary))

    rare = encoded.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    rare = (rare.join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + UNSEEN)).alias("rare_part"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known")))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            walked = hmm.log_likelihood(shared.value, *_sequences(batch.column("classes"))) / np.log(10)
            kept = [name for name in batch.schema.names if name != "classes"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(walked)], [*kept, "walked"])

    walked = encoded.drop("rare").mapInArrow(
        walk, "row long, doc_id long, training boolean, n_tokens long, n_known long, count_part double, "
              "word_part double, walked double")
    room = float(np.log10(vocabulary.tokens + UNSEEN * (vocabulary.distinct + 1)))
    rare_part = F.coalesce("rare_part", F.lit(0.0))
    return walked.join(rare, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("count_part") + rare_part - F.col("n_tokens") * room).alias("base_score"),
        (F.col("walked") + F.col("word_part") + rare_part).alias("score"))
