"""Find licence notices with a positional index of rare words.

The index holds every word of the notices' key phrases with its place. Words are weighed by how
rare they are in the corpus (inverse document frequency over all documents). Of the licence words
that a document has, the rarest are looked up, down to the last one that could be the rarest word of
a key phrase; so no phrase is missed, and common words cost nothing. Each look-up says where a
phrase would have to begin. Where all looked-up words of a phrase name the same beginning, the phrase
is verified word for word. A notice counts when its key phrase stands and enough of its other words
follow in order around it, with room for inserted words such as names. Its score is the weight
of the words found, as a share of the whole notice.

Null texts count as empty. Extra columns of the input are ignored, repeated rows
each get their own result, and an empty table gives an empty result. Equally rare words are taken in
the order of the phrase. Very long texts are searched as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlab.llm.words import LETTERS, Words, distinct, hash_word, runs, split_words


class Notice(NamedTuple):
    """A licence notice; ``key`` must stand in the text word for word (default: all of it), ``base`` marks plain phrases."""

    label: str
    text: str
    key: str = ""
    base: bool = False


#: Phrases whose every place is counted, then names of licences and the notices that authors put into their files.
NOTICES = (
    Notice("cc-by", "cc by", base=True),
    Notice("gpl", "general public license", base=True),
    Notice("reserved", "all rights reserved", base=True),
    Notice("agpl", "affero general public license"),
    Notice("apache-2.0", "apache license 2 0"),
    Notice("apache-2.0", "apache license version 2 0"),
    Notice("apache-2.0", "apache 2 0 license"),
    Notice("artistic-2.0", "artistic license 2 0"),
    Notice("boost", "boost software license"),
    Notice("boost",
           "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
           "accompanying documentation covered by this license to use reproduce display distribute execute and transmit the software",
           "person or organization obtaining a copy of the software"),
    Notice("bsd", "bsd license"),
    Notice("bsd", "bsd 2 clause"),
    Notice("bsd", "bsd 3 clause"),
    Notice("bsd",
           "redistribution and use in source and binary forms with or without modification are permitted provided that the "
           "following conditions are met",
           "redistribution and use in source and binary forms"),
    Notice("cc-by", "creative commons attribution 2 0"),
    Notice("cc-by", "creative commons attribution 3 0"),
    Notice("cc-by", "creative commons attribution 4 0"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-nc", "creative commons attribution non commercial"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-nd", "creative commons attribution noderivatives"),
    Notice("cc-by-nd", "creative commons attribution noderivs"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike"),
    Notice("cc-by-sa", "creative commons attribution share alike"),
    Notice("cc0", "cc0 1 0"),
    Notice("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
           "waived all copyright"),
    Notice("epl", "eclipse public license"),
    Notice("gfdl", "gnu free documentation license"),
    Notice("isc", "isc license"),
    Notice("isc",
           "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
           "provided that the above copyright notice and this permission notice appear in all copies",
           "for any purpose with or without fee is hereby granted"),
    Notice("lgpl", "lesser general public license"),
    Notice("lgpl", "library general public license"),
    Notice("mit", "mit license"),
    Notice("mit",
           "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files the software to deal in the software without restriction",
           "free of charge to any person obtaining a copy"),
    Notice("mpl-2.0", "mozilla public license 2 0"),
    Notice("mpl-2.0", "mozilla public license v 2 0"),
    Notice("mpl-2.0", "mozilla public license version 2 0"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
    Notice("zlib", "zlib license"),
    Notice("zlib",
           "this software is provided as is without any express or implied warranty in no event will the authors be held liable "
           "for any damages arising from the use of this software",
           "in no event will the authors be held liable"),
)
#: Share of a notice's weight that has to be found.
AGREEMENT = 0.6
#: Words that may be inserted before each word of a notice outside its key phrase.
INSERTED = 8

RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double")


def word_weights(docs: DataFrame, vocabulary: Iterable[str]) -> dict[str, float]:
    """The inverse document frequency of each word of a small vocabulary, over the whole table."""
    names = sorted(set(vocabulary))
    hashes = np.array([hash_word(w) for w in names], np.uint64)
    order = np.argsort(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(len(names), np.int64), 0
        for batch in batches:
            rows += len(batch)
            for _, _, texts in runs(batch.column(0)):
                words = split_words(texts, LETTERS)
                at = np.searchsorted(hashes[order], words.hashes).clip(max=len(names) - 1)
                hit = np.flatnonzero(hashes[order][at] == words.hashes)
                pairs = distinct(words.text_of()[hit] * len(names) + order[at[hit]])
                found += np.bincount(pairs % len(names), minlength=len(names))
        yield pa.RecordBatch.from_arrays([pa.array([*names, None]), pa.array([*found, rows], pa.int64())], ["word", "docs"])

    total = docs.select("text").mapInArrow(count, "word string, docs long").groupBy("word").agg(F.sum("docs"))
    counts = dict.fromkeys([*names, None], 0) | {word: n for word, n in total.collect()}
    return {word: float(np.log((counts[None] + 2) / (counts[word] + 1))) for word in names}


class _Template(NamedTuple):
    """A notice cut at its key phrase, as hashes, with the weight of each word."""

    notice: Notice
    before: np.ndarray
    key: np.ndarray
    after: np.ndarray
    weights: np.ndarray


class Index:
    """The words of all key phrases with their weights, and where they stand in each phrase."""

    def __init__(self, weights: dict[str, float], notices: Iterable[Notice] = NOTICES):
        self.templates = []
        for notice in notices:
            words, key = notice.text.split(), (notice.key or notice.text).split()
            start = next(i for i in range(len(words)) if words[i: i + len(key)] == key)
            hashes = np.array([hash_word(w) for w in words], np.uint64)
            self.templates.append(_Template(notice, hashes[:start], hashes[start: start + len(key)], hashes[start + len(key):],
                                            np.array([weights[w] for w in words])))
        self.words = distinct(np.concatenate([t.key for t in self.templates]))
        self.weights = np.zeros(len(self.words))
        self.postings = [np.searchsorted(self.words, t.key) for t in self.templates]
        for template, posting in zip(self.templates, self.postings):
            self.weights[posting] = template.weights[len(template.before):][: len(posting)]
        self.rarest = np.zeros(len(self.words), bool)  # words that are the rarest of some key phrase
        self.rarest[[posting[self.weights[posting].argmax()] for posting in self.postings]] = True

    def look_up(self, words: Words, text_of: np.ndarray) -> Iterator[tuple[_Template, np.ndarray]]:
        """Each notice, and the places where its key phrase stands."""
        word = np.searchsorted(self.words, words.hashes).clip(max=len(self.words) - 1)
        at = np.flatnonzero(self.words[word] == words.hashes)
        word, text = word[at], text_of[at]
        least = np.full(len(words.bounds) - 1, np.inf)  # the weight down to which a text's words are looked up
        np.minimum.at(least, text[self.rarest[word]], self.weights[word[self.rarest[word]]])
        rare = self.weights[word] >= least[text]
        at, word = at[rare], word[rare]
        order = np.argsort(word, kind="stable")
        places = np.split(at[order], np.searchsorted(word[order], np.arange(1, len(self.words))))
        for template, posting in zip(self.templates, self.postings):
            size = len(posting)
            begin, votes = np.unique(np.concatenate([places[w] - k for k, w in enumerate(posting)]), return_counts=True)
            inside = (begin >= 0) & (begin + size <= len(words.hashes))
            begin, votes = begin[inside], votes[inside]
            text = text_of[begin]
            asked = (self.weights[posting] >= least[text][:, None]).sum(1)
            begin = begin[(votes == asked) & (text == text_of[begin + size - 1])]
            for k in range(size):
                begin = begin[words.hashes[begin + k] == template.key[k]]
            yield template, begin


def _in_order(wanted: np.ndarray, weights: np.ndarray, at: np.ndarray, step: int, words: Words, text: np.ndarray) -> np.ndarray:
    """The weight of the wanted words that follow in order from each place ``at``, onwards (step 1) or backwards (-1)."""
    found = np.zeros(len(at))
    first, last = words.bounds[text], words.bounds[text + 1] - 1
    for word, weight in zip(wanted, weights):
        place = at + step * np.arange(INSERTED + 1)[:, None]
        same = (place >= first) & (place <= last) & (words.hashes[place.clip(0, len(words.hashes) - 1)] == word)
        hit = same.any(0)
        at = np.where(hit, at + step * (same.argmax(0) + 1), at)
        found += hit * weight
    return found


def _agreement(template: _Template, begin: np.ndarray, words: Words, text: np.ndarray) -> np.ndarray:
    """The share of a notice's weight that is found around its key phrase."""
    start, end = len(template.before), len(template.before) + len(template.key)
    if end - start == len(template.weights):
        return np.ones(len(begin))
    found = (template.weights[start:end].sum()
             + _in_order(template.before[::-1], template.weights[:start][::-1], begin - 1, -1, words, text)
             + _in_order(template.after, template.weights[end:], begin + end - start, 1, words, text))
    return np.minimum(found / template.weights.sum(), 1)


def scan_licenses(docs: DataFrame, notices: Iterable[Notice] = NOTICES) -> DataFrame:
    """One row per document: phrase places, labels, and the best agreement with a notice that counts (0: none)."""
    notices = tuple(notices)
    index = Index(word_weights(docs, (w for x in notices for w in x.text.split())), notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, texts in runs(batch.column("text")):
                yield _report(batch.column("doc_id")[start:end], split_words(texts, LETTERS), index)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, RESULT)


def _report(ids: pa.Array, words: Words, index: Index) -> pa.RecordBatch:
    n, text_of = len(ids), words.text_of()
    n_base, score = np.zeros(n, np.int64), np.zeros(n)
    first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
    labels: dict[int, set[str]] = {}
    base_labels: dict[int, set[str]] = {}
    for template, begin in index.look_up(words, text_of) if len(words.hashes) else ():
        text = text_of[begin]
        agreement = _agreement(template, begin, words, text)
        counts = agreement >= AGREEMENT
        begin, text = begin[counts], text[counts]
        np.maximum.at(score, text, agreement[counts])
        for i in set(text.tolist()):
            labels.setdefault(i, set()).add(template.notice.label)
            if template.notice.base:
                base_labels.setdefault(i, set()).add(template.notice.label)
        if template.notice.base:
            np.add.at(n_base, text, 1)
            np.minimum.at(first, text, begin - words.bounds[text])
            np.maximum.at(last, text, begin - words.bounds[text])
    joined = lambda found: pa.array([",".join(sorted(found.get(i, ()))) for i in range(n)])
    none = n_base == 0
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(np.diff(words.bounds)), pa.array(n_base), pa.array(first, mask=none), pa.array(last, mask=none),
         joined(base_labels), joined(labels), pa.array(score)],
        ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
