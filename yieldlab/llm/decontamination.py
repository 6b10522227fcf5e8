"""Find benchmark passages in documents by greedy string tiling, also when reordered.

Benchmark items are indexed by the hashes of their three-word windows. A document is
compared with an item if the windows that both have could cover enough of the item. Then
the longest run of words that is still free in both texts is marked again and again (of
equally long ones the first in the item, then in the text), down to three words. Runs are
found by running Karp-Rabin hashes. The share of the item's words that end up marked is
its coverage; parts of a passage count wherever they stand.

A document holds an item if it covers ``min_coverage`` of it with a run of at least five
words among them. Where all runs are shorter, three quarters are needed, since common
phrases add up by chance. Fewer than five marked words never count.

Words are lower-cased letters and digits, so punctuation and line breaks do not matter.
The index travels to all tasks in slices of bounded size, and every slice meets every
document. Memory grows with the length of a text, not with the repetitions in it.

Null texts match nothing. Extra columns are kept by :func:`decontaminate` and ignored by
:func:`contaminated_pairs`; repeated rows each get their own result, repeated items count
once, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlab.llm.words import LETTERS, Texts, distinct, mix, runs, split_words, windows

SHORTEST = 3
MIN_COVERAGE = 0.5
#: Words of a run that does not come about by chance, and of all runs together.
TELLING = 5
#: Coverage needed from shorter runs alone.
SCATTERED_COVERAGE = 0.75
SLICE_BYTES = 32_000_000

_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


class Index(NamedTuple):
    """Items, their word hashes one after another with borders, and the place of each window in order of the windows."""

    items: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    windows: np.ndarray
    places: np.ndarray

    def words_of(self, item: int) -> np.ndarray:
        return self.words[self.bounds[item]: self.bounds[item + 1]]


def build_index(items: pa.Table) -> Index:
    """The index of some items (item_id, text)."""
    words, bounds, hashes, places = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for _, _, texts in runs(items["text"].combine_chunks()):
        found, before = split_words(texts, LETTERS), bounds[-1][-1]
        own, at = windows(found, SHORTEST)
        words.append(found.hashes), bounds.append(before + found.bounds[1:])
        hashes.append(own), places.append(before + at)
    hashes, places = np.concatenate(hashes), np.concatenate(places)
    order = np.argsort(hashes, kind="stable")
    return Index(items["item_id"].to_numpy(), np.concatenate(words), np.concatenate(bounds), hashes[order], places[order])


def index_slices(benchmark: DataFrame) -> Iterator[Index]:
    """The index in parts of about ``SLICE_BYTES`` of text."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // SLICE_BYTES + 1
    for k in range(parts):
        yield build_index(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).toArrow())


def _rolling(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of ``size`` words."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    powers, inverses = (np.cumprod(np.full(len(words), x, np.uint64)) for x in (_BASE, _INVERSE))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers)))
    return (total[size:] - total[:-size]) * inverses[: len(words) - size + 1]


def _longest_run(item: np.ndarray, text: np.ndarray, most: int) -> int:
    """The length of the longest common run of up to ``most`` words, if there is one of SHORTEST."""
    known = SHORTEST - 1
    while known < most:
        size = (known + most + 1) // 2
        if np.isin(_rolling(item, size), _rolling(text, size)).any():
            known = size
        else:
            most = size - 1
    return known


def tile(item: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """Greedy tiles (length, place in the item, place in the text), none overlapping in either."""
    common = np.flatnonzero(np.isin(_rolling(text, SHORTEST), _rolling(item, SHORTEST)))
    inside = np.zeros(len(text) + 1, bool)
    for k in range(SHORTEST):
        inside[common + k] = True
    kept = np.flatnonzero(inside[:-1] | inside[1:])  # common words, and the one before each run as its border
    used = mix(np.arange(1, len(item) + len(kept) + 1, dtype=np.uint64))  # differ from each other and from all words
    item, text = item.copy(), np.where(inside[kept], text[kept], used[len(item):])
    tiles, size = [], min(len(item), len(text))
    while (size := _longest_run(item, text, size)) >= SHORTEST:
        mine, theirs = _rolling(item, size), _rolling(text, size)
        places: dict[int, list[int]] = {}
        for j in np.flatnonzero(np.isin(theirs, mine))[::-1].tolist():
            places.setdefault(int(theirs[j]), []).append(j)
        free, end = np.ones(len(text), bool), 0
        for i in np.flatnonzero(np.isin(mine, theirs)).tolist():
            left = places[int(mine[i])] if i >= end else []
            while left:
                j = left.pop()
                if free[j] and free[j + size - 1]:
                    tiles.append((size, i, int(kept[j])))
                    free[j: j + size], end = False, i + size
                    item[i:end], text[j: j + size] = used[i:end], used[len(used) - len(text) + j:][:size]
                    break
        size -= 1
    return tiles


def _matches(index: Index, texts: Texts, min_coverage: float) -> Iterator[tuple[int, int, float, int, int, int]]:
    """(text, item, coverage, marked words, longest run, runs) for each text that holds an item."""
    if not len(index.windows):
        return
    words, sizes = split_words(texts, LETTERS), np.diff(index.bounds)
    needed = np.maximum(TELLING, min_coverage * sizes)
    hashes, first = windows(words, SHORTEST)
    known = np.flatnonzero(index.windows[np.searchsorted(index.windows, hashes).clip(max=len(index.windows) - 1)] == hashes)
    cuts = np.searchsorted(first[known], words.bounds)
    for text in np.flatnonzero(np.diff(cuts) * SHORTEST >= needed.min()).tolist():
        shared = distinct(hashes[known[cuts[text]: cuts[text + 1]]])
        low, high = (np.searchsorted(index.windows, shared, side) for side in ("left", "right"))
        times = high - low
        at = index.places[np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)]
        covered = distinct(np.concatenate([at + k for k in range(SHORTEST)]))
        items, n = np.unique(np.searchsorted(index.bounds, covered, "right") - 1, return_counts=True)
        for item in items[n >= needed[items]].tolist():
            tiles = tile(index.words_of(item), words.hashes[words.bounds[text]: words.bounds[text + 1]])
            marked, longest = sum(n for n, _, _ in tiles), max((n for n, _, _ in tiles), default=0)
            coverage = marked / int(sizes[item])
            if marked >= TELLING and coverage >= (min_coverage if longest >= TELLING else max(min_coverage, SCATTERED_COVERAGE)):
                yield text, item, coverage, marked, longest, len(tiles)


def contaminated_pairs(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row for each document and item of which it holds at least ``min_coverage``."""
    names = ["doc_id", "item_id", "coverage", "matched_words", "longest_match", "n_matches"]
    schema = "doc_id long, item_id long, coverage double, matched_words long, longest_match long, n_matches long"
    docs, found = docs.select(F.col("doc_id").cast("long"), "text"), None
    for index in index_slices(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for start, _, texts in runs(batch.column("text")):
                    for text, item, *measures in _matches(shared.value, texts, min_coverage):
                        rows.append((batch.column("doc_id")[start + text].as_py(), int(shared.value.items[item]), *measures))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) if any(v is not None for v in x) else pa.array(x, pa.int64())
                                                      for x in zip(*rows)], names)

        part = docs.mapInArrow(match, schema)
        found = part if found is None else found.union(part)
    return found


def decontaminate(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    at = docs.columns.index("text")
    for index in index_slices(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for start, _, texts in runs(batch.column(at)):
                    for text, *_ in _matches(shared.value, texts, min_coverage):
                        clean[start + text] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
