"""Pack token sequences of documents into as few training sequences as possible.

Only the histogram of lengths is solved centrally; it has at most as many entries as a
sequence has tokens, whatever the corpus size. Patterns of a few lengths that fill a
sequence are enumerated, non-negative least squares fits how often to use each, the
repeat counts are rounded down, and what is left is packed best-fit, longest first.
Every document piece then finds its place by its rank among pieces of equal length.

Null texts count as empty and still hold their end token. Extra columns of the input
are ignored, repeated rows are packed each, and an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldlab.llm.storage import stored
from yieldlab.llm.tokenizers import TokenizerFile, encode
from yieldlab.llm.words import FOLD, SPACED, Texts, Words, borders, cut_words, runs

CAPACITY = 4096
END_ID = 1
RUN_BYTES = 3_000_000
CACHED_WORDS = 2_000_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"


_PLAIN = np.array([b < 128 and chr(b).isalnum() for b in range(256)])  # ASCII letters and digits
_MARK = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])
_BINDING = np.isin(np.arange(256), list(b"'|"))  # may join letters: contractions, special tokens


def _apart(texts: Texts) -> tuple[np.ndarray, Words]:
    """Pieces that a tokenizer of lower-cased words treats apart from each other, and their bytes.

    White space ends a piece, and so does a change between ASCII letters and punctuation,
    but for pieces with an apostrophe or a bar, which stay as they are.
    """
    solid = SPACED[texts.data]
    border = borders(texts, solid)
    starts = np.flatnonzero(border)
    whole = np.zeros(len(starts), bool)
    whole[np.searchsorted(starts, np.flatnonzero(_BINDING[texts.data]), "right") - 1] = True
    whole = np.repeat(whole[:-1], np.diff(starts))
    plain, mark = _PLAIN[texts.data], _MARK[texts.data]
    border[1:-1] |= ((plain[1:] & mark[:-1]) | (mark[1:] & plain[:-1])) & ~whole[1:]
    data = np.where(whole, texts.data, FOLD[texts.data])
    return data, cut_words(texts, data, solid, border)


class WordIds:
    """Token ids of pieces seen so far, so that each distinct one is encoded once.

    For tokenizers of lower-cased words (:meth:`fits`). Forgets all when it holds too
    many pieces.
    """

    def __init__(self, file: TokenizerFile):
        self.file = file
        self.clear()

    @staticmethod
    def fits(file: TokenizerFile) -> bool:
        """Whether this tokenizer treats the pieces of a text apart, whatever stands around them."""
        whole, *pieces = encode(file, ["Ab, cD-\n\te", "ab", ",", "cd", "-", "e"])
        return whole == [i for x in pieces for i in x]

    def clear(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.rows = np.empty(0, np.int64)
        self.starts = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each hash's row in the cache, and whether it is there."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return self.rows[at], self.hashes[at] == hashes

    def add(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Encode new pieces; ``hashes`` are distinct and ascending.

        Pieces are encoded many at a time, with a lone ``!`` between them; those that
        hold one themselves or may join with others are encoded one by one.
        """
        alone = np.array([b"!" in w or b"|" in w for w in words])
        plain, odd = np.flatnonzero(~alone), np.flatnonzero(alone)
        joined = [" ! ".join([words[i].decode() for i in plain[k: k + 1000]]) + " !" for k in range(0, len(plain), 1000)]
        (gap,), *lines = encode(self.file, ["!", *joined])
        ids = np.concatenate([np.array(x, np.uint32) for x in lines] or [np.empty(0, np.uint32)])
        single = encode(self.file, [words[i].decode() for i in odd])
        ends = np.flatnonzero(ids == gap) - np.arange(len(plain))
        sizes = np.concatenate((np.diff(ends, prepend=0), [len(x) for x in single])).astype(np.int64)
        ids = np.concatenate((ids[ids != gap], np.array([i for x in single for i in x], np.uint32)))
        order = np.concatenate((plain, odd))
        rows = np.empty(len(words), np.int64)
        rows[order] = len(self.starts) - 1 + np.arange(len(words))
        at = np.searchsorted(self.hashes, hashes)
        self.rows, self.hashes = np.insert(self.rows, at, rows), np.insert(self.hashes, at, hashes)
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(sizes)))
        self.ids = np.concatenate((self.ids, ids))

    def encode_texts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and each text's first place in it."""
        data, words = _apart(texts)
        if not len(words.hashes):
            return np.empty(0, np.uint32), np.zeros(len(words.bounds), np.int64)
        different, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > CACHED_WORDS:
            self.clear()
        new = np.flatnonzero(~self.find(different)[1])
        if len(new):
            data = data.tobytes()
            places = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            self.add(different[new], [data[a:b] for a, b in places])
        rows = self.find(different)[0][which]
        sizes = self.starts[rows + 1] - self.starts[rows]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[rows] - ends[:-1], sizes)]
        return ids, ends[words.bounds]


class WholeTexts:
    """Token ids of whole texts, for any other tokenizer."""

    def __init__(self, file: TokenizerFile):
        self.file = file

    def encode_texts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        data, at = texts.data.tobytes(), texts.offsets.tolist()
        encoded = encode(self.file, [data[a:b].decode() for a, b in zip(at, at[1:])])
        bounds = np.concatenate(([0], np.cumsum([len(x) for x in encoded], dtype=np.int64)))
        return np.array([i for x in encoded for i in x], np.uint32), bounds


@lru_cache(maxsize=1)
def _encoder(file: TokenizerFile) -> WordIds | WholeTexts:
    """A worker process keeps one encoder for all its tasks."""
    return WordIds(file) if WordIds.fits(file) else WholeTexts(file)


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Each document's ids with ``end_id`` behind them, cut where they exceed ``capacity``.

    ``part`` and ``place`` number the pieces of equal length within one task's output.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TokenizerFile.read(tokenizer_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first, end, texts in runs(batch.column("text"), RUN_BYTES):
                ids, bounds = _encoder(shared.value).encode_texts(texts)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                sizes = np.diff(bounds)
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(end - first), pieces)
                number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = number * capacity
                length = np.minimum(sizes[doc] - start, capacity)
                data, begin = memoryview(ids).cast("B"), 4 * (bounds[doc] + start)
                checksums = [zlib.crc32(data[a:b]) for a, b in zip(begin.tolist(), (begin + 4 * length).tolist())]
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                place = np.empty(len(order), np.int64)
                place[order] = np.arange(len(order)) - np.searchsorted(ranked, ranked) + seen[ranked]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:end].take(pa.array(doc)), pa.array(number, pa.int32()), pa.array(start),
                     pa.array(length), pa.array(checksums, pa.int64()), pa.array(np.full(len(doc), part, np.int32)),
                     pa.array(place)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def _fill(counts: np.ndarray, longest: np.ndarray, pattern: dict[int, int], room: int) -> int:
    """Put into ``pattern`` the longest lengths that still fit; returns the room left."""
    while room and (length := int(longest[room])):
        times = min(room // length, int(counts[length]) - pattern.get(length, 0))
        if times <= 0:  # all pieces of this length are in the pattern already
            shorter = length - 1
            while shorter and counts[shorter] <= pattern.get(shorter, 0):
                shorter = int(longest[shorter - 1]) if counts[shorter] == 0 else shorter - 1
            if not shorter:
                break
            length, times = shorter, min(room // shorter, int(counts[shorter]) - pattern.get(shorter, 0))
        pattern[length] = pattern.get(length, 0) + times
        room -= times * length
    return room


def _longest(counts: np.ndarray) -> np.ndarray:
    """For each room, the longest length that occurs and fits (0: none)."""
    return np.maximum.accumulate(np.where(counts > 0, np.arange(len(counts)), 0))


def enumerate_patterns(counts: np.ndarray, choices: int = 8) -> list[dict[int, int]]:
    """Patterns of up to three lengths that fill a sequence exactly, several for each length."""
    capacity, present, longest = len(counts) - 1, np.flatnonzero(counts), _longest(counts)
    found = {}
    for a in present[::-1].tolist():
        seconds = present[: np.searchsorted(present, min(a, capacity - a), "right")]
        picks = {0, *seconds[np.linspace(0, len(seconds) - 1, choices).astype(int)].tolist()} if len(seconds) else {0}
        for b in picks:
            room = capacity - a - b
            c = int(longest[room]) if room else 0
            if room and (not c or room % c):
                continue
            pattern: dict[int, int] = {}
            for length, times in ((a, 1), (b, 1), (c, room // c if c else 0)):
                if length and times:
                    pattern[length] = pattern.get(length, 0) + times
            found[tuple(sorted(pattern.items()))] = pattern
    return list(found.values())


def fit_repeats(counts: np.ndarray, patterns: list[dict[int, int]], rounds: int = 400) -> np.ndarray:
    """How often to use each pattern: least squares on the histogram with repeats of 0 or more.

    Multiplicative updates keep the repeats non-negative and never raise the error.
    """
    row = np.array([length for p in patterns for length in p])
    column = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    value = np.array([times for p in patterns for times in p.values()], float)
    product = lambda x: np.bincount(row, value * x[column], len(counts))
    transposed = lambda y: np.bincount(column, value * y[row], len(patterns))
    target = transposed(counts.astype(float))
    repeats = np.full(len(patterns), counts.sum() / max(len(patterns), 1) / 2)
    for _ in range(rounds):
        repeats *= target / np.maximum(transposed(product(repeats)), 1e-12)
    return repeats


def plan_patterns(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """(pattern, how many sequences follow it) for a histogram indexed by length."""
    left, plan = counts.astype(np.int64).copy(), []

    def use(pattern: dict[int, int], times: int) -> None:
        times = min([times, *(int(left[length]) // n for length, n in pattern.items())])
        if times > 0:
            plan.append((pattern, times))
            for length, n in pattern.items():
                left[length] -= n * times

    if patterns := enumerate_patterns(counts):
        repeats = np.floor(fit_repeats(counts, patterns)).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable"):
            use(patterns[k], int(repeats[k]))
    while left.any():
        longest = _longest(left)
        pattern = {int(longest[-1]): 1}
        _fill(left, longest, pattern, len(counts) - 1 - int(longest[-1]))
        use(pattern, int(left.max()))
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Rows (length, first rank, repeats, first sequence, offset) in order of length and rank."""
    rows, used, sequence = [], {}, 0
    for pattern, times in plan:
        offset = 0
        for length, n in pattern.items():
            rows.append((length, used.get(length, 0), times, sequence, offset))
            used[length] = used.get(length, 0) + n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece: where it comes from, its checksum, and its sequence and offset there."""
    pieces = stored(cut_pieces(docs, tokenizer_path, capacity, end_id), "pieces")
    sizes = stored(pieces.groupBy("part", "length").count(), "piece-lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = n
    shared = docs.sparkSession.sparkContext.broadcast(_places(plan_patterns(counts)))
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranked = (pieces.join(sizes.select("part", "length", F.coalesce(earlier, F.lit(0)).alias("before")), ["part", "length"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("rank")))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, times, sequence, offset = shared.value.T
        for batch in batches:
            own, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted((length << 48) + first, (own << 48) + rank, "right") - 1
            rank = rank - first[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[at] + rank % times[at]), pa.array(offset[at] + rank // times[at] * own)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(assign, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                     "sequence_id long, offset long")
