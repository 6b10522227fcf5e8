"""Which tokens of one tokenizer stand for which tokens of another, over whole texts.

Two tokenizers cut the bytes of space + text in different places. Where tokens of both
end at the same byte, the text falls into groups; within a group every token of the first
tokenizer is linked with every token of the second. A byte-level BPE file comes first, a
SentencePiece file, which adds the leading space itself, comes second.

A range of a text yields a :class:`Fragment`: tokens before its first common end (the left
neighbour may hold the start of their group), closed groups, and tokens after the last.
:func:`compose` joins neighbours and is associative, so a long text is cut into ranges that
many tasks encode, and a tree of joins puts it together again. Each tokenizer has its own
safe cuts, places that no token can span, so the ranges of the two overlap.

A pair's count is the number of documents that hold it linked. Pair codes are summed in each
task, then by Spark; the counts travel back to the documents in slices of fixed greatest size.

Null, empty and not exactly encoded texts have no tokens: their numbers are 0 and their digest
is ''. Repeated rows each get a result and count as documents of their own, as do rows without
an id; extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlab.llm.storage import stored
from yieldlab.llm.tokenizers import TokenizerFile, load

RANGE_CHARS = 50_000    # texts beyond this length are cut into ranges of about this length
RUN_CHARS = 1_000_000   # texts aligned at once
CACHED_WORDS = 250_000  # words whose alignment a worker remembers
FAN_IN = 16             # neighbouring fragments that one task joins
SLICE_PAIRS = 4_000_000  # counted pairs sent to the tasks at once (12 bytes each)
HELD_PAIRS = 500_000    # counted pairs that a task holds before it hands them on
BIG_GROUP = 4096        # links of a group beyond which equal ids are merged first

#: Places where the byte-level tokenizer's word pattern always starts a new word.
FIRST_CUTS = re.compile(r"(?<=[A-Za-z])(?=[\x00-@\[-`{-\x7F])|(?<=\S)(?=[ \n])")
#: Places where a SentencePiece token ends: pieces hold the space mark only at their start. (Of a
#: range that is one space, the tokenizer would see an empty text.)
SECOND_CUTS = re.compile(r"(?<=[^\s▁])(?= [^ ])")
#: The words of space + text: between two of them both tokenizers have a safe cut.
WORDS = re.compile(r" +[^ ]+(?: +$)?")

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs binary, times binary")
KEPT = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


class Tokens(NamedTuple):
    """Tokens of both tokenizers over a range, with the byte where each ends."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray


class Groups(NamedTuple):
    """Consecutive closed groups: ids in order, and how many of them each group has."""

    a: np.ndarray
    b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray


class Fragment(NamedTuple):
    """A range of a text. Without a common end (``closed`` is None) all its tokens are in ``prefix``."""

    prefix: Tokens
    closed: Groups | None
    suffix: Tokens


NO_TOKENS = Tokens(*[np.empty(0, np.int64)] * 4)


def _chain(*parts):
    return type(parts[0])(*(np.concatenate(x) for x in zip(*parts)))


def close(tokens: Tokens) -> tuple[Groups, Tokens]:
    """The groups of tokens that begin at a common end, and the tokens after the last common end."""
    at = np.searchsorted(tokens.b_ends, tokens.a_ends)
    common = np.flatnonzero(np.append(tokens.b_ends, -1)[at] == tokens.a_ends)
    a_cuts, b_cuts = common + 1, at[common] + 1
    a, b = (int(x[-1]) if len(x) else 0 for x in (a_cuts, b_cuts))
    return (Groups(tokens.a[:a], tokens.b[:b], np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)),
            Tokens(tokens.a[a:], tokens.a_ends[a:], tokens.b[b:], tokens.b_ends[b:]))


def fragment(tokens: Tokens) -> Fragment:
    """The fragment of a range that may begin within a group."""
    groups, rest = close(tokens)
    if not len(groups.a_sizes):
        return Fragment(tokens, None, NO_TOKENS)
    a, b = int(groups.a_sizes[0]), int(groups.b_sizes[0])
    return Fragment(Tokens(tokens.a[:a], tokens.a_ends[:a], tokens.b[:b], tokens.b_ends[:b]),
                    Groups(groups.a[a:], groups.b[b:], groups.a_sizes[1:], groups.b_sizes[1:]), rest)


def compose(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    if x.closed is None:
        joined = fragment(_chain(x.prefix, y.prefix))
        return joined if y.closed is None else Fragment(joined.prefix, _chain(joined.closed, y.closed), y.suffix)
    groups, rest = close(_chain(x.suffix, y.prefix))
    if y.closed is None:
        return Fragment(x.prefix, _chain(x.closed, groups), rest)
    return Fragment(x.prefix, _chain(x.closed, groups, y.closed), y.suffix)


def whole(text: Fragment) -> Groups:
    """All groups of a complete text, whose two ends are common ends."""
    groups, _ = close(text.prefix)
    return groups if text.closed is None else _chain(groups, text.closed)


def token_bytes(file: TokenizerFile) -> list[bytes]:
    """The bytes that each token id stands for."""
    tokenizer = load(file)
    if file.library == "sentencepiece":
        return [bytes([int(p[3:5], 16)]) if tokenizer.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in enumerate(map(tokenizer.id_to_piece, range(len(tokenizer))))]
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # these stand for themselves
    letters = {chr(b): b for b in printed}
    letters |= {chr(0x100 + n): b for n, b in enumerate(b for b in range(256) if b not in set(printed))}
    spelled = [""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        spelled[i] = token
    return [bytes(letters[c] for c in token) if set(token) <= letters.keys() else token.encode() for token in spelled]


@lru_cache(maxsize=2)
def _plain(file: TokenizerFile):
    """A tokenizer of its own that reads special tokens' strings as ordinary text."""
    tokenizer = load.__wrapped__(file)
    if file.library == "tokenizers":
        tokenizer.encode_special_tokens = True
    return tokenizer


class Pair(NamedTuple):
    """Both tokenizers, with the bytes of their tokens."""

    first: TokenizerFile
    second: TokenizerFile
    first_bytes: list[bytes]
    second_bytes: list[bytes]

    @classmethod
    def of(cls, first: TokenizerFile, second: TokenizerFile) -> Pair:
        return cls(first, second, token_bytes(first), token_bytes(second))

    @property
    def code(self) -> type:
        """The type of a pair's code, first id x size of the second vocabulary + second id."""
        return np.uint32 if len(self.first_bytes) * len(self.second_bytes) <= 2**32 else np.uint64

    def encode_first(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in _plain(self.first).encode_batch_fast(texts, add_special_tokens=False)]

    def encode_second(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts that begin with a space, which the tokenizer adds again."""
        return _plain(self.second).encode([t[1:] for t in texts], num_threads=1)


def _exact(ids: list[int], spelled: list[bytes], text: str) -> bool:
    return b"".join([spelled[i] for i in ids]) == text.encode()


def _ends(ids: np.ndarray, spelled: list[bytes], start: int = 0) -> np.ndarray:
    return start + np.cumsum(np.fromiter(map(len, spelled), np.int64, len(spelled))[ids])


class Measured(NamedTuple):
    """Consecutive texts: numbers of tokens, groups and links, groups as text, and distinct linked pairs."""

    numbers: np.ndarray  # n_a, n_b, n_groups, n_links; a row for each text
    spelled: list[bytes]  # a1,a2|b1;a3|b2,b3
    pairs: np.ndarray
    times: np.ndarray
    bounds: np.ndarray   # the first pair of each text, and the end

    def batch(self, doc_ids: list, code: type) -> pa.RecordBatch:
        cut = lambda values: [values[i:j].tobytes() for i, j in pairwise(self.bounds)]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), *map(pa.array, self.numbers.T),
             pa.array([hashlib.sha256(x).hexdigest() if x else "" for x in self.spelled], pa.string()),
             pa.array(cut(self.pairs.astype(code)), pa.binary()), pa.array(cut(self.times.astype(np.uint32)), pa.binary())],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])


def gather(values: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, with the sum of their times."""
    found, total = np.unique(values, return_counts=True)
    more = np.flatnonzero(times != 1)
    np.add.at(total, np.searchsorted(found, values[more]), times[more] - 1)
    return found, total


def _between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (by column) from each bound to the next."""
    return np.diff(np.concatenate((np.zeros_like(values[:1]), np.cumsum(values, 0)))[bounds], axis=0) if len(values) else np.zeros(
        (len(bounds) - 1, *values.shape[1:]), np.int64)


def measure(groups: Groups, bounds: np.ndarray, n_second: int) -> Measured:
    """The measures of texts whose groups lie between ``bounds``."""
    sizes = np.stack((groups.a_sizes, groups.b_sizes, np.ones_like(groups.a_sizes), groups.a_sizes * groups.b_sizes), 1).astype(np.int64)
    a, b = map(str, groups.a.tolist()), map(str, groups.b.tolist())
    shown = [",".join(islice(a, i)) + "|" + ",".join(islice(b, j)) for i, j in zip(groups.a_sizes.tolist(), groups.b_sizes.tolist())]
    return Measured(_between(sizes, bounds), [";".join(shown[i:j]).encode() for i, j in pairwise(bounds.tolist())],
                    *_links(groups, bounds, n_second))


def _links(groups: Groups, bounds: np.ndarray, n_second: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct linked pairs, how often each occurs, and the first pair of each text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    until_a, first_b = np.cumsum(groups.a_sizes), np.cumsum(groups.b_sizes) - groups.b_sizes
    own = np.repeat(np.arange(len(text)), groups.a_sizes)  # the group of each first token
    big = groups.a_sizes * groups.b_sizes > BIG_GROUP
    partners = np.where(big, 0, groups.b_sizes)[own]
    within = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
    span = int(groups.a.max(initial=0) + 1) * n_second
    pairs = np.repeat(text[own] * span + groups.a * n_second, partners)
    pairs += groups.b[np.repeat(first_b[own], partners) + within]
    pairs, times = [pairs], [np.ones(len(pairs), np.int64)]
    for g in np.flatnonzero(big):
        a, a_times = np.unique(groups.a[until_a[g] - groups.a_sizes[g]: until_a[g]], return_counts=True)
        b, b_times = np.unique(groups.b[first_b[g]: first_b[g] + groups.b_sizes[g]], return_counts=True)
        pairs.append((text[g] * span + a[:, None] * n_second + b).ravel())
        times.append(np.outer(a_times, b_times).ravel())
    pairs, times = gather(np.concatenate(pairs), np.concatenate(times))
    return pairs % span, times, np.searchsorted(pairs, np.arange(len(bounds)) * span)


class Words:
    """Measures of words seen so far. Tokens and groups end where a word does, so each is encoded once.

    Forgets all words when it holds too many.
    """

    def __init__(self, pair: Pair):
        self.pair = pair
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.exact = np.empty(0, bool)
        self.known = measure(close(NO_TOKENS)[0], np.zeros(1, np.int64), 1)

    def _groups(self, texts: list[str]) -> tuple[Groups, np.ndarray, np.ndarray]:
        """Groups of texts encoded one by one, the byte where each group ends, and which texts are exact."""
        first, second = self.pair.encode_first(texts), self.pair.encode_second(texts)
        exact = np.array([_exact(a, self.pair.first_bytes, t) and _exact(b, self.pair.second_bytes, t)
                          for a, b, t in zip(first, second, texts)], bool)
        a, b = (np.array([i for ids, ok in zip(side, exact) if ok for i in ids], np.int64) for side in (first, second))
        ends = _ends(a, self.pair.first_bytes)
        groups, _ = close(Tokens(a, ends, b, _ends(b, self.pair.second_bytes)))
        return groups, ends[np.cumsum(groups.a_sizes) - 1], exact

    def _add(self, words: list[str]) -> None:
        """Encode new words, in one piece if that is exact."""
        plain = [w for w in words if w[-1] != " " and "▁" not in w]
        odd = [w for w in words if w[-1] == " " or "▁" in w]
        for part in (plain, odd):
            if not part:
                continue
            groups, ends, exact = self._groups(["".join(part)] if part is plain else part)
            if part is plain and not exact[0]:
                groups, ends, exact = self._groups(part)
            exact = np.broadcast_to(exact, len(part))
            sizes = np.where(exact, [len(w.encode()) for w in part], 0)
            new = measure(groups, np.searchsorted(ends, np.append(0, np.cumsum(sizes)), "right"), len(self.pair.second_bytes))
            self.rows |= zip(part, range(len(self.rows), len(self.rows) + len(part)))
            self.exact = np.append(self.exact, exact)
            old = self.known
            self.known = Measured(np.concatenate((old.numbers, new.numbers)), old.spelled + new.spelled,
                                  np.append(old.pairs, new.pairs), np.append(old.times, new.times),
                                  np.append(old.bounds, old.bounds[-1] + new.bounds[1:]))

    def align(self, texts: list[str]) -> Measured:
        """The measures of whole texts."""
        parts = [(WORDS.findall(" " + t) or [" " + t]) if t else [] for t in texts]
        words = [w for part in parts for w in part]
        if len(self.rows) > CACHED_WORDS or sum(map(len, self.known.spelled)) > 50 * CACHED_WORDS:
            self.clear()
        if new := [w for w in dict.fromkeys(words) if w not in self.rows]:
            self._add(new)
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        bounds = np.cumsum([0, *map(len, parts)])
        exact = _between(~self.exact[rows], bounds) == 0
        rows, bounds = rows[np.repeat(exact, np.diff(bounds))], np.append(0, np.cumsum(np.where(exact, np.diff(bounds), 0)))

        known, spelled = self.known, self.known.spelled
        listed = rows.tolist()
        sizes = np.diff(known.bounds)[rows]
        at = np.arange(sizes.sum()) + np.repeat(known.bounds[rows] - (np.cumsum(sizes) - sizes), sizes)
        text = np.repeat(np.arange(len(texts)), _between(sizes, bounds))
        span = len(self.pair.first_bytes) * len(self.pair.second_bytes)
        pairs, times = gather(text * span + known.pairs[at], known.times[at])
        return Measured(_between(known.numbers[rows], bounds), [b";".join([spelled[r] for r in listed[i:j]]) for i, j in pairwise(bounds.tolist())],
                        pairs % span, times, np.searchsorted(pairs, np.arange(len(texts) + 1) * span))


@lru_cache(maxsize=1)
def _words(first: TokenizerFile, second: TokenizerFile) -> Words:
    """A worker process keeps its words for all its tasks."""
    return Words(Pair.of(first, second))


def _cut(text: str, size: int) -> Iterator[tuple[str, int, list[int]]]:
    """Ranges of space + text: characters, first byte, and the parts for the first and second tokenizer."""
    text = " " + text
    marks = range(size, len(text), size)
    cuts = [[0, *(m.start() if (m := rule.search(text, at)) else len(text) for at in marks), len(text)]
            for rule in (FIRST_CUTS, SECOND_CUTS)]
    start = byte = 0
    for (a, a_end), (b, b_end) in zip(*map(pairwise, cuts)):
        byte += len(text[start: min(a, b)].encode())
        start = min(a, b)
        yield text[start: max(a_end, b_end)], byte, [a - start, a_end - start, b - start, b_end - start]


def align_short(docs: DataFrame, pair: Pair) -> DataFrame:
    """Alignments of texts, each encoded in one piece."""
    shared = docs.sparkSession.sparkContext.broadcast(pair)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for k in range(len(batch)):
                ids.append(batch.column(0)[k].as_py())
                texts.append(batch.column(1)[k].as_py() or "")
                size += len(texts[-1])
                if size >= RUN_CHARS or k == len(batch) - 1:
                    yield _words(*shared.value[:2]).align(texts).batch(ids, shared.value.code)
                    ids, texts, size = [], [], 0

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED)


def align_long(docs: DataFrame, pair: Pair, range_chars: int, fan_in: int = FAN_IN) -> DataFrame:
    """Alignments of texts whose ranges are encoded by different tasks and joined in a tree."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(pair)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for place, (text, byte, parts) in enumerate(_cut(row["text"], range_chars)):
                    yield pa.RecordBatch.from_pylist([row | {"text": text, "place": place, "byte": byte, "parts": parts}],
                                                     pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64()),
                                                                ("byte", pa.int64()), ("parts", pa.list_(pa.int64())), ("text", pa.string())]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, (a, a_end, b, b_end) = row.pop("text"), row.pop("parts")
                byte, sides = row.pop("byte"), []
                for part, start, encoded, spelled in (
                        (text[a:a_end], a, shared.value.encode_first, shared.value.first_bytes),
                        (text[b:b_end], b, shared.value.encode_second, shared.value.second_bytes)):
                    ids = encoded([part])[0] if part else []
                    if not _exact(ids, spelled, part):
                        sides = None
                        break
                    ids = np.array(ids, np.int64)
                    sides += [ids, _ends(ids, spelled, byte + len(text[:start].encode()))]
                part = None if sides is None else fragment(Tokens(*sides))
                yield _row(row, part)

    def _row(key: dict, part: Fragment | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([key | {"part": part and pickle.dumps(part, 5)}],
                                          pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64()), ("part", pa.binary())]))

    def join(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["place"])
        parts = [r["part"] for r in rows]
        joined = None if None in parts else reduce(compose, map(pickle.loads, parts))
        return pa.Table.from_batches([_row({k: rows[0][k] for k in ("row", "doc_id")} | {"place": rows[0]["place"] // fan_in}, joined)])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                groups = whole(pickle.loads(row["part"])) if row["part"] else close(NO_TOKENS)[0]
                yield (measure(groups, np.array([0, len(groups.a_sizes)]), len(shared.value.second_bytes))
                       .batch([row["doc_id"]], shared.value.code))

    ranges = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        cut, "row long, doc_id long, place long, byte long, parts array<long>, text string"), "text-ranges")
    schema = "row long, doc_id long, place long, part binary"
    parts = ranges.repartition("row", "place").mapInArrow(encode, schema)
    last = ranges.agg(F.max("place")).first()[0] or 0
    while True:
        parts = stored(parts, "fragments")
        if not last:
            return parts.mapInArrow(finish, ALIGNED)
        parts = parts.groupBy("row", F.floor(F.col("place") / fan_in)).applyInArrow(join, schema)
        last //= fan_in


def count_pairs(aligned: DataFrame, code: type) -> DataFrame:
    """(pair, docs): in how many rows of ``aligned`` each pair is linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            return pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(times)], ["pair", "docs"])

        _words.cache_clear()  # texts are aligned by now, and the worker needs the memory
        codes, times = np.empty(0, code), np.empty(0, np.int64)
        for batch in batches:
            new, new_times = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), code), return_counts=True)
            codes, times = gather(np.concatenate((codes, new)), np.concatenate((times, new_times)))
            if len(codes) > HELD_PAIRS:
                yield rows()
                codes, times = codes[:0], times[:0]
        yield rows()

    return aligned.select("pairs").mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))


def weigh_links(aligned: DataFrame, pair: Pair, slice_pairs: int = SLICE_PAIRS) -> DataFrame:
    """Adds n_best and count_sum, from the corpus-wide count of every link.

    ``aligned`` has a ``row`` that names each of its rows. Pairs of a single document stay out
    of the slices: a link counts 1 at first, and the slice that has its pair adds the rest.
    """
    spark, n_second, code = aligned.sparkSession, len(pair.second_bytes), pair.code
    counts = stored(count_pairs(aligned, code), "pair-counts")
    highest = np.zeros(len(pair.first_bytes), np.int64)
    for token, most in counts.groupBy(F.expr(f"pair div {n_second}")).agg(F.max("docs")).collect():  # a row per token
        highest[token] = most
    common = counts.where("docs > 1")
    slices = max(1, -(-common.count() // slice_pairs))

    def weighed(k: int) -> DataFrame:
        table = common.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == k).toPandas().sort_values("pair")
        shared = spark.sparkContext.broadcast((np.append(table.pair.to_numpy(code), code(2**32 - 1)),
                                               np.append(table.docs.to_numpy(np.int64), 1), highest))

        def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            _words.cache_clear()
            known, docs, highest = shared.value
            for batch in batches:
                times = batch.column("times").to_pylist()
                bounds = np.cumsum([0, *(len(t) // 4 for t in times)])
                codes = np.frombuffer(b"".join(batch.column("pairs").to_pylist()), code)
                times = np.frombuffer(b"".join(times), np.uint32).astype(np.int64)
                at = np.minimum(np.searchsorted(known[:-1], codes), len(known) - 1)
                more = np.where(known[at] == codes, docs[at] - 1, 0)
                most = highest[(codes // code(n_second)).astype(np.int64)]
                best = (more + 1 == most) & ((more > 0) | (k == 0))
                total = lambda x: pa.array(np.diff(np.append(0, np.cumsum(x))[bounds]), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in KEPT), total(times * best), total(times * (more + (k == 0)))],
                    [*KEPT, "n_best", "count_sum"])

        return aligned.mapInArrow(weigh, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                         "groups_sha256 string, n_best long, count_sum long")

    result = reduce(DataFrame.unionAll, map(weighed, range(slices)))
    if slices > 1:
        result = result.groupBy(*KEPT).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return result.drop("row")


def align_tokenizers(docs: DataFrame, first_path: str, second_path: str, range_chars: int = RANGE_CHARS,
                     slice_pairs: int = SLICE_PAIRS) -> DataFrame:
    """One row per document: tokens, groups, links, how common the links are, and a digest of the groups."""
    pair = Pair.of(TokenizerFile.read(first_path), TokenizerFile.read(second_path))
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.char_length("text") > range_chars
    aligned = align_short(docs.where(~is_long), pair).unionAll(align_long(docs.where(is_long), pair, range_chars))
    return weigh_links(stored(aligned.withColumn("row", F.monotonically_increasing_id()), "alignments"), pair, slice_pairs)
