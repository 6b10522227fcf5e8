"""Words of UTF-8 texts as 64-bit hashes, found on whole Arrow buffers.

A text column arrives in a task as one buffer of bytes with offsets. Word
borders, hashes and windows are computed for many texts at once with numpy, so
no text becomes a Python string. Texts are taken in runs of bounded size; a run
holds at least one text, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

RUN_BYTES = 2_000_000
HASH_BYTES = 1_000_000  # word bytes hashed at once, which bounds the scratch arrays

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)

_SPACES = (0x20, *range(0x09, 0x0E))


def byte_kinds(**members) -> np.ndarray:
    """A table from byte to kind: 0 separates words, any other kind belongs to them."""
    table = np.ones(256, np.uint8)
    for value, group in enumerate(members.values()):
        table[list(group)] = value
    return table


#: Everything but ASCII white space belongs to a word.
SPACED = byte_kinds(separators=_SPACES)
#: Letters, digits and all non-ASCII characters belong to a word.
LETTERS = byte_kinds(separators=[b for b in range(128) if not chr(b).isalnum()])
#: Like LETTERS, with runs of punctuation as words of a second kind.
LETTERS_AND_MARKS = np.where(SPACED == 0, 0, np.where(LETTERS == 1, 1, 2)).astype(np.uint8)
#: Lines: everything but the line feed.
LINES = byte_kinds(separators=(0x0A,))
#: ASCII upper case to lower case.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts(NamedTuple):
    """Consecutive texts: their bytes, and where each begins (one border more than texts)."""

    data: np.ndarray
    offsets: np.ndarray

    def counts(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


class Words(NamedTuple):
    """Words in text order: hash, byte borders, and each text's first word (one border more)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def runs(column: pa.Array, limit: int = RUN_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """(first row, end row, texts) in pieces of about ``limit`` bytes; null texts are empty."""
    column = column.fill_null("").cast(pa.large_binary())
    if not len(column):
        return
    _, borders, data = column.buffers()
    offsets = np.frombuffer(borders, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, Texts(data[offsets[first]: offsets[end]], offsets[first: end + 1] - offsets[first])
        first = end


def split_words(texts: Texts, kinds: np.ndarray = SPACED, fold: bool = True) -> Words:
    """The words of each text; ``fold`` lower-cases A-Z."""
    kind = kinds[texts.data]
    border = borders(texts, kind)
    return cut_words(texts, FOLD[texts.data] if fold else texts.data, kind, border)


def borders(texts: Texts, kind: np.ndarray) -> np.ndarray:
    """Flags the bytes where a text begins or the kind changes (and the end)."""
    border = np.zeros(len(kind) + 1, bool)
    border[1:-1] = kind[1:] != kind[:-1]
    border[texts.offsets] = True
    return border


def cut_words(texts: Texts, data: np.ndarray, kind: np.ndarray, border: np.ndarray) -> Words:
    """The pieces of ``data`` between borders, without those of kind 0."""
    cuts = np.flatnonzero(border)
    starts, ends = cuts[:-1], cuts[1:]
    inside = kind[starts] > 0
    starts, ends = starts[inside], ends[inside]
    return Words(hash_pieces(data, starts, ends), starts, ends, np.searchsorted(starts, texts.offsets))


def hash_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty piece of ``data``."""
    lengths = ends - starts
    out = np.empty(len(starts), np.uint64)
    total = np.concatenate(([0], np.cumsum(lengths)))
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(total, total[at] + HASH_BYTES, "right")) - 1)
        size, n = lengths[at:to], int(total[to] - total[at])
        heads = total[at:to] - total[at]
        place = np.arange(n) - np.repeat(heads, size)
        powers = np.cumprod(np.full(int(size.max()), _BASE))
        values = _BYTE_VALUES[data[place + np.repeat(starts[at:to], size)]] * powers[place]
        out[at:to] = mix(np.add.reduceat(values, heads) + size.astype(np.uint64))
        at = to
    return out


def hash_word(word: str, fold: bool = True) -> int:
    """The hash that :func:`split_words` gives to this word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(hash_pieces(FOLD[data] if fold else data, np.array([0]), np.array([len(data)]))[0])


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words within one text, and the first word of each."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    text = words.text_of()
    first = np.flatnonzero(text[:n] == text[size - 1:])
    return chain(words.hashes, first, size), first


def chain(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """One hash for each sequence of ``size`` hashes that begins at ``first``."""
    value = np.full(len(first), size, np.uint64)
    for k in range(size):
        value = mix(value * _STEP + hashes[first + k])
    return value


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each text's distinct windows, sorted; a shorter text is one window, a wordless one has none."""
    hashes, first = windows(words, size)
    borders = np.searchsorted(first, words.bounds)
    out = []
    for i, n in enumerate(np.diff(words.bounds)):
        if n >= size:
            out.append(distinct(hashes[borders[i]: borders[i + 1]]))
        else:
            out.append(chain(words.hashes, words.bounds[i: i + 1], int(n)) if n else np.empty(0, np.uint64))
    return out
