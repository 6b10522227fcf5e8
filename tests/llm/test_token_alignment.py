"""Token alignment against plain Python on small made-up texts, whole and in ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest

from yieldlab.llm.token_alignment import Pair, Tokens, align_tokenizers, compose, fragment, whole
from yieldlab.llm.tokenizers import TokenizerFile

# made-up texts: special-token strings, accents, a space mark, runs of spaces, no spaces at all
TEXTS = ["The aligned tokenizers don't agree.", "a  b\n c\t d  ", " lead", "trail ", "<|endoftext|> <s> x", "É½ ﬁ 日本語テキスト", "▁x y",
         "", None, "0", "\x00 z\r\n", "".join(random.Random(3).choices("abcdefghij", k=3000)), "x" * 5000, "  ", " \t ▁ ",
         "The aligned " * 400, "ab1,cd;" * 300]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _groups(text, pair):
    """Groups of (first ids, second ids), one token at a time."""
    if not text or "▁" in text:
        return []
    text = " " + text
    sides = [(pair.encode_first([text])[0], pair.first_bytes), (pair.encode_second([text])[0], pair.second_bytes)]
    ends = []
    for ids, spelled in sides:
        at, own = 0, {}
        for k, i in enumerate(ids):
            at += len(spelled[i])
            own[at] = k + 1
        assert at == len(text.encode())
        ends.append(own)
    a = b = 0
    groups = []
    for end in sorted(ends[0].keys() & ends[1].keys()):
        groups.append((sides[0][0][a: ends[0][end]], sides[1][0][b: ends[1][end]]))
        a, b = ends[0][end], ends[1][end]
    return groups


def _expected(texts, pair):
    found = {i: _groups(t, pair) for i, t in texts}
    links = {i: [(a, b) for x, y in groups for a in x for b in y] for i, groups in found.items()}
    count = Counter(link for own in links.values() for link in set(own))
    highest = {}
    for (a, _), n in count.items():
        highest[a] = max(n, highest.get(a, 0))
    result = {}
    for i, groups in found.items():
        shown = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        result[i] = (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links[i]),
                     sum(count[link] == highest[link[0]] for link in links[i]), sum(count[link] for link in links[i]),
                     hashlib.sha256(shown.encode()).hexdigest() if groups else "")
    return result


@pytest.mark.parametrize("range_chars, slice_pairs", [(50_000, 4_000_000), (40, 300), (7, 4_000_000)])
def test_links_match_plain_python(spark, paths, range_chars, slice_pairs):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in align_tokenizers(docs, *paths, range_chars, slice_pairs).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()}
    assert got == _expected([r[:2] for r in rows], Pair.of(*map(TokenizerFile.read, paths)))


def test_odd_rows(spark, paths):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text"), (None, None)], "doc_id long, text string")
    rows = align_tokenizers(docs, *paths).collect()
    assert sorted((r.n_links, r.count_sum) for r in rows) == [(0, 0), (2, 6), (2, 6), (2, 6)]
    assert align_tokenizers(docs.limit(0), *paths).count() == 0


def test_joining_fragments_is_associative():
    pick = np.random.default_rng(5)
    for _ in range(200):
        size = 60
        ends = [np.append(np.flatnonzero(pick.random(size - 1) < p) + 1, size) for p in (0.3, 0.2)]
        ids = [np.arange(len(e)) for e in ends]
        cuts = [[0, *np.sort(pick.integers(0, len(e) + 1, 3)), len(e)] for e in ends]
        parts = [fragment(Tokens(ids[0][a:a2], ends[0][a:a2], ids[1][b:b2], ends[1][b:b2]))
                 for a, a2, b, b2 in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])]
        expected = whole(fragment(Tokens(ids[0], ends[0], ids[1], ends[1])))
        left = reduce(compose, parts)
        right = compose(parts[0], compose(compose(parts[1], parts[2]), parts[3]))
        for joined in (left, right):
            assert all(np.array_equal(x, y) for x, y in zip(whole(joined), expected))
