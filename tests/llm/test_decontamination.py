"""Greedy tiling against a plain version, and benchmark items that are changed, reordered or repeated."""

from __future__ import annotations

import random

import numpy as np
import pytest

from yieldlab.llm.decontamination import SHORTEST, contaminated_pairs, decontaminate, tile


def _tiles(item, text):
    """All tiles by looking at every pair of places again after each tile."""
    item, text, found = list(item), list(text), []
    while True:
        best = (SHORTEST - 1, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] is not None:
                    n += 1
                best = max(best, (n, i, j), key=lambda x: x[0])
        n, i, j = best
        if n < SHORTEST:
            return found
        found.append(best)
        item[i: i + n] = text[j: j + n] = [None] * n


@pytest.mark.parametrize("letters", [1, 2, 4, 9])
def test_tiles_match_plain_search(letters):
    pick = random.Random(letters)
    for _ in range(60):
        item, text = ([pick.randrange(letters) + 10**9 for _ in range(pick.randrange(top))] for top in (25, 45))
        assert tile(np.array(item, np.uint64), np.array(text, np.uint64)) == _tiles(item, text)


def test_repetitions_take_little_memory():
    assert tile(np.full(200, 7, np.uint64), np.full(1_000_000, 7, np.uint64)) == [(200, 0, 0)]


def test_changed_and_reordered_items(spark):
    pick = random.Random(2)
    word = lambda: "".join(pick.choices("abcdefgh", k=6))
    item = [word() for _ in range(40)]
    changed = [word() if k % 5 == 4 else x for k, x in enumerate(item)]
    reordered = [x for k in range(36, -1, -4) for x in item[k: k + 4]]
    chance = [x for k in range(0, 24, 3) for x in [*item[k: k + 3], word()]]  # 60 % in runs of three
    filler = [word() for _ in range(300)]
    texts = [changed, reordered, chance, filler, item[:19], item[:20]]
    rows = [(k, " ".join(filler[:150] + x + filler[150:]), "x") for k, x in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (8, None, "x"), (9, "", "x")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(filler[:4])), (3, "")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.matched_words, r.longest_match) for r in contaminated_pairs(docs, benchmark).collect())
    assert got == [(0, 1, 32, 4), (0, 1, 32, 4), (1, 1, 40, 4), (5, 1, 20, 20)]
    assert sorted(r.doc_id for r in decontaminate(docs, benchmark).collect()) == [2, 3, 4, 8, 9]
