"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from yieldlab.llm.graph import connected_components
from yieldlab.llm.near_duplicates import PLACES, candidate_links, keep_firsts, near_duplicates, super_minhash


def _shingles(text, size):
    words = re.findall(r"[^ \t-\r]+", (text or "").lower())
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i: i + size]) for i in range(len(words) - size + 1)}


def _expected(rows, size, percent):
    sets, group = {i: _shingles(t, size) for i, t in rows}, {i: i for i, _ in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def _texts():
    """Made-up texts: copies with one to thirty words changed, so that some links are just missed."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefgh", k=5))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(150)]
        for changes in (0, 0, 1, 2, 3, 4, 5, 6, 8, 12, 30):
            copy = list(base)
            for at in pick.sample(range(150), changes):
                copy[at] = word()
            texts.append(" ".join(copy))
    return [*texts, "", None, "one", "ONE", "two words", "a b c", "x " * 9000, "x " * 40]


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_groups_match_all_pairs(spark, size, percent):
    rows = list(enumerate(_texts()))
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, bands string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size, percent).collect()}
    assert got == _expected(rows, size, percent)


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("yieldlab.llm.near_duplicates.BLOCK", 1500)
    rows = list(enumerate(_texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, 3, 85).collect()}
    assert got == _expected(rows, 3, 85)


def test_near_copies_are_linked_among_many_others_in_their_band(spark):
    random_ = np.random.default_rng(3)
    places = random_.integers(0, 256, (44, PLACES), np.uint8)
    places[40:42, :35] = places[0, :35]  # a quarter like the smallest document
    places[41, 35:] = places[40, 35:]
    places[43, :120] = places[42, :120]
    rows = [(i, [7], bytearray(x.tobytes())) for i, x in enumerate(places)]
    classes = spark.createDataFrame(rows, "doc_id long, bands array<long>, places binary")
    assert {tuple(sorted(x)) for x in candidate_links(classes).collect()} == {(40, 41), (42, 43)}


def test_links_grow_with_the_rows_of_a_group(spark):
    random_ = np.random.default_rng(4)
    base = random_.integers(0, 256, PLACES, np.uint8)
    places = np.where(random_.random((600, PLACES)) < 0.17, random_.integers(0, 256, (600, PLACES), np.uint8), base)
    places[0, 5:] = random_.integers(0, 256, PLACES - 5)  # shares a band with many, and little else
    rows = [(i, [int.from_bytes(bytes([k, *x[k: k + 5]])) for k in range(0, PLACES, 5)], bytearray(x.tobytes()))
            for i, x in enumerate(places)]
    for n in (300, 600):
        links = candidate_links(spark.createDataFrame(rows[:n], "doc_id long, bands array<long>, places binary"))
        assert connected_components(links).where("component = 1").count() >= 0.99 * n
        assert links.distinct().count() < 6 * n


def test_kept_rows(spark):
    rows = [(3, "a b c d e f"), (1, "A b c d e f"), (1, "A b c d e f"), (None, "a b c d e f"), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    assert sorted(map(str, keep_firsts(docs).collect())) == sorted(map(str, docs.distinct().where("doc_id is null or doc_id <> 3").collect()))
    assert keep_firsts(docs.limit(0)).count() == 0


def test_signature_estimates_similarity():
    values = np.random.default_rng(0).integers(1, 2**63, 900, np.uint64)
    shares = [(super_minhash(values[k: k + 300]) == super_minhash(values[k + 60: k + 360])).mean() for k in range(0, 500, 5)]
    assert np.mean(shares) == pytest.approx(240 / 360, abs=0.03)
    assert (super_minhash(values[:1]) == super_minhash(values[:1])).all()


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(170, 171), (171, 170), (180, 180)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 160)}, 170: 170, 171: 170}
