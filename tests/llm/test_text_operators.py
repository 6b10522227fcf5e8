"""Row-wise text operators against plain Python on small made-up texts, odd rows included."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from yieldlab.llm import decontamination, packing, quality_classifier, quality_rules
from yieldlab.llm.html_text import extract_text, page_text
from yieldlab.llm.license_scan import Index, Notice, scan_licenses
from yieldlab.llm.token_counts import count_tokens
from yieldlab.llm.tokenizers import TokenizerFile, encode
from yieldlab.llm.words import LETTERS, runs, split_words

# made-up texts: licence lines, repeated lines and phrases, symbols, accents, special-token strings
TEXTS = [
    "All rights\nRESERVED. Licensed under CC-BY 4.0, cc by!", "general public license " * 3, "all rights all rights reserved",
    "Released under the MIT License.", "É “all rights reserved” é", "same line here\nsame line here\n\n \nother", "a b c a b c a b",
    "# $ * don't <|endoftext|> x|y It's fine!", "", None, " \t\n", "word " * 30000, "x" * 50000, "ß ½ 12ab-3c's İstanbul",
]
SPACED = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 4 else None, t, 0.5, True, "r") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], 0.5, True, "r")]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, kept boolean, row string")


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _by_text(df):
    return {4 if r.doc_id is None else r.doc_id: r for r in df.collect()}


def test_license_places(docs):
    got = scan_licenses(docs)
    assert got.count() == len(TEXTS) + 1 and scan_licenses(docs.limit(0)).count() == 0
    phrases = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
    for i, r in _by_text(got).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(TEXTS[i]))
        at = [(k, label) for label, p in phrases.items() for k in range(len(words)) if words[k: k + len(p.split())] == p.split()]
        first, last = (min(at)[0], max(at)[0]) if at else (None, None)
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(at), first, last)
        assert r.base_labels == ",".join(sorted({label for _, label in at})) and 0 <= r.score <= 1
    assert _by_text(got)[3].labels == "mit"


def test_notices_count_when_their_key_phrase_stands(spark):
    # made-up sentences around common notices, with invented names
    texts = {
        "Licensed under the Mozilla Public License v. 2.0": "mpl-2.0",
        "To the extent possible under law, Ada has waived all copyright and related or neighboring rights to this work.": "cc0",
        "To the extent possible under law, the Foo Bar Baz Project has waived all copyright and related rights to this work": "cc0",
        "To the extent possible under law, the seller disclaims all liability": "",
        "the seller waived all copyright": "",
        "mozilla public": "", "license": "", "Apache License 2.0": "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License)": "apache-2.0",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "made available under the terms of the Eclipse Public License v2.0": "epl",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "GNU Lesser General Public License; CC BY-SA 4.0": "cc-by,cc-by-sa,gpl,lgpl",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction": "mit",
    }
    rows = [(i, text) for i, text in enumerate(texts)] + [(100 + i, "plain words of the trade to all") for i in range(40)]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, wanted in enumerate(texts.values()):
        assert got[i].labels == wanted, rows[i]
        assert (got[i].score > 0) == bool(wanted)


def test_look_ups_find_every_key_phrase():
    rng = np.random.default_rng(3)
    notices = [Notice(str(k), " ".join(rng.choice(list("abcdef"), rng.integers(1, 5)))) for k in range(12)]
    for _ in range(50):  # whatever the weights, ties included
        index = Index({w: float(rng.integers(0, 4)) for w in "abcdef"}, notices)
        texts = [" ".join(rng.choice(list("abcdefg"), rng.integers(0, 40))) for _ in range(8)]
        _, _, run = next(runs(pa.array(texts)))
        words = split_words(run, LETTERS)
        for notice, (_, begin) in zip(notices, index.look_up(words, words.text_of())):
            key = notice.text.split()
            wanted = [at + k for at, text in zip(words.bounds, texts) for k in range(len(text.split()) - len(key) + 1)
                      if text.split()[k: k + len(key)] == key]
            assert begin.tolist() == wanted


def test_rule_statistics(docs):
    got = quality_rules.judge_quality(docs)
    assert got.count() == len(TEXTS) + 1 and quality_rules.judge_quality(docs.limit(0)).count() == 0
    for i, r in _by_text(got).items():
        text = TEXTS[i] or ""
        words = re.findall(SPACED, text)
        windows = [tuple(words[k: k + 3]) for k in range(len(words) - 2)]
        times = {w: windows.count(w) for w in set(windows)}
        repeated = {k + d for k, w in enumerate(windows) if times[w] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if re.search(SPACED, x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)
    assert quality_rules.keep_good(docs).columns == docs.columns


def test_trust_in_rules_is_recovered():
    random_ = np.random.default_rng(4)
    good = random_.random(40_000) < 0.8
    alarms, hits = np.array([0.02, 0.05, 0.1, 0.01]), np.array([0.8, 0.6, 0.7, 0.5])
    votes = np.where(random_.random((len(good), 4)) < np.where(good[:, None], alarms, hits), -1, 1)
    votes[random_.random(votes.shape) < 0.2] = 0
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    trust = quality_rules.estimate_trust(patterns, counts)
    np.testing.assert_allclose(trust.hits, hits, atol=0.08)
    np.testing.assert_allclose(trust.false_alarms, alarms, atol=0.03)
    assert trust.good == pytest.approx(0.8, abs=0.03)


def test_classifier_on_held_out_texts(spark, small_dir, docs):
    table, labels = (spark.read.parquet(f"{small_dir}/{x}.parquet") for x in ("documents", "labels"))
    held_out = quality_classifier.fold(table.doc_id, 3) == 1
    weights = quality_classifier.train(table, labels.join(table.where(~held_out).select("doc_id"), "doc_id", "left_semi"))
    scored = quality_classifier.score_quality(table.where(held_out), weights).join(labels, "doc_id").toPandas()
    assert ((scored.score >= 0.5) == scored.quality).mean() > 0.95
    odd = quality_classifier.score_quality(docs, weights).toPandas()
    assert len(odd) == len(TEXTS) + 1 and odd.score.between(0, 1).all()
    assert quality_classifier.keep_good(docs, weights).columns == docs.columns
    unlabelled = quality_classifier.train(docs, labels.limit(0))
    assert set(quality_classifier.score_quality(docs, unlabelled).toPandas().score) == {0.5}


def test_token_counts_use_the_cache(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    expected = [len(x) for x in encode(TokenizerFile.read(path), [t or "" for t in TEXTS])]
    for part in (docs.limit(0), docs.where("doc_id < 5"), docs, docs):  # the last run finds all counts stored
        for i, r in _by_text(count_tokens(part, path, str(tmp_path / "cache"))).items():
            assert (r.n_bytes, r.n_tokens) == (len((TEXTS[i] or "").encode()), expected[i])
    assert count_tokens(docs, path, str(tmp_path / "cache")).count() == len(TEXTS) + 1
    assert spark.read.parquet(str(tmp_path / "cache")).select("content").distinct().count() == len(set(t or "" for t in TEXTS))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_pieces(docs, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ids = [x + [1] for x in encode(TokenizerFile.read(path), [t or "" for t in TEXTS])]
    rows = packing.pack_documents(docs, path).collect()
    assert packing.pack_documents(docs.limit(0), path).count() == 0
    for i in range(len(TEXTS)):
        own = sorted((r for r in rows if (4 if r.doc_id is None else r.doc_id) == i), key=lambda r: r.start)
        assert sum(r.length for r in own) == len(ids[i]) * (2 if i == 0 else 1)
        for r in own:
            part = ids[i][r.start: r.start + r.length]
            assert r.start == 4096 * r.piece and r.length == min(4096, len(ids[i]) - r.start)
            assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 4096 and len(sequences) <= sum(sequences.values()) // 4096 + 2


def test_reordered_passages_are_found(spark):
    pick = random.Random(2)
    word = lambda: "".join(pick.choices("abcdefgh", k=6))
    items = [[word() for _ in range(40)] for _ in range(6)]
    filler = lambda: " ".join(word() for _ in range(200))
    moved = items[0][20:] + items[0][:20]
    rows = [(0, filler() + " " + " ".join(moved) + " " + filler()), (1, filler()), (2, " ".join(items[1]).upper()), (3, None), (4, ""),
            (5, filler() + " " + " ".join(items[2][:12])), (None, " ".join(items[3]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] * 2 + [(9, None), (10, "the")],
                                      "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.matched_words, r.n_matches) for r in decontamination.contaminated_pairs(docs, benchmark).collect()}
    assert got == {(0, 0): (40, 2), (2, 1): (40, 1), (None, 3): (40, 1)}
    assert sorted(r.doc_id for r in decontamination.decontaminate(docs, benchmark).collect()) == [1, 3, 4, 5]
    assert decontamination.contaminated_pairs(docs, benchmark.limit(0)).count() == 0


def test_page_layout(spark):
    html = """<title>no</title><h1>Head  line</h1><p>One <b>two</b><br>three<p>four<ul><li>a<li>b<ol><li>x<li>y</ol></ul>
      <div style="display:none">no</div><table><tr><th>Name<th>N<tr><td>alpha<td>1</table>tail &amp; 3 < 4<!-- no --></i>"""
    lines = [x for x in page_text(html).split("\n") if x]
    assert lines == ["Head line", "One two", "three", "four", "- a", "- b", "  1. x", "  2. y", "Name   N", "alpha  1", "tail & 3 < 4"]
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (None, "u", "<div>" * 5000 + "deep")], "page_id long, url string, html string")
    assert [r.text for r in extract_text(pages).collect()][1:] == ["", "deep"]


def test_cells_that_span_rows_and_columns():
    page = """<table><tr><th rowspan=2>Site<th colspan=2>Yield in tonnes<tr><th>2020<th>2021<tr><td>Ames<td>1<td>22</table>"""
    assert page_text(page).split("\n") == ["Site  Yield in tonnes", "      2020  2021", "Ames  1     22"]
    assert page_text("<table><tbody><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d<td>e</table>") == "a  b\n   c\nd  e"
    assert page_text("<table><tr><td colspan=1000>a<td rowspan=x colspan=-1>b<tr></table>") == "a  b"
    rng = random.Random(5)
    for _ in range(200):  # every cell begins where the columns that are still free begin
        taken, html, column_of = set(), "<table>", {}
        for y in range(5):
            x, html = 0, html + "<tr>"
            for k in range(rng.randint(1, 4)):
                wide, high = rng.randint(1, 3), rng.randint(1, 3)
                while (x, y) in taken:
                    x += 1
                taken |= {(x + i, y + j) for i in range(wide) for j in range(high)}
                name = f"{y}{k}" + "x" * rng.randint(0, 3)
                column_of[name], html, x = x, f"{html}<td colspan={wide} rowspan={high}>{name}", x + wide
        found = {m[0]: m.start() for line in page_text(html).split("\n") for m in re.finditer(r"\w+", line)}
        assert found.keys() == column_of.keys()
        order = sorted({(column_of[name], at) for name, at in found.items()})
        assert len(order) == len(set(column_of.values())) and order == sorted(order, key=lambda x: x[1])


def test_what_can_be_seen():
    assert page_text('<p style="visibility:hidden">no <b style="visibility: visible">yes</b> no') == "yes"
    assert page_text('<table style="visibility:hidden"><tr><td>no<td style="visibility:visible">yes</table>').split() == ["yes"]
    assert page_text('<p style="backface-visibility:hidden">yes<i style="display:none"><b style="visibility:visible">no') == "yes"
    assert page_text("<dialog>no</dialog><dialog open>yes</dialog>") == "yes"
    assert page_text("<svg><text><![CDATA[a < b &amp; c]]></text></svg>") == "a < b &amp; c"
    assert page_text("x<![CDATA[no]]>y<svg><text><![CDATA[cut").split() == ["xy"]


def test_list_numbers():
    assert page_text("<ol start=4><li>a<li value=9>b<li>c</ol>") == "4. a\n9. b\n10. c"
    assert page_text("<ol reversed><li>a<li>b</ol>") == "2. a\n1. b"
    assert page_text("<ol start=x><li value=99999999999>a</ol>") == "1. a"


def test_pages_repeated_and_with_other_columns(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a", "x")] * 2, "page_id long, url string, html string, text string")
    assert [tuple(r) for r in extract_text(pages).collect()] == [(1, "u", "a")] * 2
    assert extract_text(pages.limit(0)).count() == 0


def test_head_without_end_tag():
    assert page_text("<head><title>T</title><h1>Hi</h1><p>text").split() == ["Hi", "text"]
    assert page_text("<html><head>\n<meta charset=utf-8><style>p {}</style>\nplain <b>text</b>") == "plain text"


def test_text_of_formulas_and_drawings():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow><annotation>no</annotation></semantics></math>"
    assert page_text(f"<p>so {formula} holds") == "so x=1 holds"
    drawing = "<svg><title/><defs/><desc>no</desc><defs><text>no</text></defs><rect/><text>May</text><text>June</text></svg>"
    assert page_text(drawing + "after").split() == ["May", "June", "after"]


def test_deeply_nested_pages():
    for tag in ("font", "div", "table><tr><td", "ul><li"):
        text = page_text(f"<{tag}>" * 1000 + "<script>no()</script><b hidden>no</b><i>deep</i>")
        assert text.split()[-1] == "deep" and "no" not in text
