"""Filter interactions against running every order of the filters in plain Python."""

from __future__ import annotations

import random
import re
from itertools import permutations

from yieldlab.llm.filter_audit import audit_filters, store_failures, with_labels


def _rows():
    """Made-up texts that fail none to all of the filters, with copies, nulls and repeated ids."""
    pick = random.Random(4)
    rows = []
    for i in range(120):
        words = ["".join(pick.choices("abcdefgh", k=4)) for _ in range(pick.choice((5, 150, 199, 200, 260)))]
        if pick.random() < 0.4:
            words = words[: len(words) // 3] * 3
        if pick.random() < 0.4:
            words = [w.title() for w in words]
        if pick.random() < 0.3:
            words.append(pick.choice("#$%&*|"))
        rows.append((i, " ".join(words), pick.choice(("a", "b", None))))
    rows += [(200 + i, rows[i][1], "a") for i in range(0, 60, 3)]
    return [*rows, (300, None, "c"), (301, "", "c"), (None, rows[0][1], "a"), (None, None, None), rows[5]]


def _failures(rows):
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {f for f, failed in (("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
                                   ("C", 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)), ("D", re.search("[#$%&*|]", text)),
                                   ("E", i is not None and first[text] < i)) if failed}


def _expected(rows, good, toxic):
    failures, result = list(_failures(rows)), {}
    for part in {r[2] or "" for r in rows}:
        own = [(r[0], f) for r, f in zip(rows, failures) if (r[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [x for x in left if f in x[1]], [x for x in left if f not in x[1]]
                shapley[f] += len(gone)
                result[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in x[1] for x in own) - len(gone), sum(x[1] == {f} for x in own),
                    sum(x[0] in good for x in gone), sum(x[0] in toxic for x in gone)]
        for (p, order, step), values in result.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return {key: tuple(values) for key, values in result.items()}


def _audit(docs, labels):
    rows, failures = store_failures(docs)
    return audit_filters(with_labels(rows, labels), failures)


def test_every_order(spark):
    rows = _rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, source string, part string, row int").repartition(5)
    labels = spark.createDataFrame([(i, i % 2, i % 5 == 0 or None) for i in range(0, 250, 2)] + [(4, 1, True), (7, 1, False), (7, 1, None), (None, 1, True)],
                                   "doc_id long, quality int, toxic boolean").selectExpr("doc_id", "quality", "cast(toxic as int) toxic")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in _audit(docs, labels).collect()}
    good, toxic = {4, 7}, {i for i in range(0, 250, 10)} | {4}
    assert got == _expected(rows, good, toxic)


def test_empty_and_clean_tables(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{'ab'[i % 2]}{'x' * i}" for i in range(250)), "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert _audit(docs.limit(0), labels).count() == 0
    rows = _audit(docs, labels).collect()
    assert len(rows) == 600 and {tuple(r)[3:] for r in rows} == {(1, 0, 0, 0, 0, 0, 0)}
