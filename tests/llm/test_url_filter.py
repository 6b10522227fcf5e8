"""Dated list entries judged at each capture's own time."""

from __future__ import annotations

from yieldlab.llm.url_filter import judge_captures

# made-up list and captures
ENTRIES = [("bad.example", "spam", True, "2024-02-01"), ("bad.example", "spam", False, "2024-03-01"), ("BAD.example", "spam", True, "2024-05-01"),
           ("site.example/private", "adult", True, "2024-01-01"), (None, "spam", True, "2024-01-01"), ("x.example", "spam", True, None)]
CAPTURES = [(1, "http://bad.example/a", "2024-01-31", ""), (2, "https://www.bad.example:80/a?q", "2024-02-01", "spam"),
            (3, "http://bad.example", "2024-03-01", ""), (4, "http://BAD.example/", "2024-06-01", "spam"),
            (5, "http://site.example/private/x/y.html", "2024-02-01", "adult"), (6, "http://site.example/privateer", "2024-02-01", ""),
            (7, "http://notbad.example/", "2024-02-10", ""), (8, None, "2024-02-10", ""), (9, "http://bad.example", None, ""),
            (4, "http://BAD.example/", "2024-06-01", "spam"), (10, "http://x.example", "2024-06-01", "")]


def test_captures_meet_only_entries_in_force(spark):
    entries = spark.createDataFrame(ENTRIES, "pattern string, category string, listed boolean, since string")
    captures = spark.createDataFrame(CAPTURES, "page_id long, url string, fetched string, categories string")
    got = sorted((r.page_id, r.categories, r.allowed) for r in judge_captures(captures, entries).collect())
    assert got == sorted((i, c, c == "") for i, _, _, c in CAPTURES)
    assert judge_captures(captures.limit(0), entries).count() == 0
    assert judge_captures(captures, entries.limit(0)).where("allowed").count() == len(CAPTURES)
