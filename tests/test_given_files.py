"""Training from given files, reuse of cleaned genotypes, and the order of relationship columns."""

from __future__ import annotations

import pytest

from yieldlab.operators import genomic as gx
from yieldlab.operators import genotype as g


def test_first_seen_order(spark):
    sets = [[("E2", "b"), ("E1", "c"), ("E2", "a")], [("E0", "a"), ("E0", "d"), ("E0", "c")], [("E9", "b"), ("E1", "a"), ("E1", "0"), ("E1", None)]]
    found = gx.first_seen(*(spark.createDataFrame(s, "env string, hybrid string") for s in sets))
    assert [r.hybrid for r in found.orderBy("position").collect()] == ["c", "a", "b", "d", "0"]
