"""Hybrid stability against SQL, and the law for hybrids grown everywhere."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same
from yieldlab.plans import stability


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same(stability.hybrid_stability(spark, data_dir), data_dir, stability.HYBRID_STABILITY_SQL, rel=1e-7, key_cols=["hybrid"])


def test_slopes_average_one_when_all_hybrids_are_everywhere(spark):
    # made-up yields: three hybrids in four environments
    rows = [(f"E{e}", f"H{h}", float(10 + e * h + (e * 7 + h * 3) % 5)) for e in range(4) for h in range(3)]
    pairs = spark.createDataFrame(rows, "env string, hybrid string, yield_mg_ha double")
    got = stability.response_to_environments(pairs)
    assert got.agg(F.avg("slope")).first()[0] == pytest.approx(1) and got.where("deviation is null").isEmpty()
    lone = stability.response_to_environments(pairs.where("env = 'E1'").withColumn("yield_mg_ha", F.when(F.col("hybrid") != "H0", 3.0)))
    assert sorted(map(tuple, lone.collect())) == [("H1", 1, 3.0, None, None), ("H2", 1, 3.0, None, None)]
