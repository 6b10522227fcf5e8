"""Relationship matrix as model features: square CSV layout, restriction to known hybrids, row join."""

from __future__ import annotations
from yieldlab.operators import genomic as gx


def _long(spark, names, values):
    rows = [(a, b, values[i][j], j) for i, a in enumerate(names) for j, b in enumerate(names)]
    return spark.createDataFrame(rows, "hybrid_a string, hybrid_b string, g double, pos_b long")


def test_restriction_keeps_matrix_order(spark):
    # made-up 4 x 4 matrix and hybrid list for the test
    names = ["c", "a", "b", "d"]
    values = [[float(10 * i + j) for j in range(4)] for i in range(4)]
    g = _long(spark, names, values)
    known = spark.createDataFrame([("a",), ("x",), ("c",), ("c",)], "hybrid string")
    feats = {r.hybrid: r.G_values for r in gx.relationship_features(g, known).collect()}
    assert feats == {"c": [0.0, 1.0], "a": [10.0, 11.0]}
    names_df = gx.relationship_feature_names(g, known).orderBy("position").collect()
    assert [r.feature for r in names_df] == ["c_G", "a_G"]
    # without column positions the order is by name
    by_name = {r.hybrid: r.G_values for r in
               gx.relationship_features(g.drop("pos_b"), known).collect()}
    assert by_name == {"c": [1.0, 0.0], "a": [11.0, 10.0]}


def test_matrix_cells_are_shuffled_once(spark):
    # made-up 3 x 3 matrix for the test
    g = _long(spark, ["c", "a", "b"], [[float(10 * i + j) for j in range(3)] for i in range(3)])
    known = spark.createDataFrame([("a",), ("c",)], "hybrid string")
    for cells in (g, g.drop("pos_b")):
        plan = gx.relationship_features(cells, known)._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(hybrid_a" in plan and "hashpartitioning(hybrid_b" not in plan
        assert "SortMergeJoin" not in plan
