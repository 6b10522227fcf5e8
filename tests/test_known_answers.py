"""Small hand-made tables with known answers."""

from __future__ import annotations

import numpy as np
import pytest

from yieldlab.operators import genomic
from yieldlab.operators.phenotype import yield_pairs
from yieldlab.plans import environment, trials


def _cells(spark, calls):
    rows = [(h, f"S1_{k}", 1, k, float(d)) for h, own in calls.items() for k, d in enumerate(own)]
    return spark.createDataFrame(rows, "hybrid string, snp string, chr int, pos int, dosage double")


def test_unrelated_pairs_stay_in_the_relationship_matrix(spark):
    # two markers with mean 1: the first two hybrids differ from the last two in separate markers
    cells = _cells(spark, {"a": [0, 1], "b": [2, 1], "c": [1, 0], "d": [1, 2]})
    got = {(r.hybrid_a, r.hybrid_b): r.g for r in genomic.relationship_matrix(cells).collect()}
    assert len(got) == 16 and got["a", "c"] == 0 and got["a", "b"] == -1 and got["a", "a"] == 1
    known = spark.createDataFrame([("a",), ("c",), ("unknown",)], "hybrid string")
    part = {(r.hybrid_a, r.hybrid_b): r.g for r in genomic.relationship_matrix(cells, known).collect()}
    assert part == {k: v for k, v in got.items() if set(k) <= {"a", "c"}}
    arrays = genomic.relationship_features(genomic.relationship_matrix(cells), known).collect()
    assert {r.hybrid: r.G_values for r in arrays} == {"a": [1, 0], "c": [0, 1]}


def test_products_in_several_tiles(spark):
    from yieldlab.operators.matrices import gram_pairs
    values = np.random.default_rng(1).normal(size=(37, 5))
    rows = spark.createDataFrame([(str(i), v.tolist()) for i, v in enumerate(values)], "hybrid string, values array<double>")
    got = gram_pairs(rows, block=10).collect()
    assert len(got) == 37 * 37
    for r in got:
        assert r.value == pytest.approx(values[int(r.hybrid_a)] @ values[int(r.hybrid_b)])


def test_estimates_never_exceed_the_rows(spark, small_dir):
    rows = {r.env: r["count"] for r in spark.read.parquet(f"{small_dir}/plot_yield.parquet").groupBy("env").count().collect()}
    for r in environment.approx_env_hybrid_counts(spark, small_dir).collect():
        assert r.n_hybrids <= rows[r.env] and r.n_plots <= rows[r.env]


def test_city_names_lose_all_white_space_around_them(spark, tmp_path):
    spark.createDataFrame([("A_2020", "\t  Ames Iowa \n")], "env string, city string").selectExpr(
        "env", "2020 year", "'' field_location", "city", "'' farm", "'' treatment", "0D weather_station_lat",
        "0D weather_station_lon", "'' date_planted", "true irrigated", "'' previous_crop").write.parquet(
        str(tmp_path / "trial_env.parquet"))
    assert trials.trial_meta_clean(spark, str(tmp_path)).first().city == "Ames Iowa"


def test_one_tile_is_returned_in_parts(spark):
    from yieldlab.operators.matrices import gram_pairs
    values = np.random.default_rng(2).integers(-3, 4, (300, 4)).astype(float)  # more pairs than a task returns at once
    rows = spark.createDataFrame([(str(i), v.tolist()) for i, v in enumerate(values)], "hybrid string, values array<double>")
    got = {(int(r.hybrid_a), int(r.hybrid_b)): r.value for r in gram_pairs(rows).collect()}
    assert len(got) == 300 * 300 and all(v == values[a] @ values[b] for (a, b), v in got.items())


def test_plots_are_written_once_for_yield_means(spark):
    plots = [("A_2020", "H1", 1, 4.0), ("A_2020", "H1", 1, 4.0), ("A_2020", "H1", 2, None), ("A_2020", "H1", 3, 7.0), ("B_2020", "H1", 4, None)]
    means = yield_pairs(spark.createDataFrame(plots, "env string, hybrid string, plot_id long, yield_mg_ha double"))
    assert sorted(means.collect()) == [("A_2020", "H1", 5.5), ("B_2020", "H1", None)]
    assert means._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
