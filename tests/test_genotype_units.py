"""Hand-made genotype matrices for recoding, imputation and linkage pruning."""

from __future__ import annotations

from pyspark.sql import functions as F

from yieldlab.operators import genotype as g

SCHEMA = "hybrid string, snp string, dosage double"


def _calls(spark, columns: dict[str, list]):
    rows = []
    for snp, values in columns.items():
        for i, v in enumerate(values):
            rows.append((f"H{i}/T{i % 2}", snp, v))
    return spark.createDataFrame(rows, SCHEMA)


def test_recode_and_half_even_fill(spark):
    # fill of S1_10 is the mean of recoded (1, 2) = 1.5 -> 2 (half to even);
    # fill of S1_20 is mean of (1, 0) = 0.5 -> 0.
    calls = _calls(spark, {"S1_10": [0.0, 1.0, None, 1.0], "S1_20": [0.0, 0.5, None, 0.5]})
    stats = {r.snp: r for r in g.marker_stats(g.recode(calls)).collect()}
    assert stats["S1_10"].fill == 2.0
    assert stats["S1_20"].fill == 0.0
    cells = {(r.hybrid, r.snp): r.dosage
             for r in g.impute(g.recode(calls), g.marker_stats(g.recode(calls))).collect()}
    assert cells[("H2/T0", "S1_10")] == 2.0
    assert cells[("H0/T0", "S1_20")] == 1.0


def test_no_marker_over_cutoff_drops_none(spark):
    calls = _calls(spark, {"S1_1": [0.0, 1.0, 1.0, 0.0], "S2_1": [1.0, None, 0.0, 0.0]})
    stats = g.marker_stats(g.recode(calls))
    assert stats.where("pass_missing").count() == 2


def test_all_zero_marker_survives_maf(spark):
    calls = _calls(spark, {"S1_1": [0.0] * 6, "S1_2": [0.5] * 6})
    stats = {r.snp: r for r in g.marker_stats(g.recode(calls)).collect()}
    assert stats["S1_1"].allele_freq == 0.5 and stats["S1_1"].pass_maf
    assert stats["S1_1"].single_valued
    assert not stats["S1_2"].pass_maf


def test_greedy_pruning_keeps_first_far_copy_and_independent(spark):
    a = [0.0, 1.0, 0.5, 1.0, 0.0, 0.5, 1.0, 0.0]
    b = [1.0, 1.0, 0.0, 0.0, 0.5, 0.5, 1.0, 0.0]
    calls = _calls(spark, {
        "S1_1000": a,          # first: kept
        "S1_200000": a,        # copy within 500 kb of the first: dropped
        "S1_900000": a,        # copy 899 kb from the first, 700 kb from the second: kept
        "S1_950000": b,        # independent: kept
    })
    qc = g.run_qc(calls)
    kept = sorted(r.snp for r in qc.kept.collect())
    assert kept == ["S1_1000", "S1_900000", "S1_950000"]
    pairs = {(r.snp_a, r.snp_b): r for r in qc.pairs.collect()}
    assert pairs[("S1_1000", "S1_200000")].linked
    assert ("S1_1000", "S1_900000") not in pairs


def test_pruned_set_obeys_both_laws(spark, small_dir):
    from yieldlab.sources.tables import read_table
    qc = g.run_qc(read_table(spark, small_dir, "snp_call"))
    kept = {r.snp for r in qc.kept.collect()}
    linked = [(r.snp_a, r.snp_b) for r in qc.pairs.where("linked").collect()]
    poly = {r.snp for r in qc.maf_markers.where(~F.col("single_valued")).collect()}
    assert not any(a in kept and b in kept for a, b in linked)
    for m in poly - kept:
        assert any(b == m and a in kept for a, b in linked)


def test_linkage_does_not_depend_on_hybrid_blocks(spark, small_dir):
    from yieldlab.sources.tables import read_table
    recoded = g.recode(read_table(spark, small_dir, "snp_call"))
    markers = g.marker_stats(recoded).where("pass_maf")
    cells = g.impute(recoded, markers)
    whole, blocks = ({(r.snp_a, r.snp_b): tuple(r) for r in g.ld_pairs(cells, markers, hybrid_blocks=n).collect()} for n in (1, 7))
    assert whole == blocks and len(whole) > 10
