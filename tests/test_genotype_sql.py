"""Genotype QC queries equal their SQL statements."""

from __future__ import annotations

import pytest

from yieldlab.plans import genotype as q
from sqlcheck import assert_same

CASES = [
    (q.snp_recode, q.SNP_RECODE_SQL, ["hybrid", "snp"]),
    (q.snp_missing_filter, q.SNP_MISSING_FILTER_SQL, ["snp"]),
    (q.snp_impute, q.SNP_IMPUTE_SQL, ["hybrid", "snp"]),
    (q.snp_maf, q.SNP_MAF_SQL, ["snp"]),
    (q.ld_pairs, q.LD_PAIRS_SQL, ["snp_a", "snp_b"]),
    (q.ld_prune, q.LD_PRUNE_SQL, ["snp"]),
    (q.marker_map, q.MARKER_MAP_SQL, ["snp"]),
    (q.marker_density, q.MARKER_DENSITY_SQL, ["chr"]),
    (q.genotype_frequencies, q.GENOTYPE_FREQUENCIES_SQL, ["dosage"]),
    (q.genotype_qc_job, q.GENOTYPE_QC_JOB_SQL, ["hybrid", "snp"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql, key_cols=key)
