"""Row-set and location-feature queries equal their SQL statements."""

from __future__ import annotations

import pytest

from yieldlab.plans import datasets as q
from sqlcheck import assert_same

CASES = [
    (q.year_split, q.YEAR_SPLIT_SQL, ["env", "hybrid"]),
    (q.test_location_filter, q.TEST_LOCATION_FILTER_SQL, ["env", "hybrid"]),
    (q.tester_exclusion, q.TESTER_EXCLUSION_SQL, ["env", "hybrid"]),
    (q.lag_yield_features, q.LAG_YIELD_FEATURES_SQL, ["field_location", "ref_year"]),
    (q.lag_feature_join, q.LAG_FEATURE_JOIN_SQL, ["env", "hybrid", "source"]),
    (q.location_fill, q.LOCATION_FILL_SQL, ["env", "hybrid", "source"]),
    (q.station_bins, q.STATION_BINS_SQL, None),
    (q.label_encoding, q.LABEL_ENCODING_SQL, ["env"]),
    (q.feature_null_share, q.FEATURE_NULL_SHARE_SQL, ["split", "column_name"]),
    (q.feature_mean_impute, q.FEATURE_MEAN_IMPUTE_SQL, ["env", "hybrid", "split"]),
    (q.hybrid_overlap, q.HYBRID_OVERLAP_SQL, None),
    (q.dataset_shapes, q.DATASET_SHAPES_SQL, ["split"]),
    (q.test_key_features, q.TEST_KEY_FEATURES_SQL, ["env", "hybrid"]),
    (q.genotype_set_flag, q.GENOTYPE_SET_FLAG_SQL, ["hybrid"]),
    (q.ec_env_select, q.EC_ENV_SELECT_SQL, ["env"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql, key_cols=key)
