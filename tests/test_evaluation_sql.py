"""Accuracy reports equal their SQL statements."""

from __future__ import annotations

import pytest

from yieldlab.plans import evaluation as q
from sqlcheck import assert_same

CASES = [
    (q.prediction_attach, q.PREDICTION_ATTACH_SQL, ["env", "hybrid"]),
    (q.env_correlation, q.ENV_CORRELATION_SQL, ["env"]),
    (q.accuracy_summary, q.ACCURACY_SUMMARY_SQL, None),
    (q.env_weighted_loss, q.ENV_WEIGHTED_LOSS_SQL, None),
    (q.cosine_mean_r, q.COSINE_MEAN_R_SQL, None),
    (q.prediction_describe, q.PREDICTION_DESCRIBE_SQL, ["series"]),
    (q.prediction_distribution_compare, q.PREDICTION_DISTRIBUTION_COMPARE_SQL, ["statistic"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql, key_cols=key)
