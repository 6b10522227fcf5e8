"""Trial-table queries equal their SQL statements on two table sets."""

from __future__ import annotations

import pytest

from yieldlab.plans import trials
from sqlcheck import assert_same

CASES = [
    (trials.env_keys, trials.ENV_KEYS_SQL, ["env"]),
    (trials.trial_meta_clean, trials.TRIAL_META_CLEAN_SQL, None),
    (trials.yield_means, trials.YIELD_MEANS_SQL, ["env", "hybrid"]),
    (trials.planting_dates, trials.PLANTING_DATES_SQL, ["plot_id"]),
    (trials.plot_quality_report, trials.PLOT_QUALITY_REPORT_SQL, ["env"]),
    (trials.trial_env_duplicates, trials.TRIAL_ENV_DUPLICATES_SQL, ["env"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql, key_cols=key)
