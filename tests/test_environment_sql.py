"""Weather and soil queries equal their SQL statements; approximations stay in bounds."""

from __future__ import annotations

import pytest

from yieldlab.plans import environment as q
from sqlcheck import assert_same, duck

CASES = [
    (q.weather_season_stats, q.WEATHER_SEASON_STATS_SQL, ["env", "season"]),
    (q.dry_days, q.DRY_DAYS_SQL, ["env", "season"]),
    (q.soil_means, q.SOIL_MEANS_SQL, ["env"]),
    (q.weather_coverage, q.WEATHER_COVERAGE_SQL, ["env"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql, key_cols=key)


def _bounds(con, sql_values: str, keys: list[str], col: str, q: float):
    """Exact quantiles at ranks q - 0.01 and q + 0.01 per key."""
    lo, hi = max(q - 0.01, 0.0), min(q + 0.01, 1.0)
    k = ", ".join(keys)
    rows = con.execute(
        f"select {k}, quantile_cont({col}, {lo}), quantile_cont({col}, {hi}) "
        f"from ({sql_values}) where {col} is not null group by {k}").fetchall()
    return {tuple(r[:len(keys)]): (r[-2], r[-1]) for r in rows}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_weather_quantiles_within_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.env, r.season): r for r in q.approx_weather_quantiles(spark, data_dir).collect()}
    con = duck(data_dir)
    days = f"select * from {q.DAYS_SQL} where season is not null"
    exact = {(r[0], r[1]): r for r in con.execute(q.EXACT_WEATHER_QUANTILES_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for col, qq in (("rh2m_p90", 0.9), ("prectotcorr_median", 0.5)):
        measure = col.split("_")[0]
        b = _bounds(con, days, ["env", "season"], measure, qq)
        for key, row in got.items():
            v = getattr(row, col)
            if key not in b:
                assert v is None
                continue
            lo, hi = b[key]
            assert lo - 1e-9 <= v <= hi + 1e-9, (key, col, v, lo, hi)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_counts_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.env: r for r in q.approx_env_hybrid_counts(spark, data_dir).collect()}
    exact = {r[0]: r for r in duck(data_dir).execute(q.EXACT_ENV_HYBRID_COUNTS_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for env, (_, n_h, n_p) in exact.items():
        assert abs(got[env].n_hybrids - n_h) <= 0.05 * n_h
        assert abs(got[env].n_plots - n_p) <= 0.05 * n_p


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_yield_quantiles_within_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.field_location, r.year): r for r in q.approx_yield_quantiles(spark, data_dir).collect()}
    con = duck(data_dir)
    exact = {(r[0], r[1]): r for r in con.execute(q.EXACT_YIELD_QUANTILES_SQL).fetchall()}
    assert got.keys() == exact.keys()
    vals = ("select split_part(env, '_', 1) as field_location, right(env, 4)::int as year, y from "
            "(select plot_id, any_value(env) as env, max(yield_mg_ha) as y from plot_yield group by plot_id)")
    for col, qq in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        b = _bounds(con, vals, ["field_location", "year"], "y", qq)
        for key, row in got.items():
            assert row.n == exact[key][2]
            lo, hi = b[key]
            v = getattr(row, col)
            assert lo - 1e-9 <= v <= hi + 1e-9, (key, col, v, lo, hi)
