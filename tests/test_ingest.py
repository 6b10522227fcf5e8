"""Ingest jobs against SQL; genotype text matrix round trip."""

from __future__ import annotations

import pytest

from yieldlab.plans import ingest as q
from yieldlab.plans.environment import WEATHER_SEASON_STATS_SQL
from sqlcheck import assert_same

CASES = [
    (q.plot_yield_ingest, q.PLOT_YIELD_INGEST_SQL, ["plot_id"]),
    (q.weather_ingest, q.WEATHER_INGEST_SQL, ["env", "day"]),
    (q.genotype_matrix_scan, q.GENOTYPE_MATRIX_SCAN_SQL, ["hybrid", "snp"]),
    (q.plot_yield_upsert, q.PLOT_YIELD_UPSERT_SQL, ["env", "hybrid"]),
    (q.weather_season_stream, WEATHER_SEASON_STATS_SQL, ["env", "season"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql, key_cols=key)


def test_quarantine_reasons(spark, tmp_path):
    import datetime
    from yieldlab.sources.tables import SCHEMAS
    # made-up plot rows, one per validity rule, plus a valid row and its copy
    ts = datetime.datetime(2020, 10, 1)
    rows = [
        (1, "AB1_2020", "P1/T1", 1, 1, None, None, None, 9.0, None, ts),
        (1, "AB1_2020", "P1/T1", 1, 1, None, None, None, 9.0, None, ts),
        (2, "AB1", "P1/T1", 1, 1, None, None, None, 9.0, None, ts),
        (3, "AB1_2031", "P1/T1", 1, 1, None, None, None, 9.0, None, ts),
        (4, "AB1_2020", "P1", 1, 1, None, None, None, 9.0, None, ts),
        (5, "AB1_2020", "P1/T1", 1, 1, None, None, None, 9.0, None, None),
        (6, "AB1_2020", "P1/T1", 1, 1, None, None, None, 0.0, None, ts),
        (7, "AB1_2020", "P1/T1", 1, 1, None, None, None, None, None, ts),
    ]
    data = tmp_path / "tables"
    spark.createDataFrame(rows, SCHEMAS["plot_yield"]).write.parquet(str(data / "plot_yield.parquet"))
    out = str(tmp_path / "out")
    clean = q.plot_yield_ingest(spark, str(data), out)
    assert sorted(r.plot_id for r in clean.collect()) == [1, 7]
    reasons = {r.plot_id: r.reason for r in spark.read.parquet(f"{out}/plot_yield_quarantine").collect()}
    assert reasons[2].startswith("env_without_year")
    assert reasons[3] == "year_out_of_range"
    assert reasons[4] == "hybrid_without_tester"
    assert reasons[5] == "recorded_at_missing"
    assert reasons[6] == "yield_out_of_range"


def test_text_matrix_with_tabs_and_many_markers(spark, tmp_path):
    from yieldlab.sources import genotype_text
    # made-up calls: 3 hybrids x 25,000 markers, more columns than a CSV reader accepts by default
    n = 25_000
    calls = spark.range(3 * n).selectExpr(
        "concat('H', cast(id % 3 as string), '/T') as hybrid",
        "concat('S', cast(1 + (id div 3) % 10 as string), '_', cast(id div 3 as string)) as snp",
        "case when id % 7 = 0 then null else (id % 3) * 0.5 end as dosage")
    path = str(tmp_path / "m")
    genotype_text.write_wide_matrix(calls, path, delimiter="\t")
    back = genotype_text.read_wide_matrix(spark, path)
    assert back.count() == 3 * n
    assert back.exceptAll(calls).count() == 0 and calls.exceptAll(back).count() == 0


def test_markers_are_sent_to_the_calls(spark, tmp_path):
    from yieldlab.operators.matrices import hybrid_vectors
    from yieldlab.sources import genotype_text
    # made-up calls; a file this small would be sent to every task
    spark.range(400).selectExpr("concat('H', id div 20) as hybrid", "concat('S1_', id % 20) as snp", "1D as dosage").write.parquet(str(tmp_path / "c"))
    calls = spark.read.parquet(str(tmp_path / "c"))
    order = genotype_text.marker_order(calls)
    for joined in (genotype_text.numbered_calls(calls, order), hybrid_vectors(calls, order)):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BuildRight" in plan and "BuildLeft" not in plan
