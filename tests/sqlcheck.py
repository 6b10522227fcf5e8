"""Run a query's SQL statement on DuckDB and compare it with the Spark result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("plot_yield", "trial_env", "weather_daily", "soil_test", "env_covariate",
          "scoring_key", "snp_call")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        return v.tolist()
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        v = pd.Timestamp(v)
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
        except (TypeError, ValueError):
            return False
    return a == b


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    pdf = sdf.toPandas()
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            pdf[c] = pdf[c].dt.tz_localize(None) if getattr(pdf[c].dt, "tz", None) else pdf[c]
    return list(pdf.columns), _rows(pdf)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    pdf = con.execute(sql).df()
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            if getattr(pdf[c].dt, "tz", None) is not None:
                pdf[c] = pdf[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return list(pdf.columns), _rows(pdf)


def assert_same(sdf, data_dir: str, sql: str, rel: float = 1e-9, key_cols=None):
    """Spark DataFrame equals the SQL result as a multiset of rows."""
    s_cols, s_rows = spark_rows(sdf)
    con = duck(data_dir)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    if key_cols:
        idx = [s_cols.index(k) for k in key_cols]
        s_map = {tuple(r[i] for i in idx): r for r in s_rows}
        d_map = {tuple(r[i] for i in idx): r for r in d_rows}
        assert len(s_map) == len(s_rows), "duplicate keys in Spark result"
        assert s_map.keys() == d_map.keys()
        pairs = [(s_map[k], d_map[k]) for k in s_map]
    else:
        pairs = list(zip(sorted(s_rows, key=_key), sorted(d_rows, key=_key)))
    for s, d in pairs:
        for name, a, b in zip(s_cols, s, d):
            assert _close(a, b, rel), (name, a, b, s, d)


PLOT_MEANS_SQL_FOR_STREAM = """
select env, hybrid, count(*) as n_plots, count(y) as n_yield, avg(y) as yield_mg_ha, max(r) as last_recorded_at
from (select plot_id, any_value(env) as env, any_value(hybrid) as hybrid, max(yield_mg_ha) as y,
             max(recorded_at) as r from plot_yield group by plot_id)
group by env, hybrid
"""


def assert_same_frames(left, right, key_cols, rel: float = 1e-9):
    """Two Spark DataFrames hold the same rows (matched by key)."""
    l_cols, l_rows = spark_rows(left)
    r_cols, r_rows = spark_rows(right.select(*l_cols))
    idx = [l_cols.index(k) for k in key_cols]
    lm = {tuple(r[i] for i in idx): r for r in l_rows}
    rm = {tuple(r[i] for i in idx): r for r in r_rows}
    assert len(lm) == len(l_rows) and lm.keys() == rm.keys()
    for k in lm:
        for name, a, b in zip(l_cols, lm[k], rm[k]):
            assert _close(a, b, rel), (name, k, a, b)
