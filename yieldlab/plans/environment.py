"""Weather, soil and monitoring queries.

Queries take ``(spark, data_dir)``; the ``*_SQL`` constants restate the exact
results in plain SQL over views named like the tables, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import env_year, field_location
from ..operators import environment as envops
from ..operators.phenotype import distinct_plots
from ..sources.tables import Tables
from .trials import LOC_SQL, YEAR_SQL

DAYS_SQL = """(select env, date, max(t2m) as t2m, max(t2m_min) as t2m_min, max(ws2m) as ws2m,
  max(rh2m) as rh2m, max(qv2m) as qv2m, max(prectotcorr) as prectotcorr,
  ['winter','spring','summer','fall'][(month(try_strptime(date::varchar, '%Y%m%d')) % 12) // 3 + 1] as season
  from weather_daily group by env, date)"""


def weather_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen weather statistics per environment and season from distinct days."""
    return envops.weather_season_stats(Tables(spark, data_dir).weather_daily)


WEATHER_SEASON_STATS_SQL = f"""
select env, season, max(t2m) as t2m_max, min(t2m) as t2m_min, stddev_samp(t2m) as t2m_std,
  avg(t2m) as t2m_mean, min(t2m_min) as t2m_min_min, max(t2m_min) as t2m_min_max,
  stddev_samp(t2m_min) as t2m_min_std, stddev_samp(t2m_min) / nullif(avg(t2m_min), 0) as t2m_min_cv,
  max(ws2m) as ws2m_max, avg(ws2m) as ws2m_mean, max(rh2m) as rh2m_max,
  quantile_cont(rh2m, 0.9) as rh2m_p90, avg(qv2m) as qv2m_mean, max(prectotcorr) as prectotcorr_max,
  quantile_cont(prectotcorr, 0.5) as prectotcorr_median
from {DAYS_SQL} where season is not null group by env, season
"""


def dry_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with less than 10 mm precipitation per environment and season."""
    return envops.dry_days(Tables(spark, data_dir).weather_daily)


DRY_DAYS_SQL = f"""
select env, season, count(*) filter (where prectotcorr < 10) as n_days_less_10_mm
from {DAYS_SQL} where season is not null group by env, season
"""


def soil_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average soil lab measures per environment."""
    return envops.soil_means(Tables(spark, data_dir).soil_test)


SOIL_MEANS_SQL = """
select env, avg(nitrate_n_ppm_n) as nitrate_n_ppm_n, avg(lbs_n_a) as lbs_n_a,
  avg(pct_ca_sat) as percentage_ca_sat, avg(pct_h_sat) as percentage_h_sat, avg(pct_k_sat) as percentage_k_sat,
  avg(pct_sand) as percentage_sand, avg(pct_silt) as percentage_silt, avg(pct_clay) as percentage_clay,
  avg(mehlich_p_iii_ppm_p) as mehlich_p_iii_ppm_p
from soil_test group by env
"""


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of each environment's daily weather."""
    return envops.weather_coverage(Tables(spark, data_dir).weather_daily)


WEATHER_COVERAGE_SQL = f"""
with d as (select env, date, count(*) as c, max(t2m) as t2m, max(prectotcorr) as p,
             year(try_strptime(date::varchar, '%Y%m%d')) as dy, {YEAR_SQL.format(c='env')} as ey
           from weather_daily group by env, date)
select env, sum(c)::bigint as n_rows, count(*) as n_days, sum(c)::bigint - count(*) as n_repeated,
  (case when (any_value(ey) % 4 = 0 and any_value(ey) % 100 <> 0) or any_value(ey) % 400 = 0
        then 366 else 365 end)::int as days_in_year,
  (case when (any_value(ey) % 4 = 0 and any_value(ey) % 100 <> 0) or any_value(ey) % 400 = 0
        then 366 else 365 end) - count(*) filter (where dy = ey) as n_missing_days,
  count(*) filter (where dy is distinct from ey or dy is null) as n_outside_year,
  count(*) filter (where t2m is null) as n_null_t2m,
  count(*) filter (where p is null) as n_null_prectotcorr
from d group by env
"""


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate seasonal humidity p90 and precipitation median per environment."""
    return envops.approx_weather_quantiles(Tables(spark, data_dir).weather_daily)


def approx_env_hybrid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct hybrids and plots per environment (HyperLogLog++ sketches).

    Sketches merge map-side, so the shuffle carries one small sketch per env
    and task however many plots an env has; relative error target 1 %. An
    estimate never exceeds the env's number of rows.
    """
    py = Tables(spark, data_dir).plot_yield
    return py.groupBy("env").agg(
        F.least(F.approx_count_distinct("hybrid", 0.01), F.count("*")).alias("n_hybrids"),
        F.least(F.approx_count_distinct("plot_id", 0.01), F.count("*")).alias("n_plots"))


def approx_yield_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate yield quartiles per location and year over distinct plots."""
    plots = distinct_plots(Tables(spark, data_dir).plot_yield).where(
        F.col("yield_mg_ha").isNotNull())
    y = F.col("yield_mg_ha")
    return (plots.groupBy(field_location("env").alias("field_location"),
                          env_year("env").alias("year"))
            .agg(F.count(y).alias("n"),
                 F.percentile_approx(y, 0.25, accuracy).alias("q1"),
                 F.percentile_approx(y, 0.5, accuracy).alias("median"),
                 F.percentile_approx(y, 0.75, accuracy).alias("q3")))


# Exact statistics the approximate queries are checked against.
EXACT_WEATHER_QUANTILES_SQL = f"""
select env, season, quantile_cont(rh2m, 0.9) as rh2m_p90, quantile_cont(prectotcorr, 0.5) as prectotcorr_median
from {DAYS_SQL} where season is not null group by env, season
"""
EXACT_ENV_HYBRID_COUNTS_SQL = """
select env, count(distinct hybrid) as n_hybrids, count(distinct plot_id) as n_plots from plot_yield group by env
"""
EXACT_YIELD_QUANTILES_SQL = f"""
select {LOC_SQL.format(c='env')} as field_location, {YEAR_SQL.format(c='env')} as year, count(*) as n,
  quantile_cont(y, 0.25) as q1, quantile_cont(y, 0.5) as median, quantile_cont(y, 0.75) as q3
from (select plot_id, any_value(env) as env, max(yield_mg_ha) as y from plot_yield group by plot_id)
where y is not null group by all
"""
