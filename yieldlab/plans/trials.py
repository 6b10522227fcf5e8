"""Trial metadata, plot tables and per (env, hybrid) yield means.

Every query takes ``(spark, data_dir)``, where ``data_dir`` holds the trial
tables as ``<name>.parquet``, and returns a lazy DataFrame. The ``*_SQL``
constants state the same results in plain SQL over views named like the
tables; the test suite runs them on an independent engine and compares.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import env_year, field_location, treatment_not_standard
from ..operators import phenotype
from ..sources.csv_files import read_trial_csv
from ..sources.tables import Tables

# SQL fragments shared by the checks below (DuckDB dialect).
PARSE_DATE_SQL = """(case when regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
  then try_strptime({c}, '%m/%d/%Y')
  when regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
  then try_strptime({c}, '%Y-%m-%d') end)::date"""
LOC_SQL = "split_part({c}, '_', 1)"
YEAR_SQL = "(case when regexp_matches(right({c}, 4), '^[0-9]{{4}}$') then right({c}, 4)::int end)"
YIELD_PAIRS_SQL = """select env, hybrid, avg(yield_mg_ha) as yield_mg_ha
  from (select distinct plot_id, env, hybrid, yield_mg_ha from plot_yield) group by env, hybrid"""


def env_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location and year of every environment key found in the trial tables."""
    t = Tables(spark, data_dir)
    sources = [t.plot_yield, t.trial_env, t.weather_daily, t.soil_test,
               t.env_covariate, t.scoring_key]
    envs = reduce(DataFrame.unionByName, [s.select("env") for s in sources]).distinct()
    return envs.select("env", field_location("env").alias("field_location"),
                       env_year("env").alias("year"))


ENV_KEYS_SQL = f"""
select env, {LOC_SQL.format(c='env')} as field_location, {YEAR_SQL.format(c='env')} as year
from (select env from plot_yield union select env from trial_env union select env from weather_daily
      union select env from soil_test union select env from env_covariate union select env from scoring_key)
"""


def trial_meta_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial metadata with trimmed city names and a non-standard treatment flag."""
    te = Tables(spark, data_dir).trial_env
    return te.select(
        "env", F.regexp_replace("city", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "").alias("city"), "treatment",
        treatment_not_standard("treatment").alias("treatment_not_standard"),
        "weather_station_lat", "weather_station_lon")


TRIAL_META_CLEAN_SQL = r"""
select env, regexp_replace(city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') as city, treatment,
  (case when treatment is not distinct from 'Standard' then 0 else 1 end)::int as treatment_not_standard,
  weather_station_lat, weather_station_lon
from trial_env
"""


def yield_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unadjusted mean yield per (env, hybrid) with trial metadata attached."""
    t = Tables(spark, data_dir)
    return phenotype.yield_means(t.plot_yield, t.trial_env)


YIELD_MEANS_SQL = f"""
with plots as (
  select plot_id, any_value(env) as env, any_value(hybrid) as hybrid, max(yield_mg_ha) as y,
         max(recorded_at) as recorded_at,
         max(month({PARSE_DATE_SQL.format(c='date_planted')})) as m
  from plot_yield group by plot_id),
pairs as (
  select env, hybrid, avg(y) as yield_mg_ha,
         arg_max(m, struct_pack(r := recorded_at, m := m)) filter (where m is not null) as month_planted
  from plots group by env, hybrid),
meta as (
  select env, avg(weather_station_lat) as lat, avg(weather_station_lon) as lon,
         avg(case when treatment is not distinct from 'Standard' then 0.0 else 1.0 end) as tns
  from trial_env group by env)
select p.env, p.hybrid, {LOC_SQL.format(c='p.env')} as field_location, {YEAR_SQL.format(c='p.env')} as year,
  m.lat as weather_station_lat, m.lon as weather_station_lon, m.tns as treatment_not_standard,
  p.month_planted::int as month_planted, p.yield_mg_ha
from pairs p left join meta m on p.env = m.env
"""


def csv_yield_means(spark: SparkSession, trait_path: str, meta_path: str,
                    meta_encoding: str = "UTF-8") -> DataFrame:
    """Yield means per (env, hybrid) from trait and metadata CSV files in the field-trial layout.

    Metadata files are often Latin-1; pass ``meta_encoding="ISO-8859-1"`` for them.
    """
    plots = read_trial_csv(spark, trait_path, "plot_yield")
    meta = read_trial_csv(spark, meta_path, "trial_env", encoding=meta_encoding)
    return phenotype.yield_means(plots, meta)


def planting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planting and harvest dates of every plot parsed from two formats."""
    return phenotype.planting_dates(Tables(spark, data_dir).plot_yield)


PLANTING_DATES_SQL = f"""
select plot_id, {PARSE_DATE_SQL.format(c='dp')} as planted, {PARSE_DATE_SQL.format(c='dh')} as harvested,
  month({PARSE_DATE_SQL.format(c='dp')})::int as month_planted
from (select plot_id, max(date_planted) as dp, max(date_harvested) as dh from plot_yield group by plot_id)
"""


def plot_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-environment data-quality counts of the raw plot table."""
    return phenotype.plot_quality_report(Tables(spark, data_dir).plot_yield)


PLOT_QUALITY_REPORT_SQL = """
with plots as (select plot_id, any_value(env) as env, max(yield_mg_ha) as y from plot_yield group by plot_id)
select r.env, r.n_rows, p.n_plots, r.n_rows - p.n_plots as n_repeated, p.n_null_yield, p.n_out_of_range,
  r.n_hybrids, r.first_recorded_at, r.last_recorded_at
from (select env, count(*) as n_rows, count(distinct hybrid) as n_hybrids,
             min(recorded_at) as first_recorded_at, max(recorded_at) as last_recorded_at
      from plot_yield group by env) r
join (select env, count(*) as n_plots, count(*) filter (where y is null) as n_null_yield,
             count(*) filter (where y is not null and (y <= 0 or y > 25)) as n_out_of_range
      from plots group by env) p on r.env = p.env
"""


def trial_env_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Environments with more than one metadata row, and whether the rows differ."""
    te = Tables(spark, data_dir).trial_env
    # Distinct full rows per env: group by every column (nulls group together).
    distinct_rows = te.groupBy(*te.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_env = distinct_rows.groupBy("env").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return (per_env.where(F.col("n_rows") >= 2)
            .select("env", "n_rows", "n_distinct",
                    (F.col("n_distinct") > 1).alias("conflicting")))


TRIAL_ENV_DUPLICATES_SQL = """
select env, sum(c)::bigint as n_rows, count(*)::bigint as n_distinct, count(*) > 1 as conflicting
from (select env, year, field_location, city, farm, treatment, weather_station_lat, weather_station_lon,
             date_planted, irrigated, previous_crop, count(*) as c
      from trial_env group by all) group by env having sum(c) >= 2
"""
