"""Row sets by year and the location-level features built from them.

Queries take ``(spark, data_dir)``; the ``*_SQL`` constants restate each
result in plain SQL over views named like the tables, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import env_year, field_location, tester
from ..operators import datasets as ds
from ..operators.environment import station_bins as _station_bins
from ..operators.phenotype import yield_means as _yield_means
from ..operators.phenotype import yield_pairs
from ..sources.tables import Tables
from .trials import LOC_SQL, PARSE_DATE_SQL, YEAR_SQL, YIELD_MEANS_SQL, YIELD_PAIRS_SQL

SPLIT_SQL = "(case when {y} = 2022 then 'val' when {y} in (2023, 2024) then null else 'train' end)"
LABELLED_SQL = f"""select env, hybrid, yield_mg_ha, {SPLIT_SQL.format(y=YEAR_SQL.format(c='env'))} as split
  from ({YIELD_PAIRS_SQL}) where yield_mg_ha is not null
  and {SPLIT_SQL.format(y=YEAR_SQL.format(c='env'))} is not null"""
META_SQL = f"""select env, avg(weather_station_lat) as lat, avg(weather_station_lon) as lon,
  avg(case when treatment is not distinct from 'Standard' then 0.0 else 1.0 end) as tns,
  max(month({PARSE_DATE_SQL.format(c='date_planted')})) as mp
  from trial_env group by env"""


def year_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (env, hybrid) yield means split by year into training and validation."""
    return ds.year_split(Tables(spark, data_dir).plot_yield)


YEAR_SPLIT_SQL = f"select env, hybrid, split, yield_mg_ha from ({LABELLED_SQL})"


def test_location_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield means of locations that occur in the test year's scoring key."""
    t = Tables(spark, data_dir)
    return ds.test_location_filter(yield_pairs(t.plot_yield), t.scoring_key)


TEST_LOCATION_FILTER_SQL = f"""
select env, hybrid, {LOC_SQL.format(c='env')} as field_location, yield_mg_ha from ({YIELD_PAIRS_SQL})
where {LOC_SQL.format(c='env')} in (select {LOC_SQL.format(c='env')} from scoring_key)
"""


def tester_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield means without hybrids crossed to the excluded testers."""
    return ds.tester_exclusion(yield_pairs(Tables(spark, data_dir).plot_yield))


TESTER_EXCLUSION_SQL = f"""
select env, hybrid, split_part(hybrid, '/', -1) as tester, yield_mg_ha from ({YIELD_PAIRS_SQL})
where split_part(hybrid, '/', -1) not in ('MR220', 'KV31')
"""


def lag_yield_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location summaries of past yield means, one row per location and reference year."""
    t = Tables(spark, data_dir)
    ref_envs = t.plot_yield.select("env").unionByName(t.scoring_key.select("env"))
    return ds.lag_yield_features(yield_pairs(t.plot_yield), ref_envs, lag=1)


LAG_STATS_SQL = f"""
with v as (select {LOC_SQL.format(c='env')} as field_location, {YEAR_SQL.format(c='env')} as year, yield_mg_ha
           from ({YIELD_PAIRS_SQL}) where yield_mg_ha is not null),
r as (select distinct {YEAR_SQL.format(c='env')} as ref_year from
      (select env from plot_yield union all select env from scoring_key))
select field_location, ref_year, avg(yield_mg_ha) as mean_yield_lag_1, min(yield_mg_ha) as min_yield_lag_1,
  quantile_cont(yield_mg_ha, 0.01) as p1_yield_lag_1, quantile_cont(yield_mg_ha, 0.25) as q1_yield_lag_1,
  quantile_cont(yield_mg_ha, 0.75) as q3_yield_lag_1, quantile_cont(yield_mg_ha, 0.9) as p90_yield_lag_1
from v join r on v.year <= r.ref_year - 1 where r.ref_year is not null and v.year is not null
group by field_location, ref_year
"""
LAG_YIELD_FEATURES_SQL = LAG_STATS_SQL


def lag_feature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield-mean and scoring-key rows with their location's lagged yield summary."""
    t = Tables(spark, data_dir)
    pairs = yield_pairs(t.plot_yield)
    ref_envs = t.plot_yield.select("env").unionByName(t.scoring_key.select("env"))
    stats = ds.lag_yield_features(pairs, ref_envs, lag=1)
    return ds.lag_feature_join(ds.pairs_and_key(pairs, t.scoring_key), stats, lag=1)


LAG_FEATURE_JOIN_SQL = f"""
with rows as (select env, hybrid, 'means' as source from ({YIELD_PAIRS_SQL})
              union all select env, hybrid, 'key' from scoring_key),
s as ({LAG_STATS_SQL})
select rows.env, rows.hybrid, rows.source, s.mean_yield_lag_1, s.min_yield_lag_1, s.p1_yield_lag_1,
  s.q1_yield_lag_1, s.q3_yield_lag_1, s.p90_yield_lag_1
from rows left join s on s.field_location = {LOC_SQL.format(c='rows.env')}
  and s.ref_year = {YEAR_SQL.format(c='rows.env')}
"""


def location_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station coordinates of every row, missing ones filled from training rows of the location."""
    t = Tables(spark, data_dir)
    pairs = yield_pairs(t.plot_yield)
    rows = ds.pairs_and_key(pairs, t.scoring_key)
    year = env_year("env")
    train_envs = (t.plot_yield.select("env").distinct()
                  .where(ds.DEFAULT_YEARS.split(year) == "train"))
    return ds.location_fill(rows, t.trial_env, train_envs)


LOCATION_FILL_SQL = f"""
with rows as (select env, hybrid, 'means' as source from ({YIELD_PAIRS_SQL})
              union all select env, hybrid, 'key' from scoring_key),
m as ({META_SQL}),
tr as (select {LOC_SQL.format(c='m.env')} as loc, max(m.lat) as lat, max(m.lon) as lon from m
       where m.env in (select env from plot_yield where
             {SPLIT_SQL.format(y=YEAR_SQL.format(c='env'))} = 'train') group by 1)
select rows.env, rows.hybrid, rows.source, coalesce(m.lat, tr.lat) as weather_station_lat,
  coalesce(m.lon, tr.lon) as weather_station_lon
from rows left join m on rows.env = m.env left join tr on tr.loc = {LOC_SQL.format(c='rows.env')}
"""


def station_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather-station coordinates snapped to a coarse grid."""
    return _station_bins(Tables(spark, data_dir).trial_env)


STATION_BINS_SQL = """
select env, floor(weather_station_lat / 1.2) * 1.2 as lat_bin,
  floor(weather_station_lon / 3.5999999999999996) * 3.5999999999999996 as lon_bin from trial_env
"""


def label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense sorted integer codes of training and validation envs and locations."""
    return ds.label_encoding(yield_pairs(Tables(spark, data_dir).plot_yield))


LABEL_ENCODING_SQL = f"""
with d as (select distinct env, {LOC_SQL.format(c='env')} as field_location from ({LABELLED_SQL}))
select env, (dense_rank() over (order by env) - 1)::int as env_code, field_location,
  (dense_rank() over (order by field_location) - 1)::int as location_code,
  left(field_location, 4) as location_prefix from d
"""


def feature_null_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values per column of the training and validation yield tables."""
    t = Tables(spark, data_dir)
    return ds.feature_null_share(_yield_means(t.plot_yield, t.trial_env))


def feature_mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata features of train, validation and test rows with nulls filled by training means."""
    t = Tables(spark, data_dir)
    means = ds.labelled(_yield_means(t.plot_yield, t.trial_env))
    key = ds.key_metadata(t.scoring_key, t.trial_env).withColumn("split", F.lit("test"))
    cols = list(ds.IMPUTE_COLUMNS)
    rows = (means.select("env", "hybrid", "split", *cols)
            .unionByName(key.select("env", "hybrid", "split", *cols)))
    fitted = ds.train_means(means.where(F.col("split") == "train"), cols)
    return ds.mean_impute(rows, fitted)


FEATURE_MEAN_IMPUTE_SQL = f"""
with ym as ({YIELD_MEANS_SQL}),
l as (select env, hybrid, {SPLIT_SQL.format(y='year')} as split, weather_station_lat as lat,
        weather_station_lon as lon, treatment_not_standard as tns, month_planted::double as mp
      from ym where yield_mg_ha is not null and {SPLIT_SQL.format(y='year')} is not null),
k as (select k.env, k.hybrid, 'test' as split, m.lat, m.lon, m.tns, m.mp::double as mp
      from scoring_key k left join ({META_SQL}) m on k.env = m.env),
f as (select avg(lat) as lat, avg(lon) as lon, avg(tns) as tns, avg(mp) as mp from l where split = 'train')
select r.env, r.hybrid, r.split, coalesce(r.lat, f.lat) as weather_station_lat,
  coalesce(r.lon, f.lon) as weather_station_lon, coalesce(r.tns, f.tns) as treatment_not_standard,
  coalesce(r.mp, f.mp) as month_planted
from (select * from l union all select * from k) r, f
"""

FEATURE_NULL_SHARE_SQL = f"""
with s as (select *, {SPLIT_SQL.format(y='year')} as split from ({YIELD_MEANS_SQL})
           where {SPLIT_SQL.format(y='year')} is not null)
""" + "\nunion all\n".join(
    f"select split, '{c}' as column_name, count(*) as n_rows, "
    f"count(*) filter (where {c} is null) / count(*) as null_share from s group by split"
    for c in ds.NULL_SHARE_COLUMNS) + "\n"


def hybrid_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many hybrids the training, validation and test sets share."""
    t = Tables(spark, data_dir)
    lab = ds.labelled(yield_pairs(t.plot_yield))
    member = ds.set_membership(lab.where(F.col("split") == "train"),
                               lab.where(F.col("split") == "val"), t.scoring_key)
    return ds.hybrid_overlap(member)


HYBRID_OVERLAP_SQL = f"""
with l as ({LABELLED_SQL}),
t as (select distinct hybrid from l where split = 'train'),
v as (select distinct hybrid from l where split = 'val'),
s as (select distinct hybrid from scoring_key)
select (select count(*) from t) as n_train, (select count(*) from v) as n_val, (select count(*) from s) as n_test,
  (select count(*) from t where hybrid in (select hybrid from v)) as train_val,
  (select count(*) from t where hybrid in (select hybrid from s)) as train_test,
  (select count(*) from v where hybrid in (select hybrid from s)) as val_test,
  (select count(*) from s where hybrid in (select hybrid from t union select hybrid from v)) as trainval_test,
  (select count(*) from v) / nullif((select count(*) from t), 0) as ratio_val_train,
  (select count(*) from s) / nullif((select count(*) from t), 0) as ratio_test_train
"""


def dataset_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and distinct-key counts of the training, validation and test sets."""
    t = Tables(spark, data_dir)
    lab = ds.labelled(yield_pairs(t.plot_yield)).select("env", "hybrid", "split")
    sets = lab.unionByName(t.scoring_key.select("env", "hybrid", F.lit("test").alias("split")))
    return ds.dataset_shapes(sets)


DATASET_SHAPES_SQL = f"""
select split, count(*) as n_rows, count(distinct env) as n_envs,
  count(distinct {LOC_SQL.format(c='env')}) as n_locations, count(distinct hybrid) as n_hybrids
from (select env, hybrid, split from ({LABELLED_SQL}) union all select env, hybrid, 'test' from scoring_key)
group by split
"""


def test_key_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring-key rows with trial metadata of their env."""
    t = Tables(spark, data_dir)
    return ds.key_metadata(t.scoring_key, t.trial_env)


TEST_KEY_FEATURES_SQL = f"""
select k.env, k.hybrid, {LOC_SQL.format(c='k.env')} as field_location, m.lat as weather_station_lat,
  m.lon as weather_station_lon, m.tns as treatment_not_standard, m.mp::int as month_planted
from scoring_key k left join ({META_SQL}) m on k.env = m.env
"""


def genotype_set_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genotyped hybrids flagged 'test' when they are among the scoring-key hybrids."""
    t = Tables(spark, data_dir)
    geno = t.snp_call.select("hybrid").distinct()
    key = t.scoring_key.select("hybrid").distinct().withColumn("_in_key", F.lit(True))
    return (geno.join(key, "hybrid", "left")
            .select("hybrid",
                    F.when(F.col("_in_key"), F.lit("test")).otherwise(F.lit("all")).alias("dataset"),
                    tester("hybrid").alias("tester")))


GENOTYPE_SET_FLAG_SQL = """
select hybrid, case when hybrid in (select hybrid from scoring_key) then 'test' else 'all' end as dataset,
  split_part(hybrid, '/', -1) as tester from (select distinct hybrid from snp_call)
"""


def ec_env_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covariate rows of envs used for training, validation or test."""
    t = Tables(spark, data_dir)
    lab = ds.labelled(yield_pairs(t.plot_yield))
    return ds.ec_env_select(t.env_covariate, ds.env_split_sets(lab, t.scoring_key))


EC_ENV_SELECT_SQL = f"""
with s as (select env, min(case split when 'train' then 0 when 'val' then 1 else 2 end) as r
           from (select env, split from ({LABELLED_SQL}) union all select env, 'test' from scoring_key) group by env)
select e.env, case s.r when 0 then 'train' when 1 then 'val' else 'test' end as split, len(e.ec)::int as n_ec
from env_covariate e join s on e.env = s.env
"""
