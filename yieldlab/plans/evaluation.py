"""Accuracy reports over validation predictions.

These queries score the validation year with a simple predictor (a hybrid's
mean yield over training years), so the reporting operators can be run and
checked on the plot table alone; the model jobs feed the same operators
with model predictions. The ``*_SQL`` constants restate each result in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import evaluation as ev
from ..operators.phenotype import yield_pairs
from ..sources.tables import Tables
from .datasets import LABELLED_SQL


def _preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.standin_predictions(yield_pairs(Tables(spark, data_dir).plot_yield))


PREDS_SQL = f"""select v.env, v.hybrid, v.yield_mg_ha as ytrue, t.ypred from ({LABELLED_SQL}) v
  join (select hybrid, avg(yield_mg_ha) as ypred from ({LABELLED_SQL}) where split = 'train' group by hybrid) t
  on v.hybrid = t.hybrid where v.split = 'val'"""
ENV_R_SQL = f"""select env, count(*) as n,
  covar_pop(ypred, ytrue) / nullif(stddev_pop(ypred) * stddev_pop(ytrue), 0) as r,
  sum((ypred - ytrue) ^ 2) as sse from ({PREDS_SQL}) group by env"""


def prediction_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth and prediction of each validation pair side by side."""
    return _preds(spark, data_dir)


PREDICTION_ATTACH_SQL = PREDS_SQL


def env_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of predictions with truth in each validation env."""
    return ev.env_correlation(_preds(spark, data_dir))


ENV_CORRELATION_SQL = f"select env, n, r from ({ENV_R_SQL})"


def accuracy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall validation accuracy."""
    return ev.accuracy_summary(_preds(spark, data_dir))


ACCURACY_SUMMARY_SQL = f"""select (select count(*) from ({PREDS_SQL})) as n,
  (select sqrt(avg((ypred - ytrue) ^ 2)) from ({PREDS_SQL})) as rmse,
  (select covar_pop(ypred, ytrue) / nullif(stddev_pop(ypred) * stddev_pop(ytrue), 0) from ({PREDS_SQL})) as global_r,
  (select avg(r) from ({ENV_R_SQL})) as mean_env_r,
  (select count(*) from ({ENV_R_SQL})) as n_env,
  (select count(r) from ({ENV_R_SQL})) as n_env_defined,
  (select stddev_samp(ytrue) from ({PREDS_SQL})) as ytrue_std"""


def env_weighted_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite of per-env and overall mean squared error (weight 0.1 on overall)."""
    return ev.env_weighted_loss(_preds(spark, data_dir), w=0.1)


ENV_WEIGHTED_LOSS_SQL = f"""select env_mse, global_mse, 0.9 * env_mse + 0.1 * global_mse as loss from
  (select avg(sse / n) as env_mse, sum(sse) / sum(n) as global_mse from ({ENV_R_SQL}))"""


def cosine_mean_r(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-env correlation where degenerate envs count as 0."""
    return ev.cosine_mean_r(_preds(spark, data_dir))


COSINE_MEAN_R_SQL = f"select count(*) as n_env, sum(coalesce(r, 0)) / count(*) as mean_r from ({ENV_R_SQL})"


def prediction_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded distribution summary of truth, predictions and per-env correlations."""
    return ev.prediction_describe(_preds(spark, data_dir))


def _describe_sql(source: str) -> str:
    return f"""count(value) as count, round(avg(value), 3) as mean, round(stddev_samp(value), 3) as std,
  round(min(value), 3) as min, round(quantile_cont(value, 0.25), 3) as p25,
  round(quantile_cont(value, 0.5), 3) as p50, round(quantile_cont(value, 0.75), 3) as p75,
  round(max(value), 3) as max from ({source})"""


PREDICTION_DESCRIBE_SQL = f"""select series, {_describe_sql(
    f"select 'ytrue' as series, ytrue as value from ({PREDS_SQL}) union all "
    f"select 'ypred', ypred from ({PREDS_SQL}) union all select 'env_r', r from ({ENV_R_SQL})")}
group by series"""


def prediction_distribution_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of predictions on training and validation pairs, side by side."""
    scored = ev.standin_scored_sets(yield_pairs(Tables(spark, data_dir).plot_yield))
    return ev.prediction_distribution_compare(scored)


_SCORED_SQL = f"""select l.split, t.ypred as value from ({LABELLED_SQL}) l
  join (select hybrid, avg(yield_mg_ha) as ypred from ({LABELLED_SQL}) where split = 'train' group by hybrid) t
  on l.hybrid = t.hybrid"""
PREDICTION_DISTRIBUTION_COMPARE_SQL = f"""with s as (select split, {_describe_sql(_SCORED_SQL)} group by split),
u as (""" + " union all ".join(
    f"select split, '{label}' as statistic, {col}::double as v from s"
    for label, col in (("count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"),
                       ("25%", "p25"), ("50%", "p50"), ("75%", "p75"), ("max", "max"))) + """)
select statistic, max(v) filter (where split = 'train') as train, max(v) filter (where split = 'val') as val
from u group by statistic"""
