"""How each hybrid's yield responds to better environments, and how steady it is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.phenotype import yield_pairs
from ..sources.tables import Tables
from .trials import YIELD_PAIRS_SQL


def response_to_environments(pairs: DataFrame) -> DataFrame:
    """One row per hybrid with a yield: n_env, mean_yield, slope, deviation.

    ``pairs`` has a yield mean per (env, hybrid); null means are left out. An environment's
    index is the average of its means. ``slope`` belongs to the least-squares line of the
    hybrid's means on these indices (null unless they differ), ``deviation`` is the mean square
    around it (null for fewer than three environments). A hybrid that is grown everywhere is
    summed in each task before the shuffle.
    """
    known = pairs.where(F.col("yield_mg_ha").isNotNull()).select("env", "hybrid", F.col("yield_mg_ha").alias("y"))
    indexed = known.join(known.groupBy("env").agg(F.avg("y").alias("x")), "env")
    fits = indexed.groupBy("hybrid").agg(
        F.count("*").alias("n_env"), F.avg("y").alias("mean_yield"), F.covar_pop("x", "y").alias("xy"), F.var_pop("x").alias("xx"),
        F.var_pop("y").alias("yy"), (F.max("x") - F.min("x") > 1e-9 * F.max(F.abs("x"))).alias("differ"))
    slope = F.when(F.col("differ"), F.try_divide("xy", "xx"))
    around = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0)) * F.col("n_env")
    return fits.select("hybrid", "n_env", "mean_yield", slope.alias("slope"),
                       F.when((F.col("n_env") > 2) & slope.isNotNull(), F.try_divide(around, F.col("n_env") - 2)).alias("deviation"))


def hybrid_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response and steadiness of every hybrid over all its environments."""
    return response_to_environments(yield_pairs(Tables(spark, data_dir).plot_yield))


HYBRID_STABILITY_SQL = f"""with k as (select env, hybrid, yield_mg_ha as y from ({YIELD_PAIRS_SQL}) where yield_mg_ha is not null),
i as (select env, avg(y) as x from k group by env),
s as (select hybrid, count(*) as n_env, avg(y) as mean_yield, avg(x) as mean_x,
             case when max(x) - min(x) > 1e-9 * max(abs(x)) then regr_slope(y, x) end as slope
      from k join i using (env) group by hybrid)
select s.hybrid, any_value(n_env) as n_env, any_value(mean_yield) as mean_yield, any_value(slope) as slope,
       case when any_value(n_env) > 2 then sum(pow(y - mean_yield - slope * (x - mean_x), 2)) / (any_value(n_env) - 2) end as deviation
from s join k using (hybrid) join i using (env) group by s.hybrid"""
