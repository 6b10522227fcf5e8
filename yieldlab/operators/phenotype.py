"""Plot-level cleaning and per (env, hybrid) yield means.

Scale notes. ``plot_yield`` is the largest table. Repeated deliveries of a
plot are identical rows, so de-duplication is an aggregation keyed by
``(env, hybrid, plot_id)``. Yield means first deal the plots out by env and
hybrid, with the few columns they need: both the removal of copies and the mean
of a pair then work where the plots are, and the plots are written to disk only
once. A pair is one hybrid in one trial, so it has few plots; a check hybrid that
is planted everywhere is spread by its environments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_trial_date
from ..functions.keys import env_year, field_location, treatment_not_standard


def distinct_plots(plot_yield: DataFrame, *extra: str) -> DataFrame:
    """One row per plot: (env, hybrid, plot_id, yield_mg_ha, *extra).

    Rows sharing a plot id are copies, so any value of a copy is the value.
    """
    aggs = [F.max("yield_mg_ha").alias("yield_mg_ha")]
    aggs += [F.max(c).alias(c) for c in extra]
    return plot_yield.groupBy("env", "hybrid", "plot_id").agg(*aggs)


def plot_planting_month(plot_yield: DataFrame) -> DataFrame:
    """Adds ``month_planted`` parsed from ``date_planted``."""
    return plot_yield.withColumn("month_planted", F.month(parse_trial_date("date_planted")))


def yield_pairs(plot_yield: DataFrame, with_planting: bool = False) -> DataFrame:
    """Mean yield per (env, hybrid) over distinct plots, nulls skipped.

    One row per distinct pair of the plot table, pairs without any yield
    included (null mean). With ``with_planting`` the pair also gets
    ``month_planted``: the month on its plot with the latest ``recorded_at``
    among plots with a parsable planting date (ties: larger month).
    """
    dealt = lambda plots, *extra: plots.select("env", "hybrid", "plot_id", "yield_mg_ha", *extra).repartition("env", "hybrid")
    if with_planting:
        # (recorded_at, month) packed into one long, micros * 16 + month: its
        # maximum is the latest plot with a parsable date, ties to the larger
        # month, and a fixed-width maximum keeps the aggregation hash-based.
        month = F.col("month_planted")
        src = plot_planting_month(plot_yield).withColumn(
            "planted_stamp",
            F.when(month.isNotNull(),
                   F.unix_micros("recorded_at") * F.lit(16) + month.cast("long")))
        plots = distinct_plots(dealt(src, "planted_stamp"), "planted_stamp")
        return plots.groupBy("env", "hybrid").agg(
            F.avg("yield_mg_ha").alias("yield_mg_ha"),
            F.pmod(F.max("planted_stamp"), F.lit(16)).cast("int").alias("month_planted"))
    plots = distinct_plots(dealt(plot_yield))
    return plots.groupBy("env", "hybrid").agg(F.avg("yield_mg_ha").alias("yield_mg_ha"))


def env_metadata(trial_env: DataFrame) -> DataFrame:
    """Per-env metadata means: station coordinates and non-standard share.

    An env listed twice in the metadata contributes the mean of its rows, so
    joins on env never multiply rows.
    """
    return trial_env.groupBy("env").agg(
        F.avg("weather_station_lat").alias("weather_station_lat"),
        F.avg("weather_station_lon").alias("weather_station_lon"),
        F.avg(treatment_not_standard("treatment").cast("double")).alias("treatment_not_standard"),
        F.max(F.month(parse_trial_date("date_planted"))).alias("month_planted"))


def yield_means(plot_yield: DataFrame, trial_env: DataFrame) -> DataFrame:
    """Unadjusted mean yield per (env, hybrid) with trial metadata attached."""
    pairs = yield_pairs(plot_yield, with_planting=True)
    meta = env_metadata(trial_env).drop("month_planted")
    return (pairs.join(meta, "env", "left")
            .select("env", "hybrid",
                    field_location("env").alias("field_location"),
                    env_year("env").alias("year"),
                    "weather_station_lat", "weather_station_lon",
                    "treatment_not_standard", "month_planted", "yield_mg_ha"))


def assign_split(year_col, val_year: int = 2022,
                 excluded_years: tuple[int, ...] = (2023, 2024)):
    """'val' for the validation year, null for excluded years, else 'train'."""
    return (F.when(year_col == val_year, F.lit("val"))
            .when(year_col.isin(*excluded_years), F.lit(None).cast("string"))
            .otherwise(F.lit("train")))


def planting_dates(plot_yield: DataFrame) -> DataFrame:
    """One row per distinct plot with parsed planting / harvest dates."""
    plots = plot_yield.groupBy("plot_id").agg(
        F.max("date_planted").alias("date_planted"),
        F.max("date_harvested").alias("date_harvested"))
    planted = parse_trial_date("date_planted")
    return plots.select(
        "plot_id", planted.alias("planted"),
        parse_trial_date("date_harvested").alias("harvested"),
        F.month(planted).alias("month_planted"))


def plot_quality_report(plot_yield: DataFrame) -> DataFrame:
    """Per-env counts of repeated deliveries, missing and implausible yields."""
    # Three aggregation levels over one scan: plot, (env, hybrid), env. Each
    # level after the first shuffles partial aggregates only.
    y = F.col("yield_mg_ha")
    per_plot = plot_yield.groupBy("env", "hybrid", "plot_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(y).alias("yield_mg_ha"),
        F.min("recorded_at").alias("first_at"),
        F.max("recorded_at").alias("last_at"))
    per_pair = per_plot.groupBy("env", "hybrid").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_plots"),
        F.count_if(y.isNull()).alias("n_null_yield"),
        F.count_if(y.isNotNull() & ((y <= 0) | (y > 25))).alias("n_out_of_range"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"))
    report = per_pair.groupBy("env").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_plots").alias("n_plots"),
        F.sum("n_null_yield").alias("n_null_yield"),
        F.sum("n_out_of_range").alias("n_out_of_range"),
        F.count(F.lit(1)).alias("n_hybrids"),
        F.min("first_at").alias("first_recorded_at"),
        F.max("last_at").alias("last_recorded_at"))
    return (report
            .select("env", "n_rows", "n_plots",
                    (F.col("n_rows") - F.col("n_plots")).alias("n_repeated"),
                    "n_null_yield", "n_out_of_range", "n_hybrids",
                    "first_recorded_at", "last_recorded_at"))
