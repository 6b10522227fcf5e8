"""Ingest jobs (raw rows to clean tables) and the streaming jobs.

Each job takes ``(spark, data_dir)`` plus an optional output folder (default:
a fresh folder under the session's checkpoint folder), writes its tables
there and returns the clean result read back from its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_yyyymmdd, season_name
from ..functions.keys import field_location
from ..session import work_path
from ..sources import genotype_text
from ..sources.tables import SCHEMAS, Tables, table_path
from ..streaming.plots import run_plot_yield_upsert
from ..streaming.weather import run_weather_season_stream

PLOT_COLUMNS = [f.name for f in SCHEMAS["plot_yield"].fields]
FIRST_YEAR, LAST_YEAR = 2014, 2024


def plot_problems(first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR):
    """Array of reasons why a plot row is invalid (empty when valid)."""
    env, y = F.col("env"), F.col("yield_mg_ha")
    year = F.right(env, F.lit(4)).try_cast("int")
    checks = [
        (~env.rlike("_[0-9]{4}$"), "env_without_year"),
        (year.isNull() | (year < first_year) | (year > last_year), "year_out_of_range"),
        (~F.col("hybrid").contains("/"), "hybrid_without_tester"),
        (F.col("recorded_at").isNull(), "recorded_at_missing"),
        (y.isNotNull() & ((y <= 0) | (y > 25)), "yield_out_of_range"),
    ]
    reasons = [F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for cond, name in checks]
    return F.filter(F.array(*reasons), lambda r: r.isNotNull())


def plot_yield_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean plot table: one row per valid plot id; invalid rows quarantined with reasons.

    Writes ``plot_yield_clean`` partitioned by year (later jobs that select
    years read only those folders) and ``plot_yield_quarantine``.
    """
    out = out_dir or work_path(spark, "plot_ingest")
    raw = Tables(spark, data_dir).plot_yield.withColumn("problems", plot_problems())
    (raw.where(F.size("problems") > 0)
     .select(*PLOT_COLUMNS, F.array_join("problems", ";").alias("reason"))
     .write.mode("overwrite").parquet(f"{out}/plot_yield_quarantine"))
    clean = (raw.where(F.size("problems") == 0).drop("problems")
             .dropDuplicates(["plot_id"])
             .withColumn("year", F.right("env", F.lit(4)).cast("int"))
             .withColumn("field_location", field_location("env")))
    clean.write.mode("overwrite").partitionBy("year").parquet(f"{out}/plot_yield_clean")
    back = spark.read.parquet(f"{out}/plot_yield_clean")
    return back.select(*PLOT_COLUMNS, F.col("year").cast("int"), "field_location")


PLOT_YIELD_INGEST_SQL = """
select distinct plot_id, env, hybrid, replicate, block, date_planted, date_harvested, plant_height_cm,
  yield_mg_ha, grain_moisture, recorded_at, try_cast(right(env, 4) as int) as year,
  split_part(env, '_', 1) as field_location
from plot_yield
where regexp_matches(env, '_[0-9]{4}$') and try_cast(right(env, 4) as int) between 2014 and 2024
  and contains(hybrid, '/') and recorded_at is not null
  and (yield_mg_ha is null or (yield_mg_ha > 0 and yield_mg_ha <= 25))
"""


def weather_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean daily weather: one row per (env, day) with its season; invalid dates quarantined."""
    out = out_dir or work_path(spark, "weather_ingest")
    w = Tables(spark, data_dir).weather_daily
    measures = [c for c in w.columns if c not in ("env", "date")]
    days = (w.repartition("env").groupBy("env", "date")
            .agg(*[F.max(m).alias(m) for m in measures])
            .withColumn("day", parse_yyyymmdd("date")))
    days.where(F.col("day").isNull()).drop("day") \
        .withColumn("reason", F.lit("invalid_date")) \
        .write.mode("overwrite").parquet(f"{out}/weather_quarantine")
    clean = days.where(F.col("day").isNotNull()).select(
        "env", "day", *measures, season_name(F.month("day")).alias("season"))
    clean.write.mode("overwrite").parquet(f"{out}/weather_clean")
    return spark.read.parquet(f"{out}/weather_clean")


WEATHER_INGEST_SQL = """
select env, try_strptime(date::varchar, '%Y%m%d')::date as day, max(t2m) as t2m, max(t2m_min) as t2m_min,
  max(ws2m) as ws2m, max(rh2m) as rh2m, max(qv2m) as qv2m, max(prectotcorr) as prectotcorr,
  ['winter','spring','summer','fall'][(month(try_strptime(date::varchar, '%Y%m%d')) % 12) // 3 + 1] as season
from weather_daily where try_strptime(date::varchar, '%Y%m%d') is not null group by env, date
"""


def genotype_matrix_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write genotype calls as a wide text matrix and read it back into long calls."""
    out = out_dir or work_path(spark, "genotype_text")
    calls = Tables(spark, data_dir).snp_call
    genotype_text.write_wide_matrix(calls, f"{out}/genotype_matrix")
    return genotype_text.read_wide_matrix(spark, f"{out}/genotype_matrix")


GENOTYPE_MATRIX_SCAN_SQL = "select hybrid, snp, dosage from snp_call"


def weather_season_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seasonal weather statistics maintained by a restartable stream over the weather table."""
    out = out_dir or work_path(spark, "weather_stream")
    return run_weather_season_stream(spark, table_path(data_dir, "weather_daily"), out)


def plot_yield_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per (env, hybrid) yield means kept current by a restartable stream over the plot table."""
    out = out_dir or work_path(spark, "plot_upsert")
    return run_plot_yield_upsert(spark, table_path(data_dir, "plot_yield"), out)


PLOT_YIELD_UPSERT_SQL = """
select env, hybrid, count(*) as n_plots, count(y) as n_yield, avg(y) as yield_mg_ha, max(r) as last_recorded_at
from (select plot_id, any_value(env) as env, any_value(hybrid) as hybrid, max(yield_mg_ha) as y,
             max(recorded_at) as r from plot_yield group by plot_id)
group by env, hybrid
"""
