"""Readers for the seven trial tables, with explicit schemas.

Every reader projects to the declared schema and turns floating-point NaN into
null once, at the boundary, so that downstream aggregates skip missing values
the same way whatever wrote the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "trial_env": _schema(
        ("env", S), ("year", I), ("field_location", S), ("city", S), ("farm", S),
        ("treatment", S), ("weather_station_lat", D), ("weather_station_lon", D),
        ("date_planted", S), ("irrigated", T.BooleanType()), ("previous_crop", S)),
    "plot_yield": _schema(
        ("plot_id", L), ("env", S), ("hybrid", S), ("replicate", I), ("block", I),
        ("date_planted", S), ("date_harvested", S), ("plant_height_cm", D),
        ("yield_mg_ha", D), ("grain_moisture", D), ("recorded_at", T.TimestampType())),
    "weather_daily": _schema(
        ("env", S), ("date", I), ("t2m", D), ("t2m_min", D), ("ws2m", D),
        ("rh2m", D), ("qv2m", D), ("prectotcorr", D)),
    "soil_test": _schema(
        ("sample_id", L), ("env", S), ("lab_code", S), ("nitrate_n_ppm_n", D),
        ("lbs_n_a", D), ("pct_ca_sat", D), ("pct_h_sat", D), ("pct_k_sat", D),
        ("pct_sand", D), ("pct_silt", D), ("pct_clay", D),
        ("mehlich_p_iii_ppm_p", D), ("texture", S)),
    "env_covariate": _schema(("env", S), ("ec", T.ArrayType(D, True))),
    "scoring_key": _schema(("env", S), ("hybrid", S), ("yield_mg_ha", D)),
    "snp_call": _schema(("hybrid", S), ("snp", S), ("dosage", D)),
}

WEATHER_MEASURES = ("t2m", "t2m_min", "ws2m", "rh2m", "qv2m", "prectotcorr")


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values pass unchanged."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the table's schema and normalise NaN to null."""
    schema = SCHEMAS[name]
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if isinstance(field.dataType, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one trial table from ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return conform(df, name)


class Tables:
    """Lazy accessors for the trial tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
