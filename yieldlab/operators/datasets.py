"""Train / validation / test row sets and the location-level features.

Training rows are the (env, hybrid) yield means of every year except the
validation year and the excluded years; validation rows are those of the
validation year; test rows are the scoring-key pairs. Statistics that fill or
summarise features are always fitted on training rows only.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import env_year, field_location, location_prefix, tester
from .phenotype import assign_split, env_metadata, yield_pairs


@dataclass(frozen=True)
class SplitYears:
    """Year roles: validation year and years left out of training."""
    val_year: int = 2022
    excluded: tuple[int, ...] = (2023, 2024)

    def split(self, year: Column) -> Column:
        return assign_split(year, self.val_year, self.excluded)


DEFAULT_YEARS = SplitYears()
LAG_QUANTILES = (("p1", 0.01), ("q1", 0.25), ("q3", 0.75), ("p90", 0.9))


def labelled(pairs: DataFrame, years: SplitYears = DEFAULT_YEARS) -> DataFrame:
    """Non-null yield means with split 'train' or 'val'."""
    return (pairs.where(F.col("yield_mg_ha").isNotNull())
            .withColumn("split", years.split(env_year("env")))
            .where(F.col("split").isNotNull()))


def year_split(plot_yield: DataFrame, years: SplitYears = DEFAULT_YEARS) -> DataFrame:
    return labelled(yield_pairs(plot_yield), years).select("env", "hybrid", "split", "yield_mg_ha")


def test_location_filter(pairs: DataFrame, scoring_key: DataFrame) -> DataFrame:
    """Yield means of locations that also occur in the scoring key."""
    test_locs = scoring_key.select(field_location("env").alias("field_location")).distinct()
    return (pairs.withColumn("field_location", field_location("env"))
            .join(test_locs, "field_location", "left_semi")
            .select("env", "hybrid", "field_location", "yield_mg_ha"))


def tester_exclusion(pairs: DataFrame, excluded=("MR220", "KV31")) -> DataFrame:
    """Drop pairs whose hybrid is crossed to an excluded tester (exact match)."""
    t = tester("hybrid")
    keep = ~F.coalesce(t.isin(*excluded), F.lit(False))
    return pairs.select("env", "hybrid", t.alias("tester"), "yield_mg_ha").where(keep)


def lag_yield_features(pairs: DataFrame, ref_envs: DataFrame, lag: int = 1,
                       group: str = "field_location") -> DataFrame:
    """Summary of a location's past yield means up to ``lag`` years before each reference year.

    Reference years are the distinct years of ``ref_envs``. Each value is
    replicated to the reference years it precedes (a broadcast of the small,
    calendar-bounded year list), then one aggregation per (location, year)
    computes the mean, minimum and exact interpolated quantiles.
    """
    if lag < 1:
        raise ValueError("lag must be at least 1")
    values = (pairs.where(F.col("yield_mg_ha").isNotNull())
              .select(field_location("env").alias(group), env_year("env").alias("year"),
                      "yield_mg_ha")
              .where(F.col("year").isNotNull()))
    ref_years = (ref_envs.select(env_year("env").alias("ref_year"))
                 .where(F.col("ref_year").isNotNull()).distinct())
    spread = values.join(F.broadcast(ref_years),
                         F.col("year") <= F.col("ref_year") - F.lit(lag), "inner")
    y = F.col("yield_mg_ha")
    stats = spread.groupBy(group, "ref_year").agg(
        F.avg(y).alias(f"mean_yield_lag_{lag}"), F.min(y).alias(f"min_yield_lag_{lag}"),
        F.percentile(y, F.array(*(F.lit(q) for _, q in LAG_QUANTILES))).alias("quantiles"))  # one buffer for all
    return stats.select(group, "ref_year", f"mean_yield_lag_{lag}", f"min_yield_lag_{lag}", *(
        F.col("quantiles")[k].alias(f"{name}_yield_lag_{lag}") for k, (name, _) in enumerate(LAG_QUANTILES)))


def lag_stat_names(lag: int = 1) -> list[str]:
    return [f"mean_yield_lag_{lag}", f"min_yield_lag_{lag}"] + [
        f"{name}_yield_lag_{lag}" for name, _ in LAG_QUANTILES]


def pairs_and_key(pairs: DataFrame, scoring_key: DataFrame) -> DataFrame:
    """Yield-mean rows (source 'means') and scoring-key rows (source 'key')."""
    return (pairs.select("env", "hybrid", F.lit("means").alias("source"))
            .unionByName(scoring_key.select("env", "hybrid", F.lit("key").alias("source"))))


def lag_feature_join(rows: DataFrame, lag_stats: DataFrame, lag: int = 1) -> DataFrame:
    """Attach lag statistics of the row's location and year (left join)."""
    keyed = rows.withColumn("field_location", field_location("env")) \
                .withColumn("ref_year", env_year("env"))
    out = keyed.join(lag_stats, ["field_location", "ref_year"], "left")
    return out.select("env", "hybrid", "source", *lag_stat_names(lag))


def location_fill(rows: DataFrame, trial_env: DataFrame, train_envs: DataFrame) -> DataFrame:
    """Fill missing station coordinates from training envs of the same location.

    ``rows`` has (env, hybrid, source); ``train_envs`` lists the envs whose
    rows are training rows. The fill value is the maximum coordinate over
    those envs of the location, taken per env (row multiplicity cannot change
    a maximum), so the aggregate is as small as the env list.
    """
    meta = env_metadata(trial_env).select("env", "weather_station_lat", "weather_station_lon")
    loc_max = (train_envs.join(meta, "env")
               .groupBy(field_location("env").alias("field_location"))
               .agg(F.max("weather_station_lat").alias("_lat_fill"),
                    F.max("weather_station_lon").alias("_lon_fill")))
    out = (rows.join(meta, "env", "left")
           .withColumn("field_location", field_location("env"))
           .join(loc_max, "field_location", "left"))
    return out.select(
        "env", "hybrid", "source",
        F.coalesce("weather_station_lat", "_lat_fill").alias("weather_station_lat"),
        F.coalesce("weather_station_lon", "_lon_fill").alias("weather_station_lon"))


def dense_codes(values: DataFrame, col: str, code: str) -> DataFrame:
    """0-based rank of each distinct value in ascending code-point order.

    Distributed: a range-partitioned sort followed by ``zipWithIndex``, which
    offsets each partition by the sizes of the ones before it, so no single
    task or the driver ever sees all values.
    """
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)
    schema = T.StructType([T.StructField(col, T.StringType()),
                           T.StructField(code, T.IntegerType())])
    spark = values.sparkSession
    indexed = distinct.rdd.zipWithIndex().map(lambda r: (r[0][0], int(r[1])))
    return spark.createDataFrame(indexed, schema)


def label_encoding(pairs: DataFrame, years: SplitYears = DEFAULT_YEARS) -> DataFrame:
    """Dense integer codes of training and validation envs and locations."""
    domain = labelled(pairs, years).select("env").distinct() \
        .withColumn("field_location", field_location("env"))
    env_codes = dense_codes(domain, "env", "env_code")
    loc_codes = dense_codes(domain, "field_location", "location_code")
    return (domain.join(env_codes, "env").join(loc_codes, "field_location")
            .select("env", "env_code", "field_location", "location_code",
                    location_prefix("field_location").alias("location_prefix")))


NULL_SHARE_COLUMNS = ("field_location", "year", "weather_station_lat", "weather_station_lon",
                      "treatment_not_standard", "month_planted", "yield_mg_ha")


def feature_null_share(means: DataFrame, years: SplitYears = DEFAULT_YEARS,
                       columns=NULL_SHARE_COLUMNS) -> DataFrame:
    """Share of nulls per split and column, in one pass over the rows."""
    split = years.split(F.col("year"))
    counts = (means.withColumn("split", split).where(F.col("split").isNotNull())
              .groupBy("split")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]))
    stack = "stack({n}, {pairs}) as (column_name, n_null)".format(
        n=len(columns), pairs=", ".join(f"'{c}', `{c}`" for c in columns))
    return (counts.selectExpr("split", "n_rows", stack)
            .select("split", "column_name", "n_rows",
                    (F.col("n_null") / F.col("n_rows")).alias("null_share")))


IMPUTE_COLUMNS = ("weather_station_lat", "weather_station_lon", "treatment_not_standard",
                  "month_planted")


def train_means(train: DataFrame, columns) -> dict[str, float | None]:
    """Means of the training rows, one small aggregate row (like an imputer fit)."""
    row = train.agg(*[F.avg(c).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def mean_impute(rows: DataFrame, means: dict[str, float | None]) -> DataFrame:
    """Replace nulls by the fitted means (columns become double)."""
    return rows.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double")) for c, m in means.items()})


def key_metadata(scoring_key: DataFrame, trial_env: DataFrame) -> DataFrame:
    """Scoring-key rows with env metadata means and the latest planting month."""
    meta = env_metadata(trial_env)
    return (scoring_key.select("env", "hybrid").join(meta, "env", "left")
            .select("env", "hybrid", field_location("env").alias("field_location"),
                    "weather_station_lat", "weather_station_lon",
                    "treatment_not_standard", F.col("month_planted").cast("int")))


def set_membership(train: DataFrame, val: DataFrame, test: DataFrame) -> DataFrame:
    """One row per hybrid with flags for the sets it belongs to."""
    def tag(df, t, v, s):
        return df.select("hybrid", F.lit(t).alias("t"), F.lit(v).alias("v"), F.lit(s).alias("s"))
    tagged = reduce(DataFrame.unionByName,
                    [tag(train, 1, 0, 0), tag(val, 0, 1, 0), tag(test, 0, 0, 1)])
    return tagged.groupBy("hybrid").agg(F.max("t").alias("t"), F.max("v").alias("v"),
                                        F.max("s").alias("s"))


def hybrid_overlap(membership: DataFrame) -> DataFrame:
    t, v, s = (F.col(c) == 1 for c in ("t", "v", "s"))
    agg = membership.agg(
        F.count_if(t).alias("n_train"), F.count_if(v).alias("n_val"),
        F.count_if(s).alias("n_test"), F.count_if(t & v).alias("train_val"),
        F.count_if(t & s).alias("train_test"), F.count_if(v & s).alias("val_test"),
        F.count_if((t | v) & s).alias("trainval_test"))
    n_t = F.col("n_train").cast("double")
    return agg.select("*", F.try_divide(F.col("n_val"), n_t).alias("ratio_val_train"),
                      F.try_divide(F.col("n_test"), n_t).alias("ratio_test_train"))


def dataset_shapes(sets: DataFrame) -> DataFrame:
    """Row and distinct-key counts per split of (split, env, hybrid) rows."""
    return sets.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("env").alias("n_envs"),
        F.count_distinct(field_location("env")).alias("n_locations"),
        F.count_distinct("hybrid").alias("n_hybrids"))


def env_split_sets(labelled_pairs: DataFrame, scoring_key: DataFrame) -> DataFrame:
    """Distinct (env, split) of training, validation and test sets."""
    return (labelled_pairs.select("env", "split")
            .unionByName(scoring_key.select("env", F.lit("test").alias("split")))
            .distinct())


def ec_env_select(env_covariate: DataFrame, env_sets: DataFrame) -> DataFrame:
    """Covariate rows of envs in a set, labelled with the set (train before val before test)."""
    rank = F.when(F.col("split") == "train", 0).when(F.col("split") == "val", 1).otherwise(2)
    best = (env_sets.groupBy("env").agg(F.min(F.struct(rank.alias("r"), "split")).alias("b"))
            .select("env", F.col("b.split").alias("split")))
    return (env_covariate.join(best, "env")
            .select("env", "split", F.size("ec").alias("n_ec")))
