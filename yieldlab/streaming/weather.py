"""Seasonal weather statistics maintained while daily rows arrive.

The stream removes repeated days with a keyed de-duplication on
(env, date) (state per env is bounded by the days of one year), then keeps
the fifteen statistics per (env, season) in a streaming aggregation built
from the same expressions as the batch query, so the final table equals the
batch result whatever the batch boundaries. Offsets and state live in the
checkpoint folder; a stopped run started again resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.environment import finish_season_stats, season_stat_columns, with_season
from ..sources.tables import SCHEMAS, conform
from .keyed_table import KeyedTable, stream_source_path


def season_stats_stream(daily: DataFrame) -> DataFrame:
    """Streaming (env, season) aggregates over distinct days of a weather stream."""
    days = with_season(daily.dropDuplicates(["env", "date"])).where(F.col("season").isNotNull())
    return days.groupBy("env", "season").agg(*season_stat_columns())


def run_weather_season_stream(spark: SparkSession, source: str, out_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available weather file under ``source``; return the current table.

    ``out_dir`` holds ``checkpoint`` (offsets and state) and ``table`` (the
    keyed result). Calling again after new files arrive, or after a stop,
    continues from the last committed batch. A batch takes all files that wait,
    unless ``max_files_per_trigger`` limits it.
    """
    table = KeyedTable(f"{out_dir}/table", ["env", "season"])
    raw = (spark.readStream.schema(SCHEMAS["weather_daily"])
           .options(**({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}))
           .parquet(stream_source_path(spark, source)))
    stats = season_stats_stream(conform(raw, "weather_daily"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(finish_season_stats(batch), batch_id)

    query = (stats.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table.current(spark)
