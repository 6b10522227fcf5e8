"""Per (env, hybrid) yield means kept current as plot rows arrive.

Repeated deliveries are dropped by a streaming de-duplication keyed by
``plot_id`` (state is spread over tasks by the plot id, so no single env or
hybrid concentrates it), however late the copy arrives. The remaining plots
feed a streaming aggregation per (env, hybrid) whose state is a handful of
counters per pair. Yield sums are kept as exact decimals, so the mean does
not depend on the order in which batches add up. Offsets and state live in
the checkpoint folder; a restarted run neither loses nor double-counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import SCHEMAS, conform
from .keyed_table import KeyedTable, stream_source_path

YIELD_SUM_TYPE = "decimal(38,9)"


def pair_means_stream(plots: DataFrame) -> DataFrame:
    """Streaming per-pair counters over distinct plot ids."""
    y = F.col("yield_mg_ha")
    return (plots.dropDuplicates(["plot_id"])
            .groupBy("env", "hybrid")
            .agg(F.count(F.lit(1)).alias("n_plots"), F.count(y).alias("n_yield"),
                 F.sum(y.cast(YIELD_SUM_TYPE)).alias("yield_sum"),
                 F.max("recorded_at").alias("last_recorded_at")))


def finish_pairs(batch: DataFrame) -> DataFrame:
    mean = F.when(F.col("n_yield") > 0,
                  (F.col("yield_sum") / F.col("n_yield")).cast("double"))
    return batch.select("env", "hybrid", "n_plots", "n_yield", mean.alias("yield_mg_ha"),
                        "last_recorded_at")


def run_plot_yield_upsert(spark: SparkSession, source: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every available plot file under ``source`` into the keyed table; return it.

    A batch takes all files that wait, unless ``max_files_per_trigger`` limits it.
    """
    table = KeyedTable(f"{out_dir}/table", ["env", "hybrid"])
    raw = (spark.readStream.schema(SCHEMAS["plot_yield"])
           .options(**({"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}))
           .parquet(stream_source_path(spark, source)))
    agg = pair_means_stream(conform(raw, "plot_yield"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(finish_pairs(batch), batch_id)

    query = (agg.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table.current(spark)
