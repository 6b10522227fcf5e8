"""A keyed result table maintained by micro-batches (merge on read).

Each micro-batch writes only its updated rows, into ``<path>/batch=<id>``;
rewriting the same batch id overwrites its folder, so a batch replayed after
a restart leaves one copy. Readers resolve the current row of every key as
the row of the highest batch id. ``compact`` folds the log into one snapshot
so reads stay cheap on long-running streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedTable:
    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Store the updated rows of one micro-batch (idempotent per batch id)."""
        df.write.mode("overwrite").parquet(f"{self.path}/log/batch={int(batch_id)}")

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest row of every key."""
        log = spark.read.parquet(f"{self.path}/log")
        cols = [c for c in log.columns if c != "batch"]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*cols), F.col("batch")).alias("_row"))
        return latest.select("_row.*")

    def compact(self, spark: SparkSession, snapshot: str) -> DataFrame:
        """Write the current rows as one snapshot table and return it."""
        self.current(spark).write.mode("overwrite").parquet(snapshot)
        return spark.read.parquet(snapshot)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a one-file pattern."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"
