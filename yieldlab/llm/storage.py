"""Tables that an operator writes once and reads more than once, and how texts reach Python."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldlab.session import work_path

BATCH_BYTES = 4_000_000


def bound_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python in Arrow batches of about ``BATCH_BYTES``.

    By default a batch is bounded by its number of rows, which lets whole texts fill the
    memory of an executor that has several Python workers.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The rows survive the loss of an executor, and their lineage ends here.
    """
    path = work_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
