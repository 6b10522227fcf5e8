"""Spark session helpers and the shared work folder.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. A session that has none set gets
one only through :func:`ensure_checkpoint_dir`, which callers use in tests
and local runs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings that every session of this library wants: UTC timestamps, adaptive
# execution (runtime join-strategy and partition-count decisions, skew
# splitting) and Arrow for the few pandas hand-offs.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "yieldlab",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's base settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only if unset."""
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    os.makedirs(fallback, exist_ok=True)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A path under the shared checkpoint folder for tables a job writes.

    With ``unique`` the path carries a fresh run id, so concurrent or repeated
    runs never overwrite each other's files.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs write their tables under it. "
            "Set it on the session (a folder every executor can reach).")
    base = base.rstrip("/")
    tail = list(parts)
    if unique:
        tail.append("run-" + uuid.uuid4().hex[:12])
    return "/".join([base, "yieldlab", *tail])


def materialize(df):
    """Compute ``df`` once for reuse by later steps.

    With a checkpoint folder the rows are written there and the lineage is
    cut, so a lost executor does not force recomputation from the sources;
    without one they are persisted (recomputable from lineage).
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    from pyspark import StorageLevel
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def stored(df, *name: str):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Suits wide tables whose rows repeat values: unlike a checkpoint it keeps them compressed.
    """
    path = work_path(df.sparkSession, *name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
