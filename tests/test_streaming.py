"""Streaming jobs give the batch result whatever the batch boundaries, across a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from yieldlab.sources.tables import read_table
from yieldlab.streaming.plots import run_plot_yield_upsert
from sqlcheck import PLOT_MEANS_SQL_FOR_STREAM, assert_same_frames, duck


def _split_into_arrivals(src: str, folder: str, parts: int, repeat_first: bool = True) -> list[str]:
    """Cut a table into arrival files in file order; the last file repeats rows of the first."""
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        chunk = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if repeat_first and i == parts - 1:
            import pyarrow as pa
            chunk = pa.concat_tables([chunk, table.slice(0, min(50, n))])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _stage(paths, incoming):
    os.makedirs(incoming, exist_ok=True)
    for p in paths:
        os.replace(p, os.path.join(incoming, os.path.basename(p)))


def test_plot_upsert_restart_ignores_repeats(spark, small_dir, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    paths = _split_into_arrivals(os.path.join(small_dir, "plot_yield.parquet"), str(staged), 4)
    incoming, out = str(tmp_path / "incoming"), str(tmp_path / "out")
    _stage(paths[:1], incoming)
    run_plot_yield_upsert(spark, incoming, out)
    _stage(paths[1:3], incoming)
    run_plot_yield_upsert(spark, incoming, out)
    _stage(paths[3:], incoming)
    result = run_plot_yield_upsert(spark, incoming, out)
    expected = duck(small_dir).execute(PLOT_MEANS_SQL_FOR_STREAM).df()
    expected = spark.createDataFrame(expected)
    assert_same_frames(result, expected, ["env", "hybrid"])
