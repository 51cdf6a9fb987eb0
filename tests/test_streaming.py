"""Streaming loads: restart from the checkpoint and replays give the batch answer."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from leadlake.streaming import appends, merges, windows
from oracle import data_dir

EVENT_COLS = ("id", "type", "entity_id", "created_by", "created_at", "extract_id", "page", "position")


def _ranges(df, parts):
    probs = ", ".join(str(i / parts) for i in range(1, parts))
    cuts = df.selectExpr(f"percentile(extract_id, array({probs}))").first()[0]
    bounds = [None, *[int(c) for c in cuts], None]
    return list(zip(bounds[:-1], bounds[1:]))


def _land(df, folder, parts, only=None):
    """Writes ``df`` as one folder per range of polls, oldest first."""
    for i, (lo, hi) in enumerate(_ranges(df, parts)):
        if only is not None and i not in only:
            continue
        part = df
        if lo is not None:
            part = part.where(F.col("extract_id") >= lo)
        if hi is not None:
            part = part.where(F.col("extract_id") < hi)
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part-{i:03d}"))


def _events(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.01"), "crm_events.parquet")).select(*EVENT_COLS)


@pytest.mark.parametrize("run", [
    windows.run_events_per_type_hourly,
    windows.run_manager_activity_sliding,
    appends.run_stream_append_events,
    merges.run_stream_merge_changes,
    merges.run_stream_stage_counts,
])
def test_tables_of_many_files_give_the_same_rows(spark, small_dir, tmp_path, run):
    for table in ("crm_events", "lead_feed", "api_responses"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    one, many = (run(spark, folder).collect() for folder in (small_dir, str(tmp_path)))
    assert sorted(map(str, one)) == sorted(map(str, many)) and one
