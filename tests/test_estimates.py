"""Approximate reports and the win-probability model against exact answers."""

from __future__ import annotations

import os
from leadlake.plans.scoring import lead_features
from oracle import data_dir


def _table(spark, name, scale="sf0.01"):
    return spark.read.parquet(os.path.join(data_dir(scale), f"{name}.parquet"))


def test_features_ignore_the_last_version(spark):
    from frames import lead, leads_df

    rows = [
        lead(1, 10, 1, 101, 100, updated_at=100, extract_id=1),
        lead(1, 10, 1, 142, 100, updated_at=200, extract_id=2, price=999),
    ]
    events = spark.createDataFrame(
        [("e1", 1, "incoming_call", 150), ("e2", 1, "incoming_call", 250)],
        "id string, entity_id bigint, type string, created_at bigint",
    )
    tasks = spark.createDataFrame(
        [], "id bigint, entity_id bigint, entity_type string, created_at bigint, updated_at bigint, "
            "extract_id bigint, page int, position int",
    )
    f = lead_features(leads_df(spark, rows), events, tasks).first()
    assert f.label == 1.0
    assert f.prev_price == 0.0 and f.has_prev_price == 0.0  # the price arrived with the last version
    assert round(f.ev_incoming_call, 6) == round(__import__("math").log1p(1), 6)
