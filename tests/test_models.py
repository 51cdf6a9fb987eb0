"""Star schema models, reports and checks on hand-sized tables."""

from __future__ import annotations

import datetime as dt

import pytest

from frames import lead, leads_df
from leadlake.plans import staging as S


def test_surrogate_key_null_if_any_part_null(spark):
    from leadlake.functions import surrogate_key

    df = spark.createDataFrame([(1, 2), (None, 2)], "a bigint, b bigint")
    assert [r[0] for r in df.select(surrogate_key("a", "b")).collect()] == ["1-2", None]


def test_current_version_ignores_late_rows(spark):
    rows = [
        lead(1, 10, 1, 101, 100, updated_at=200, extract_id=1, name="new"),
        lead(1, 10, 1, 142, 100, updated_at=150, extract_id=5, name="late"),
    ]
    got = S.stg_leads(leads_df(spark, rows)).collect()
    assert [(r.lead_name, r.status_id) for r in got] == [("new", 101)]
