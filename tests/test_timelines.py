"""Balances, checks over time, cohorts, forecast and field options against SQL and hand-sized leads."""

from __future__ import annotations

import datetime as dt

import pytest

from frames import lead, leads_df
from leadlake.plans import outlook, timelines
from oracle import assert_same, duck_over


@pytest.mark.parametrize("run, sql", [
    (timelines.run_pipeline_balance_monthly, timelines.PIPELINE_BALANCE_MONTHLY_SQL),
    (timelines.run_checks_after_each_load, timelines.CHECKS_AFTER_EACH_LOAD_SQL),
    (outlook.run_creation_cohorts, outlook.CREATION_COHORTS_SQL),
    (outlook.run_revenue_forecast, outlook.REVENUE_FORECAST_SQL),
    (outlook.run_deals_by_field_option, outlook.DEALS_BY_FIELD_OPTION_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_equals_sql(spark, small_dir, run, sql):
    assert assert_same(run(spark, small_dir), duck_over(small_dir), sql) > 0


def seconds(month: int, day: int) -> int:
    return int(dt.datetime(2025, month, day, tzinfo=dt.timezone.utc).timestamp())


def test_balance_of_months_with_and_without_changes(spark):
    rows = [
        lead(1, 10, 1, 101, 0, updated_at=seconds(1, 5), price=7),
        lead(1, 10, 1, 142, 0, updated_at=seconds(4, 1), price=7),   # won in the first second of April
        lead(2, 10, 1, 101, 0, updated_at=seconds(1, 9)),
        lead(2, 10, 2, 201, 0, updated_at=seconds(3, 9), price=5),   # moved to pipeline 2
    ]
    got = sorted((r[0], r[1].month, *r[2:]) for r in timelines.pipeline_balance_monthly(leads_df(spark, rows)).collect())
    assert got == [
        (1, 1, 0, 2, 0, 0, 0, 2, 7),
        (1, 2, 2, 0, 0, 0, 0, 2, 7),
        (1, 3, 2, 0, 0, 0, 1, 1, 7),
        # No deal was open in pipeline 1 in April.
        (2, 3, 0, 1, 0, 0, 0, 1, 5),
        (2, 4, 1, 0, 0, 0, 0, 1, 5),
    ]
